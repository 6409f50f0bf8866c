"""Vectorised tokenization and character n-gram hashing, so each distinct word is processed once."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

NO_NGRAM = 0
# 2^64 divided by the golden ratio, the usual multiplier for spreading hash values.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word i is vocabulary[codes[i]], from text owners[i]."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_ids.to_numpy()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-padded words, and the offset of each leading space."""
    joined = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    widths = pc.utf8_length(words).to_numpy() + 1
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        np.cumsum(widths) - widths,
    )


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters in any script."""
    return np.strings.isalpha(code_points.view("U1"))


def hash_ngrams(
    words: pa.Array, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute 64-bit hashes of the letter n-grams in each word.

    Any non-letter is a word boundary, which may start or end an n-gram. Returns one row of hashes
    per length, with NO_NGRAM where no n-gram starts, and the index of each word's first column.
    """
    code_points, starts = to_code_points(words)
    letters = np.pad(code_points * is_letter(code_points), (0, max(lengths)))
    hashes = np.zeros(len(code_points), np.uint64)
    has_letter = np.zeros(len(code_points), bool)
    is_contiguous = np.ones(len(code_points), bool)
    rows = []
    for length in range(1, max(lengths) + 1):
        last_chars = letters[length - 1 : length - 1 + len(code_points)]
        hashes = (hashes + last_chars + np.uint64(1)) * HASH_MULTIPLIER
        has_letter |= last_chars > 0
        if length in lengths:
            rows.append(hashes * (has_letter & is_contiguous))
        if length > 1:
            is_contiguous &= last_chars > 0
    return np.stack(rows), starts


def hash_ngrams_with_counts(
    words: pa.Array, counts: np.ndarray, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return every n-gram hash, including duplicates, with the count of its source word."""
    hashes, starts = hash_ngrams(words, lengths)
    counts_by_column = np.append(
        np.repeat(counts, np.diff(starts, append=hashes.shape[1] - 1)), 0
    )
    is_ngram = hashes != NO_NGRAM
    return hashes[is_ngram], np.broadcast_to(counts_by_column, hashes.shape)[is_ngram]

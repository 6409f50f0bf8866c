"""Normalise leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each input character has a few candidate outputs: itself, a lookalike letter, or a deletion if it is
a separator or repeat. The candidates form a lattice, and the Viterbi algorithm finds the
minimum-cost path under the channel model and a character language model fitted on the whole corpus.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    list_array,
    apply_text_kernel,
    slice_texts,
    configure_arrow_batch_size,
)
from footfall.llm.columns import sanitise_text
from footfall.llm.words import to_code_points, is_letter, split_words

# The letters that each symbol or digit may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters that may separate the letters of a word, including soft hyphens and zero-width spaces.
SEPARATORS = " *-./_~\u00ad\u200b\u200c\u200d"

# Channel cost of each edit, as a negative log-probability.
_LOOKALIKE_COST = 1.5
_SEPARATOR_COST = 1.0
_DOUBLE_COST = 3.0
_ELONGATION_COST = 0.2
_MIN_SPACED_WORD_LENGTH = 3

_LOOKALIKE_PATTERN = "[" + "".join(LOOKALIKES) + "]"
_SEPARATOR_PATTERN = "[" + SEPARATORS.replace("-", r"\-") + "]"
_OBFUSCATED_PATTERN = rf"{_LOOKALIKE_PATTERN}{_SEPARATOR_PATTERN}*\pL|\pL{_SEPARATOR_PATTERN}*[0-9$+@|€]|\pL{_SEPARATOR_PATTERN}+\pL"
_SINGLE_CHAR_PATTERN = rf"^\pP*(\pL|{_LOOKALIKE_PATTERN})\pP*$"

# The model predicts each symbol from the previous three in the same word. Accents are ignored.
_BORDER, _OTHER_LETTER, _DIGIT = 0, 1, 2
_ALPHABET = {
    char: symbol_id for symbol_id, char in enumerate(ascii_lowercase + "$@|", start=3)
}
_SYMBOLS, _ORDER = 32, 4
_LATIN_END = 0x250
_SPAN_CACHE_SIZE = 100_000
_MAX_CACHED_LENGTH = 64


class Deobfuscator:
    """A fitted decoder. `costs` holds each symbol's negative log-probability given its context."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._decoded: dict[str, str] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate texts by decoding words with repeated letters, lookalikes or separators."""
        vocabulary, codes, text_ids = split_words(pc.utf8_lower(texts))
        candidates = np.flatnonzero(self._is_doubtful(vocabulary))
        spans = vocabulary.take(candidates).to_pylist()
        word_ids = np.arange(len(vocabulary))
        word_ids[candidates] = len(vocabulary) + np.arange(len(candidates))
        word_ids = word_ids[codes]
        keep_mask = np.ones(len(codes), bool)
        for start, end in _find_spaced_runs(
            _matches(vocabulary, _SINGLE_CHAR_PATTERN)[codes], text_ids
        ):
            word_ids[start], keep_mask[start + 1 : end] = (
                len(vocabulary) + len(spans),
                False,
            )
            spans.append(" ".join(vocabulary.take(codes[start:end]).to_pylist()))

        decoded = pa.array(map(self.decode, spans), vocabulary.type)
        words = (
            pa.concat_arrays([vocabulary, decoded])
            .take(word_ids[keep_mask])
            .cast(pa.string())
        )
        lengths = np.bincount(text_ids[keep_mask], minlength=len(texts))
        return pc.binary_join(list_array(lengths, words), " ")

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a lower-case word or a run of spaced characters."""
        decoded = self._decoded.get(span) or self._viterbi(span)
        if len(self._decoded) < _SPAN_CACHE_SIZE and len(span) <= _MAX_CACHED_LENGTH:
            self._decoded[span] = decoded
        return decoded

    def _viterbi(self, span: str) -> str:
        ngram_cost = self._costs.item
        num_contexts = _SYMBOLS ** (_ORDER - 1)
        paths = {0: (0.0, None)}
        for arcs in _build_lattice(span):
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for output, symbol, cost in arcs:
                    state, total = context, path_cost + cost
                    if symbol is not None:
                        ngram = context * _SYMBOLS + symbol
                        state = 0 if symbol == _BORDER else ngram % num_contexts
                        total += ngram_cost(ngram)
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = (total, (backpointer, output))
            paths = next_paths
        backpointer, outputs = paths[0][1], []
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))

    def _is_doubtful(self, words: pa.Array) -> np.ndarray:
        code_points, starts = to_code_points(words)
        is_repeat = (code_points == np.roll(code_points, 1)) & is_letter(code_points)
        return np.logical_or.reduceat(is_repeat, starts) | _matches(
            words, _OBFUSCATED_PATTERN
        )


def fit_deobfuscator(documents: DataFrame) -> Deobfuscator:
    """Fit a decoder on character n-gram counts. The table has 32^4 cells for any corpus size."""
    configure_arrow_batch_size()
    texts = documents.select(sanitise_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_ngrams, "ngram long, count long")
    totals = (
        partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["ngram"].to_numpy()] = totals["count"].to_numpy()
    return Deobfuscator(_smoothed_costs(counts))


def deobfuscate_text(deobfuscator: Deobfuscator, text: Column | str = "text") -> Column:
    """Return deobfuscated text in lower case with single spaces. Null becomes an empty string."""
    return apply_text_kernel(deobfuscator, "string", text)


def _build_lattice(span: str) -> Iterator[list[tuple[str, int | None, float]]]:
    """Yield each character's (output, symbol, channel cost) arcs, then a final word boundary."""
    previous, repeats = None, 0
    for character in span:
        arcs = [(character, _symbol_id(character), 0.0)]
        for letter in LOOKALIKES.get(character, ""):
            arcs.append((letter, _ALPHABET[letter], _LOOKALIKE_COST))
        if character in SEPARATORS:
            arcs.append(("", None, _SEPARATOR_COST))
        elif character == previous:
            arcs.append(("", None, _ELONGATION_COST if repeats else _DOUBLE_COST))
            repeats += 1
        else:
            previous, repeats = character, 0
        yield arcs
    yield [("", _BORDER, 0.0)]


def _find_spaced_runs(is_single_char: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of one-character tokens long enough to be a word."""
    continues_run = (
        is_single_char[1:] & is_single_char[:-1] & (text_ids[1:] == text_ids[:-1])
    )
    runs = np.flatnonzero(np.diff(continues_run, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    return runs[runs[:, 1] - runs[:, 0] >= _MIN_SPACED_WORD_LENGTH]


def _matches(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _symbol_id(character: str) -> int:
    if ord(character) < _LATIN_END:
        character = unicodedata.normalize("NFD", character)[0]
    if "0" <= character <= "9":
        return _DIGIT
    return _ALPHABET.get(character, _OTHER_LETTER if character.isalpha() else _BORDER)


def _encode_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context as an integer. The context resets at word boundaries."""
    latin_ids = np.array(
        [_symbol_id(chr(code_point)) for code_point in range(_LATIN_END)], np.int32
    )
    other_ids = is_letter(code_points) * np.int32(_OTHER_LETTER)
    ngrams = symbols = np.where(
        code_points < _LATIN_END, latin_ids.take(code_points, mode="clip"), other_ids
    )
    in_word = True
    for lag in range(1, _ORDER):
        lagged = np.roll(symbols, lag) * in_word
        ngrams = ngrams + lagged * _SYMBOLS**lag
        in_word = lagged != _BORDER
    return ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for batch in batches:
        for texts in slice_texts(batch["text"]):
            words = split_words(pc.utf8_lower(texts))
            code_points, starts = to_code_points(words.vocabulary)
            frequencies = np.repeat(
                np.bincount(words.codes), np.diff(starts, append=len(code_points) - 1)
            )
            np.add.at(counts, _encode_ngrams(code_points)[1:], frequencies)
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch([observed, counts[observed]], names=["ngram", "count"])


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to negative log-probabilities with Witten-Bell smoothing.

    The more distinct symbols follow a context, the more weight the lower-order model gets.
    """
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        table = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        num_distinct = np.maximum(np.count_nonzero(table, axis=-1, keepdims=True), 1)
        probabilities = (table + num_distinct * probabilities) / (
            table.sum(-1, keepdims=True) + num_distinct
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    costs[0] = 0  # Consecutive word boundaries count as one.
    return costs

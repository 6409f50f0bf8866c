"""Byte-level BPE tokenization using a SentencePiece model built from a tiktoken rank file.

SentencePiece merges characters, highest score first. Mapping each byte to a unique character and
scoring each piece by its negated rank makes it merge bytes, lowest rank first. The model applies
no normalisation and uses ranks as token ids, so its output matches tiktoken.
"""

import base64
import codecs
import struct
from collections.abc import Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import SLICE_BYTES, list_array, apply_text_kernel
from footfall.llm.columns import unique_column_name

# Pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken treats them as unassigned and splits them
# like symbols.
_RECENT_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

# Byte-to-character mapping. Visible ASCII maps to itself; other bytes are shifted past Latin-1.
_BYTE_CHARACTERS = "".join(
    chr(byte if 33 <= byte <= 126 else 256 + byte) for byte in range(256)
)
_PRE_TOKEN_CACHE_SIZE = 200_000
_MAX_CACHED_LENGTH = 64
_ROUND_TRIP_FIELDS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a .tiktoken file with one base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a vocabulary as a SentencePiece model. All 256 bytes must have a token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    tokens_by_rank = {rank: token for token, rank in ranks.items() if token}
    # Placeholder pieces contain a space, which no byte maps to, so input text never matches them.
    pieces = [
        (
            _encode_piece(_to_characters(tokens_by_rank[rank]), -rank, _NORMAL_PIECE)
            if rank in tokens_by_rank
            else _encode_piece(f"<free {rank}>", 0, _CONTROL_PIECE)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    pieces.append(_encode_piece("<no token>", 0, _UNKNOWN_PIECE))
    trainer_spec = _encode_field(3, _BPE_MODEL)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces (fields 3 to 5).
    normalizer_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return b"".join(
        [*pieces, _encode_field(2, trainer_spec), _encode_field(3, normalizer_spec)]
    )


def encode(
    documents: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each text and add or replace token_ids; null and empty texts give an empty array.

    Each match of `pattern` is encoded separately, and special tokens are treated as plain text.
    Rows are processed independently with no shuffle; duplicates and other columns are preserved.
    """
    return documents.withColumn(
        "token_ids", apply_text_kernel(_Encoder(model, pattern), "array<int>")
    )


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode token_ids to bytes and add or replace the decoded column.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens = _tokens_by_id(model)

    def decode_batch(token_id_lists: pa.Array) -> pa.Array:
        return _decoded(tokens, token_id_lists)

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )


def encode_and_decode(
    documents: DataFrame, model: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one UDF, also adding packed_ids (ids as little-endian 32-bit integers).

    This needs one Python worker per task. Chaining `encode` and `decode` needs two, and executors
    retain idle workers and their memory through all later stages.
    """
    kernel = partial(_round_trip, _Encoder(model, pattern), _tokens_by_id(model))
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ROUND_TRIP_FIELDS.items()
    )
    result_column = unique_column_name(documents, "round_trip")
    df = documents.withColumn(result_column, apply_text_kernel(kernel, result_schema))
    return df.withColumns(
        {name: F.col(result_column)[name] for name in _ROUND_TRIP_FIELDS}
    ).drop(result_column)


class _Encoder(dict):
    """Per-task BPE encoder that caches packed ids by pre-token until the cache is full."""

    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._pattern = regex.compile(pattern)

    def __call__(self, texts: pa.Array) -> pa.Array:
        has_recent_chars = pc.match_substring_regex(
            texts, _RECENT_CHARACTERS
        ).to_pylist()
        packed = list(map(self._packed_ids, texts.to_pylist(), has_recent_chars))
        ids = np.frombuffer(b"".join(packed), "<i4")
        return list_array(np.fromiter(map(len, packed), np.int64) // ids.itemsize, ids)

    def _packed_ids(self, text: str, has_recent_chars: bool) -> bytes | bytearray:
        if not has_recent_chars and len(text) <= SLICE_BYTES:
            return b"".join(
                map(self.__getitem__, self._pattern.findall(text, concurrent=False))
            )
        # Iterating over matches is slower, but avoids building a list of pre-tokens and allows
        # matching on a copy with recent characters replaced by U+FFFD.
        packed = bytearray()
        for match in self._pattern.finditer(
            regex.sub(_RECENT_CHARACTERS, "\ufffd", text)
        ):
            packed += self[text[match.start() : match.end()]]
        return packed

    def __missing__(self, pre_token: str) -> bytes:
        characters = _to_characters(pre_token.encode())
        # A pre-token found in the vocabulary is a single token, even if no merges produce it.
        token_id = self._ids_by_piece.get(characters)
        ids = self._processor.encode(characters) if token_id is None else [token_id]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) < _PRE_TOKEN_CACHE_SIZE and len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = packed
        return packed

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids_by_piece(self) -> dict[str, int]:
        return {
            piece: token_id
            for token_id, piece in enumerate(_get_pieces(self._processor))
        }


def _round_trip(encoder: _Encoder, tokens: pa.Array, texts: pa.Array) -> pa.Array:
    token_id_lists = encoder(texts)
    packed = [
        ids.astype("<u4").tobytes()
        for ids in token_id_lists.to_numpy(zero_copy_only=False)
    ]
    columns = [
        token_id_lists,
        pa.array(packed, pa.binary()),
        _decoded(tokens, token_id_lists),
    ]
    return pa.StructArray.from_arrays(columns, list(_ROUND_TRIP_FIELDS))


def _decoded(tokens: pa.Array, token_id_lists: pa.Array) -> pa.Array:
    ids = token_id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    lengths = pc.list_value_length(token_id_lists).fill_null(0).to_numpy()
    decoded = pc.binary_join(
        list_array(lengths, tokens.take(pc.if_else(in_range, ids, None))), b""
    )
    return pc.if_else(token_id_lists.is_valid(), decoded, None)


def _get_pieces(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(len(processor))))


def _tokens_by_id(model: bytes) -> pa.Array:
    """Return token bytes indexed by id, with null for placeholder pieces."""
    char_to_byte = codecs.charmap_build(_BYTE_CHARACTERS)
    tokens = [
        (
            None
            if " " in piece
            else codecs.charmap_encode(piece, "strict", char_to_byte)[0]
        )
        for piece in _get_pieces(
            sentencepiece.SentencePieceProcessor(model_proto=model)
        )
    ]
    return pa.array(tokens, pa.binary())


def _to_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_CHARACTERS)[0]


def _encode_piece(piece: str, score: int, piece_type: int) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, piece.encode())
        + _encode_field(2, float(score))
        + _encode_field(3, piece_type),
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

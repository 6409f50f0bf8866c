import hashlib
import os
import random
import re
import struct

import pytest
import tiktoken

from footfall.llm import bpe, reports
from footfall.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, make_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], reports.RANK_FILE))


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, ranks, texts):
    model = bpe.serialise_model(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(df, model), model)
    assert result_df.columns == df.columns
    expected = [
        (n, reference_encode(text), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)

    single_pass_df = bpe.encode_and_decode(df, model)
    assert single_pass_df.columns == [*df.columns, "packed_ids"]
    expected_packed = [
        (n, ids, data, struct.pack(f"<{len(ids)}I", *ids)) for n, ids, data in expected
    ]
    assert_same_rows(
        single_pass_df.select("doc_id", "token_ids", "decoded", "packed_ids"),
        expected_packed,
    )


def test_token_ids_match_tiktoken_on_edge_cases(spark, ranks):
    rng = random.Random(1)
    characters = [
        chr(codepoint)
        for codepoint in range(0x40000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    unicode_texts = ["'s a".join(rng.choices(characters, k=200)) for _ in range(20)]
    whitespace_texts = [
        "".join(rng.choices(" \n\t\x1c\x85'sl1é", k=60)) for _ in range(40)
    ]
    special_texts = [
        "<|endoftext|>",
        "<s> <unk> <no token> ▁",
        "aaaaa",
        "aaaaa",
        "so long " * 300_000,
    ]
    assert_round_trip(
        spark, ranks, EDGE_CASE_TEXTS + unicode_texts + whitespace_texts + special_texts
    )


def test_round_trip_with_rank_gaps_and_tokens_unreachable_by_merges(spark):
    ranks = SINGLE_BYTE_RANKS | {b"aa": 256, b"xyz": 300, b"aaa": 301}
    assert_round_trip(spark, ranks, ["xyz", "xyzxyz", "aaaaa aaaa"])


def test_empty_table(spark):
    assert_round_trip(spark, SINGLE_BYTE_RANKS, [])


def test_unknown_ids_decode_to_null(spark):
    rows = [([104, 105],), ([],), (None,), ([104, None],), ([-1],), ([256],), ([9999],)]
    result_df = bpe.decode(
        make_df(spark, rows, "token_ids array<int>"),
        bpe.serialise_model(SINGLE_BYTE_RANKS),
    )
    assert_same_rows(result_df.select("decoded"), [(b"hi",), (b"",), *[(None,)] * 5])


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.serialise_model({b"a": 0})


def test_report_hashes_documents_with_single_encoding_pass(spark, small_tables, ranks):
    def count_and_hash(text, ids):
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    encode = make_tiktoken_encoder(ranks)
    rows = read_corpus_table(spark, small_tables, "documents").collect()
    result_df = reports.bpe_round_trip(spark, small_tables)
    assert get_physical_plan(result_df).count(
        "makeValid"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert (
        len(set(re.findall(r"ArrowEvalPython .*", get_physical_plan(result_df)))) == 1
    )
    assert_same_rows(
        result_df,
        [(row.doc_id, *count_and_hash(row.text, encode(row.text))) for row in rows],
    )

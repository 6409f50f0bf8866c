"""Tests for line-level deduplication. All lines, including any addresses, are synthetic."""

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import lines
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    generate_words,
)


def compute_line_hashes(spark, tokenized_lines):
    """Compute the hashes that break ties between lines with the same document frequency."""
    parsed = lines._parse_lines(
        lines.TemplateRules(), pa.array(map(" ".join, tokenized_lines))
    ).flatten()
    rows = [
        (n, line["leaf"], line["tokens"]) for n, line in enumerate(parsed.to_pylist())
    ]
    rows = make_df(spark, rows, "n int, leaf long, tokens array<int>")
    hashes = dict(rows.select("n", F.xxhash64("leaf", "tokens")).collect())
    return {tokens: hashes[n] for n, tokens in enumerate(tokenized_lines)}


def reference_clean_lines(spark, texts, min_documents):
    """Drop recurring lines with an in-memory reference algorithm; assumes no values to mask."""
    docs_by_line = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            docs_by_line[tuple(line.split())].add(text)
    hashes, dropped = compute_line_hashes(spark, docs_by_line), set()
    remaining = sorted(
        docs_by_line, key=lambda tokens: (-len(docs_by_line[tokens]), hashes[tokens])
    )
    while remaining:
        seed_line = remaining[0]
        min_matches = min(max(math.ceil(0.7 * len(seed_line)), 4), len(seed_line))
        leaf = [
            tokens
            for tokens in remaining
            if (len(tokens), tokens[:2]) == (len(seed_line), seed_line[:2])
        ]
        cluster = {
            tokens
            for tokens in leaf
            if sum(a == b for a, b in zip(tokens, seed_line)) >= min_matches
        }
        if (
            len({text for tokens in cluster for text in docs_by_line[tokens]})
            >= min_documents
        ):
            dropped |= cluster
        remaining = [tokens for tokens in remaining if tokens not in cluster]
    return [
        "\n".join(
            line for line in text.split("\n") if tuple(line.split()) not in dropped
        )
        for text in texts
    ]


def test_drops_templates_and_preserves_content_duplicate_documents_and_edge_cases(
    spark,
):
    def make_page_lines(n):
        name, town = generate_words(n, 2)
        return [
            f"Page {n} of {n + 9}",
            prose(n),
            "",
            f"This story was sent in by {name} who lives in {town} today",
            f"{n} {n * 7} {n * 11} kg",
            " All rights\treserved.\r",
        ]

    pages = [(n, "\n".join(make_page_lines(n))) for n in range(6)]
    duplicate_text = "\n".join([prose(90), prose(91), prose(90)] * 3)
    below_threshold = [f"{prose(n)}\nSeen only four times" for n in range(30, 34)]
    unchanged_rows = list(
        enumerate([duplicate_text] * 20 + below_threshold + EDGE_CASE_TEXTS, start=5)
    )
    extra_rows = [pages[0], (None, pages[0][1]), (99, "All rights reserved.")]
    documents = [(*row, -1) for row in pages + unchanged_rows + extra_rows]
    documents = make_df(spark, documents, "doc_id long, text string, n_chars long")
    documents = with_conflicting_columns(documents, "line", "leaf", "tokens", "_drops0")

    result = lines.drop_recurring_lines(documents)
    assert result.columns == [*documents.columns, "dropped_lines"]
    result = result.collect()
    cleaned_pages = [
        (n, "\n".join(make_page_lines(n)[i] for i in (1, 2, 4))) for n in range(6)
    ]
    expected = (
        cleaned_pages
        + unchanged_rows
        + [cleaned_pages[0], (None, cleaned_pages[0][1]), (99, "")]
    )
    assert_same_rows(
        [row[:3] for row in result], [(*row, len(row[1] or "")) for row in expected]
    )
    assert next(row.dropped_lines for row in result if row.doc_id == 3) == [
        (0, "Page <*> of <*>"),
        (3, "This story was sent in by <*> who lives in <*> today"),
        (5, "All rights reserved."),
    ]


@pytest.mark.parametrize("crowded_tokens", [0, 10**9])
def test_oversized_and_regular_leaves_match_reference(
    spark, monkeypatch, crowded_tokens
):
    monkeypatch.setattr(lines, "_CROWDED_TOKENS", crowded_tokens)
    rng = random.Random(3)

    def generate_line():
        suffix = rng.choices(
            "abcdefgh", [9, 5, 3, 2, 1, 1, 1, 1], k=rng.choice([2, 4, 5])
        )
        return " ".join(["x", rng.choice("yyz"), *suffix])

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(150)]
    expected = reference_clean_lines(spark, texts, min_documents=3)
    assert 0.3 < len("".join(expected)) / len("".join(texts)) < 0.9
    df = make_documents_df(spark, texts + texts[:9]).repartition(3)
    result_df = lines.drop_recurring_lines(df, lines.TemplateRules(min_documents=3))
    assert_same_rows(
        result_df.drop("dropped_lines"), list(enumerate(expected + expected[:9]))
    )


@pytest.mark.parametrize(("copies", "hot_copies"), [(10, 0), (3000, 0), (10, 3000)])
def test_drops_template_cluster_regardless_of_size_or_skew(spark, copies, hot_copies):
    def make_variant(n):
        tokens = prose(1).split()
        tokens[2 + n % 58] = "".join(generate_words(n, 3))
        return " ".join(tokens)

    byline = "This story was sent in by {} who lives in {} today"
    hot_line = "This story was sent in error and has since been taken down"
    boilerplate = [
        f"{make_variant(n)}\n{byline.format(*generate_words(n, 2))}"
        for n in range(copies)
    ]
    boilerplate += [hot_line] * hot_copies
    unique_lines = [" ".join(generate_words(n, 5)) for n in range(len(boilerplate))]
    df = make_documents_df(spark, map("\n".join, zip(unique_lines, boilerplate)))

    result = sorted(lines.drop_recurring_lines(df).collect())
    assert [row.text for row in result] == unique_lines
    assert len({tuple(row.dropped_lines) for row in result[:copies]}) == 1
    assert result[0].dropped_lines[1] == (2, byline.format("<*>", "<*>"))
    assert all(row.dropped_lines == [(1, hot_line)] for row in result[copies:])


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_duplicate_passage_is_kept_only_in_first_document(spark, keep_first):
    long_passages = {
        prose(1, 51): [3, 1],
        prose(2, 86): [None, 6, 5],
        prose(3, 150): [7, 8, 9, 10],
    }
    shared_lines = long_passages | {prose(4, 50): [11, 12, 13, 14]}
    texts = {
        n: f"{prose(f'own {n}', 9)}\n{line}"
        for line, ids in shared_lines.items()
        for n in ids
    }
    texts |= {20: texts[1], 21: prose(5), 22: prose(5)}
    df = make_df(spark, list(texts.items()), "doc_id long, text string")

    result_df = lines.drop_recurring_lines(
        df, lines.TemplateRules(keep_first=keep_first)
    )
    expected = {n: (text, []) for n, text in texts.items()}
    for n in (3, None, 6, 8, 9, 10):
        unique_line, passage = texts[n].split("\n")
        expected[n] = (unique_line, [(1, passage)])
    assert {row.doc_id: row[1:] for row in result_df.collect()} == expected


def test_keep_first_retains_first_article_variant(spark):
    variants = [f"{prose(1)} {word}\n{prose(2)}" for word in generate_words(3, 8)]
    df = make_documents_df(spark, [*variants, variants[0], None])
    result_df = lines.drop_boilerplate(df, lines.TemplateRules(keep_first=True))
    assert_same_rows(result_df, [(0, variants[0]), (8, variants[0]), (9, None)])


def test_empty_table(spark):
    assert lines.drop_recurring_lines(make_documents_df(spark, [])).isEmpty()

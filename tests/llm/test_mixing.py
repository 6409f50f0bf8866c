import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.llm import mixing, reports
from footfall.llm.__main__ import main
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_allocation(sources, budget):
    allocations = [0] * len(sources)
    for _ in range(budget):
        eligible = [
            n
            for n, (weight, cap) in enumerate(sources)
            if weight and allocations[n] < cap
        ]
        if eligible:
            allocations[
                max(eligible, key=lambda n: sources[n][0] / (2 * allocations[n] + 1))
            ] += 1
    weights, caps = np.array(sources, np.int64).reshape(-1, 2).T
    assert (
        mixing.sainte_lague(weights.astype(float), budget, caps).tolist() == allocations
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(8, [5, 2, 1, 0]), (40, [6, 20, 14, 0]), (999, [6, 20, 90, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(budget, expected):
    targets = mixing.allocate_capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([6, 20, 90, 9]), budget
    )
    assert targets == pytest.approx(expected)


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus (tiny source a, dominant source b) with edge cases and duplicates."""
    rng = random.Random(5)
    sources = ["a"] * 2 + ["b"] * 150 + ["Z", "é", None] * 40
    rows = [
        (n, prose(n, rng.randint(1, 300)), source) for n, source in enumerate(sources)
    ]
    rows += (
        [(None, text, "b") for text in EDGE_CASE_TEXTS]
        + rows[:5]
        + [(999, None, "silent")]
    )
    return with_conflicting_columns(
        make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA),
        "size",
        "target",
        "tokens",
        "start",
    )


def test_sources_meet_targets_and_are_balanced_across_shards(corpus):
    config = reports.default_mix_config()._replace(shards=4)
    rows = mixing.plan_mix(corpus, config).collect()
    assert_same_rows(mixing.plan_mix(corpus.repartition(5), config), rows)
    assert len(rows) == corpus.count()

    sizes = Counter()
    targets = {}
    tokens_by_source_shard = Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode().split())
        assert row.taken == sum(span.tokens for span in row.spans) <= 3 * row.size
        sizes[row.source] += row.size
        targets[row.source] = row.target
        for span in row.spans:
            assert 0 <= span.start < span.start + span.tokens <= row.size
            tokens_by_source_shard[row.source, span.shard] += span.tokens
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert sum(row.taken % row.size > 0 for row in rows if row.size) <= len(sizes)

    expected_targets = {source: 3 * sizes[source] for source in ("Z", "a", "silent")}
    tokens_per_weight = (sizes.total() - sum(expected_targets.values())) / 4
    expected_targets |= {
        "b": tokens_per_weight,
        "é": 2 * tokens_per_weight,
        None: tokens_per_weight,
    }
    assert targets == pytest.approx(expected_targets)
    for source, target in targets.items():
        shard_tokens = [tokens_by_source_shard[source, shard] for shard in range(4)]
        assert sum(shard_tokens) == pytest.approx(target, rel=0.005)
        assert shard_tokens == pytest.approx([target / 4] * 4, rel=0.02)


def test_mixed_documents_match_planned_word_counts(corpus):
    config = mixing.MixConfig(F.when(F.col("source") != "b", 1), share=0.6, seed=7)
    mixed_df = mixing.mix_documents(corpus, config)
    assert mixed_df.columns == corpus.columns
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mixing.plan_mix(corpus, config).collect():
        planned_counts[row.doc_id] += row.taken
    texts = {row.doc_id: row.text for row in corpus.collect()}
    for row in mixed_df.collect():
        assert row.source in ("a", "Z", "é") and row.size == "mine"
        assert texts[row.doc_id].startswith(row.text)
        actual_counts[row.doc_id] += len(row.text.split())
    assert actual_counts == planned_counts
    assert not mixed_df.exceptAll(
        mixing.mix_documents(corpus, config._replace(seed=8))
    ).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_tokens_has_zero_allocations(spark, rows):
    result_df = mixing.plan_mix(
        make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), reports.default_mix_config()
    )
    assert_same_rows(result_df.select("target", "taken"), [(0.0, 0)] * len(rows))


def test_cli_mixes_sample_documents(spark, small_tables, tmp_path):
    main(["source_mix", "--data", small_tables, "--output", f"{tmp_path}/mix"])
    by_source = spark.read.parquet(f"{tmp_path}/mix").groupBy(
        "source", "source_size", "target"
    )
    _, sizes, targets, sampled_tokens = zip(*by_source.sum("taken").collect())
    assert sum(targets) == pytest.approx(
        sum(sizes)
    ) and sampled_tokens == pytest.approx(targets, rel=0.005)

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from footfall.llm import components, reports, simhash
from footfall.llm.batches import rebatch_by_key
from tests.helpers import assert_same_rows, make_df, write_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)


def fingerprint_by_loops(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_report_matches_brute_force(spark, tmp_path):
    variants = [f"{prose(n % 4, 400)} {prose(n, n)}" for n in range(60)]
    texts = (
        EDGE_CASE_TEXTS
        + variants
        + ["Two WORDS", "two\twords", "x y z " * 20_000]
        + variants[:1] * 30
    )
    write_table(
        tmp_path / "documents.parquet", list(enumerate(texts)), DOCUMENTS_SCHEMA
    )
    fingerprints = dict(enumerate(map(fingerprint_by_loops, texts)))
    roots = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    assert any(fingerprints[n] != fingerprints[root] for n, root in roots.items())
    expected = [(n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints]
    assert_same_rows(reports.simhash_near_dedup(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 256), (2, 6), (3, 40), (0, 1)])
def test_splitting_oversized_cells_preserves_components(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [rng.randrange(-(2**63), 2**63) for _ in range(3)]
    fingerprints = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        for _ in range(400)
    }
    fingerprints = {value: value for value in fingerprints | {0, -(2**63)}}
    df = make_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    actual = simhash.find_fingerprint_links(df, distance, cell_size).collect()
    expected = find_pairs_within_distance(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)


def test_deduplication_keeps_one_row_per_cluster(spark, as_if_large):
    first, second, third = map(prose, range(3))
    documents = [
        (5, first),
        (5, first),
        (7, first.upper()),
        (None, first),
        (5, second),
        (None, third),
    ]
    documents = with_conflicting_columns(
        make_df(spark, documents + [(9, None), (8, "")], DOCUMENTS_SCHEMA),
        "fingerprint",
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [(5, first), (5, second), (None, third), (8, "")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert simhash.near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_component_roots_does_not_coalesce_edges(spark, monkeypatch):
    edges_df = make_df(
        spark, [(4, 9), (2, 9), (-5, 2), (7, 8), (7, 8)], components.LINKS
    )
    monkeypatch.setattr(
        type(edges_df), "coalesce", lambda *_: pytest.fail("The links were gathered.")
    )
    roots_df = components.component_roots(edges_df)
    assert_same_rows(roots_df, [(2, -5), (4, -5), (9, -5), (8, 7)])


def test_spanning_edges_bounds_batch_size_and_preserves_components(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    pairs = np.random.default_rng(0).integers(500, size=(30, 2, 10))
    batches = list(components.spanning_edges(pairs))
    output_edges = [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ]
    input_edges = pairs.transpose(0, 2, 1).reshape(-1, 2)
    assert max(map(len, batches)) <= 50
    assert reference_connected_components(
        range(500), output_edges
    ) == reference_connected_components(range(500), input_edges)


def test_rebatch_by_key_merges_groups_across_batches():
    batches = [
        pa.record_batch({"k": keys}) for keys in ([1, 2], [2], [], [3, 3], [3, 4, 5])
    ]
    actual = [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")]
    assert actual == [[1], [2, 2], [3, 3, 3, 4], [5]]

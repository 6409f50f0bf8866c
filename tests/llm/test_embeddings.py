import math

import numpy as np
import pyarrow as pa

from footfall.llm import embeddings
from footfall.llm.embeddings import SearchSettings, find_near_duplicates
from footfall.llm.hnsw import Graph
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors():
    """Generate singletons, near-threshold pairs, tight and loose clusters, and exact duplicates."""
    randn = np.random.default_rng(4).standard_normal
    base = randn((500, 32))
    clusters = [base[:80] + 0.45 * randn((80, 32)), base[80] + 0.02 * randn((200, 32))]
    clusters += [base[81] + 0.33 * randn((90, 32)), base[[81] * 30 + [0, 0, 99]]]
    return np.vstack([base, *clusters]).astype(np.float32).astype(np.float64)


def reference_deduplicate(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, root == n) for n, root in roots.items()
    ]


def test_edges_and_components_match_brute_force_across_shards_and_tiles(spark):
    vectors = generate_clustered_vectors()
    df = with_conflicting_columns(
        make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA), "node"
    )
    result_df = find_near_duplicates(
        df, SearchSettings(shard_values=6000, tile_rows=40)
    )
    assert_same_rows(result_df, [(*row, 1.0) for row in reference_deduplicate(vectors)])


def test_beam_width_increases_until_recall_target_is_met(spark, monkeypatch):
    original_audit, recalls = embeddings._audit, []

    def audit_spy(*args):
        recalls.append(original_audit(*args))
        return recalls[-1]

    monkeypatch.setattr(embeddings, "_audit", audit_spy)
    monkeypatch.setattr(embeddings, "_probed_beam", lambda settings, graph: 1)
    noise = np.random.default_rng(2).standard_normal((2, 1500, 64))
    vectors = (
        np.vstack([noise[0], noise[0] + 0.4 * noise[1]])
        .astype(np.float32)
        .astype(np.float64)
    )
    df = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = sorted(find_near_duplicates(df, SearchSettings(recall=0.99)).collect())

    assert recalls[0] < 0.99 <= recalls[-1] == result[0].audited_recall
    expected_degrees = [row[1] for row in reference_deduplicate(vectors)]
    assert all(row.n_links <= degree for row, degree in zip(result, expected_degrees))
    assert sum(row.n_links for row in result) >= 0.98 * sum(expected_degrees)


def run_audit(spark, vectors, roots, **settings):
    rows = [(n, root, vectors[n].tolist(), [n, n]) for n, root in enumerate(roots)]
    nodes_df = make_df(
        spark, rows, "node long, root long, vector array<double>, digest array<long>"
    )
    return embeddings._audit(nodes_df, SearchSettings(**settings))


def test_audit_expands_sample_until_edges_are_found_or_returns_none(spark):
    vectors = np.eye(60)
    assert run_audit(spark, vectors, range(60), audit_rows=10) is None
    vectors[59] = vectors[58] + 0.1 * vectors[59]
    assert run_audit(spark, vectors, range(60), audit_rows=10) == 0


def test_large_cluster_does_not_inflate_audited_recall(spark):
    centroids = np.eye(32)[[0] * 300 + [1, 1, 2, 2, 3, 3]]
    vectors = centroids + 0.01 * np.random.default_rng(0).standard_normal(
        centroids.shape
    )
    assert run_audit(spark, vectors, [0] * 300 + list(range(300, 306))) == 2 / 8


def test_finds_bridge_edge_between_dense_clusters():
    angles = np.radians([0] * 99 + [10, 35] + [45] * 99)
    noise = 1e-3 * np.random.default_rng(0).standard_normal((200, 6))
    vectors = np.column_stack([np.cos(angles), np.sin(angles), noise]).tolist()
    random_keys = np.random.default_rng(1).permutation(200)
    table = pa.table(
        {"node": range(200), "shard": [0] * 200, "vector": vectors, "lot": random_keys}
    )
    pair_batches = embeddings._find_verified_pairs(
        0.9, 1, embeddings._build_shard(SearchSettings(), table)
    )
    edges = [edge for pairs in pair_batches for edge in zip(*pairs)]
    assert set(reference_connected_components(range(200), edges).values()) == {0}


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1.0]),
        (None, [1e-40, 0.0]),
    ]
    mixed_dim_rows = [
        (30, [1.0]),
        (31, [3.0, 1.0, 0.0]),
        (32, [3.0, 0.0, 1.0]),
        (33, [-1.0]),
    ]
    result_df = find_near_duplicates(
        make_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, *mixed_dim_rows],
            EMBEDDINGS_SCHEMA,
        )
    )
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 30, 33)]
    expected += [(n, 3, 20, n == 20) for n, _ in valid_rows] + [
        (31, 1, 31, True),
        (32, 1, 31, False),
    ]
    assert_same_rows(result_df.drop("audited_recall"), expected)


def test_empty_table(spark):
    assert find_near_duplicates(make_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_hnsw_search_handles_dense_clusters_and_is_exhaustive_with_full_beam():
    unique_vectors = np.unique(generate_clustered_vectors(), axis=0)
    points = l2_normalize(np.random.default_rng(0).permutation(unique_vectors)).astype(
        np.float32
    )
    graph = Graph.build(points)
    assert [len(layer) for layer in graph.layers] == [870, 54, 3]
    nearest_ids = graph.search(points[:256], beam=16)[:, 0]
    assert np.mean((points[:256] * points[nearest_ids]).sum(axis=1) > 0.999) >= 0.98
    assert sorted(graph.search(points[:1], beam=len(points))[0]) == list(
        range(len(points))
    )

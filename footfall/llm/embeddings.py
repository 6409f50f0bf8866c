"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated before the search. Every vector queries every shard, candidates
are verified by double-precision cosine similarity, and each task emits only a spanning forest of
its links. Recall is audited against brute force twice, with probe queries in each shard and with a
sample of rows against all rows, and the beam width doubles until both audits pass. A query whose
results all meet the threshold falls back to an exact scan of the shard. Links are then counted
exactly within each connected component.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import list_array
from footfall.llm.components import LINKS, component_roots, spanning_edges
from footfall.llm.hnsw import NO_NODE, Graph, layer_shapes
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.scratch import materialize

_FEWEST_SHARDS = 4
_SHARDS_PER_PASS = 4
_QUERIES_AT_ONCE = 256
_VALUES_AT_ONCE = 1 << 21
_PROBES = 512
_SHARDS = "node long, shard int, vector array<double>, neighbours array<int>, beam int"


class SearchSettings(NamedTuple):
    """Similarity threshold and tuning parameters for the search.

    A shard holds about `shard_values` vector elements, and each task holds two shards. The number
    of searches is rows times shards, so make shards as large as executors allow. The audit compares
    `audit_rows` vectors with all others, and samples more until `audit_linked` of them have a link.
    Links are counted in tiles of `tile_rows` by `tile_rows`.
    """

    threshold: float = 0.9
    recall: float = 0.95
    first_beam: int = 16
    shard_values: int = 1 << 22
    audit_rows: int = 1000
    tile_rows: int = 4096
    audit_linked: int = 100


def find_near_duplicates(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return vec_id, n_links, component_id, kept and audited_recall for each input row.

    n_links counts the other rows whose cosine similarity meets the threshold, including exact
    duplicates. component_id is the smallest vec_id in the row's connected component, and kept is
    true if that is the row's own vec_id. Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links, and vectors of different dimensions never link. audited_recall
    is null if no two distinct vectors link, as there is then nothing to measure.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    digest = F.when(is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))
    rows = embeddings.select("vec_id", digest.alias("digest"), vector.alias("vector"))

    nodes = rows.filter(F.isnotnull("digest")).groupBy("digest", "vector")
    nodes = nodes.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    nodes, recall = _find_components_with_recall(nodes, settings)

    link_counts = materialize(_count_links(nodes, settings), "linked-vectors")
    rows = lookup_join(rows.select("vec_id", "digest"), link_counts, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _find_components_with_recall(
    nodes: DataFrame, settings: SearchSettings
) -> tuple[DataFrame, float | None]:
    """Return the nodes labelled with their component root, and the audited recall."""
    total_values = nodes.agg(F.sum(F.size("vector"))).first()[0] or 0
    shard_count = max(_FEWEST_SHARDS, math.ceil(total_values / settings.shard_values))
    hash_key = F.col("digest")[0]
    sharded = nodes.select(
        "node",
        "vector",
        hash_key.alias("lot"),
        F.pmod(hash_key, shard_count).alias("shard"),
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        return _build_shard(settings, shard)

    graphs = sharded.groupBy("shard", F.size("vector")).applyInArrow(
        build_graph, f"{_SHARDS}, place int"
    )
    graphs = materialize(graphs, "graphs")
    beam_factor = 1
    while True:
        roots = component_roots(
            _search_all_shards(graphs, shard_count, beam_factor, settings)
        )
        labelled = shuffle_join(nodes, roots, "node", "left")
        labelled = materialize(
            labelled.withColumn("root", F.coalesce("root", "node")), "rooted"
        )
        recall = _audit(labelled, settings)
        if (
            recall is None
            or recall >= settings.recall
            or beam_factor >= settings.shard_values
        ):
            return labelled, recall
        beam_factor *= 2


def _search_all_shards(
    graphs: DataFrame, shard_count: int, beam_factor: int, settings: SearchSettings
) -> DataFrame:
    """Search every pair of shards, in passes that each shuffle only a few copies of the graphs."""

    def find_links(shard_pair: pa.Table) -> pa.Table:
        links = spanning_edges(
            _find_verified_pairs(settings.threshold, beam_factor, shard_pair)
        )
        return pa.Table.from_batches(
            links, pa.schema({"low": pa.int64(), "high": pa.int64()})
        )

    passes = []
    for start in range(0, shard_count, _SHARDS_PER_PASS):
        rounds = F.lit(list(range(start, min(start + _SHARDS_PER_PASS, shard_count))))
        other_shard = F.pmod(F.col("turn") - F.col("shard"), shard_count)
        replicated = graphs.withColumn("turn", F.explode(rounds))
        shard_pairs = replicated.groupBy(
            "turn", F.least("shard", other_shard), F.size("vector")
        )
        passes.append(materialize(shard_pairs.applyInArrow(find_links, LINKS), "hits"))
    return reduce(DataFrame.unionByName, passes)


def _audit(nodes: DataFrame, settings: SearchSettings) -> float | None:
    """Estimate recall as the fraction of sampled true links that fall within a component.

    One sample is uniform over all vectors. The other is stratified, with at most two vectors per
    component so that one large cluster cannot mask many missed pairs, and grows until it has enough
    linked vectors or covers all components. Returns the lowest micro- or macro-averaged recall of
    the two samples, or None if there are no links.
    """
    nodes = nodes.select("node", "root", "vector", F.col("digest")[1].alias("lot"))
    uniform_sample = nodes.orderBy("lot").limit(settings.audit_rows).toArrow()
    if not len(uniform_sample):
        return None
    max_sample_size = max(
        settings.audit_rows,
        _VALUES_AT_ONCE * 8 * len(uniform_sample) // uniform_sample.nbytes,
    )

    representatives = F.array_distinct(
        F.array(F.min_by("node", "lot"), F.max_by("node", "lot"))
    )
    selected = (
        nodes.groupBy("root")
        .agg(representatives.alias("ends"))
        .select(F.explode("ends").alias("node"))
    )
    remaining = shuffle_join(nodes, selected, "node", "left_semi").withColumn(
        "lot", F.xxhash64("lot")
    )
    stratified_counts = np.empty((2, 0), np.int64)
    sample_size = settings.audit_rows
    while stratified_counts.shape[1] < settings.audit_linked:
        sample = remaining.orderBy("lot", "node").limit(sample_size).toArrow()
        stratified_counts = np.hstack(
            [stratified_counts, _count_exact_links(nodes, sample, settings.threshold)]
        )
        if len(sample) < sample_size:
            break
        last_hash = sample["lot"][-1].as_py()
        last_node = sample["node"][-1].as_py()
        remaining = remaining.filter(
            (F.col("lot") > last_hash)
            | (F.col("lot") == last_hash) & (F.col("node") > last_node)
        )
        sample_size = min(2 * sample_size, max_sample_size)

    recalls = []
    for hits, totals in (
        _count_exact_links(nodes, uniform_sample, settings.threshold),
        stratified_counts,
    ):
        if len(totals):
            recalls += [float(hits.sum() / totals.sum()), float(np.mean(hits / totals))]
    return min(recalls, default=None)


def _count_exact_links(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> np.ndarray:
    """Return within-component (row 0) and total (row 1) counts for sampled nodes with links."""
    count_partition = partial(_count_links_brute_force, threshold, sample)
    counts = nodes.mapInArrow(count_partition, "node long, hit long, all long")
    counts = counts.groupBy("node").agg(
        F.sum("hit").alias("hit"), F.sum("all").alias("all")
    )
    counts = counts.toArrow()
    return np.stack([counts["hit"].to_numpy(), counts["all"].to_numpy()])


def _count_links(nodes: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return digest, component_id and n_links for each distinct vector.

    Vectors within half the threshold angle of their root form the component's core. They all link
    with each other, so those links are counted without pairwise comparison. The remaining vectors
    are compared with the whole component, tile by tile.
    """
    centres = nodes.filter("node = root").select(
        "root", F.col("vector").alias("centre")
    )
    non_roots = lookup_join(nodes.filter("node != root"), centres, "root", stored=True)
    near_root = (
        _cosine_column("vector", "centre")
        > math.sqrt((1 + settings.threshold) / 2) + 1e-9
    )
    members = non_roots.withColumn("core", near_root.eqNullSafe(True)).drop("centre")
    members = members.unionByName(
        nodes.filter("node = root").withColumn("core", F.lit(True))
    )
    members = materialize(members, "members")

    is_core = F.col("core")
    components = members.groupBy("root").agg(
        F.min("vec_id").alias("component_id"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(~is_core) / settings.tile_rows).alias("outer_blocks"),
        F.ceil(F.count_if(is_core) / settings.tile_rows).alias("core_blocks"),
    )
    members = lookup_join(
        members, materialize(components, "components"), "root", stored=True
    )

    # Core blocks have negative IDs and are never paired with each other.
    hash_key = F.col("digest")[1]
    block = F.when(is_core, -1 - F.pmod(hash_key, "core_blocks")).otherwise(
        F.pmod(hash_key, "outer_blocks")
    )
    first_paired_block = F.when(is_core, 0).otherwise(-F.col("core_blocks"))
    paired_blocks = F.sequence(first_paired_block, F.col("outer_blocks") - 1)
    tiles = members.filter("outer_blocks > 0").select(
        "root",
        "node",
        "copies",
        "vector",
        block.alias("block"),
        F.explode(paired_blocks).alias("other"),
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(settings.threshold, tile)

    tiles = tiles.groupBy(
        "root", F.least("block", "other"), F.greatest("block", "other")
    )
    tile_counts = tiles.applyInArrow(count_tile, "node long, links long")
    tile_counts = tile_counts.groupBy("node").agg(F.sum("links").alias("links"))
    implied_links = F.when(is_core, F.col("core_rows")).otherwise(F.col("copies")) - 1
    return shuffle_join(members.drop("vector"), tile_counts, "node", "left").select(
        "digest",
        "component_id",
        (implied_links + F.zeroifnull("links")).alias("n_links"),
    )


def _cosine_column(left: str, right: str) -> Column:
    def dot(first: str, second: str) -> Column:
        products = F.zip_with(first, second, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.nanvl(cosine, F.lit(None))


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left @ right.T / np.sqrt(np.outer(_squared_norms(left), _squared_norms(right)))
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt(_squared_norms(vectors))[:, None]).astype(np.float32)


def _row_blocks(rows: int, values_per_row: int) -> Iterator[np.ndarray]:
    step = min(max(_VALUES_AT_ONCE // values_per_row, 1), _QUERIES_AT_ONCE)
    return (np.arange(start, min(start + step, rows)) for start in range(0, rows, step))


def _build_shard(settings: SearchSettings, shard: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and return its rows in graph order.

    Concatenating the neighbours column gives the graph's flattened layers.
    """
    shard = shard.sort_by("lot")
    graph = Graph.build(_l2_normalise(_to_scaled_matrix(shard)))
    flat_layers = np.concatenate([layer.ravel() for layer in graph.layers])
    lengths = np.diff(np.arange(len(shard) + 1) * len(flat_layers) // len(shard))
    columns = {
        "node": shard["node"],
        "shard": shard["shard"].cast(pa.int32()),
        "vector": shard["vector"],
        "neighbours": list_array(lengths, flat_layers),
        "beam": np.full(len(shard), _probed_beam(settings, graph), np.int32),
        "place": np.arange(len(shard), dtype=np.int32),
    }
    return pa.table(columns)


def _probed_beam(settings: SearchSettings, graph: Graph) -> int:
    """Double the beam width until probe queries reach the target recall, and return it.

    Probes are generated near the similarity threshold, where links are hardest to find.
    """
    rng = np.random.default_rng(0)
    anchors = graph.points[rng.integers(len(graph.points), size=_PROBES)]
    noise = _l2_normalise(rng.standard_normal(anchors.shape)) * math.sqrt(
        1 - settings.threshold**2
    )
    probes = _l2_normalise(anchors * settings.threshold + noise)
    blocks = list(_row_blocks(len(probes), len(graph.points)))
    max_similarity = np.concatenate(
        [(probes[rows] @ graph.points.T).max(axis=1) for rows in blocks]
    )
    cutoffs = np.minimum(max_similarity, settings.threshold) - 1e-5
    beam = settings.first_beam
    while beam < len(graph.points):
        nearest = np.concatenate(
            [graph.search(probes[rows], beam)[:, 0] for rows in blocks]
        )
        if (
            np.mean((probes * graph.points[nearest]).sum(axis=1) >= cutoffs)
            >= settings.recall
        ):
            break
        beam *= 2
    return beam


def _find_verified_pairs(
    threshold: float, beam_factor: int, shard_pair: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs connecting the verified matches between two shards, or within one."""
    shard_pair = shard_pair.sort_by([("shard", "ascending"), ("place", "ascending")])
    split_index = np.count_nonzero(
        shard_pair["shard"].to_numpy() == shard_pair["shard"][0].as_py()
    )
    shards = list(filter(len, (shard_pair[:split_index], shard_pair[split_index:])))
    for query_shard, target_shard in zip(shards, reversed(shards)):
        queries = _to_scaled_matrix(query_shard)
        points = _to_scaled_matrix(target_shard)
        shapes = layer_shapes(len(target_shard))
        flat_layers = pc.list_flatten(target_shard["neighbours"]).to_numpy()
        layers = np.split(flat_layers, np.cumsum(np.prod(shapes, axis=1))[:-1])
        graph = Graph(_l2_normalise(points), list(map(np.reshape, layers, shapes)))
        beam = min(target_shard["beam"][0].as_py() * beam_factor, len(target_shard))
        query_nodes = query_shard["node"].to_numpy()
        nodes = target_shard["node"].to_numpy()
        squared_norms = _squared_norms(points)
        for rows in _row_blocks(len(queries), beam * points.shape[1]):
            hits = graph.search(_l2_normalise(queries[rows]), beam)
            products = (points[hits] @ queries[rows, :, None])[:, :, 0]
            cosines = products / np.sqrt(
                _squared_norms(queries[rows])[:, None] * squared_norms[hits]
            )
            linked = (hits != NO_NODE) & (cosines >= threshold)
            yield query_nodes[rows].repeat(linked.sum(axis=1)), nodes[hits[linked]]
            # A beam saturated with matches may have dropped a link to another cluster.
            has_non_self_hit = (nodes[hits] != query_nodes[rows, None]).any(axis=1)
            if beam < len(target_shard) and len(
                saturated := rows[linked.all(axis=1) & has_non_self_hit]
            ):
                yield from _find_exact_pairs(
                    threshold, query_nodes[saturated], queries[saturated], nodes, points
                )


def _find_exact_pairs(
    threshold: float,
    query_nodes: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    points: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse set of pairs with the same connectivity as all query-to-point links.

    Each point's first matching query is paired with the point and with its other matching queries.
    """
    step = max(_VALUES_AT_ONCE // len(queries), 1)
    for start in range(0, len(points), step):
        linked = (
            _cosine_similarities(points[start : start + step], queries) >= threshold
        )
        rows = np.flatnonzero(linked.any(axis=1))
        first_matches = linked[rows].argmax(axis=1)
        yield query_nodes[first_matches], nodes[start + rows]
        for first_match in np.unique(first_matches):
            connected = query_nodes[
                linked[rows[first_matches == first_match]].any(axis=0)
            ]
            yield np.full(len(connected), query_nodes[first_match]), connected


def _count_links_brute_force(
    threshold: float, sample: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each sampled node's within-component and total true links in this partition."""
    hits, totals = np.zeros((2, len(sample)), np.int64)
    sample_dims = pc.list_value_length(sample["vector"]).to_numpy()
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.intersect1d(dims, sample_dims):
            sample_mask = sample_dims == dim
            query_rows = sample.filter(sample_mask)
            target_rows = batch.filter(dims == dim)
            queries = _to_scaled_matrix(query_rows)
            for block in map(
                target_rows.take, _row_blocks(len(target_rows), len(query_rows))
            ):
                links = (
                    _cosine_similarities(_to_scaled_matrix(block), queries) >= threshold
                )
                links &= np.not_equal.outer(
                    block["node"].to_numpy(), query_rows["node"].to_numpy()
                )
                same_root = np.equal.outer(
                    block["root"].to_numpy(), query_rows["root"].to_numpy()
                )
                hits[sample_mask] += (links & same_root).sum(axis=0)
                totals[sample_mask] += links.sum(axis=0)
    counts = pa.record_batch(
        [sample["node"].to_numpy(), hits, totals], names=["node", "hit", "all"]
    )
    yield counts.filter(totals > 0)


def _count_tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    """Count each node's linked rows in the other block, or in its own block on a diagonal tile."""
    vectors = _to_scaled_matrix(tile)
    copies = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    other = tile["other"].to_numpy()
    lower = np.flatnonzero(block <= other)
    upper = np.flatnonzero(block >= other)
    link_counts = np.zeros(len(tile), np.int64)
    for rows in map(lower.take, _row_blocks(len(lower), len(tile))):
        linked = _cosine_similarities(vectors[rows], vectors[upper]) >= threshold
        if block[0] == other[0]:
            linked &= np.less.outer(rows, upper)
        link_counts[rows] += linked @ copies[upper]
        link_counts[upper] += copies[rows] @ linked
    return pa.table({"node": tile["node"], "links": link_counts})

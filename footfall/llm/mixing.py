"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with equal token counts. Blocks are allocated to the sources with the
highest quotients target / (2 * allocated blocks + 1). Splitting the sorted quotients at evenly
spaced divisors gives every output shard an integer quota per source, so each shard holds the same
mix. A seeded shuffle then orders each source's documents into a sequence of blocks, from which the
shards fill their quotas. The sequence wraps around for an upsampled source.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import unique_column_name, with_text, word_count
from footfall.operators.joins import shuffle_join, get_shuffle_partitions
from footfall.scratch import materialize

MAX_SOURCES = 1_000_000

_MIN_BLOCKS_PER_TARGET = 256


class MixConfig(NamedTuple):
    """Configuration for source mixing.

    `weight` is an expression over one row per source, with the columns source and source_size; a
    null or negative weight counts as 0. The token budget is `share` of all input tokens, and each
    source is read at most `max_repeats` times. Blocks have `block_tokens` tokens, or fewer if
    rounding to whole blocks would change the smallest target by more than about 0.4%.
    """

    weight: Column
    share: float = 1.0
    max_repeats: int = 3
    block_tokens: int = 2048
    shards: int = 64
    seed: int = 0


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute the token spans to sample from each row.

    `size` is the row's token count and defaults to the word count of text.

    Adds or replaces size, source_size, target (the source's token target), spans and taken. Each
    span has a shard, a zero-based repeat number, a start offset within the row and a token count;
    taken is the sum of those counts. Each repeat samples whole rows, except that the last row
    sampled from a source may be truncated.

    A null source is treated as its own source. Rows with a null or zero size are never sampled, and
    duplicate rows count separately. The result depends on the seed but not on input partitioning.
    Apportionment collects one row per source to the driver and raises ValueError above MAX_SOURCES.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    sampled, plan_col = _sample_documents(
        documents.withColumn("size", size), "size", config
    )
    sampled_tokens = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, span: total + span.tokens
    )
    plan_fields = {
        name: F.col(plan_col)[name] for name in ("source_size", "target", "spans")
    }
    return (
        sampled.withColumns(plan_fields)
        .withColumn("taken", sampled_tokens)
        .drop(plan_col)
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Mix documents by word count, returning one row per sampled copy with the input's columns.

    The last row sampled from a source is truncated after its last sampled word.
    """
    size_col = unique_column_name(documents, "size")
    sampled, plan_col = _sample_documents(
        documents.withColumn(size_col, word_count()), size_col, config
    )
    spans = F.col(plan_col).spans
    num_words = F.col(size_col)

    def count_sampled_words(repeat: Column) -> Column:
        return F.array_max(
            F.transform(
                spans,
                lambda span: F.when(span.repeat == repeat, span.start + span.tokens),
            )
        )

    words_by_repeat = F.transform(F.array_distinct(spans.repeat), count_sampled_words)
    copies = sampled.withColumn(plan_col, F.explode(words_by_repeat))
    prefix = F.slice(F.split("text", r"(?<=\S)(?=\s)"), 1, F.col(plan_col).cast("int"))
    text = F.when(F.col(plan_col) < num_words, F.array_join(prefix, "")).otherwise(
        F.col("text")
    )
    return with_text(copies, text).drop(size_col, plan_col)


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess over a cap proportionally."""
    targets = np.zeros(len(weights))
    active = np.flatnonzero(weights > 0)
    order = active[np.argsort(caps[active] / weights[active])]
    if len(order):
        remaining = budget - (np.cumsum(caps[order]) - caps[order])
        scale = (remaining / np.cumsum(weights[order][::-1])[::-1]).max()
        targets[order] = np.minimum(caps[order], scale * weights[order])
    return targets


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate seats to the highest quotients votes / (2 * allocated + 1), subject to caps.

    Ties go to the lowest index. A binary search for the divisor allocates all but the last few
    seats, so the cost doesn't grow with `seats`.
    """
    caps = np.where(votes > 0, caps, 0)
    seats = min(seats, int(caps.sum()))
    if seats == 0:
        return np.zeros(len(votes), np.int64)

    def allocate_seats(scale: float) -> np.ndarray:
        return np.minimum(np.floor(votes * scale + 0.5), caps).astype(np.int64)

    low = 0.0
    high = ((caps[votes > 0] + 1) / votes[votes > 0]).max()
    while low < (mid := (low + high) / 2) < high:
        low, high = (
            (mid, high)
            if allocate_seats(mid).sum() <= seats - len(votes)
            else (low, mid)
        )
    allocated = allocate_seats(low)
    heap = [
        (-votes[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero(allocated < caps)
    ]
    heapq.heapify(heap)
    for _ in range(seats - allocated.sum()):
        party = heapq.heappop(heap)[1]
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, (-votes[party] / (2 * allocated[party] + 1), party))
    return allocated


def _sample_documents(
    documents: DataFrame, size_col: str, config: MixConfig
) -> tuple[DataFrame, str]:
    """Add a struct with source_size, target and spans; return the DataFrame and the column name.

    A row's token offset within its source is a running total ordered by a seeded hash. The hash's
    leading bits split each source into buckets, so no task sorts more than a small part of a source.
    """
    bucket_col = unique_column_name(documents, "stretch")
    plan_col = unique_column_name(documents, "place")
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", size_col)
    bucket_bits = get_shuffle_partitions(documents.sparkSession).bit_length() + 2
    bucket_id = F.shiftright(sort_key, 64 - bucket_bits).alias("number")
    rows = documents.withColumn(bucket_col, F.struct("source", bucket_id))

    totals = rows.groupBy(bucket_col).agg(F.sum(size_col).alias("tokens"))
    totals = materialize(totals.select(f"{bucket_col}.*", "tokens"), "stretches")
    quotas = _apportion(
        totals.groupBy("source").agg(F.sum("tokens").alias("source_size")), config
    )
    offset = F.sum("tokens").over(_cumulative_window("source", "number")) - F.col(
        "tokens"
    )
    bucket_offsets = totals.withColumn("before", offset).join(
        F.broadcast(quotas), F.col("source").eqNullSafe(F.col("planned"))
    )
    bucket_offsets = bucket_offsets.select(
        F.struct("source", "number").alias(bucket_col),
        F.struct("before", "source_size", "target", "blocks", "block_tokens").alias(
            plan_col
        ),
    )

    plan = F.col(plan_col)
    start = (
        plan.before
        + F.sum(size_col).over(_cumulative_window(bucket_col, sort_key, "doc_id"))
        - F.col(size_col)
    )
    rows = shuffle_join(rows, bucket_offsets, bucket_col).withColumn(
        plan_col, plan.withField("start", start)
    )
    spans = _compute_shard_spans(plan, F.col(size_col), config)
    return (
        rows.withColumn(plan_col, plan.withField("spans", spans)).drop(bucket_col),
        plan_col,
    )


def _apportion(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return source_size, target, blocks and block_tokens per source, keyed by the planned column."""
    weight = F.greatest(F.nanvl(config.weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    weighted = sources.select(
        F.col("source").alias("planned"), "source_size", weight.alias("weight")
    )
    table = weighted.limit(MAX_SOURCES + 1).toArrow().sort_by("planned")
    if len(table) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES} sources; merge the small ones."
        )
    sizes = table["source_size"].to_numpy()
    caps = config.max_repeats * sizes
    targets = allocate_capped_targets(
        table["weight"].to_numpy(), caps, config.share * sizes.sum()
    )
    max_block_tokens = targets[targets > 0].min(initial=np.inf) / _MIN_BLOCKS_PER_TARGET
    block_tokens = int(np.clip(max_block_tokens, 1, config.block_tokens))
    blocks = sainte_lague(
        targets, round(targets.sum() / block_tokens), caps // block_tokens
    )
    table = table.append_column("target", pa.array(targets))
    quotas = sources.sparkSession.createDataFrame(
        table.append_column("blocks", pa.array(blocks))
    )
    return quotas.withColumn("block_tokens", F.lit(block_tokens))


def _compute_shard_spans(plan: Column, size: Column, config: MixConfig) -> Column:
    """Intersect a row's token range with the shard quotas, for each repeat of its source."""
    shards = config.shards

    def get_quota_start(shard: Column) -> Column:
        """Count the source's tokens in earlier shards (blocks whose quotient exceeds the divisor)."""
        return (
            _div(2 * plan.blocks * shard + shards - 1, F.lit(2 * shards))
            * plan.block_tokens
        )

    def get_shard(offset: Column) -> Column:
        return _div((2 * _div(offset, plan.block_tokens) + 1) * shards, 2 * plan.blocks)

    def build_repeat_spans(repeat: Column) -> Column:
        row_start = plan.start + repeat * plan.source_size
        row_end = F.least(row_start + size, plan.blocks * plan.block_tokens)

        def build_span(shard: Column) -> Column:
            span_start = F.greatest(row_start, get_quota_start(shard))
            return F.struct(
                shard.cast("int").alias("shard"),
                repeat.alias("repeat"),
                (span_start - row_start).alias("start"),
                (F.least(row_end, get_quota_start(shard + 1)) - span_start).alias(
                    "tokens"
                ),
            )

        shard_ids = F.sequence(get_shard(row_start), get_shard(row_end - 1))
        return F.when(row_start < row_end, F.transform(shard_ids, build_span))

    spans_by_repeat = F.transform(
        F.sequence(F.lit(0), F.lit(config.max_repeats - 1)), build_repeat_spans
    )
    return F.filter(
        F.flatten(F.array_compact(spans_by_repeat)), lambda span: span.tokens > 0
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _cumulative_window(partition_col: str, *order_cols: Column | str):
    return (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

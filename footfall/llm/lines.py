"""Remove boilerplate lines whose template recurs across documents.

Lines are parsed with the fixed-depth tree of the Drain log parser (He et al., 2017): tokens that
look like values are masked, and the token count and leading tokens select a leaf. Drain then merges
a leaf's lines in arrival order. Here the line with the highest document frequency becomes the
representative of a cluster of all similar lines, and the process repeats on the rest. Each cluster
has one template. The result is independent of input order, and a leaf of any size can be
distributed across tasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import list_array, apply_text_kernel, rebatch_by_key
from footfall.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    unique_column_name,
    with_text,
)
from footfall.llm.words import HASH_MULTIPLIER, split_words, hash_words
from footfall.operators.joins import lookup_join, shuffle_join, get_shuffle_partitions
from footfall.scratch import materialize

WILDCARD = "<*>"

# Tokens to mask as variable values: numbers, dates, identifiers, email addresses and URLs.
_VALUE = r"[0-9]|.@.|://"
_MASKED = 0
# A leaf is skewed ("crowded") if it exceeds both this token count and this fraction of an average
# shuffle partition.
_CROWDED_TOKENS = 5_000
_CROWDED_SHARE = 1 / 64
# The chunk size for skewed leaves grows by this factor on each pass, up to this many tokens.
_PIECE_GROWTH = 32
_PIECE_TOKENS = 1 << 20
_LINES = "array<struct<line: int, leaf: long, constants: int, needed: int, tokens: array<int>>>"


class TemplateRules(NamedTuple):
    """Thresholds for clustering lines and detecting recurring templates.

    A line joins a cluster if it matches the representative in at least a `similarity` fraction of
    its token positions, and no fewer than `min_constants`. The template has a wildcard wherever the
    cluster's lines differ, and is recurring if it appears in `min_documents` distinct texts. Exact
    duplicate documents count once, so that duplication alone does not erase every copy. With
    `keep_first`, a template's lines are kept in the text with the smallest doc_id, which preserves
    one copy of an article with many variants.

    A line longer than `passage_words` words is a passage, and needs only `passage_documents` texts
    to be recurring. A passage in fewer than `min_documents` texts is not boilerplate, so it is
    always kept in the first of them.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    min_constants: int = 4
    keep_first: bool = False
    passage_words: int = 50
    passage_documents: int = 2


def drop_boilerplate(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove recurring lines and drop rows that become blank. The schema is unchanged."""
    dropped_col = unique_column_name(documents, "dropped")
    cleaned = drop_recurring_lines(documents, rules, dropped_col)
    return cleaned.filter(
        (F.size(dropped_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    ).drop(dropped_col)


def drop_recurring_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    output_col: str = "dropped_lines",
) -> DataFrame:
    """Remove lines with a recurring template from text, and list them in `output_col`.

    Each entry has the zero-based line number and the template. Text is split on line feeds. Blank
    lines and lines that repeat only within one text are always kept. Every row is returned
    regardless of doc_id, with null and empty texts unchanged. n_chars is updated, and other columns
    are preserved.
    """
    key_col = unique_column_name(documents, "key")
    drops_col = unique_column_name(documents, "drops")
    candidates, limit = _find_candidate_lines(documents, rules)
    recurring = _find_recurring_lines(candidates, limit, rules)
    entries = F.sort_array(F.collect_set(F.struct("line", "fields")))
    by_document = materialize(
        recurring.groupBy("key").agg(entries).toDF(key_col, drops_col), "dropped-lines"
    )
    joined = shuffle_join(
        documents.withColumn(key_col, document_key()), by_document, key_col, "left"
    )

    def build_dropped_entries(lines: Column) -> Column:
        return F.transform(
            drops_col,
            lambda drop: F.struct(
                drop.line.alias("line"),
                _build_template(lines[drop.line], drop.fields).alias("template"),
            ),
        )

    def build_cleaned_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(drops_col).line
        )
        return F.array_join(F.transform(kept_indices, lambda line: lines[line]), "\n")

    has_drops = F.col(drops_col).isNotNull()
    lines = F.split("text", "\n")
    dropped = F.when(has_drops, let(lines, build_dropped_entries)).otherwise(F.array())
    text = F.when(has_drops, let(lines, build_cleaned_text)).otherwise(F.col("text"))
    return with_text(joined.withColumn(output_col, dropped), text).drop(
        key_col, drops_col
    )


def _find_candidate_lines(
    documents: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, float]:
    """Parse lines and prune those that share too few tokens with their leaf to be recurring.

    Pruning needs a whole leaf in one task, so skewed leaves bypass it. There are at most
    1 / _CROWDED_SHARE such leaves per shuffle partition, which bounds the broadcast. Returns the
    candidate lines and the token count above which a leaf is skewed.
    """
    parsed = F.inline_outer(apply_text_kernel(partial(_parse_lines, rules), _LINES))
    id_cols = "doc_id", document_key().alias("key"), F.xxhash64("text").alias("content")
    lines = documents.select(*id_cols, "text").select(
        "doc_id", "key", "content", parsed
    )
    lines = lines.filter(F.col("leaf").isNotNull())

    leaves = materialize(_leaf_sizes(lines), "leaves")
    total_tokens = leaves.agg(F.sum("size")).first()[0] or 0
    limit = max(
        _CROWDED_TOKENS,
        _CROWDED_SHARE * total_tokens / get_shuffle_partitions(lines.sparkSession),
    )
    skewed = leaves.filter(F.col("size") > limit).select(
        "leaf", F.lit(True).alias("crowded")
    )

    partition_key = F.when(F.col("crowded"), F.xxhash64("key", "line")).otherwise(
        F.col("leaf")
    )
    partitioned = lines.join(F.broadcast(skewed), "leaf", "left").withColumn(
        "route", partition_key
    )
    partitioned = partitioned.repartition("route").sortWithinPartitions("route")
    candidates = partitioned.mapInArrow(_prune_lines, partitioned.schema).drop(
        "route", "crowded"
    )
    return (
        materialize(
            candidates.withColumn("form", F.xxhash64("leaf", "tokens")), "lines"
        ),
        limit,
    )


def _leaf_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("leaf").agg(F.sum(F.size("tokens")).alias("size"))


def _find_recurring_lines(
    lines: DataFrame, limit: float, rules: TemplateRules
) -> DataFrame:
    """Return the lines to drop as key, line and fields (the positions of variable tokens)."""
    # Rank by descending document frequency, with a fraction derived from the hash as a tiebreaker.
    rank = F.col("form") / 2.0**65 - F.count_distinct("content")
    distinct_lines = lines.groupBy("form", "leaf", "constants", "tokens").agg(
        rank.alias("rank")
    )
    distinct_lines = _cluster_lines(materialize(distinct_lines, "forms"), limit)
    occurrences = lines.drop("leaf", "constants", "tokens")
    occurrences = lookup_join(
        occurrences, distinct_lines.select("form", "template"), "form", stored=True
    )
    occurrences = materialize(occurrences.drop("form"), "template-uses")

    per_text = occurrences.groupBy("template", "needed", "content").agg(
        F.min("doc_id").alias("doc_id")
    )
    templates = per_text.groupBy("template", "needed").agg(
        F.count("*").alias("holders"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "content")).content.alias("first"),
    )
    templates = templates.filter(F.col("holders") >= F.col("needed")).drop("needed")
    fields = F.array_distinct(F.flatten(F.collect_set("fields"))).alias("fields")
    templates = shuffle_join(
        templates, distinct_lines.groupBy("template").agg(fields), "template"
    )
    dropped = lookup_join(
        occurrences, materialize(templates, "verdicts"), "template", stored=True
    )
    keep_first = F.lit(rules.keep_first) | (F.col("holders") < rules.min_documents)
    dropped = dropped.filter(~keep_first | (F.col("content") != F.col("first")))
    return dropped.select("key", "line", "fields")


def _cluster_lines(distinct_lines: DataFrame, limit: float) -> DataFrame:
    """Cluster distinct lines and return form, template and fields for each.

    form is the line's hash, template is its representative's hash, and fields is a subset of the
    cluster's variable token positions.

    One task selects representatives from the head of a leaf, roughly its first `limit` tokens by
    rank. The tail of a skewed leaf is matched against them in chunks, and unmatched lines carry
    over to the next pass. The head cutoff does not affect the resulting clusters.
    """
    columns, assignments = distinct_lines.columns, []
    while True:
        cutoffs = _compute_head_cutoffs(distinct_lines, limit)
        distinct_lines = distinct_lines.join(F.broadcast(cutoffs), "leaf", "left")
        distinct_lines = distinct_lines.withColumn(
            "in_head", F.isnull("cut") | (F.col("rank") <= F.col("cut"))
        )
        heads = _assign_templates(distinct_lines.filter("in_head"), F.col("leaf"))
        assignments.append(heads)
        if cutoffs.isEmpty():
            break
        representatives = heads.filter("form = template AND cut IS NOT NULL").select(
            *distinct_lines.columns
        )
        representatives = representatives.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
        tails = distinct_lines.filter("NOT in_head").withColumn(
            "piece", F.pmod("form", "pieces")
        )
        tails = _assign_templates(
            tails.unionByName(representatives), F.xxhash64("leaf", "piece")
        ).filter("NOT in_head")
        assignments.append(tails.filter(F.isnotnull("template")).drop("piece"))
        distinct_lines = tails.filter(F.isnull("template")).select(*columns)
        if distinct_lines.isEmpty():
            break
        limit = max(limit, min(limit * _PIECE_GROWTH, _PIECE_TOKENS))
    return reduce(DataFrame.unionByName, assignments).select(
        "form", "template", "fields"
    )


def _compute_head_cutoffs(distinct_lines: DataFrame, limit: float) -> DataFrame:
    """Return the chunk count and the head's cutoff rank for each leaf with over `limit` tokens."""
    skewed = _leaf_sizes(distinct_lines).filter(F.col("size") > limit)
    skewed = skewed.select("leaf", F.ceil(F.col("size") / limit).alias("pieces"))
    quantiles = F.percentile_approx("rank", [0.5**exponent for exponent in range(64)])
    cutoff = F.get(quantiles, F.ceil(F.log2("pieces")).cast("int")).alias("cut")
    cutoffs = (
        distinct_lines.join(F.broadcast(skewed), "leaf")
        .groupBy("leaf", "pieces")
        .agg(cutoff)
    )
    return materialize(cutoffs, "cuts")


def _assign_templates(distinct_lines: DataFrame, partition_key: Column) -> DataFrame:
    """Cluster lines per partition key, adding template and fields. Only skewed leaves keep tokens."""
    partitioned = distinct_lines.withColumn("route", partition_key).repartition("route")
    partitioned = partitioned.sortWithinPartitions("route", "rank", "form")
    schema = f"{partitioned.schema.toDDL()}, template long, fields array<int>"
    matched = partitioned.mapInArrow(_match_templates, schema)
    tokens = F.when(F.isnotnull("cut"), F.col("tokens"))
    return materialize(matched.withColumn("tokens", tokens).drop("route"), "families")


def _build_template(line: Column, fields: Column) -> Column:
    """Replace the line's tokens at the positions in `fields` with wildcards."""

    def render(tokens: Column) -> Column:
        ends = F.concat(F.sort_array(fields), F.array(F.size(tokens)))
        starts = F.concat(F.array(F.lit(-1)), F.sort_array(fields))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_append(
                F.slice(tokens, start + 2, end - start - 1), WILDCARD
            ),
        )
        return F.array_join(F.slice(F.flatten(segments), 1, F.size(tokens)), " ")

    return let(F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0), render)


def _parse_lines(rules: TemplateRules, texts: pa.Array) -> pa.Array:
    """Parse each text into its non-blank lines, with their leaf ids and hashed tokens."""
    lines_by_text = pc.split_pattern(texts, "\n")
    words = split_words(lines_by_text.flatten())
    sizes = np.bincount(words.owners)
    non_blank = np.flatnonzero(sizes)
    sizes = sizes[non_blank]
    starts = np.cumsum(sizes) - sizes

    is_value = pc.match_substring_regex(words.vocabulary, _VALUE).to_numpy(
        zero_copy_only=False
    )
    is_value = is_value[words.codes]
    # A line that is mostly values, such as a row of numbers, is real content and is not masked.
    should_mask = 2 * np.add.reduceat(is_value, starts, dtype=np.int64) <= sizes
    hashes = (hash_words(words.vocabulary) | np.uint64(1))[words.codes]
    hashes[is_value & np.repeat(should_mask, sizes)] = _MASKED

    leaves = sizes.astype(np.uint64)
    for depth in range(rules.leading_tokens):
        leaves = (
            leaves * HASH_MULTIPLIER + hashes[starts + np.minimum(depth, sizes - 1)]
        )
    constants = np.maximum(
        np.ceil((rules.similarity * sizes).round(6)), rules.min_constants
    )
    passage_support = min(rules.passage_documents, rules.min_documents)
    min_support = np.where(
        sizes > rules.passage_words, passage_support, rules.min_documents
    )

    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
    fields = {
        "line": (non_blank - lines_by_text.offsets.to_numpy()[text_indices]).astype(
            np.int32
        ),
        "leaf": leaves.view(np.int64),
        "constants": np.minimum(constants, sizes).astype(np.int32),
        "needed": min_support.astype(np.int32),
        "tokens": list_array(sizes, hashes.astype(np.int32)),
    }
    lines = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(np.bincount(text_indices, minlength=len(texts)), lines)


def _prune_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep lines with enough (position, token) pairs that reach minimum support in their leaf."""
    for batch in rebatch_by_key(batches, "route"):
        _, leaves, leaf_sizes = np.unique(
            batch["route"], return_inverse=True, return_counts=True
        )
        min_support = batch["needed"].to_numpy()
        rows = np.flatnonzero(leaf_sizes[leaves] >= min_support)
        token_lists = batch["tokens"].take(rows)
        line_indices = pc.list_parent_indices(token_lists).to_numpy()
        positions = (
            np.arange(len(line_indices)) - token_lists.offsets.to_numpy()[line_indices]
        )
        position_keys = batch["leaf"].to_numpy()[rows][line_indices] + (positions << 32)
        _, token_ids, support = np.unique(
            position_keys + token_lists.flatten().to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        supported = rows[
            line_indices[support[token_ids] >= min_support[rows][line_indices]]
        ]
        is_candidate = (
            np.bincount(supported, minlength=len(batch))
            >= batch["constants"].to_numpy()
        )
        yield batch.filter(pc.or_(batch["crowded"].is_valid(), is_candidate))


def _match_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's template, if any, and its cluster's variable fields within the partition key."""
    for batch in rebatch_by_key(batches, "route"):
        values = batch["tokens"].values.to_numpy()
        offsets = batch["tokens"].offsets.to_numpy()
        values = values[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        in_head = batch["in_head"].to_numpy(zero_copy_only=False)
        constants = batch["constants"].to_numpy()
        row_indices = np.arange(len(batch))
        representatives = row_indices.copy()
        is_field = values == _MASKED
        starts = np.unique(batch["route"], return_index=True)[1]
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            if end - start > 1:
                span = slice(offsets[start], offsets[end])
                tokens = values[span].reshape(end - start, -1)
                matches = _find_representatives(
                    tokens, constants[start], in_head[start:end]
                )
                rows, positions = np.nonzero(tokens != tokens[matches])
                is_variable = np.zeros(tokens.shape, bool)
                is_variable[matches[rows], positions] = True
                is_field[span] |= is_variable[matches].ravel()
                representatives[start:end] = start + matches
        field_rows = row_indices.repeat(np.diff(offsets))[is_field]
        positions = (np.flatnonzero(is_field) - offsets[field_rows]).astype(np.int32)
        fields = list_array(np.bincount(field_rows, minlength=len(batch)), positions)
        templates = pa.array(
            batch["form"].to_numpy()[representatives],
            mask=(representatives == row_indices) & ~in_head,
        )
        yield batch.append_column("template", templates).append_column("fields", fields)


def _find_representatives(
    tokens: np.ndarray, constants: int, in_head: np.ndarray
) -> np.ndarray:
    """Map each row to the first representative it matches in `constants` positions, or to itself.

    An unmatched head row becomes a representative. Prefix filtering limits the comparisons: two
    matching rows must share one of the `size - constants + 1` rarest tokens of each.
    """
    size = tokens.shape[1]
    token_keys = (tokens + (np.arange(size) << 32)).ravel()
    _, token_ids, support = np.unique(
        token_keys, return_inverse=True, return_counts=True
    )
    sort_keys = (support[token_ids] << 32 | token_ids).reshape(tokens.shape)
    prefixes = np.sort(sort_keys, axis=1)[:, : size - constants + 1]
    is_shared = prefixes >> 32 > 1
    representatives = np.arange(len(tokens))
    inverted_index = defaultdict(list)
    for row in np.flatnonzero(is_shared.any(axis=1)).tolist():
        shared_keys = prefixes[row, is_shared[row]].tolist()
        candidates = np.fromiter(
            set().union(*(inverted_index.get(key, ()) for key in shared_keys)), np.int64
        )
        matches = candidates[
            (tokens[candidates] == tokens[row]).sum(axis=1) >= constants
        ]
        if len(matches):
            representatives[row] = matches.min()
        elif in_head[row]:
            for key in shared_keys:
                inverted_index[key].append(row)
    return representatives

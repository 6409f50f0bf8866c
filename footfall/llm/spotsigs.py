"""SpotSigs document fingerprints (Theobald et al., 2008), using only DataFrame functions.

Stop words are frequent in prose and rare in menus and adverts, so each occurrence is used as an
anchor and forms a signature with the chain of content words that follows it. Documents are compared
by the Jaccard similarity of their signature sets; sets of very different size can be pruned early.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import let, sanitise_text
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join, shuffle_join, skewed_join
from footfall.scratch import materialize

# Articles, conjunctions, prepositions and auxiliaries of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be been by can do for from had has have in is it of on or that the there
    this to was were will with
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sont sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich sind und von zu
    al con del el es las lo los no para por se su una y
    """.split())

_HEX_DIGITS = 16


class SignatureSettings(NamedTuple):
    """Anchor words, the number of content words per chain, and the distance between them."""

    anchors: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1


def compute_signatures(
    text: Column | str = "text", settings: SignatureSettings = SignatureSettings()
) -> Column:
    """Return the sorted, distinct signatures of the full text as 64-bit hashes.

    Words are lowercased runs of letters and digits. Chains skip anchors and are truncated at the
    end of the text. The start of the text also counts as an anchor. If a text has no anchor words,
    a chain starts at every word; if it has no words, the text itself is hashed, so the result is
    never empty. Null is treated as an empty string.
    """

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = range(
            settings.distance - 1,
            settings.distance * settings.chain_length,
            settings.distance,
        )
        return F.xxhash64(
            anchor, *(F.get(content_words, start + offset) for offset in offsets)
        )

    def hash_all_chains(words: Column, content_words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*settings.anchors), pos)
        )
        # The anchor at `pos` has `i` anchors before it, so the next content word has index pos - i.
        chains = F.transform(
            F.array_compact(anchor_positions),
            lambda pos, i: hash_chain(words[pos], content_words, pos - i),
        )
        fallback_chains = F.transform(
            content_words, lambda word, pos: hash_chain(word, content_words, pos + 1)
        )
        chains_with_start = F.array_append(
            chains, hash_chain(F.lit("<start>"), content_words, F.lit(0))
        )
        return F.when(
            F.size(content_words) < F.size(words), chains_with_start
        ).otherwise(fallback_chains)

    def build_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(*settings.anchors))
        signatures = let(content_words, lambda bound: hash_all_chains(words, bound))
        return F.when(F.size(words) > 0, signatures).otherwise(
            F.array(F.xxhash64(sanitise_text(text)))
        )

    words = F.regexp_extract_all(
        F.lower(sanitise_text(text)), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    return F.sort_array(F.array_distinct(let(words, build_signatures)))


def fingerprint(signature_set: Column | str) -> Column:
    """Encode a signature set as a string of 16 hex digits per signature."""
    hex_values = F.transform(
        signature_set, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")
    )
    return F.array_join(hex_values, "")


def length_class(length: Column, threshold: float) -> Column:
    """Bin set lengths so that sets with similarity >= `threshold` are at most one class apart."""
    return F.floor(F.log(length) / (math.log(1 / threshold) + 1e-9))


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.1
) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes rule out `threshold`."""
    sizes = F.size(left), F.size(right)
    class_distance = F.abs(
        length_class(sizes[0], threshold) - length_class(sizes[1], threshold)
    )
    is_candidate = (class_distance <= 1) & (
        F.least(*sizes) / F.greatest(*sizes) >= threshold
    )
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sum(sizes) - overlap),
    )
    return F.when(is_candidate, jaccard).otherwise(0.0)


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    settings: SignatureSettings = SignatureSettings(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning (doc_id, component_id) for each input row.

    component_id is the smallest doc_id in the connected component. Documents are connected if their
    similarity is at least `threshold`, with no false negatives. Identical signature sets, such as
    those of all empty and null texts, are collapsed into one node.
    """
    doc_nodes = materialize(
        documents.select("doc_id", compute_signatures("text", settings).alias("set")),
        "spots",
    )
    doc_nodes = doc_nodes.withColumn("node", F.xxhash64("set"))
    signature_sets = materialize(
        doc_nodes.select("node", "set").distinct(), "spot-sets"
    )
    roots = _find_components(
        signature_sets,
        materialize(_build_inverted_index(signature_sets, threshold), "buckets"),
        threshold,
    )

    doc_nodes = materialize(_with_roots(doc_nodes.drop("set"), roots), "rooted")
    component_ids = materialize(
        doc_nodes.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names"
    )
    return lookup_join(doc_nodes, component_ids, "root", stored=True).select(
        "doc_id", "component_id"
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build a pruned inverted index (bucket, node) in which any two matching sets share a bucket.

    Each set is indexed under its own length class and the next, and only by its rarest signatures
    (prefix filtering): a set that shares none of those cannot reach the threshold.
    """
    postings = signature_sets.select(
        "node", F.size("set").alias("length"), F.explode("set").alias("signature")
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter("count > 1"), "shared-spots"
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("count", "signature"))
    ).signature
    shared_by_node = lookup_join(
        postings, shared_signatures, "signature", stored=True
    ).groupBy("node", "length")
    shared_by_node = shared_by_node.agg(rarest_first.alias("shared"))

    min_overlap = F.ceil(threshold * F.col("length") - 1e-9).cast("int")
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    class_id = length_class(F.col("length"), threshold)
    buckets = F.array(
        F.xxhash64("signature", class_id), F.xxhash64("signature", class_id + 1)
    )
    entries = shared_by_node.withColumn("signature", F.explode(prefix))
    return entries.select(F.explode(buckets).alias("bucket"), "node")


def _find_components(
    signature_sets: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Find components (node, root) in two passes, avoiding all-pairs comparison within a cluster.

    The first pass compares each set only with the minimum node of each of its buckets, which
    connects most of a cluster. The second compares only the sets outside a bucket's largest
    component with the bucket's other components.
    """
    min_nodes = materialize(
        buckets.groupBy("bucket").agg(F.min("node").alias("other")), "firsts"
    )
    edges = _verify_pairs(
        lookup_join(buckets, min_nodes, "bucket", stored=True),
        signature_sets,
        threshold,
    )
    roots = materialize(connected_components(edges), "roots")

    members = materialize(_with_roots(buckets, roots), "members")
    component_sizes = members.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).root.alias("root")
    )
    remaining_nodes = lookup_join(
        members, largest_components, ["bucket", "root"], "left_anti", stored=True
    )
    remaining_nodes = remaining_nodes.select("bucket", "node", "root").toDF(
        "bucket", "other", "other_root"
    )
    pairs = skewed_join(members, materialize(remaining_nodes, "outsiders"), ["bucket"])
    new_edges = _verify_pairs(
        pairs.filter("root != other_root"), signature_sets, threshold
    )
    if new_edges.isEmpty():
        return roots
    known_edges = (
        roots.filter("root != node").select("root", "node").toDF("low", "high")
    )
    return materialize(
        connected_components(known_edges.unionByName(new_edges)), "roots"
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (low, high) for the candidate pairs (node, other) that meet `threshold`."""
    endpoints = F.least("node", "other").alias("low"), F.greatest(
        "node", "other"
    ).alias("high")
    pairs = materialize(
        pairs.filter("node != other").select(*endpoints).distinct(), "candidates"
    )
    left_sets = lookup_join(
        pairs, signature_sets.toDF("low", "left"), "low", stored=True
    )
    right_sets = lookup_join(
        pairs, signature_sets.toDF("high", "right"), "high", stored=True
    )
    joined = shuffle_join(left_sets, right_sets, ["low", "high"])
    matches = joined.filter(jaccard_similarity("left", "right", threshold) >= threshold)
    return materialize(matches.select("low", "high"), "links")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots, "node", "left", stored=True)
    return joined.withColumn("root", F.coalesce("root", "node"))

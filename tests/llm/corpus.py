"""Synthetic text data for the corpus operator tests."""

import random

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É ß İ 😀 漢字\x00\x85\xa0 x y",
    "?!",
    "a" * 70_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count=60):
    """Generate synthetic text in which every third word is an English stop word."""
    rng = random.Random(seed)
    stop_words = ("the", "of", "and", "is")
    indexed_words = enumerate(generate_words(seed, count))
    return " ".join(
        rng.choice(stop_words) if n % 3 == 2 else word for n, word in indexed_words
    )


def make_documents_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *column_names):
    """Add columns whose names may collide with an operator's internal columns."""
    column_names = (
        "key",
        "count",
        "row",
        "_salt",
        "_key0",
        "_place0",
        "a.b",
        *column_names,
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in column_names))


def reference_connected_components(nodes, edges):
    """Compute connected components by minimum-label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

import random
from itertools import combinations

import regex
from pyspark.sql import functions as F

from footfall.llm import spotsigs
from tests.helpers import assert_same_rows, make_df, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    generate_words,
)


def signatures_by_loops(text, chain_length=2, distance=1):
    tokens = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())

    def build_chain(anchor, following_tokens):
        content_words = [
            word for word in following_tokens if word not in spotsigs.STOP_WORDS
        ]
        return anchor, *content_words[distance - 1 :: distance][:chain_length]

    anchor_indices = [i for i, word in enumerate(tokens) if word in spotsigs.STOP_WORDS]
    chains = {
        build_chain(tokens[i], tokens[i + 1 :])
        for i in anchor_indices or range(len(tokens))
    }
    return (chains | {build_chain("", tokens)} if anchor_indices else chains) or {
        text or ""
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_jaccard_similarity_matches_reference_implementation(spark):
    sentence = (
        "At a rally to kick off a weeklong campaign for the South Carolina primary"
    )
    assert ("a", "kick", "weeklong") in signatures_by_loops(sentence, distance=2)
    texts = [
        *EDGE_CASE_TEXTS,
        sentence,
        f"Home | {sentence.upper()}",
        "the of the",
        prose(1),
        prose(1, 50),
    ]
    texts += [" ".join(generate_words(1, count)) for count in (20, 25)]
    pairs_df = make_df(
        spark, [*combinations(texts, 2), *zip(texts, texts)], "a string, b string"
    )

    for settings in (
        spotsigs.SignatureSettings(),
        spotsigs.SignatureSettings(chain_length=3, distance=2),
    ):
        signatures_df = pairs_df.withColumns(
            {f"{n}_set": spotsigs.compute_signatures(n, settings) for n in "ab"}
        )
        fingerprints_match = spotsigs.fingerprint("a_set") == spotsigs.fingerprint(
            "b_set"
        )
        actual_df = signatures_df.select(
            "a",
            "b",
            F.size("a_set"),
            fingerprints_match,
            spotsigs.jaccard_similarity("a_set", "b_set", 0.3),
        )
        assert "Python" not in get_physical_plan(
            actual_df
        ) and "Arrow" not in get_physical_plan(actual_df)
        for a, b, size, is_match, similarity in actual_df.collect():
            left, right = (signatures_by_loops(text, *settings[1:]) for text in (a, b))
            passes_size_filter = min(len(left), len(right)) >= 0.3 * max(
                len(left), len(right)
            )
            assert (size, is_match) == (len(left), left == right)
            assert similarity == jaccard(left, right) * passes_size_filter


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(8)
    passages = [prose(n, 12) for n in range(11)]
    overlapping_texts = [
        " ".join(passage for passage in passages if rng.random() < 0.8)
        for _ in range(50)
    ]
    variants = [f"{prose(50, 150)} {prose(n, 6)}" for n in range(30)]
    texts = overlapping_texts + variants + variants[:1] * 20 + EDGE_CASE_TEXTS
    signatures = dict(enumerate(map(signatures_by_loops, texts)))
    edges = [
        (a, b)
        for a, b in combinations(signatures, 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    actual_df = spotsigs.near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts), "set", "node")
    )
    assert_same_rows(
        actual_df, list(reference_connected_components(signatures, edges).items())
    )


def test_empty_table(spark):
    assert spotsigs.near_duplicates(make_documents_df(spark, [])).isEmpty()

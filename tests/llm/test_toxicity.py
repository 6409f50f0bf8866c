"""The insults here, and their disguises, are made up for the tests."""

import math
from itertools import product

import pandas as pd
import pyarrow as pa
import pytest

from footfall.llm import deobfuscation, reports, toxicity
from footfall.llm.tables import read_training_labels
from footfall.llm.words import to_code_points
from footfall.sources.tables import table_path
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("idiot", "stupid", "loser", "scum")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT": "idiot",
    "$cum": "scum",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "looooooser": "loser",
    "stuupid": "stupid",
    "5 t u u u p 1 d": "stupid",
    "sc\u200bum": "scum",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"{prose(n)} good {n}, well!" for n in range(300)]
    for n in range(0, 300, 5):
        texts[n] += f" {INSULTS[n % 4]} {INSULTS[n % 3]}"
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return toxicity.fit_toxicity(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def scores(spark, model, texts):
    rows = make_documents_df(spark, texts).select(
        "doc_id", toxicity.toxicity_score(model)
    )
    return [score for _, score in sorted(rows.collect())]


def test_disguises_are_undone_and_plain_text_is_left_alone(spark, model):
    plain = {
        "Good  117,\nwell!": "good 117, well!",
        prose(7): prose(7),
        None: "",
        "漢 字": "漢 字",
    }
    restored = deobfuscation.deobfuscate_text(model.restorer)
    found = make_documents_df(spark, [*OBFUSCATIONS, *plain]).select("text", restored)
    assert dict(found.collect()) == OBFUSCATIONS | plain


def test_a_doubled_letter_is_undone_even_if_the_corpus_has_seen_it(spark):
    doubled = [word[: n + 1] + word[n:] for word in INSULTS for n in range(len(word))]
    corpus = " ".join([*INSULTS * 200, *doubled, *["good"] * 200])
    restorer = deobfuscation.fit_deobfuscator(make_documents_df(spark, [corpus]))
    expected = [word for word in INSULTS for _ in word]
    assert restorer(pa.array([*doubled, "good"])).to_pylist() == [*expected, "good"]


@pytest.mark.parametrize(
    "span", ["1d10t", "l o 5 e r", "g00dd", "t.h.3 o-f", "5cuuum!"]
)
def test_viterbi_finds_the_cheapest_of_all_paths(model, span):
    def cost(path):
        points, _ = to_code_points(pa.array(["".join(arc[0] for arc in path)]))
        by_model = model.restorer._costs[deobfuscation._encode_ngrams(points)].sum()
        return by_model + sum(arc[2] for arc in path)

    cheapest = min(product(*deobfuscation._build_lattice(span)), key=cost)
    assert model.restorer.decode(span) == "".join(arc[0] for arc in cheapest)


def test_insults_are_found_in_disguise_and_at_the_end_of_a_long_text(spark, model):
    toxic = [f"{prose(1000)} {word} the {word}" for word in OBFUSCATIONS]
    toxic.append(f"{prose(1001, 30_000)} {' '.join(INSULTS * 2)}")
    clean = [prose(1002), prose(1003, 30_000), *EDGE_CASE_TEXTS]
    found = scores(spark, model, toxic + clean)
    assert min(found[: len(toxic)]) >= toxicity.THRESHOLD
    assert 0 < max(found[len(toxic) :]) < 0.3
    assert len(set(scores(spark, model, [None, ""]))) == 1


def test_filter_keeps_other_columns_and_repeated_rows(spark, model):
    rows = with_conflicting_columns(
        make_documents_df(spark, ["idiot loser", None, prose(1)]), "_score0"
    )
    rows = rows.union(rows)
    assert_same_rows(toxicity.drop_toxic(rows, model), rows.where("doc_id > 0"))


def test_sampling_the_labels_does_not_move_the_base_rate(spark):
    texts = make_documents_df(spark, [prose(n, 9) for n in range(1000)])
    labels = make_df(spark, [(n, int(n < 100)) for n in range(1000)], LABELS_SCHEMA)
    model = toxicity.fit_toxicity(texts, labels, examples_per_label=80)
    assert scores(spark, model, [""]) == [pytest.approx(0.1, abs=0.02)]


def test_without_examples_the_odds_are_even(spark):
    model = toxicity.fit_toxicity(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert all(
        math.isclose(score, 0.5) for score in scores(spark, model, ["1d10t", None])
    )


def test_held_out_accuracy(spark, large_tables):
    labels = pd.read_parquet(table_path(large_tables, "labels"))
    found = reports.toxicity_scores(spark, large_tables).toArrow().to_pandas()
    held_out = found.query("held_out").merge(labels)
    assert held_out.query("predicted == 1").toxic.mean() >= 0.93
    assert held_out.query("toxic == 1").predicted.mean() >= 0.88
    assert len(held_out) + read_training_labels(spark, large_tables).count() == len(
        labels
    )

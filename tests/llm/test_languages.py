"""Tests for language identification. All pages and URLs defined here are synthetic."""

import pytest
from pyspark.sql import functions as F

from footfall.llm import languages, reports
from footfall.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

EVIDENCE_SCHEMA = "name string, text string, declared string, host string"
ENGLISH = "the weather is fine and we are walking through the old town with our friends"
GERMAN = "das wetter ist schön und wir gehen mit unseren freunden durch die alte stadt"
FRENCH = "il fait beau et nous traversons la vieille ville avec nos amis à côté"


def train_text_model(spark, examples):
    return languages.fit_text_model(
        make_df(spark, examples, "text string, lang string")
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark):
    examples = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        (FRENCH, "fr"),
        (None, "fr"),
        (GERMAN, None),
    ]
    background_rows = [(None, ENGLISH, "en", f"site{n}.test") for n in range(60)]
    background_rows += [(None, FRENCH, "fr", "www.journal.test")] * 12
    background_rows += [(None, GERMAN, None, f"site{n}.example") for n in range(12)]
    background_rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    cases = {
        ("text against all else", GERMAN, "fr", "www.journal.test"): "de",
        ("markup", "123", "de-AT", "site1.test"): "de",
        ("host", None, "zz", "www.journal.test"): "fr",
        ("sister host", "", None, "new.journal.test"): "fr",
        ("learned suffix", "", None, "new.example"): "de",
        ("country suffix", "", None, "new.fr"): "fr",
        ("corpus", "", None, "new.invalid"): "en",
    }
    background_rows += [(None, GERMAN, "de", f"seite{n}.test") for n in range(8)]
    df = with_conflicting_columns(
        make_df(spark, [*background_rows, *cases], EVIDENCE_SCHEMA), "votes", "language"
    )
    result = languages.identify_language(
        df, train_text_model(spark, examples)
    ).collect()

    assert len(result) == len(background_rows) + len(cases)
    assert all(1 / 3 <= row.confidence <= 1 and row.votes == "mine" for row in result)
    rows_by_name = {row.name: row for row in result}
    assert {case: rows_by_name[case[0]].language for case in cases} == cases
    assert rows_by_name["text against all else"].text_language == "de"
    assert rows_by_name["markup"].text_language is None


def test_extracts_page_features(spark):
    pages = {
        (
            "HTTP://me@WWW.A.co.uk.:80/x",
            '<HTML LANG=fr><script>var t="</p>"</script><nav>menu</nav><!-- x -->caf&eacute; 1 < 2',
        ): ("café 1 < 2", "fr", "www.a.co.uk"),
        (
            "not an address",
            "<meta content='de' http-equiv=Content-Language>advert<article><p>body</article>",
        ): ("body", "de", ""),
        ("http://[::1]/", "<script " * 30_000 + ">"): ("", None, "[::1]"),
        (None, None): ("", None, None),
    }
    result_df = languages.extract_page_features(
        make_df(spark, list(pages), "url string, html string")
    )
    assert_same_rows(
        result_df.select(F.trim("text"), "declared", "host"), list(pages.values())
    )


@pytest.mark.parametrize("rows", [[], [("a", ENGLISH, "en", None)]])
def test_language_is_undetermined_without_training_data(spark, rows):
    result_df = languages.identify_language(
        make_df(spark, rows, EVIDENCE_SCHEMA), train_text_model(spark, [])
    )
    assert_same_rows(
        result_df.select("language"), [(languages.UNDETERMINED,)] * len(rows)
    )


def test_held_out_accuracy(spark, small_tables):
    documents_df = read_corpus_table(spark, small_tables, "documents")
    model = languages.fit_text_model(documents_df.where("doc_id % 2 = 0"))
    held_out_df = documents_df.where("doc_id % 2 = 1").withColumnRenamed(
        "source", "host"
    )
    result_df = languages.identify_language(
        held_out_df.withColumn("declared", F.lit("")), model
    )
    assert (
        result_df.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[
            0
        ]
        >= 0.98
    )


def test_report_covers_pages_and_documents(spark, small_tables):
    result_pdf = reports.language_id(spark, small_tables).toArrow().to_pandas()
    for table, key in (("pages", "page_id"), ("documents", "doc_id")):
        assert (
            result_pdf[key].nunique()
            == read_corpus_table(spark, small_tables, table).count()
        )
    pages_pdf = result_pdf.dropna(subset="page_id")
    assert (pages_pdf.text_language == pages_pdf.declared).mean() >= 0.97

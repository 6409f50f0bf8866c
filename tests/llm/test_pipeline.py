"""End-to-end corpus pipeline tests. All documents, including the toxic examples, are synthetic."""

import hashlib

import corpus_pipeline
from footfall.scratch import materialize
from tests.helpers import assert_same_rows, make_df, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
FOOTER = "Read our terms of use"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic = {n: f"{prose(n)} idiot loser" for n in range(60)}
    clean = {n: prose(n) for n in range(60, 240)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=500)) | {None: prose(999)}
    texts = toxic | {n: f"{text}\n{FOOTER}" for n, text in clean.items()} | edge_cases
    texts |= {300 + n: clean[61] for n in range(100)} | {400: FOOTER}
    texts |= {600 + n: texts[62] for n in range(100)}
    rows = [
        (n, text, None, ("a", "b", None)[(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, rows + rows[70:75], DOCUMENTS_SCHEMA), "dropped_lines", "size"
    )
    write_table(
        tmp_path / "labels.parquet",
        [(n, int(n < 60)) for n in range(240)],
        LABELS_SCHEMA,
    )

    outputs, input_dtypes = {}, documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)), name)
        outputs[name] = documents_df.collect()

    assert {row.doc_id for row in outputs["toxicity"]} == texts.keys() - toxic.keys()
    emptied_ids = {*range(300, 400), 400}
    assert {
        row.doc_id for row in outputs["line_dedup"]
    } == texts.keys() - toxic.keys() - emptied_ids
    expected_texts = {
        n: text for n, text in (clean | edge_cases).items() if n not in (501, 502)
    }
    expected_texts[60] = texts[60]
    assert_same_rows(
        [row[:2] for row in outputs["simhash_near_dedup"]], list(expected_texts.items())
    )
    sources = [row.source for row in outputs["source_mix"]]
    assert sources.count("a") > 2 * sources.count("b") > 3 * sources.count(None) > 0
    expected_digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in outputs["source_mix"]
    ]
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256) for row in outputs["bpe"]], expected_digests
    )


def test_no_documents(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_table(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

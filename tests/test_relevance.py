import pytest

from footfall.jobs.quarantine import quarantine_logs
from footfall.jobs.relevance import read_report, score_segment_domains
from footfall.operators import relevance
from footfall.operators.logs import clean_logs
from footfall.sources.schemas import RAW_LOGS_SCHEMA, SEGMENT_SCHEMA
from tests.helpers import assert_same_rows, make_df

COUNTS_SCHEMA = "uid string, domain string, visits bigint"


@pytest.fixture
def paths(tmp_path):
    requests = [
        ("a", "x"),
        ("a", "www.x"),
        ("b", "x"),
        ("a", "y"),
        ("b", "z"),
        ("b", ""),
    ]
    (tmp_path / "logs").write_text(
        "".join(f"{uid}\t1\thttp://{host}/\n" for uid, host in requests)
    )
    (tmp_path / "segment").write_text(
        '{"autousers": ["a", null]}\n{"autousers": null}\n'
    )
    return [str(tmp_path / name) for name in ("logs", "segment", "report")]


def scores(spark, visit_counts, *member_lists):
    members = relevance.extract_segment_members(
        make_df(spark, [(ids,) for ids in member_lists], SEGMENT_SCHEMA)
    )
    traffic = relevance.aggregate_weighted_traffic(
        make_df(spark, visit_counts, COUNTS_SCHEMA), members
    )
    return relevance.with_relevance(traffic)


def test_report_is_single_sorted_file_overwritten_on_rerun(spark, tmp_path, paths):
    score_segment_domains(spark, *paths)
    zero = "0.000000000000000"
    expected = [(1, "x", "0.444444444444444"), (2, "y", "0.333333333333333")]
    assert_same_rows(
        read_report(spark, paths[2]), [*expected, (3, "", zero), (4, "z", zero)]
    )

    score_segment_domains(spark, *paths, limit=2)
    (part_file,) = (tmp_path / "report").glob("part-*")
    assert part_file.read_text() == "x\t0.444444444444444\ny\t0.333333333333333\n"


def test_dry_run_writes_no_output(spark, tmp_path, paths):
    assert score_segment_domains(spark, *paths, save=False).count() == 4
    assert not (tmp_path / "report").exists()


def test_segment_members_are_weighted_by_occurrence_count(spark, as_if_large):
    actual = scores(spark, [("a", "x", 1), ("b", "x", 2)], ["a"], ["a", "absent"], [])
    assert_same_rows(actual, [("x", 2, 4, 0.5)])


def test_relevance_is_null_without_member_visits(spark):
    assert_same_rows(scores(spark, [("b", "x", 2)], ["a"]), [("x", 0, 2, None)])


def test_large_counts_do_not_overflow(spark):
    large_count = 10**12
    actual = scores(spark, [("a", "x", large_count), ("b", "x", large_count)], ["a"])
    assert_same_rows(actual, [("x", large_count, 2 * large_count, 0.5)])


def test_every_log_line_is_kept_or_quarantined_unchanged(spark, tmp_path):
    # Synthetic log lines, intentionally malformed.
    invalid_rows = [
        (None, "1", None, "no_uid"),
        ("", "1", "http://a.test", "no_uid"),
        ("u", "1", "ftp://a.test/%zz", "bad_escape"),
        ("u", "1", "HTTP://a.test:x", "not_http"),
        ("u", "1", "http%3A//a.test:x", "bad_port"),
    ]
    valid_rows = [("-", None, "http://www.a.test")] * 2
    raw_logs = make_df(
        spark, [row[:3] for row in invalid_rows] + valid_rows, RAW_LOGS_SCHEMA
    )
    summary = quarantine_logs(raw_logs, f"{tmp_path}/dropped")

    assert_same_rows(spark.read.parquet(f"{tmp_path}/dropped"), invalid_rows)
    assert_same_rows(clean_logs(raw_logs), [("-", None, "a.test")] * 2)
    single_row_outcomes = [
        (outcome, 1, 1) for outcome in ("bad_escape", "not_http", "bad_port")
    ]
    assert_same_rows(
        summary,
        [("no_uid", 2, 0), ("no_url", 0, 0), ("kept", 2, 1), *single_row_outcomes],
    )

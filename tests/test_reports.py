import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans import metrics
from footfall.plans.catalog import discover_reports, get_report_sql
from footfall.scratch import scratch_scope
from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tests.odd_tables import write_edge_case_tables

REPORTS = discover_reports()
MAIN_JOBS = [
    "rating_histogram",
    "segment_relevance_export",
    "client_mart",
    "event_landing",
    "hourly_metrics_stream",
    "user_features",
]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@scratch_scope()
def check_against_sql(spark, tables, name):
    columns, expected = run_sql(tables, get_report_sql(REPORTS[name]))
    actual_df = REPORTS[name](spark, tables)
    assert expected and actual_df.columns == columns
    assert "Cartesian" not in get_physical_plan(
        actual_df
    ) and "NestedLoop" not in get_physical_plan(actual_df)
    assert_same_rows(actual_df, expected)


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_tables):
    """Run the selected edge-case checks concurrently, since one alone leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if "odd_checks" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(check_against_sql, spark.newSession(), odd_tables, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, report in REPORTS.items() if get_report_sql(report)]
)
def test_report_matches_sql_on_edge_case_tables(odd_checks, name):
    odd_checks[name].result()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_report_matches_sql_on_sample_tables(spark, small_tables, name):
    check_against_sql(spark, small_tables, name)


@pytest.mark.parametrize(
    "name", ["buyer_domain_relevance", "web_category_counts", "web_sessions"]
)
def test_report_matches_sql_without_broadcast_joins(
    spark, as_if_large, odd_tables, name
):
    check_against_sql(spark, odd_tables, name)


def test_backfill_matches_stream_without_late_events(spark, small_tables):
    actual_df = metrics.hourly_metrics_backfill(spark, small_tables)
    _, expected = run_sql(small_tables, metrics.HOURLY_METRICS_STREAM_SQL)
    assert_same_rows(actual_df.drop("message"), expected)
    for row in actual_df.collect():
        fields = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        assert json.loads(fields.pop("message")) == fields


def test_corrections_reconcile_live_metrics_with_backfill(spark, odd_tables):
    live_by_hour, backfill_by_hour = (
        {hourly_row[0]: hourly_row for hourly_row in run_sql(odd_tables, statement)[1]}
        for statement in (
            metrics.HOURLY_METRICS_LATE_SQL,
            metrics.HOURLY_METRICS_STREAM_SQL,
        )
    )
    corrections = metrics.hourly_metrics_corrections(spark, odd_tables).collect()
    assert 0 < len(corrections) < len(backfill_by_hour)
    for row in corrections:
        assert row[2:5] == live_by_hour.get(row.start_ts, (None,) * 6)[2:5] != row[5:8]
        field_names = ("start_ts", "end_ts", "revenue", "visitors", "purchases", "aov")
        live_by_hour[row.start_ts] = tuple(
            map(json.loads(row.message).get, field_names)
        )
    assert_same_rows(live_by_hour.values(), backfill_by_hour.values())


def test_live_hourly_visitor_counts_never_decrease(spark, large_tables):
    updates_df = metrics.hourly_metrics_live_updates(
        spark, large_tables, interval="1 second"
    )
    _, final_rows = run_sql(large_tables, metrics.HOURLY_METRICS_STREAM_SQL)
    visitor_counts = {hourly_row[0]: [] for hourly_row in final_rows}
    for update in updates_df.orderBy("batch_id").collect():
        visitor_counts[update["start_ts"]].append(update["visitors"])

    assert sum(len(set(counts)) >= 3 for counts in visitor_counts.values()) >= 3
    for start_ts, _, _, final_count, *_ in final_rows:
        assert visitor_counts[start_ts] + [final_count] == sorted(
            visitor_counts[start_ts] + [final_count]
        )


@pytest.mark.parametrize(
    ("name", "expression", "occurrences"),
    [
        ("log_cleaning", "regexp_extract_all(", 1),
        ("domain_vocabulary", "ParseUrlEvaluator", 1),
        ("hourly_metrics_backfill", "from_json(", 2),
        ("user_time_features", "url", 0),
        ("rating_histogram_by_film", "user_id", 0),
        ("shop_category_counts", "Exchange", 1),
    ],
)
def test_physical_plans_avoid_redundant_parsing_reads_and_shuffles(
    spark, small_tables, name, expression, occurrences
):
    assert (
        get_physical_plan(REPORTS[name](spark, small_tables)).count(expression)
        == occurrences
    )

"""Test reports on a small synthetic dataset against hand-calculated results.

The input includes ties, nulls and duplicates wherever a report has a rule for handling them.
"""

from datetime import date, datetime, timezone

import pytest

from footfall.functions.times import DAY_MS, HOUR_MS, WEEK_MS, utc_ms
from footfall.plans.catalog import discover_reports
from footfall.sources.schemas import TABLE_SCHEMAS
from footfall.sources.tables import table_path
from tests.helpers import assert_same_rows, make_event, write_table

MONDAY_MS = utc_ms("2024-03-04")
SUNDAY_DATE = date(2024, 3, 3)
MONDAY_DATE = date(2024, 3, 4)


def monday_at_hour(hour):
    return datetime(2024, 3, 4, hour, tzinfo=timezone.utc)


def requests(**domains_by_user):
    return [
        (uid, "0", f"http://{d}/")
        for uid, domains in domains_by_user.items()
        for d in domains
    ]


ROWS_BY_TABLE = {
    # m is listed twice and n once; x and y are not segment members.
    "segment_docs": [(["m", "n", None],), (["m", "absent"],), (None,)],
    "raw_logs": [*requests(m="aab", n="b", x="ac", y="c"), (None, "0", "http://a/")],
    "client_profiles": [
        ("m", "F", 24),
        ("n", "F", 18),
        ("x", "M", 25),
        ("y", "M", None),
    ],
    "domain_cats": [("a", "cars")] * 2
    + [("b", "cars"), ("b", "news"), ("c", None), ("WWW.D ", "news"), (None, "news")],
    "web_logs": [
        ("m", [(MONDAY_MS - WEEK_MS, "http://a"), (MONDAY_MS - HOUR_MS, "http://a")]),
        ("m", [(MONDAY_MS, "http://d")]),
        ("n", [(0, "http://b"), (None, "http://c"), (0, None)]),
        (None, [(0, "http://d"), (0, "http://c"), (0, "http://e")]),
        ("x", []),
    ],
    "shop_visits": [
        ("m", "buy", "Pet beds", "Bed 1", 100, MONDAY_MS - 1),
        ("m", "buy", "PET-BEDS", "bed-1", 100, MONDAY_MS - 1),
        ("m", "view", "Pet beds", "bed 1", 90, MONDAY_MS),
        (None, "buy", "Pet beds", "bed 1", 1000, MONDAY_MS),
        ("x", "buy", "Pet beds", "bed 1", None, MONDAY_MS + DAY_MS),
        ("n", "buy", "Toys", "ball", -5, MONDAY_MS - 1),
        ("x", "view", None, "ball", None, MONDAY_MS),
        ("y", "BUY", "Toys", "ball", 0, None),
    ],
    "shop_topic": [
        (3, 0, monday_at_hour(0), make_event("view", MONDAY_MS, uid="m").encode()),
        (4, 0, monday_at_hour(1), make_event("buy", MONDAY_MS, uid="m").encode()),
        (
            9,
            0,
            monday_at_hour(5),
            make_event("buy", MONDAY_MS + 1, uid="m", item="y").encode(),
        ),
        (6, 1, monday_at_hour(2), None),
    ],
    "film_ratings": [
        ("1", "10", "5", "9"),
        ("1", "10", "1", "10"),
        ("2", "10", "3", "5"),
        ("2", "10", "5", "5"),
        ("1", "9", "3", "1"),
        ("1", "9", "5", "n/a"),
        *[("2", "9", "3", None)] * 2,
        (None, "9", "4.5", "1"),
        ("1", "8", "", "1"),
        ("1", None, "2", "1"),
    ],
}


def compute_expected_affinities():
    """Compute affinity scores where x shares domain a with member m and domain c with y."""
    x = y = 0.0
    for _ in range(10):
        x, y = ((1 + x) / 2 + (x + y) / 2) / 2, (x + y) / 2
    return [("m", True, 1.0), ("n", True, 1.0), ("x", False, x), ("y", False, y)]


EXPECTED = {
    "rating_histogram_by_film": [("10", 1, 0, 1, 0, 2, 0), ("9", 0, 0, 3, 0, 1, 1)],
    "film_ranking": [("10", 2, 3.0, 3.0, 1), ("9", 2, 3.0, 3.0, 2)],
    "demographic_domain_relevance": [
        ("F", "18-24", 1, "b", 2, 4 / 8),
        ("F", "18-24", 2, "a", 2, 4 / 12),
        ("M", "25-34", 1, "c", 1, 1 / 4),
        ("M", "25-34", 2, "a", 1, 1 / 6),
    ],
    "buyer_domain_relevance": [
        ("pet_beds", 1, "a", 3, 9 / 15),
        ("pet_beds", 2, "b", 1, 1 / 10),
        ("pet_beds", 3, "c", 1, 1 / 10),
        ("toys", 1, "b", 1, 1 / 2),
    ],
    "segment_category_relevance": [
        ("cars", 5, 4, 16 / 30, (4 / 6) / (5 / 7)),
        ("news", 2, 2, 4 / 12, (2 / 6) / (2 / 7)),
    ],
    "segment_lookalike_users": [("x", 2, 16 / 35 / 2), ("y", 1, 0.0)],
    "segment_affinity_spread": compute_expected_affinities(),
    "segment_reach_plan": [(1, "b", 2, 2, 2, 1.0)],
    "uid_source_overlap": [
        (True, True, True, True, True, True, 1),
        (True, True, True, True, True, False, 1),
        (True, False, True, False, True, False, 2),
        (False, True, False, False, False, False, 1),
    ],
    "uncategorized_domains": [
        ("c", 2, 1, 1, 0.4),
        ("d", 2, 1, 2, 0.8),
        ("e", 1, 0, 3, 1.0),
    ],
    "web_shop_affinity": [
        ("cars", "pet_beds", 1, 2, 1, 1.0),
        ("cars", "toys", 1, 2, 1, 1.0),
        ("news", "toys", 1, 1, 1, 2.0),
    ],
    "daily_category_revenue": [
        (SUNDAY_DATE, "pet_beds", 0, 2, 1, 200, 100.0, 200),
        (MONDAY_DATE, "pet_beds", 1, 1, 0, 1000, 1000.0, 1200),
        (date(2024, 3, 5), "pet_beds", 0, 1, 1, 0, 0.0, 1200),
        (SUNDAY_DATE, "toys", 0, 1, 1, -5, -5.0, -5),
        (MONDAY_DATE, "(none)", 1, 0, 0, 0, None, 0),
    ],
    "weekly_retention": [
        (date(2024, 2, 26), 0, 2, 2, 1.0),
        (date(2024, 2, 26), 1, 1, 0, 0.5),
        (MONDAY_DATE, 0, 1, 1, 1.0),
    ],
    "category_lookup_faults": [
        ("a", "repeated", 2),
        ("b", "conflicting", 1),
        ("c", "no_category", 2),
        ("WWW.D ", "misspelled", 2),
    ],
    "topic_offset_gaps": [(0, 5, 4, monday_at_hour(1), monday_at_hour(5))],
    "item_price_outliers": [("bed_1", 100, 1, 900), ("ball", None, 1, None)],
    "item_price_history": [
        ("bed_1", SUNDAY_DATE, MONDAY_DATE, 100, None, 0, 2),
        ("bed_1", MONDAY_DATE, None, 90, 100, 1, 2),
    ],
    "point_in_time_features": [
        (0, 3, "m", "view", MONDAY_MS, "x", 0, 0, 0, 0, 2, 2, 0.0, 0.5),
        (0, 4, "m", "buy", MONDAY_MS, "x", 0, 0, 0, 0, 2, 2, 0.0, 0.5),
        (0, 9, "m", "buy", MONDAY_MS + 1, "y", 1, 1, 0, 0, 3, 2, 0.0, 1 / 3),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in ROWS_BY_TABLE.items():
        write_table(table_path(data_dir, table_name), rows, TABLE_SCHEMAS[table_name])
    return lambda report_name: discover_reports()[report_name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_rollup_counts_duplicate_lookup_rows_and_includes_inactive_clients(run):
    expected = [
        ("F", "18-24", 2, 2, 5, 1.0),
        ("F", "(all)", 2, 2, 5, 1.0),
        ("(all)", "18-24", 2, 2, 5, 1.0),
        *[
            (sex, age, 1, 0, 0, 0.0)
            for sex in ("M", "(all)")
            for age in ("25-34", "(unknown)")
        ],
        ("M", "(all)", 2, 0, 0, 0.0),
        ("(all)", "(all)", 4, 2, 5, 0.5),
    ]
    actual_df = (
        run("mart_demographic_rollup")
        .filter("column_name = 'web_cars'")
        .drop("column_name")
    )
    assert_same_rows(actual_df, expected)

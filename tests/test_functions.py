from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.functions import times, urls
from footfall.functions.arrays import to_dense_counts
from footfall.functions.demographics import age_band
from footfall.functions.text import number, slug
from footfall.session import temporary_setting
from tests.helpers import make_df

FULL_URL = object()

# Synthetic URLs, many intentionally malformed, with their expected log, mart and feature domains.
URLS = [
    ("http://www.a.test/x", "a.test", "a.test", "a.test"),
    ("https://WWW.A.test:8080/x", "WWW.A.test", "WWW.A.test", "a.test"),
    ("http://www.www.a.test", "www.a.test", "www.a.test", "a.test"),
    ("http://awww.b.test/", "awww.b.test", "awww.b.test", "ab.test"),
    ("http://www1.a.test", "www1.a.test", "www1.a.test", ".a.test"),
    ("http://a_b.test/x", "a_b.test", "a_b.test", None),
    ("http://a.test/a b", "a.test", "a.test", None),
    ("http://пример.test/", "пример.test", "пример.test", None),
    ("http://a.test/пример", "a.test", "a.test", "a.test"),
    ("http://a.test:xx/", None, FULL_URL, None),
    ("http://a.test:/", "a.test", "a.test", "a.test"),
    ("http://guest@www.a.test:80?x", "a.test", "a.test", "a.test"),
    ("http://guest:1@a.test:x/", None, FULL_URL, None),
    ("http://a.test/go?to=http://me@b.test/", "a.test", "a.test", "a.test"),
    ("http://a.test#top", "a.test", "a.test", "a.test"),
    ("https://[2001:db8::1]:80/", "[2001:db8::1]", "[2001:db8::1]", "[2001:db8::1]"),
    ("http://192.0.2.1", "192.0.2.1", "192.0.2.1", "192.0.2.1"),
    ("http%3A%2F%2Fwww.a.test%2Fx", "a.test", FULL_URL, None),
    ("http%253A%252F%252Fa.test", None, FULL_URL, None),
    ("http%3A%2F%2Fa.test%2F%25zz", "a.test", FULL_URL, None),
    ("http://a+b.test", "a b.test", "a+b.test", None),
    ("http://a.test/%FF", "a.test", "a.test", "a.test"),
    ("http://a.test/100%", None, "a.test", None),
    ("http://a.test/%+1", None, "a.test", None),
    ("http://a.test/" + "x" * 50_000 + "%zz", None, "a.test", None),
    ("HTTP://a.test", None, "a.test", "a.test"),
    ("ftp://a.test", None, "a.test", "a.test"),
    ("file:///saved/page.html", None, "", None),
    ("app://basket", None, FULL_URL, "basket"),
    ("about:blank", None, FULL_URL, None),
    ("//a.test/x", None, FULL_URL, None),
    ("www.a.test/x", None, FULL_URL, None),
    ("", None, "", None),
    (None, None, None, None),
]


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def foreign_session(spark, request):
    """Run with ANSI mode on and off in a non-UTC time zone; neither may affect results."""
    with (
        temporary_setting(spark, "spark.sql.ansi.enabled", request.param),
        temporary_setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"),
    ):
        yield


def assert_column_function(spark, column_fn, data_type, expected):
    df = make_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


@pytest.mark.parametrize(
    ("rule", "position"),
    [(urls.log_domain, 1), (urls.mart_domain, 2), (urls.feature_domain, 3)],
)
def test_domain_extraction_rules(spark, rule, position):
    expected = {
        case[0]: case[0] if case[position] is FULL_URL else case[position]
        for case in URLS
    }
    assert_column_function(spark, rule, "string", expected)


def test_feature_domain_can_strip_only_leading_www(spark):
    expected = {"http://WWW.a.test": "a.test", "http://awww.b.test": "awww.b.test"}
    assert_column_function(
        spark,
        lambda url: urls.feature_domain(url, leading_www_only=True),
        "string",
        expected,
    )


def test_slug_changes_only_case_spaces_and_hyphens(spark):
    expected = {
        "Home-and Garden ": "home_and_garden_",
        "ЧАЙ É (4.5)": "чай_é_(4.5)",
        None: None,
    }
    assert_column_function(spark, slug, "string", expected)


def test_number_parses_only_decimal_numbers(spark):
    valid_cases = {"12": 12.0, "-12.50": -12.5, "1e3": 1000.0, ".5": 0.5}
    invalid_cases = dict.fromkeys(
        ["n/a", "1 299,00", "NaN", "Infinity", "12d", "0x1p3", "-", "", None]
    )
    assert_column_function(spark, number, "string", valid_cases | invalid_cases)


def test_age_band_bounds_are_inclusive(spark):
    bands = {
        "<18": (-3, 0, 17),
        "18-24": (18, 24),
        "25-34": (25, 34),
        "35-44": (35, 44),
        "45-54": (45, 54),
        ">=55": (55, 999),
        None: (None,),
    }
    assert_column_function(
        spark,
        age_band,
        "int",
        {age: band for band, ages in bands.items() for age in ages},
    )


def test_epoch_ms_returns_null_for_invalid_or_out_of_range_values(spark):
    expected = {
        "0": 0,
        "-1.5": -2,
        "1.7e12": 1_700_000_000_000,
        "1e300": None,
        "soon": None,
    }
    expected |= {
        str(ms): ms for ms in (1_709_251_200_000_000, times.LIMIT_MS, -times.LIMIT_MS)
    }
    expected |= dict.fromkeys([str(times.LIMIT_MS + 1), str(-(2**63))])
    assert_column_function(spark, times.epoch_ms, "string", expected)


def test_date_parts_use_utc(spark):
    monday_ms = times.utc_ms("2024-03-04")
    timestamps = (monday_ms - 1, monday_ms, -1, None)
    expected_by_fn = {
        times.day_label: ("20240303", "20240304", "19691231", None),
        times.hour_of_day: (23, 0, 23, None),
        times.weekday: (6, 0, 2, None),
        times.hour_start: (monday_ms // 1000 - 3600, monday_ms // 1000, -3600, None),
        times.week_start: (
            date(2024, 2, 26),
            date(2024, 3, 4),
            date(1969, 12, 29),
            None,
        ),
    }
    for column_fn, expected in expected_by_fn.items():
        assert_column_function(
            spark, column_fn, "bigint", dict(zip(timestamps, expected))
        )


def test_to_dense_counts_fills_missing_positions_with_zero(spark):
    df = make_df(
        spark,
        [([],), ([(0, 5), (3, 1)],), ([(1, 2), (2, 7)],)],
        "entries array<struct<position: int, n: bigint>>",
    )
    vectors = [
        row[0] for row in df.select(to_dense_counts(F.col("entries"), 4)).collect()
    ]
    assert vectors == [[0, 0, 0, 0], [5, 0, 0, 1], [0, 2, 7, 0]]

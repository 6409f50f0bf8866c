import pytest

from footfall.jobs.ratings import count_ratings
from footfall.operators import ratings
from footfall.sources.schemas import RATINGS_SCHEMA
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize(
    ("film_id", "expected"),
    [
        ("1", {"1": 0, "2": 0, "3": 1, "4": 0, "5": 2}),
        ("unknown", {"1": 0, "2": 0, "3": 0, "4": 0, "5": 0}),
        (None, {"1": 1, "10": 1, "2": 0, "3": 1, "4": 0, "5": 2}),
    ],
)
def test_histogram_lists_every_rating_in_lexicographic_order(
    spark, tmp_path, film_id, expected
):
    path = tmp_path / "ratings.tsv"
    path.write_text(
        "7\t1\t5\t0\n7\t1\t5\t0\n\t1\t3\t\n8\t2\t1\t0\n8\t01\t10\t0\n9\t1\t\t0\n"
    )
    actual = count_ratings(spark, str(path), film_id)
    assert_same_rows(
        actual,
        [(rating, n, expected[rating]) for n, rating in enumerate(expected, start=1)],
    )


def test_deduplication_keeps_latest_valid_rating(spark):
    rows = [
        ("u", "by_number", "1", "10"),
        ("u", "by_number", "5", "9"),
        ("u", "by_number", "4.5", "11"),
        ("u", "tied", "2", "10"),
        ("u", "tied", "3", "10"),
        ("u", "undated", "5", "n/a"),
        ("u", "undated", "2", "-1"),
        ("v", "undated", "4", None),
        (None, "tied", "1", "1"),
    ]
    deduplicated_df = ratings.deduplicate_ratings(make_df(spark, rows, RATINGS_SCHEMA))
    expected = [
        ("u", "by_number", 1),
        ("u", "tied", 3),
        ("u", "undated", 2),
        ("v", "undated", 4),
    ]
    assert_same_rows(deduplicated_df.drop("rated_at"), expected)
    assert_same_rows(
        ratings.get_latest_rating_per_user(deduplicated_df, min_ratings=2),
        [("u", "by_number", 1)],
    )

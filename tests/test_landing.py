import json

import pytest

from footfall.jobs import landing
from footfall.jobs.landing import summarise_partitions, land_events, merge_events
from footfall.sources.lake import EventLake
from footfall.sources.schemas import TOPIC_RECORDS_SCHEMA
from footfall.sources.topics import ArchivedTopic, OffsetRange
from tests.helpers import (
    AppendableTopic,
    assert_same_rows,
    counted_work,
    make_event,
    make_topic_rows,
    write_table,
)


@pytest.fixture
def source(spark, tmp_path):
    """Return a topic with offsets 0 to 3 in partition 0 and offset 4 in partition 1."""
    topic = AppendableTopic(tmp_path / "topic")
    topic.add(
        make_event("buy", "2024-03-01 23:59:59.999", price=7),
        make_event("view", None),
        make_event("BUY", "2024-03-02"),
        make_event("view", "2024-03-02", uid=None),
    )
    topic.add(make_event("view", "2024-03-03"), partition=1)
    return topic


@pytest.fixture
def lake(tmp_path):
    return tmp_path / "lake"


def list_partition_dirs(lake):
    return sorted(str(path.relative_to(lake)) for path in lake.glob("*/p_date=*"))


def test_output_is_partitioned_by_event_type_and_date(spark, source, lake):
    land_events(spark, source.topic, str(lake))
    assert list_partition_dirs(lake) == [
        "buy/p_date=20240301",
        "view/p_date=20240302",
        "view/p_date=20240303",
        "view/p_date=__HIVE_DEFAULT_PARTITION__",
    ]
    (part_file,) = lake.glob("buy/*/part-*")
    record = json.loads(part_file.read_text())
    assert (record["date"], record["item_price"], record["event_type"]) == (
        "20240301",
        "7",
        "buy",
    )
    assert "p_date" not in record


@pytest.mark.parametrize(
    ("start", "days"),
    [(3, ["20240302"]), ({0: 2, 1: 4}, ["20240302", "20240303"]), ({}, [])],
)
def test_rerun_from_offsets_overwrites_previous_output(
    spark, source, lake, start, days
):
    land_events(spark, source.topic, str(lake))
    land_events(spark, source.topic, str(lake), start)
    assert list_partition_dirs(lake) == [f"view/p_date={day}" for day in days]
    assert EventLake(str(lake)).read(spark).count() == len(days)


def test_both_datasets_stop_at_initial_end_offsets(spark, source, lake, monkeypatch):
    source.add(
        r'{"event_type": "b\u0075y"}', make_event("buy", 0), make_event("view", 0)
    )
    monkeypatch.setattr(
        landing, "offset_spans", lambda records: {0: OffsetRange(0, 5, 5)}
    )
    land_events(spark, source.topic, str(lake))
    assert_same_rows(
        EventLake(str(lake)).read(spark).select("msg_offset"), [(0,), (1,), (3,), (5,)]
    )


def test_resumed_landing_scans_older_files_only_once(spark, tmp_path, lake):
    source = AppendableTopic(tmp_path / "topic")
    source.add(make_event("view", 0), partition=1)
    source.add(*[make_event("view", 0)] * 1000)
    source.add(make_event("view", 0), make_event("buy", 0), arrival="2024-03-02")
    with counted_work(spark) as metrics:
        land_events(spark, source.topic, str(lake), {0: 1001, 1: 1})
    assert 0 < metrics["rows_read"] < 2 * 1000
    assert_same_rows(
        EventLake(str(lake)).read(spark).select("msg_offset"), [(1001,), (1002,)]
    )


@pytest.mark.parametrize("start", [1, 2, 4])
def test_resumed_landing_keeps_duplicates_and_records_with_any_arrival_time(
    spark, tmp_path, lake, start
):
    payload = make_event("view", 0).encode()
    arrival_times = [
        "2024-03-05",
        "1969-12-31 23:59:59.999500",
        "2024-03-09",
        "2024-03-01",
    ]
    rows = [
        make_topic_rows([payload], [offset], arrival=timestamp)[0]
        for offset, timestamp in enumerate(arrival_times)
    ]
    path = write_table(
        tmp_path / "topic.parquet",
        [*rows, (4, 0, None, payload)] * 2,
        TOPIC_RECORDS_SCHEMA,
    )
    land_events(spark, ArchivedTopic(path), str(lake), start)
    expected = [(offset,) for offset in range(start, 5)] * 2
    assert_same_rows(EventLake(str(lake)).read(spark).select("msg_offset"), expected)


def test_keep_other_days_preserves_untouched_partitions(spark, source, lake):
    land_events(spark, source.topic, str(lake))
    land_events(spark, source.topic, str(lake), start=3, keep_other_days=True)
    assert EventLake(str(lake)).read(spark).count() == 4


def test_merge_appends_late_events_once_without_rewriting_files(spark, source, lake):
    merge_events(spark, source.topic, str(lake))
    initial_files = set(lake.rglob("part-*"))
    source.add(
        make_event("buy", "2024-03-01 23:59:59.999", price=7),
        make_event("view", None, uid="v"),
    )
    merge_events(spark, source.topic, str(lake))
    merged_files = set(lake.rglob("part-*"))
    merge_events(spark, source.topic, str(lake))

    assert initial_files < merged_files == set(lake.rglob("part-*"))
    assert len(merged_files - initial_files) == 2
    expected = [
        ("buy", "20240301", 2, 1),
        ("view", "20240302", 1, 0),
        ("view", "20240303", 1, 1),
        ("view", "none", 2, 2),
    ]
    assert_same_rows(summarise_partitions(spark, str(lake)), expected)


def test_missing_lake_path_raises(spark, lake):
    with pytest.raises(FileNotFoundError):
        EventLake(str(lake)).read(spark)

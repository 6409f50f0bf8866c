"""Builders for small synthetic datasets, and assertions that ignore row order."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.times import utc_ms
from footfall.sources import schemas
from footfall.sources.tables import table_path
from footfall.sources.topics import ArchivedTopic

VISITS_SCHEMA = "uid string, ts_ms bigint, domain string"


def make_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(path, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_web_logs(path, user_visits):
    """Write JSON lines from (uid, [(timestamp, url), ...]) pairs."""
    lines = [
        json.dumps(
            {
                "uid": uid,
                "visits": [{"timestamp": ms, "url": url} for ms, url in visits],
            }
        )
        for uid, visits in user_visits
    ]
    Path(path).write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def make_event(event_type, event_time, uid="u", item="x", price=None):
    """Build a JSON event payload; `event_time` is an ISO string, epoch milliseconds or None."""
    timestamp = utc_ms(event_time) if isinstance(event_time, str) else event_time
    fields = (event_type, "c", item, price, uid, timestamp)
    return json.dumps(dict(zip(schemas.EVENT_FIELDS, fields)))


def make_topic_rows(payloads, offsets=None, partition=0, arrival="2024-03-01"):
    arrival = datetime.fromisoformat(arrival).replace(tzinfo=timezone.utc)
    values = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    values_with_offsets = zip(values, offsets or count())
    return [
        (offset, partition, arrival, value) for value, offset in values_with_offsets
    ]


class AppendableTopic:
    """An archived topic that tests can append to, one Parquet file at a time."""

    def __init__(self, folder):
        self._folder = Path(folder)
        self._offsets = count()
        self._files = count()
        self._folder.mkdir(parents=True)
        self.topic = ArchivedTopic(str(folder))

    def add(self, *payloads, **options):
        rows = make_topic_rows(payloads, self._offsets, **options)
        write_table(
            self._folder / f"{next(self._files)}.parquet",
            rows,
            schemas.TOPIC_RECORDS_SCHEMA,
        )
        return self.topic


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_work(spark):
    """Yield a Counter of the block's stages, rows_read and rows_shuffled, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    metrics, prior_job_ids = Counter(), get_job_ids()
    yield metrics
    for stage_id in {
        i
        for job_id in get_job_ids() - prior_job_ids
        for i in tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages ran no tasks, and the status store evicts them first in a long session.
        if not (info := tracker.getStageInfo(stage_id)) or not info.numCompletedTasks:
            continue
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics["stages"] += 1
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(_normalize_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _normalize_rows(rows):
    return map(
        _normalize_value,
        rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows,
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row):
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

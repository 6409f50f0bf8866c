"""Row filters shared by several operators."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, allows predicate pushdown."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def filter_event_types(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types. Matching is case- and whitespace-sensitive."""
    return events.filter(F.col("event_type").isin(*event_types))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse each URL or payload two or three times. A single-row generator prevents the inlining,
    while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode_outer(F.array(name)))

"""Quarantine input records that other jobs would silently drop.

Each run requires a new output directory, so earlier quarantined records are never overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import logs
from footfall.operators.events import find_invalid_records
from footfall.scratch import materialize
from footfall.sources.topics import EARLIEST, StartOffsets, Topic


def quarantine_logs(raw_logs: DataFrame, output_path: str) -> DataFrame:
    """Write log lines dropped by cleaning, with the reason, and summarise outcomes for all lines.

    The logs are parsed once. For valid lines, only the uid and outcome are materialized.
    """
    is_dropped = F.col("outcome") != logs.KEPT
    dropped_line = F.when(is_dropped, F.struct(*raw_logs.columns)).alias("line")
    outcomes = logs.with_cleaning_outcome(raw_logs).select(
        "uid", "outcome", dropped_line
    )
    outcomes = materialize(outcomes, "outcomes")
    outcomes.filter(is_dropped).select("line.*", "outcome").write.parquet(output_path)
    return logs.summarize_outcomes(outcomes)


def quarantine_events(
    spark: SparkSession, topic: Topic, output_path: str, start: StartOffsets = EARLIEST
) -> DataFrame:
    """Write and return invalid topic records with their raw bytes and rejection reason."""
    find_invalid_records(topic.read(spark, start)).write.parquet(output_path)
    return spark.read.parquet(output_path)

"""Landing and matrix job entry points for schedulers that pass parameters via Spark config.

spark.filter.topic_name          topic address
spark.filter.offset              'earliest' (default), a single offset, or per-partition offsets
spark.filter.output_dir_prefix   output directory for the buy and view datasets
spark.users_items.update         '0' for a full rebuild; anything else for an incremental update
spark.users_items.input_dir      event input directory for the matrix job
spark.users_items.output_dir     output directory for the dated snapshots
"""

from pyspark.sql import SparkSession

from footfall.jobs.ingest import ingest
from footfall.jobs.landing import land_events
from footfall.jobs.matrix import FULL, UPDATE, save_matrix
from footfall.sources.addresses import ConnectorOptions, resolve_topic
from footfall.sources.folders import Folder
from footfall.sources.topics import EARLIEST

TOPIC_KEY = "spark.filter.topic_name"
OFFSET_KEY = "spark.filter.offset"
LANDING_OUTPUT_KEY = "spark.filter.output_dir_prefix"
MATRIX_UPDATE_KEY = "spark.users_items.update"
MATRIX_INPUT_KEY = "spark.users_items.input_dir"
MATRIX_OUTPUT_KEY = "spark.users_items.output_dir"


def run_landing(spark: SparkSession, options: ConnectorOptions | None = None) -> None:
    """Land events starting at the configured offset, overwriting both datasets."""
    topic = resolve_topic(spark.conf.get(TOPIC_KEY), options or {})
    land_events(
        spark,
        topic,
        spark.conf.get(LANDING_OUTPUT_KEY),
        spark.conf.get(OFFSET_KEY, EARLIEST),
    )


def run_matrix(spark: SparkSession) -> str | None:
    """Build or update the matrix from the landed events, and return the snapshot date."""
    paths = spark.conf.get(MATRIX_INPUT_KEY), spark.conf.get(MATRIX_OUTPUT_KEY)
    return save_matrix(spark, _get_matrix_mode(spark), *paths)


def run_ingest(
    spark: SparkSession,
    options: ConnectorOptions | None = None,
    run_id: int | None = None,
) -> str | None:
    """Run both jobs on records not yet processed by a completed run; see `ingest`."""
    events_path = spark.conf.get(LANDING_OUTPUT_KEY)
    matrix_path = spark.conf.get(MATRIX_OUTPUT_KEY)
    if (
        Folder(spark, spark.conf.get(MATRIX_INPUT_KEY, events_path)).uri
        != Folder(spark, events_path).uri
    ):
        raise ValueError(
            f"{MATRIX_INPUT_KEY} must name the same folder as {LANDING_OUTPUT_KEY}."
        )
    topic = resolve_topic(spark.conf.get(TOPIC_KEY), options or {})
    start = spark.conf.get(OFFSET_KEY, EARLIEST)
    return ingest(
        spark, topic, events_path, matrix_path, _get_matrix_mode(spark), start, run_id
    )


def _get_matrix_mode(spark: SparkSession) -> str:
    return FULL if spark.conf.get(MATRIX_UPDATE_KEY, "1") == "0" else UPDATE

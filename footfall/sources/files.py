"""I/O helpers for TSV, JSON Lines and Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import schemas

SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Headerless TSV. Whitespace and backslashes are significant, so values are not trimmed and quotes
# are escaped by doubling them.
TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read film ratings with string columns user_id, film_id, rating and ts."""
    return spark.read.schema(schemas.RATINGS_SCHEMA).options(**TSV_OPTIONS).csv(path)


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read page request logs with string columns uid, ts and url."""
    return spark.read.schema(schemas.RAW_LOGS_SCHEMA).options(**TSV_OPTIONS).csv(path)


def stream_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Stream page request logs from `path` and its subdirectories."""
    reader = spark.readStream.schema(schemas.RAW_LOGS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.options(**TSV_OPTIONS).csv(path)


def read_segment(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON documents listing the members of an audience segment."""
    return spark.read.schema(schemas.SEGMENT_SCHEMA).json(path)


def read_web_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read web log documents, each containing a uid and an array of visits."""
    return spark.read.schema(schemas.WEB_LOGS_SCHEMA).json(path)


def stream_web_logs(spark: SparkSession, path: str) -> DataFrame:
    """Stream web log documents from `path` and its subdirectories."""
    return (
        spark.readStream.schema(schemas.WEB_LOGS_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(path)
    )


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write headerless TSV files to a new directory."""
    rows.write.options(**TSV_OPTIONS).csv(path)


def replace_parquet(rows: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at `path` and write a _SUCCESS marker."""
    rows.write.option(SUCCESS_OPTION, True).mode("overwrite").parquet(path)


def write_top_report(sorted_df: DataFrame, limit: int, path: str) -> None:
    """Overwrite `path` with a single TSV file containing the first `limit` rows in order."""
    sorted_df.limit(limit).coalesce(1).write.mode("overwrite").options(
        **TSV_OPTIONS
    ).csv(path)


def read_top_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by `write_top_report`, adding a 1-based `line_no` column."""
    # Files read with multiLine are never split, so the row IDs are consecutive.
    report_df = (
        spark.read.schema(schema).options(**TSV_OPTIONS, multiLine=True).csv(path)
    )
    return report_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), "*"
    )

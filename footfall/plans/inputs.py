"""Helpers that load a data directory's tables in the formats that operators and jobs expect."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import utc_ms
from footfall.jobs.chain import PipelinePaths
from footfall.jobs.mart import MartSources
from footfall.operators import logs
from footfall.operators.events import decode_events
from footfall.operators.relevance import extract_segment_members
from footfall.scratch import create_scratch_path, create_workspace
from footfall.sources.files import write_tsv
from footfall.sources.stores import ParquetTable
from footfall.sources.tables import read_table, table_path
from footfall.sources.topics import ArchivedTopic

# Default cutoff date for reports that split the history into before and after periods.
DEFAULT_CUT = "2024-03-04"


def load_log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid requests from raw_logs."""
    return logs.clean_logs(read_table(spark, data_dir, "raw_logs"))


def load_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened visits from web_logs without parsing their URLs."""
    return logs.flatten_visits(read_table(spark, data_dir, "web_logs"))


def load_mart_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits from web_logs with the domain used as the category lookup's join key."""
    return logs.extract_mart_visits(read_table(spark, data_dir, "web_logs"))


def load_feature_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load visits from web_logs with the domain used to build features."""
    return logs.extract_feature_visits(read_table(spark, data_dir, "web_logs"))


def load_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segment members listed in segment_docs."""
    return extract_segment_members(read_table(spark, data_dir, "segment_docs"))


def topic(data_dir: str) -> ArchivedTopic:
    """Return the archived shop topic."""
    return ArchivedTopic(table_path(data_dir, "shop_topic"))


def split_archived_topic(data_dir: str, *cutoffs: str) -> list[ArchivedTopic]:
    """Split the archived shop topic at the given UTC broker timestamps."""
    return topic(data_dir).split(*map(utc_ms, cutoffs))


def load_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode events from the shop topic."""
    return decode_events(topic(data_dir).read(spark))


def export_as_tsv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table unchanged for a job that reads TSV, and return the output directory."""
    path = create_scratch_path(spark, table_name)
    write_tsv(read_table(spark, data_dir, table_name), path)
    return path


def export_as_json(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table unchanged for a job that reads JSON Lines, and return the output directory."""
    path = create_scratch_path(spark, table_name)
    read_table(spark, data_dir, table_name).write.json(path)
    return path


def prepare_pipeline_paths(spark: SparkSession, data_dir: str) -> PipelinePaths:
    """Export the web logs as JSON and allocate new output paths for the three pipeline stages."""
    workspace = create_workspace(spark, "chain")
    return PipelinePaths(
        web_logs=export_as_json(spark, data_dir, "web_logs"),
        events=f"{workspace}/events",
        matrix=f"{workspace}/matrix",
        features=f"{workspace}/features",
    )


def build_mart_sources(data_dir: str, web_logs_path: str) -> MartSources:
    """Configure the four input sources of the client mart."""
    return MartSources(
        clients=ParquetTable(table_path(data_dir, "client_profiles")),
        shop_visits=ParquetTable(table_path(data_dir, "shop_visits")),
        domain_cats=ParquetTable(table_path(data_dir, "domain_cats")),
        web_logs_path=web_logs_path,
    )

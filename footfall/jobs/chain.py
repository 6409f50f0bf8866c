"""Recurring pipeline that runs the landing, matrix and feature jobs in sequence."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from footfall.jobs.features import WebFeatures, save_features
from footfall.jobs.ingest import ingest
from footfall.jobs.matrix import UPDATE
from footfall.sources.topics import EARLIEST, StartOffsets, Topic


@dataclass(frozen=True)
class PipelinePaths:
    """The web log input path and the output path of each stage."""

    web_logs: str
    events: str
    matrix: str
    features: str


def run_cycle(
    spark: SparkSession,
    topic: Topic,
    paths: PipelinePaths,
    mode: str = UPDATE,
    start: StartOffsets = EARLIEST,
    resume: bool = True,
    web: WebFeatures | None = None,
) -> str | None:
    """Land the topic's new records, build or update the matrix, and rebuild the features.

    Each stage reads the previous stage's output. An update resumes from the last committed offsets,
    and `start` applies only to partitions without one, so a cycle is always safe to rerun. See
    `ingest` for `resume`. If the web logs are unchanged, pass the result of `build_web_features` as
    `web` to reuse it across cycles. Returns the date of the snapshot used for the features, or None
    if there is no snapshot because no dated event has been ingested yet.
    """
    snapshot_date = ingest(
        spark, topic, paths.events, paths.matrix, mode, start, resume=resume
    )
    snapshot_path = f"{paths.matrix}/{snapshot_date}" if snapshot_date else None
    save_features(spark, paths.web_logs, snapshot_path, paths.features, web=web)
    return snapshot_date

"""Streaming model inference on web log documents."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.models.audiences import score_documents
from footfall.sources.files import stream_web_logs
from footfall.streaming.schedule import StreamConfig

SCORE_SCHEMA = "uid string, visits bigint, score double"


def score_document_stream(
    spark: SparkSession,
    web_logs_path: str,
    model_path: str,
    path: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Score each document once with a saved audience model. The job needs no state or shuffle."""
    scores = score_documents(
        PipelineModel.load(model_path), stream_web_logs(spark, web_logs_path)
    )
    return schedule.start(
        spark, scores.writeStream.format("parquet").option("path", path)
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores committed by `score_document_stream`."""
    return spark.read.schema(SCORE_SCHEMA).parquet(path)

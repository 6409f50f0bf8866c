"""Build a report of the domains most relevant to a user segment from raw log files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import relevance
from footfall.operators.logs import clean_logs
from footfall.sources import files


def score_segment_domains(
    spark: SparkSession,
    logs_path: str,
    segment_path: str,
    output_path: str | None = None,
    limit: int = relevance.REPORT_LIMIT,
    save: bool = True,
) -> DataFrame:
    """Score all domains and write the top `limit` to a single TSV file under `output_path`.

    Reruns overwrite the file. Nothing is written if `save` is False. Returns all scores.
    """
    if save and output_path is None:
        raise ValueError("Saving the report needs an output path.")
    visits = clean_logs(files.read_raw_logs(spark, logs_path))
    members = relevance.extract_segment_members(files.read_segment(spark, segment_path))
    scores = relevance.compute_domain_relevance(visits, members)
    if save:
        files.write_top_report(
            relevance.build_relevance_report(scores, limit), limit, output_path
        )
    return scores


def read_report(spark: SparkSession, output_path: str) -> DataFrame:
    """Read a saved report with the columns line_no, url and rel."""
    report = files.read_top_report(spark, output_path, relevance.REPORT_SCHEMA)
    # Requests without a host have an empty domain, which is read back from text files as null.
    return report.fillna({"url": ""})

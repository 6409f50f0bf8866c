"""Command-line interface: one subcommand per job, plus `report` for the built-in reports."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import (
    chain,
    erasure,
    features,
    landing,
    mart,
    matrix,
    quarantine,
    ratings,
    relevance,
    scheduled,
)
from footfall.models import audiences
from footfall.operators.features import VOCABULARY_SIZE
from footfall.operators.logs import extract_feature_visits
from footfall.operators.relevance import REPORT_LIMIT, build_relevance_report
from footfall.plans.catalog import discover_reports
from footfall.session import build_session
from footfall.sources.addresses import (
    resolve_sink,
    resolve_source,
    resolve_target,
    resolve_topic,
)
from footfall.sources.files import read_raw_logs, read_web_logs
from footfall.sources.schemas import SEGMENT_SCHEMA
from footfall.sources.stores import JsonLines
from footfall.sources.topics import EARLIEST
from footfall.streaming import conversions, hourly, items, sessions
from footfall.streaming.landing import land_continuously, pass_on_once
from footfall.streaming.relevance import track_daily_relevance
from footfall.streaming.schedule import BATCH_INTERVAL, StreamConfig
from footfall.streaming.scoring import score_document_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]
CommandFactory = Callable[..., argparse.ArgumentParser]

# Streaming jobs that only require a topic, an output directory and a StreamConfig.
TOPIC_STREAMS = {
    "landing": land_continuously,
    "distinct-events": pass_on_once,
    "matrix-cells": items.track_cells,
    "trending-items": items.track_trending_items,
    "view-to-buy": conversions.match_views_to_buys,
    "sessions": sessions.track_shop_sessions,
    "item-spells": sessions.track_item_spells,
    "unique-visitors": hourly.track_unique_visitors,
}

# Required options shared by several commands, mapped to their help text.
_TOPIC_ARG = {"topic": "kafka://servers/topic, or a folder of archived records"}
_RAW_LOGS_ARG = {"logs": "tab-separated log files"}
_WEB_LOGS_ARG = {"web_logs": "JSON lines of visits per user"}
_SEGMENT_ARG = {"segment": "JSON lists of members"}
_CLIENTS_ARG = {
    "clients": "cassandra://host/keyspace/table, or any other table address"
}
_OUTPUT_ARG = {"output": "folder of the result"}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(build_session(f"footfall {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Clickstream and shop analytics."
    )
    parser.add_argument(
        "--connector-options",
        dest="options",
        type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        default={},
        metavar="FILE",
        help="JSON that maps an address, or a scheme such as jdbc, to connector settings",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, **required_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option, help_text in required_args.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return sub

    _add_batch_commands(add_command)
    _add_stream_commands(add_command)
    _add_report_command(add_command)
    return parser


def _add_batch_commands(add_command: CommandFactory) -> None:
    sub = add_command("ratings", _cmd_ratings, ratings="tab-separated rating files")
    sub.add_argument("--film", help="count only this film")

    sub = add_command("relevance", _cmd_relevance, **_RAW_LOGS_ARG, **_SEGMENT_ARG)
    sub.add_argument("--output", help="folder of the report file")
    sub.add_argument("--limit", type=int, default=REPORT_LIMIT)
    sub.add_argument(
        "--dry-run", action="store_true", help="show the report and save nothing"
    )

    add_command(
        "mart",
        _cmd_mart,
        **_CLIENTS_ARG,
        shop_visits="elasticsearch://host/index, or any other table address",
        categories="jdbc:...#table, or any other table address",
        **_WEB_LOGS_ARG,
        target="jdbc:...#table, or a Parquet folder",
    )

    lake_help = "folder of the buy and view datasets"
    snapshots_help = "folder of the dated snapshots"
    sub = _add_start_argument(
        add_command("land", _cmd_land, **_TOPIC_ARG, output=lake_help)
    )
    sub.add_argument(
        "--mode", choices=("replace", "replace-days", "merge"), default="replace"
    )

    sub = add_command("matrix", _cmd_matrix, input=lake_help, output=snapshots_help)
    sub.add_argument("--mode", choices=matrix.MODES, required=True)
    sub.add_argument(
        "--keep-latest", action="store_true", help="never save under an earlier date"
    )

    sub = add_command("scheduled", _cmd_scheduled)
    sub.add_argument("job", choices=("land", "matrix", "ingest"))

    sub = add_command(
        "features",
        _cmd_features,
        **_WEB_LOGS_ARG,
        snapshot="one dated snapshot",
        **_OUTPUT_ARG,
    )
    sub.add_argument("--vocabulary-size", type=int, default=VOCABULARY_SIZE)
    sub.add_argument(
        "--vocabulary-output", help="also save the domain of each vector position"
    )

    stage_args = {
        "events": lake_help,
        "matrix": snapshots_help,
        "features": "folder of the feature table",
    }
    sub = _add_start_argument(
        add_command("cycle", _cmd_cycle, **_TOPIC_ARG, **_WEB_LOGS_ARG, **stage_args)
    )
    sub.add_argument("--mode", choices=matrix.MODES, required=True)

    sub = add_command("vocabulary", _cmd_vocabulary, **_WEB_LOGS_ARG, **_OUTPUT_ARG)
    sub.add_argument("--size", type=int, default=VOCABULARY_SIZE)
    add_command(
        "vectors",
        _cmd_vectors,
        **_WEB_LOGS_ARG,
        vocabulary="a saved vocabulary",
        **_OUTPUT_ARG,
    )

    add_command(
        "gender-model",
        _cmd_gender_model,
        **_WEB_LOGS_ARG,
        **_CLIENTS_ARG,
        **_OUTPUT_ARG,
    )

    sub = add_command("erase", _cmd_erase, users="text files with one uid per line")
    for store, help_text in {**stage_args, "mart": "folder of the client mart"}.items():
        sub.add_argument(f"--{store}", help=help_text)

    add_command("quarantine-logs", _cmd_quarantine_logs, **_RAW_LOGS_ARG, **_OUTPUT_ARG)
    _add_start_argument(
        add_command(
            "quarantine-events", _cmd_quarantine_events, **_TOPIC_ARG, **_OUTPUT_ARG
        )
    )


def _add_stream_commands(add_command: CommandFactory) -> None:
    def add_stream_command(
        name: str, handler: Command, **required_args: str
    ) -> argparse.ArgumentParser:
        sub = add_command(
            name, handler, **required_args, state="folder for read positions and state"
        )
        sub.add_argument(
            "--interval", default=BATCH_INTERVAL, help="time between batches"
        )
        sub.add_argument(
            "--once", action="store_true", help="take what has arrived, then stop"
        )
        return sub

    target_help = "kafka://servers/topic, or a folder for the messages"
    sub = add_stream_command("metrics", _cmd_metrics, **_TOPIC_ARG, target=target_help)
    sub.add_argument(
        "--lateness", default=hourly.WATERMARK_DELAY, help="how long an hour stays open"
    )
    sub.add_argument(
        "--max-ahead", help="ignore events this far ahead of the broker's time"
    )

    sub = add_stream_command("stream", _cmd_stream, **_TOPIC_ARG, **_OUTPUT_ARG)
    sub.add_argument("job", choices=TOPIC_STREAMS)
    sub.add_argument(
        "--lateness", help="bound the job's state, ignoring events later than this"
    )

    add_stream_command(
        "stream-sales", _cmd_stream_sales, **_TOPIC_ARG, **_CLIENTS_ARG, **_OUTPUT_ARG
    )
    add_stream_command(
        "stream-relevance",
        _cmd_stream_relevance,
        **_RAW_LOGS_ARG,
        **_SEGMENT_ARG,
        **_OUTPUT_ARG,
    )
    add_stream_command(
        "stream-scores",
        _cmd_stream_scores,
        **_WEB_LOGS_ARG,
        model="a saved model",
        **_OUTPUT_ARG,
    )


def _add_report_command(add_command: CommandFactory) -> None:
    sub = add_command("report", _cmd_report, data="folder of <name>.parquet tables")
    sub.add_argument(
        "name", choices=discover_reports(), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--output", help="a new folder for the whole result; else some rows are shown"
    )
    sub.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=lambda assignment: assignment.partition("=")[::2],
        metavar="NAME=TEXT",
        help="a parameter of the report, such as film_id=7 or cut=2024-03-01",
    )


def _add_start_argument(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    help_text = """'earliest', an offset of partition 0, or offsets by partition like {"0": 7, "1": 9}"""
    sub.add_argument("--start", default=EARLIEST, help=help_text)
    return sub


def _build_schedule(args: Arguments) -> StreamConfig:
    return StreamConfig(args.state, None if args.once else args.interval)


def _show(df: DataFrame, limit: int = _MAX_DISPLAY_ROWS) -> None:
    df.show(limit, truncate=60)


def _cmd_ratings(spark: SparkSession, args: Arguments) -> None:
    """Show how often each score was given."""
    _show(ratings.count_ratings(spark, args.ratings, args.film).orderBy("position"))


def _cmd_relevance(spark: SparkSession, args: Arguments) -> None:
    """Find the domains that best characterise a segment."""
    scores = relevance.score_segment_domains(
        spark, args.logs, args.segment, args.output, args.limit, save=not args.dry_run
    )
    if args.dry_run:
        _show(build_relevance_report(scores, args.limit), args.limit)


def _cmd_mart(spark: SparkSession, args: Arguments) -> None:
    """Load the client mart."""
    addresses = (args.clients, args.shop_visits, args.categories)
    tables = [resolve_source(address, args.options) for address in addresses]
    sources = mart.MartSources(*tables, web_logs_path=args.web_logs)
    mart.load_client_mart(spark, sources, resolve_target(args.target, args.options))


def _cmd_land(spark: SparkSession, args: Arguments) -> None:
    """Land the topic's buys and views in day folders."""
    topic = resolve_topic(args.topic, args.options)
    if args.mode == "merge":
        landing.merge_events(spark, topic, args.output, args.start)
    else:
        landing.land_events(
            spark, topic, args.output, args.start, args.mode == "replace-days"
        )


def _cmd_matrix(spark: SparkSession, args: Arguments) -> None:
    """Build or update the user by item matrix."""
    _print_snapshot(
        matrix.save_matrix(spark, args.mode, args.input, args.output, args.keep_latest)
    )


def _cmd_scheduled(spark: SparkSession, args: Arguments) -> None:
    """Run landing, the matrix job or both, with parameters from Spark settings."""
    if args.job == "land":
        scheduled.run_landing(spark, args.options)
    elif args.job == "matrix":
        _print_snapshot(scheduled.run_matrix(spark))
    else:
        _print_snapshot(scheduled.run_ingest(spark, args.options))


def _cmd_gender_model(spark: SparkSession, args: Arguments) -> None:
    """Learn gender from the clients' browsing, and save the model for stream-scores."""
    labels = audiences.build_gender_labels(
        resolve_source(args.clients, args.options).read(spark)
    )
    visits = extract_feature_visits(read_web_logs(spark, args.web_logs))
    audiences.train_and_save_audience_model(visits, labels, args.output)


def _cmd_erase(spark: SparkSession, args: Arguments) -> None:
    """Erase users from the stored events, matrix, features and mart."""
    stores = erasure.UserStores(args.events, args.matrix, args.features, args.mart)
    report = erasure.erase_users(spark, spark.read.text(args.users).toDF("uid"), stores)
    _show(report.filter("users_erased > 0").orderBy("store", "folder"))


def _cmd_features(spark: SparkSession, args: Arguments) -> None:
    """Build the per-user feature table."""
    features.save_features(
        spark,
        args.web_logs,
        args.snapshot,
        args.output,
        args.vocabulary_size,
        args.vocabulary_output,
    )


def _cmd_vocabulary(spark: SparkSession, args: Arguments) -> None:
    """Save the most visited domains as fixed vector positions."""
    visits = extract_feature_visits(read_web_logs(spark, args.web_logs))
    features.save_vocabulary(visits, args.output, args.size)


def _cmd_vectors(spark: SparkSession, args: Arguments) -> None:
    """Count each user's visits over a saved vocabulary."""
    visits = extract_feature_visits(read_web_logs(spark, args.web_logs))
    features.vectorise_with_saved_vocabulary(visits, args.vocabulary).write.parquet(
        args.output
    )


def _cmd_cycle(spark: SparkSession, args: Arguments) -> None:
    """Run landing, matrix and features in turn."""
    paths = chain.PipelinePaths(args.web_logs, args.events, args.matrix, args.features)
    topic = resolve_topic(args.topic, args.options)
    _print_snapshot(chain.run_cycle(spark, topic, paths, args.mode, args.start))


def _print_snapshot(date: str | None) -> None:
    print(
        f"The events are in snapshot {date}."
        if date
        else "No dated events; nothing was saved."
    )


def _cmd_quarantine_logs(spark: SparkSession, args: Arguments) -> None:
    """Set aside the log lines that cleaning drops."""
    _show(quarantine.quarantine_logs(read_raw_logs(spark, args.logs), args.output))


def _cmd_quarantine_events(spark: SparkSession, args: Arguments) -> None:
    """Set aside faulty topic records."""
    topic = resolve_topic(args.topic, args.options)
    invalid_records = quarantine.quarantine_events(
        spark, topic, args.output, args.start
    )
    _show(invalid_records.groupBy("reason").count())


def _cmd_metrics(spark: SparkSession, args: Arguments) -> None:
    """Publish live hourly revenue, visitors, purchases and average order value."""
    topic = resolve_topic(args.topic, args.options)
    sink = resolve_sink(args.target, args.options)
    time_limits = args.lateness, args.max_ahead
    hourly.publish_hourly_metrics(
        spark, topic, sink, _build_schedule(args), *time_limits
    ).awaitTermination()


def _cmd_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the topic."""
    job = TOPIC_STREAMS[args.job]
    topic = resolve_topic(args.topic, args.options)
    if args.lateness and "lateness" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} never drops an event, so it takes no --lateness.")
    job_kwargs = {"lateness": args.lateness} if args.lateness else {}
    job(
        spark, topic, args.output, _build_schedule(args), **job_kwargs
    ).awaitTermination()


def _cmd_stream_sales(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly sales by gender and age band current."""
    topic = resolve_topic(args.topic, args.options)
    clients = resolve_source(args.clients, args.options)
    query = hourly.track_demographic_sales(
        spark, topic, args.output, _build_schedule(args), clients
    )
    query.awaitTermination()


def _cmd_stream_relevance(spark: SparkSession, args: Arguments) -> None:
    """Keep each day's most relevant domains current as log files arrive."""
    segment = JsonLines(args.segment, SEGMENT_SCHEMA)
    query = track_daily_relevance(
        spark, args.logs, segment, args.output, _build_schedule(args)
    )
    query.awaitTermination()


def _cmd_stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score arriving web log documents with a saved audience model."""
    query = score_document_stream(
        spark, args.web_logs, args.model, args.output, _build_schedule(args)
    )
    query.awaitTermination()


def _cmd_report(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made report on a folder of Parquet tables."""
    result = discover_reports()[args.name](spark, args.data, **dict(args.parameters))
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)

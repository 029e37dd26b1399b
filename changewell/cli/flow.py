"""CLI commands for the pipeline stages."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from changewell.cli.arguments import (
    FEED_HELP,
    TOPIC_HELP,
    add_command,
    add_namespace_args,
    add_store_args,
    add_stream_args,
    namespace_from_args,
    store_from_args,
    stream_settings_from_args,
)
from changewell.functions.changes import is_between_dates
from changewell.jobs.feed_to_report import run_pipeline
from changewell.jobs.hourly_report import ReportResult, run_report
from changewell.layouts import HOURLY_COUNTS, RAW_CHANGES, REJECTED_MESSAGES
from changewell.sources import data_folder
from changewell.sources.batch_log import BatchLog
from changewell.sources.catalog import NAMESPACE_TABLES
from changewell.sources.keyed_table import open_table, read_changes
from changewell.sources.topic import EARLIEST, LATEST, subscribe
from changewell.streaming.ingest import IngestCounts, ingest
from changewell.streaming.progress import ProgressLog
from changewell.streaming.relay import relay_feed

_PROGRESS_HELP = "optional: a folder in which to mark every hundredth event"


def add_commands(commands) -> None:
    parser = add_command(commands, "create-tables", _create_tables)
    add_namespace_args(parser)
    parser.add_argument(
        "--load-from",
        metavar="PATH",
        help="a data folder with which to fill the new tables",
    )

    parser = add_command(commands, "relay", _relay)
    add_store_args(parser, "feed", FEED_HELP)
    add_store_args(parser, "topic", TOPIC_HELP)
    add_store_args(parser, "progress", _PROGRESS_HELP)
    add_stream_args(parser)

    parser = add_command(commands, "ingest", _ingest)
    add_store_args(parser, "topic", TOPIC_HELP)
    add_store_args(parser, "table", "the raw table")
    add_namespace_args(
        parser,
        "instead of --table: the folder of a namespace, whose raw table SQL then sees fill",
    )
    add_store_args(parser, "rejects", "the folder for invalid messages")
    add_store_args(parser, "progress", _PROGRESS_HELP)
    add_stream_args(parser)
    parser.add_argument(
        "--start",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="where a new checkpoint begins; default: latest",
    )

    parser = add_command(commands, "report", _report)
    add_store_args(parser, "source", "the raw or the legacy table")
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="the folder to replace with the CSV",
    )
    parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="report on these UTC days only",
    )
    parser.add_argument(
        "--in-parts",
        action="store_true",
        help="write several ordered files in parallel",
    )
    parser.add_argument(
        "--write-aggregates",
        action="store_true",
        help="also upsert into the aggregate table",
    )
    add_store_args(parser, "aggregates", "the aggregate table")

    parser = add_command(commands, "feed-to-report", _feed_to_report)
    add_store_args(parser, "feed", FEED_HELP)
    add_store_args(parser, "topic", TOPIC_HELP)
    add_namespace_args(parser)
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="the folder for saved progress",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="the folder to replace with the CSV",
    )


def _create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the namespace and its raw, legacy and aggregate tables if they do not exist."""
    namespace = namespace_from_args(spark, args)
    namespace.create()
    if args.load_from:
        for layout in NAMESPACE_TABLES:
            namespace.load(layout, data_folder.table(spark, args.load_from, layout))


def _relay(spark: SparkSession, args: Namespace) -> None:
    """Publish the captured feed to the topic, filtering out malformed and canary events."""
    feed = store_from_args(args, "feed")
    topic = store_from_args(args, "topic")
    print(
        f"events sent: {relay_feed(spark, feed, topic, stream_settings_from_args(args), _get_progress_log(spark, args))}"
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert valid events from the topic into the raw table and quarantine invalid messages."""
    if args.tables:
        namespace = namespace_from_args(spark, args)
        namespace.create()
        table = namespace.table(RAW_CHANGES)
    else:
        table = open_table(spark, RAW_CHANGES, store_from_args(args, "table"))
    rejects = BatchLog(spark, REJECTED_MESSAGES, store_from_args(args, "rejects"))
    messages_df = subscribe(
        spark, store_from_args(args, "topic"), args.checkpoint, args.start
    )
    _print_ingest_counts(
        ingest(
            messages_df,
            table,
            rejects,
            stream_settings_from_args(args),
            _get_progress_log(spark, args),
        )
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export total and bot change counts by date, wiki, hour and type as CSV."""
    aggregate_table = (
        open_table(spark, HOURLY_COUNTS, store_from_args(args, "aggregates"))
        if args.write_aggregates
        else None
    )
    changes_df = read_changes(spark, store_from_args(args, "source"))
    if args.days:
        changes_df = changes_df.filter(is_between_dates(*args.days))
    _print_report_counts(
        run_report(
            changes_df, args.output, aggregate_table, single_file=not args.in_parts
        )
    )


def _feed_to_report(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables, relay and ingest new feed events, and export the report."""
    feed = store_from_args(args, "feed")
    topic = store_from_args(args, "topic")
    run = run_pipeline(
        feed, topic, namespace_from_args(spark, args), args.checkpoint, args.output
    )
    print(f"events sent: {run.sent}")
    _print_ingest_counts(run.ingested)
    _print_report_counts(run.reported)


def _get_progress_log(spark: SparkSession, args: Namespace) -> ProgressLog | None:
    return (
        ProgressLog(spark, store_from_args(args, "progress")) if args.progress else None
    )


def _print_ingest_counts(counts: IngestCounts) -> None:
    print(f"events inserted: {counts.inserted}\nmessages skipped: {counts.skipped}")


def _print_report_counts(run: ReportResult) -> None:
    print(
        f"rows read: {run.rows_read}\nrows after cleaning: {run.rows_cleaned}\nreport rows: {run.report_rows}"
    )

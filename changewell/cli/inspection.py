"""Read-only commands."""

from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changewell.cli.arguments import (
    add_command,
    add_namespace_args,
    add_output_args,
    add_store_args,
    deliver,
    namespace_from_args,
    store_from_args,
)
from changewell.layouts import HOURLY_COUNTS, RAW_CHANGES
from changewell.operators import lookups
from changewell.plans.registry import all_plans
from changewell.sources.keyed_table import read_current
from changewell.streaming.progress import ProgressLog


def add_commands(subparsers) -> None:
    count_parser = add_command(subparsers, "count", _count)
    preview_parser = add_command(subparsers, "preview", _preview)
    hour_parser = add_command(subparsers, "lookup-hour", _lookup_hour)
    day_parser = add_command(subparsers, "lookup-day", _lookup_day)
    for parser in (count_parser, preview_parser, hour_parser):
        add_store_args(parser, "table", "the raw table")
    add_store_args(day_parser, "table", "the aggregate table")
    for parser in (hour_parser, day_parser):
        parser.add_argument("--date", required=True, type=date.fromisoformat)
        parser.add_argument("--wiki", required=True)
    hour_parser.add_argument(
        "--hour", required=True, type=int, choices=range(24), metavar="0..23"
    )

    progress_parser = add_command(subparsers, "progress", _show_progress)
    add_store_args(
        progress_parser,
        "progress",
        "the folder that relay or ingest was given for its marks",
    )

    sql_parser = add_command(subparsers, "sql", _run_sql)
    sql_parser.add_argument("statement")
    add_namespace_args(sql_parser)

    query_parser = add_command(subparsers, "query", _run_query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:32}{plan.__doc__}" for name, plan in all_plans().items()
    )
    query_parser.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder that holds <table>.parquet",
    )

    for parser in (
        count_parser,
        preview_parser,
        hour_parser,
        day_parser,
        progress_parser,
        sql_parser,
        query_parser,
    ):
        add_output_args(parser)


def _count(spark: SparkSession, args: Namespace) -> None:
    """Count the stored events."""
    deliver(lookups.count_events(_read_changes(spark, args)), args)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show the key and title of the first ten stored events."""
    deliver(lookups.preview_events(_read_changes(spark, args)), args)


def _lookup_hour(spark: SparkSession, args: Namespace) -> None:
    """List the events for a given date, wiki and hour, newest first."""
    events = lookups.get_events_for_hour(
        _read_changes(spark, args), args.date, args.wiki, args.hour
    )
    deliver(events.orderBy("row_no"), args)


def _lookup_day(spark: SparkSession, args: Namespace) -> None:
    """List the stored hourly counts for a given date and wiki."""
    counts = read_current(spark, HOURLY_COUNTS, store_from_args(args, "table"))
    deliver(
        lookups.get_counts_for_day(counts, args.date, args.wiki).orderBy("row_no"), args
    )


def _show_progress(spark: SparkSession, args: Namespace) -> None:
    """Show the progress log of a relay or ingest job, latest entry first."""
    deliver(
        ProgressLog(spark, store_from_args(args, "progress"))
        .read()
        .orderBy("handled", ascending=False),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the current rows of changes_raw, changes_legacy and stored_hourly_counts."""
    namespace_from_args(spark, args).create_views()
    deliver(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    deliver(all_plans()[args.name](spark, args.data), args)


def _read_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_current(spark, RAW_CHANGES, store_from_args(args, "table"))

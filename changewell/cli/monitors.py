"""Commands for the streaming analyses. Each writes its results to a folder and shows them when it stops."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changewell.cli.arguments import (
    TOPIC_HELP,
    add_command,
    add_output_args,
    add_store_args,
    add_stream_args,
    deliver,
    store_from_args,
    stream_settings_from_args,
)
from changewell.layouts import RAW_CHANGES
from changewell.operators.normalize import deduplicate_event_stream
from changewell.sources.batch_log import BatchLog
from changewell.sources.keyed_table import read_current, stream_rows
from changewell.sources.topic import stream_topic
from changewell.streaming import pages, windows
from changewell.streaming.bursts import BurstMonitor
from changewell.streaming.followups import FollowupMonitor
from changewell.streaming.live_counts import LiveCounts
from changewell.streaming.redeliveries import FORWARDED_MESSAGES, forward_new_versions
from changewell.streaming.runner import append_and_read, upsert_and_read
from changewell.streaming.surges import SurgeRule, SurgeMonitor

_SOURCES = {
    "topic": TOPIC_HELP,
    "changes": "instead of the topic: a raw table, or a folder that receives files of stored events",
}


def add_commands(subparsers) -> None:
    watch_parser = subparsers.add_parser(
        "watch", help="Run a streaming analysis.", description=__doc__
    )
    monitors = watch_parser.add_subparsers(required=True, metavar="MONITOR")
    for name, handler, *sources in (
        ("hourly-counts", _run_hourly_counts, "topic"),
        ("closed-minutes", _run_closed_minutes, "topic"),
        ("new-versions", _run_new_versions, "topic"),
        ("page-state", _run_page_state, "topic"),
        ("surges", _run_surges, "topic"),
        ("sliding-activity", _run_sliding_activity, "topic", "changes"),
        ("bursts", _bursts, "topic", "changes"),
        ("followups", _run_followups, "topic", "changes"),
    ):
        parser = add_command(monitors, name, handler)
        for source in sources:
            add_store_args(parser, source, _SOURCES[source])
        add_store_args(parser, "results", "the folder for the results")
        add_stream_args(parser)
        add_output_args(parser)

    add_store_args(
        monitors.choices["hourly-counts"],
        "seed",
        "on the first run only: a raw table to start the counts from",
    )

    surges_parser = monitors.choices["surges"]
    add_store_args(surges_parser, "history", "the raw table that tells what is usual")
    surges_parser.add_argument(
        "--first-day",
        required=True,
        type=date.fromisoformat,
        help="of the history to use",
    )
    surges_parser.add_argument(
        "--last-day",
        required=True,
        type=date.fromisoformat,
        help="of the history to use",
    )


def _run_hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the hourly counts, handling duplicate, corrected and late events."""
    live_counts = LiveCounts(spark, store_from_args(args, "results"))
    if args.seed:
        live_counts.seed(
            read_current(spark, RAW_CHANGES, store_from_args(args, "seed"))
        )
    live_counts.follow(
        _read_message_stream(spark, args), stream_settings_from_args(args)
    )
    deliver(live_counts.counts.read(), args)


def _run_closed_minutes(spark: SparkSession, args: Namespace) -> None:
    """Append message counts per wiki and one-minute window once the window is an hour old."""
    minute_counts = windows.closed_minutes(_read_message_stream(spark, args))
    deliver(
        append_and_read(
            minute_counts,
            store_from_args(args, "results"),
            stream_settings_from_args(args),
        ),
        args,
    )


def _run_new_versions(spark: SparkSession, args: Namespace) -> None:
    """Forward the topic's messages, dropping unchanged redeliveries."""
    output = BatchLog(spark, FORWARDED_MESSAGES, store_from_args(args, "results"))
    forward_new_versions(
        _read_message_stream(spark, args), output, stream_settings_from_args(args)
    )
    deliver(output.read().drop("msg_value", "digest"), args)


def _run_page_state(spark: SparkSession, args: Namespace) -> None:
    """Track each page's latest known revision and size."""
    state = pages.page_state(_read_message_stream(spark, args))
    deliver(
        upsert_and_read(
            state,
            pages.PAGE_STATE,
            store_from_args(args, "results"),
            stream_settings_from_args(args),
        ),
        args,
    )


def _run_surges(spark: SparkSession, args: Namespace) -> None:
    """Append an alert when a wiki's human activity exceeds three times its baseline."""
    history = read_current(spark, RAW_CHANGES, store_from_args(args, "history"))
    monitor = SurgeMonitor(
        history,
        SurgeRule(args.first_day, args.last_day),
        store_from_args(args, "results"),
    )
    monitor.follow(_read_message_stream(spark, args), stream_settings_from_args(args))
    deliver(monitor.alerts.read(), args)


def _run_sliding_activity(spark: SparkSession, args: Namespace) -> None:
    """Track each wiki's change count and bot share over a one-hour window that slides every fifteen minutes."""
    activity = windows.sliding_activity(_read_change_stream(spark, args))
    results_store = store_from_args(args, "results")
    deliver(
        upsert_and_read(
            activity,
            windows.SLIDING_ACTIVITY,
            results_store,
            stream_settings_from_args(args),
        ),
        args,
    )


def _bursts(spark: SparkSession, args: Namespace) -> None:
    """Track bursts in which several people edit one page in quick succession."""
    monitor = BurstMonitor(spark, store_from_args(args, "results"))
    monitor.follow(_read_change_stream(spark, args), stream_settings_from_args(args))
    deliver(monitor.read(), args)


def _run_followups(spark: SparkSession, args: Namespace) -> None:
    """Join each page creation to edits by other users within a day, and append the pairs."""
    monitor = FollowupMonitor(spark, store_from_args(args, "results"))
    monitor.follow(_read_change_stream(spark, args), stream_settings_from_args(args))
    deliver(monitor.pairs.read(), args)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_topic(spark, store_from_args(args, "topic"))


def _read_change_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.changes:
        return stream_rows(spark, RAW_CHANGES, store_from_args(args, "changes"))
    return deduplicate_event_stream(_read_message_stream(spark, args))

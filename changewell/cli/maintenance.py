"""Commands for table maintenance and for building derived tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from changewell.cli.arguments import (
    FEED_HELP,
    TOPIC_HELP,
    add_command,
    add_store_args,
    store_from_args,
)
from changewell.jobs import backfill, exports, upkeep
from changewell.jobs.migration import REJECTED_LEGACY_ROWS, migrate_legacy
from changewell.layouts import HOURLY_COUNTS, LEGACY_CHANGES, RAW_CHANGES, TableLayout
from changewell.sources.feed import read_frames
from changewell.sources.files import Files
from changewell.sources.keyed_table import FileTable, open_table, read_current
from changewell.sources.topic import read_topic
from changewell.streaming import (
    bursts,
    followups,
    live_counts,
    pages,
    redeliveries,
    surges,
    windows,
)

_KEYED_LAYOUTS = {
    layout.name: layout
    for layout in (
        RAW_CHANGES,
        HOURLY_COUNTS,
        live_counts.COUNTED_EVENTS,
        pages.PAGE_STATE,
        windows.SLIDING_ACTIVITY,
        bursts.PAGE_BURSTS,
        bursts.EDITOR_SLOTS,
        surges.HOURLY_SURGE_COUNTS,
        surges.SEEN_EVENTS,
        followups.PAGE_CHANGES,
        redeliveries.LAST_DIGESTS,
        upkeep.ARCHIVED_CHANGES,
    )
}


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "backfill-topic", _backfill_topic)
    add_store_args(parser, "feed", FEED_HELP)
    add_store_args(parser, "topic", TOPIC_HELP)

    parser = add_command(subparsers, "rebuild", _rebuild)
    add_store_args(parser, "topic", TOPIC_HELP)
    add_store_args(parser, "table", "the new raw table")

    for name, handler in (("compact", _compact), ("copy", _copy)):
        parser = add_command(subparsers, name, handler)
        parser.add_argument(
            "--kind",
            default=RAW_CHANGES.name,
            choices=_KEYED_LAYOUTS,
            metavar="NAME",
            help="one of %(choices)s",
        )
        add_store_args(parser, "table", "the table, by default a raw one")
    add_store_args(parser, "target", "the new table")
    parser.add_argument(
        "--forget-offsets",
        action="store_true",
        help="let a new topic's messages replace any row",
    )

    parser = add_command(subparsers, "repair", _repair)
    add_store_args(parser, "table", "the raw table")
    add_store_args(
        parser, "unreadable", "the table for the keys of rows whose JSON is unreadable"
    )

    parser = add_command(subparsers, "archive", _archive)
    parser.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first UTC date to keep",
    )
    add_store_args(parser, "table", "the raw table")
    add_store_args(parser, "aggregates", "the aggregate table")
    add_store_args(parser, "archive", "the archive")

    parser = add_command(subparsers, "migrate", _migrate)
    add_store_args(parser, "legacy", "the legacy table")
    add_store_args(parser, "table", "the raw table")
    add_store_args(parser, "rejects", "the table for unusable legacy rows")

    for name, handler in (("flatten", _flatten), ("mask", _mask)):
        parser = add_command(subparsers, name, handler)
        add_store_args(parser, "table", "the raw table")
        add_store_args(parser, "target", "the table to replace with the result")


def _backfill_topic(spark: SparkSession, args: Namespace) -> None:
    """Publish historical captures in one batch, to Kafka or to a topic folder that no relay writes to."""
    backfill.backfill_topic(
        read_frames(spark, store_from_args(args, "feed")),
        store_from_args(args, "topic"),
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build a new raw table from the whole topic in one batch."""
    table = open_table(spark, RAW_CHANGES, store_from_args(args, "table"))
    backfill.rebuild_raw_table(read_topic(spark, store_from_args(args, "topic")), table)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the date partitions that have upserts, and list the table's obsolete folders."""
    for folder in _open_existing_table(
        spark, _KEYED_LAYOUTS[args.kind], args
    ).compact():
        print(f"no longer needed: {folder}")


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a table's current rows to a new, plain date-partitioned table that any reader can use."""
    layout = _KEYED_LAYOUTS[args.kind]
    table = _open_existing_table(spark, layout, args)
    snapshot = table.read() if args.forget_offsets else table.read_with_versions()
    open_table(spark, layout, store_from_args(args, "target")).load(snapshot)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Move events to the correct date and hour partitions, and restore corrupted columns from their JSON."""
    unreadable_table = open_table(
        spark, upkeep.UNREADABLE_EVENTS, store_from_args(args, "unreadable")
    )
    print(
        f"rows mended: {upkeep.repair_events(_open_existing_table(spark, RAW_CHANGES, args), unreadable_table)}"
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Save the hourly counts of the events before a cutoff date, and move those events to an archive."""
    counts_table = open_table(spark, HOURLY_COUNTS, store_from_args(args, "aggregates"))
    archive_table = FileTable(
        spark, upkeep.ARCHIVED_CHANGES, store_from_args(args, "archive")
    )
    print(
        f"events archived: {upkeep.archive_events(_open_existing_table(spark, RAW_CHANGES, args), counts_table, archive_table, args.before)}"
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate the legacy table's events to the raw table without creating duplicates."""
    legacy = store_from_args(args, "legacy").read(spark, LEGACY_CHANGES)
    raw_table = open_table(spark, RAW_CHANGES, store_from_args(args, "table"))
    rejects = open_table(spark, REJECTED_LEGACY_ROWS, store_from_args(args, "rejects"))
    print(f"events added: {migrate_legacy(legacy, raw_table, rejects).count()}")


def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Flatten the event fields that exist only in the stored JSON into a typed table."""
    changes = read_current(spark, RAW_CHANGES, store_from_args(args, "table"))
    exports.overwrite_table(
        exports.flatten_events(changes), store_from_args(args, "target")
    )


def _mask(spark: SparkSession, args: Namespace) -> None:
    """Export the events with user identities masked. Set CHANGEWELL_MASKING_SECRET for stable pseudonyms."""
    changes = read_current(spark, RAW_CHANGES, store_from_args(args, "table"))
    masked = exports.mask_changes(changes, exports.get_masking_secret(spark))
    exports.overwrite_table(masked, store_from_args(args, "target"))


def _open_existing_table(
    spark: SparkSession, layout: TableLayout, args: Namespace
) -> FileTable:
    store = store_from_args(args, "table")
    if not store.holds_files or not Files(spark).exists(store.path):
        raise SystemExit("--table must name an existing table of files")
    return FileTable(spark, layout, store)

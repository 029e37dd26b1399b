"""Plans that create, read, migrate, repair and export the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changewell.analytics.table_health import count_events_by_table
from changewell.jobs import exports, upkeep
from changewell.jobs.migration import REJECTED_LEGACY_ROWS, migrate_legacy
from changewell.layouts import HOURLY_COUNTS, LEGACY_CHANGES, RAW_CHANGES
from changewell.operators import lookups
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from changewell.sources.catalog import NAMESPACE_TABLES


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a namespace's three tables, rerun the idempotent creation, and describe the result."""
    namespace = Workspace(spark).new_namespace()
    namespace.create()
    for layout in NAMESPACE_TABLES:
        namespace.load(layout, data_folder.table(spark, data_dir, layout))
    namespace.create()
    return namespace.describe()


def scan_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current rows of the raw table."""
    return data_folder.changes(spark, data_dir)


def count_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return lookups.count_events(data_folder.changes(spark, data_dir))


def preview_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and title of the first ten stored events."""
    return lookups.preview_events(data_folder.changes(spark, data_dir))


def lookup_wiki_hour(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 9),
    wiki: str = "qumawiki",
    hour: int = 22,
) -> DataFrame:
    """Return the events for a given date, wiki and hour, newest first."""
    return lookups.get_events_for_hour(
        data_folder.changes(spark, data_dir), day, wiki, hour
    )


def lookup_wiki_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 2, 27),
    wiki: str = "qumawiki",
) -> DataFrame:
    """Return the stored hourly counts for a given date and wiki."""
    return lookups.get_counts_for_day(
        data_folder.table(spark, data_dir, HOURLY_COUNTS), day, wiki
    )


def migrate_legacy_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy events into a copy of the raw table and return the inserted rows."""
    workspace = Workspace(spark)
    raw_table = workspace.loaded_table(RAW_CHANGES, data_dir)
    legacy = data_folder.table(spark, data_dir, LEGACY_CHANGES)
    return migrate_legacy(legacy, raw_table, workspace.table(REJECTED_LEGACY_ROWS))


def repair_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the raw table using each event's timestamp and JSON, and return the result."""
    workspace = Workspace(spark)
    upkeep.repair_events(
        workspace.loaded_table(RAW_CHANGES, data_dir),
        workspace.table(upkeep.UNREADABLE_EVENTS),
    )
    return workspace.table(RAW_CHANGES).read()


def archive_old_events(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 4)
) -> DataFrame:
    """Aggregate and archive events before ``cutoff``, then return each table's event counts by date and wiki."""
    workspace = Workspace(spark)
    raw_table = workspace.loaded_table(RAW_CHANGES, data_dir)
    counts = workspace.loaded_table(HOURLY_COUNTS, data_dir)
    archive_table = workspace.table(upkeep.ARCHIVED_CHANGES)
    upkeep.archive_events(raw_table, counts, archive_table, cutoff)
    return count_events_by_table(raw_table.read(), archive_table.read(), counts.read())


def flatten_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fields found only in the raw JSON into a typed table, write it and return it."""
    details = exports.flatten_events(data_folder.changes(spark, data_dir))
    return exports.overwrite_table(
        details, Workspace(spark).folder.child("event_details")
    )


def masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events with user identities masked and return the result. See ``exports.get_masking_secret``."""
    masked = exports.mask_changes(
        data_folder.changes(spark, data_dir), exports.get_masking_secret(spark)
    )
    return exports.overwrite_table(
        masked, Workspace(spark).folder.child("masked_changes")
    )

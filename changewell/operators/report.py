"""The hourly report: total and bot change counts per date, wiki, hour and change type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.aggregates import sum_columns
from changewell.functions.changes import event_count_aggs
from changewell.layouts import HOURLY_COUNTS
from changewell.operators.normalize import derive_time_buckets

REPORT_KEY = list(HOURLY_COUNTS.key)
COUNTS = ("total_events", "bot_events")


def adapt_legacy_schema(changes: DataFrame) -> DataFrame:
    """Rename the legacy ``type`` column to ``change_type``. Input with the raw schema is returned unchanged."""
    return (
        changes
        if "change_type" in changes.columns
        else changes.withColumnRenamed("type", "change_type")
    )


def drop_incomplete_rows(changes: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp or wiki, which can only occur in the legacy table."""
    return changes.dropna(subset=["timestamp_event", "wiki"])


def drop_null_group_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any report key column. An empty change type is still a valid key."""
    return df.dropna(subset=REPORT_KEY)


def count_by_report_key(changes: DataFrame) -> DataFrame:
    """Count raw or legacy rows by report key, keeping groups with null keys.

    Both the report and its control counts derive from this aggregate, so they can share one scan.
    """
    return (
        derive_time_buckets(adapt_legacy_schema(changes))
        .groupBy(REPORT_KEY)
        .agg(*event_count_aggs())
    )


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Build the report, omitting empty hours. Dates and hours come from the timestamp, not the stored columns."""
    return drop_null_group_keys(count_by_report_key(drop_incomplete_rows(changes)))


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report ascending by date, wiki, hour and change type, comparing strings by code point."""
    return report.orderBy(REPORT_KEY)


def stage_counts(counts_by_key: DataFrame) -> DataFrame:
    """Return one row of control counts: rows read, rows with a timestamp and a wiki, and report rows."""
    is_complete = F.col("event_date").isNotNull() & F.col("wiki").isNotNull()
    return counts_by_key.agg(
        F.zeroifnull(F.sum("total_events")).alias("rows_read"),
        F.zeroifnull(F.sum(F.when(is_complete, F.col("total_events")))).alias(
            "rows_cleaned"
        ),
        F.count_if(is_complete & F.col("change_type").isNotNull()).alias("report_rows"),
    )


def add_counts(report: DataFrame, other: DataFrame) -> DataFrame:
    """Sum the counts of two reports by report key."""
    return report.unionByName(other).groupBy(REPORT_KEY).agg(*sum_columns(*COUNTS))


def compute_count_deltas(retracted: DataFrame, added: DataFrame) -> DataFrame:
    """Return each group's count deltas when ``added`` events replace ``retracted`` ones, omitting unchanged groups."""
    negated_counts = hourly_counts(retracted).withColumns(
        {name: -F.col(name) for name in COUNTS}
    )
    deltas = add_counts(hourly_counts(added), negated_counts)
    return deltas.filter((F.col("total_events") != 0) | (F.col("bot_events") != 0))


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys where two reports differ, with each side's counts in a struct (null if the key is missing)."""

    def pack_counts(name: str) -> Column:
        return F.struct(*COUNTS).alias(name)

    joined = old.select(*REPORT_KEY, pack_counts("old")).join(
        new.select(*REPORT_KEY, pack_counts("new")), REPORT_KEY, "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new")))

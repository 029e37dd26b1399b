"""Maintenance jobs for a file-backed raw table: repair corrupt rows and archive old ones."""

import operator
from dataclasses import replace
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewell.functions.changes import event_date, event_hour
from changewell.functions.json_values import EVENT, parse_json_strictly
from changewell.functions.times import HOUR
from changewell.layouts import EVENT_KEY, RAW_CHANGES, TableLayout
from changewell.operators.normalize import TEXT_FIELDS
from changewell.operators.report import hourly_counts
from changewell.scratch import checkpointed
from changewell.sources.keyed_table import DELETED, FileTable, KeyedTable

UNREADABLE_EVENTS = TableLayout(
    "unreadable_events", RAW_CHANGES.pick(*EVENT_KEY), key=EVENT_KEY
)

# Events are archived exactly as stored, including incorrect dates.
ARCHIVED_CHANGES = replace(RAW_CHANGES, name="changes_archive", derived=())


def repair_events(table: FileTable, unreadable_table: KeyedTable) -> int:
    """Recompute each event's date and hour, restore its columns from its JSON, and return the repaired row count.

    If an event's JSON is not a single strict object, only its date and hour are corrected, and its key is written to
    ``unreadable_table``. Only date partitions with corrupt rows are rewritten, atomically. The job is idempotent.
    """
    is_readable = EVENT.is_object()
    json_fields = {
        name: EVENT[field].text()
        for name, field in TEXT_FIELDS.items()
        if name not in EVENT_KEY
    }
    json_fields["bot"] = EVENT["bot"].is_truthy()
    expected = {
        name: F.when(is_readable, value).otherwise(F.col(name))
        for name, value in json_fields.items()
    }
    expected |= {"event_date": event_date(), "event_hour": event_hour()}

    def has_mismatch(*names: str) -> Column:
        return reduce(
            operator.or_,
            (~F.col(name).eqNullSafe(F.col("right")[name]) for name in names),
        )

    existing_df = table.read_with_versions()
    checks = F.struct(
        F.struct(*(value.alias(name) for name, value in expected.items())), is_readable
    )
    invalid_df = checkpointed(
        parse_json_strictly(existing_df, "raw_json")
        .select(
            *existing_df.columns, F.inline(F.array(checks)).alias("right", "readable")
        )
        .filter(has_mismatch(*expected) | ~F.col("readable"))
    )
    unreadable_table.upsert(invalid_df.filter(~F.col("readable")))
    repaired_df = invalid_df.filter(has_mismatch(*expected)).withColumns(
        {name: F.col("right")[name] for name in expected}
    )
    tombstones_df = invalid_df.filter(has_mismatch(*RAW_CHANGES.derived)).withColumn(
        DELETED, F.lit(True)
    )
    if count := repaired_df.count():
        table.upsert(repaired_df.unionByName(tombstones_df, allowMissingColumns=True))
        table.fold()
    return count


def archive_events(
    table: FileTable, counts_table: KeyedTable, archive_table: FileTable, cutoff: date
) -> int:
    """Move events before the UTC date ``cutoff`` to ``archive_table`` and upsert their hourly counts.

    The delete from the raw table is atomic and runs last, so an interrupted run is safe to retry. Counts are computed
    from the archive, so a late-arriving event adds to its hourly count instead of overwriting it. Returns the number
    of events moved.
    """
    expired_df = table.read_with_versions().filter(
        F.col("timestamp_event") < datetime.combine(cutoff, time.min, UTC)
    )
    epoch_seconds = F.unix_seconds("timestamp_event")
    count, min_hour_start = expired_df.agg(
        F.count("*"), F.min(epoch_seconds - F.pmod(epoch_seconds, F.lit(HOUR)))
    ).first()
    if count:
        archive_table.upsert(expired_df)
        archive_table.fold()
        archived_df = archive_table.read().filter(
            F.col("timestamp_event") >= F.timestamp_seconds(F.lit(min_hour_start))
        )
        affected_hours = expired_df.select(
            event_date(), "wiki", event_hour()
        ).distinct()
        counts_table.upsert(
            hourly_counts(archived_df).join(
                affected_hours, affected_hours.columns, "left_semi"
            )
        )
        table.upsert(
            expired_df.withColumns(
                {DELETED: F.lit(True), "raw_json": F.lit(None).cast("string")}
            )
        )
    table.fold()
    return count

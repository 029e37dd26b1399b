"""Migration of events from the legacy table to the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import is_bot
from changewell.functions.times import period_start
from changewell.layouts import EVENT_KEY, LEGACY_CHANGES, RAW_CHANGES, TableLayout
from changewell.operators.normalize import derive_time_buckets
from changewell.operators.ranking import first_per_key
from changewell.operators.report import adapt_legacy_schema
from changewell.scratch import checkpointed
from changewell.sources.keyed_table import KeyedTable

REJECTED_LEGACY_ROWS = TableLayout(
    "rejected_legacy_rows",
    {**LEGACY_CHANGES.columns, "reject_reason": "string"},
    key=LEGACY_CHANGES.key,
)

# Legacy ids are surrogate keys generated on insert, so events are matched on these columns instead.
_CONTENT_COLUMNS = (
    "wiki",
    "timestamp_event",
    "title",
    "user_name",
    "change_type",
    "comment",
)


def migrate_legacy(
    legacy_df: DataFrame, raw_table: KeyedTable, rejects: KeyedTable
) -> DataFrame:
    """Insert and return the legacy events missing from the raw table. The migration is idempotent.

    Rows without a valid key are written to ``rejects`` with a reject reason.
    """
    validated_df = legacy_df.withColumn("reject_reason", _reject_reason())
    rejects.upsert(validated_df.filter(F.col("reject_reason").isNotNull()))
    valid_df = to_raw_layout(validated_df.filter(F.col("reject_reason").isNull()))
    missing_df = checkpointed(find_missing_events(valid_df, raw_table.read()))
    raw_table.upsert(missing_df)
    return missing_df


def to_raw_layout(legacy_df: DataFrame) -> DataFrame:
    """Convert legacy rows to the raw schema, with whole-second timestamps, the legacy id as event id and null JSON."""
    converted_df = adapt_legacy_schema(legacy_df).withColumns(
        {
            "timestamp_event": period_start("timestamp_event", 1),
            "source_event_id": F.col("id"),
            "bot": is_bot(),
            "raw_json": F.lit(None).cast("string"),
        }
    )
    return derive_time_buckets(converted_df).select(*RAW_CHANGES.columns)


def find_missing_events(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate candidates by content, keeping the smallest id, and drop rows whose content or key already exists."""
    # Use a struct as the join key so that the comparison is null-safe.
    content_key = F.struct(*_CONTENT_COLUMNS).alias("content")
    return (
        first_per_key(
            candidates_df.withColumn("content", content_key),
            ["content"],
            ["source_event_id"],
        )
        .join(existing_df.select(content_key).distinct(), "content", "left_anti")
        .join(existing_df, list(EVENT_KEY), "left_anti")
        .select(*RAW_CHANGES.columns)
    )


def _reject_reason() -> Column:
    is_wiki_missing = F.col("wiki").isNull() | (F.col("wiki") == "")
    return F.when(F.col("timestamp_event").isNull(), "invalid_timestamp").when(
        is_wiki_missing, "missing_wiki"
    )

"""Data quality checks for the stored tables: consistency, schema drift, skew and staleness."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewell.functions.changes import event_date, event_hour
from changewell.functions.json_values import (
    EVENT,
    extract_fields,
    oversized_json,
    parse_json_strictly,
)
from changewell.layouts import EVENT_KEY
from changewell.operators.normalize import TEXT_FIELDS, get_latest_events
from changewell.operators.report import REPORT_KEY, compare_reports, hourly_counts
from changewell.scratch import checkpointed

_SHAPE_STATS_COLUMNS = ("shape", "events", "first_seen", "last_seen")


def find_duplicate_event_ids(changes: DataFrame) -> DataFrame:
    """Find event IDs stored more than once. The primary key allows an ID to repeat across timestamps or wikis."""
    return (
        changes.groupBy("source_event_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("wiki").alias("wikis"),
            F.min("timestamp_event").alias("first_time"),
            F.max("timestamp_event").alias("last_time"),
        )
        .filter("stored_rows > 1")
    )


def find_duplicate_changes(changes: DataFrame) -> DataFrame:
    """Find changes stored under multiple event IDs, matching on the wiki's own change ID in the JSON."""
    return (
        parse_json_strictly(changes, "raw_json")
        .select(*EVENT_KEY, EVENT["id"].integer().alias("change_id"))
        .filter(F.col("change_id").isNotNull())
        .groupBy("wiki", "change_id")
        .agg(
            F.count_distinct("source_event_id").alias("event_ids"),
            F.count("*").alias("stored_rows"),
            F.min("timestamp_event").alias("first_time"),
        )
        .filter("event_ids > 1")
    )


def find_wiki_name_variants(changes: DataFrame) -> DataFrame:
    """Find wiki names that differ from a more common one only in case or surrounding spaces, splitting its counts."""
    variant_window = Window.partitionBy(F.lower(F.trim("wiki"))).orderBy(
        F.desc("events"), "wiki"
    )
    return (
        changes.groupBy("wiki")
        .agg(F.count("*").alias("events"))
        .withColumns(
            {
                "usual_wiki": F.first("wiki").over(variant_window),
                "usual_events": F.first("events").over(variant_window),
            }
        )
        .filter("wiki != usual_wiki")
    )


def summarise_label_quality(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Count, per wiki, the reviewed edits that are missing from the table, undecided or have conflicting labels."""
    join_keys = list(EVENT_KEY)
    labels = (
        reviews.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(
            F.bool_or("is_vandalism").alias("any_true"),
            F.bool_and("is_vandalism").alias("all_true"),
        )
    )
    return (
        labels.join(
            changes.select(*join_keys, F.lit(True).alias("stored")), join_keys, "left"
        )
        .groupBy("wiki")
        .agg(
            F.count("*").alias("reviewed_edits"),
            F.count_if(F.col("stored").isNull()).alias("not_stored"),
            F.count_if(F.col("any_true").isNull()).alias("undecided"),
            F.count_if(F.col("any_true") != F.col("all_true")).alias("disputed"),
        )
    )


def row_problems(changes: DataFrame) -> DataFrame:
    """Return a row for each column that is inconsistent with its event's timestamp or JSON, named in ``problem``.

    If ``raw_json`` itself is invalid, the columns derived from it aren't checked.
    """
    is_json_object = EVENT.is_object()
    expected = {name: EVENT[field].text() for name, field in TEXT_FIELDS.items()} | {
        "bot": EVENT["bot"].is_truthy()
    }
    failure_conditions = {
        "event_date": F.col("event_date") != event_date(),
        "event_hour": F.col("event_hour") != event_hour(),
        "raw_json": ~is_json_object,
        **{
            name: ~F.col(name).eqNullSafe(value) & is_json_object
            for name, value in expected.items()
        },
    }
    problems = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    exploded = parse_json_strictly(changes, "raw_json").select(
        *EVENT_KEY, F.explode(problems).alias("problem")
    )
    return exploded.filter(F.col("problem").isNotNull())


def profile_json_fields(changes: DataFrame) -> DataFrame:
    """Return each field path and JSON type in the stored events, with its event count and first and last seen times.

    Nested objects are flattened to any depth; arrays are not. Events are first grouped by schema, then one
    sample per schema is flattened, one level of nesting per pass.
    """
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    events = parse_json_strictly(changes, "raw_json").filter(EVENT.is_object())
    schema_samples = checkpointed(
        events.select(
            EVENT.cast("variant").alias("value"),
            oversized_json().alias("oversized"),
            "timestamp_event",
        )
        .groupBy(
            F.sha2(F.coalesce("oversized", F.schema_of_variant("value")), 256).alias(
                "shape"
            )
        )
        .agg(
            F.count("*").alias("events"),
            F.min("timestamp_event").alias("first_seen"),
            F.max("timestamp_event").alias("last_seen"),
            F.any_value("value").alias("value"),
            F.any_value("oversized").alias("oversized"),
        )
    )
    is_within_size_limit = F.col("oversized").isNull()
    levels = [
        _explode_object_members(
            schema_samples.filter(is_within_size_limit).withColumn(
                "field_path", F.lit(None).cast("string")
            )
        )
    ]
    while not (objects := levels[-1].filter(F.col("json_type") == "object")).isEmpty():
        levels.append(_explode_object_members(objects))
    oversized = schema_samples.filter(~is_within_size_limit).select(
        *_SHAPE_STATS_COLUMNS, F.inline(extract_fields(F.col("oversized")))
    )
    # A key containing a dot can produce the same path as a nested key, so deduplicate to avoid double counting.
    fields = (
        reduce(DataFrame.unionByName, levels)
        .drop("value")
        .unionByName(oversized)
        .distinct()
    )
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("events").alias("events"), *time_range_aggs
    )


def _explode_object_members(objects: DataFrame) -> DataFrame:
    """Explode each object in ``value`` into one row per member, with its path and type."""
    members = objects.select(
        *_SHAPE_STATS_COLUMNS,
        "field_path",
        F.explode(F.col("value").cast("map<string, variant>")),
    )
    path = F.concat_ws(".", "field_path", "key").alias("field_path")
    return checkpointed(
        members.select(
            *_SHAPE_STATS_COLUMNS,
            path,
            _json_type(F.col("value")).alias("json_type"),
            "value",
        )
    )


def _json_type(value: Column) -> Column:
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )


def get_largest_partitions(changes: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the largest (date, wiki, hour) partitions by JSON bytes, with their row counts relative to the mean."""
    partition_keys = ["event_date", "wiki", "event_hour"]
    sizes = checkpointed(
        changes.groupBy(partition_keys).agg(
            F.count("*").alias("stored_rows"),
            F.zeroifnull(F.sum(F.octet_length("raw_json"))).alias("json_bytes"),
        )
    )
    sort_order = [F.desc("json_bytes"), *partition_keys]
    mean_rows = sizes.agg(F.avg("stored_rows")).scalar()
    largest = sizes.orderBy(sort_order).limit(top_n)
    return largest.select(
        *partition_keys,
        F.row_number().over(Window.orderBy(sort_order)).alias("size_rank"),
        "stored_rows",
        "json_bytes",
        (F.col("stored_rows") / mean_rows).alias("times_mean"),
    )


def reconcile_stored_counts(stored_counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Find aggregate table mismatches against a recomputed report: ``stale``, ``not_stored`` or ``left_behind``."""
    status = (
        F.when(F.col("old").isNull(), "not_stored")
        .when(F.col("new").isNull(), "left_behind")
        .otherwise("stale")
    )
    return compare_reports(stored_counts, hourly_counts(changes)).select(
        *REPORT_KEY,
        status.alias("status"),
        F.col("old.total_events").alias("stored_total"),
        F.col("old.bot_events").alias("stored_bot"),
        F.col("new.total_events").alias("fresh_total"),
        F.col("new.bot_events").alias("fresh_bot"),
    )


def diff_report_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the groups whose counts differ between two versions of a report; a missing group counts as zero."""
    return compare_reports(before, after).select(
        *REPORT_KEY,
        F.zeroifnull("old.total_events").alias("total_before"),
        F.zeroifnull("old.bot_events").alias("bot_before"),
        F.zeroifnull("new.total_events").alias("total_after"),
        F.zeroifnull("new.bot_events").alias("bot_after"),
    )


def count_events_by_table(
    changes: DataFrame, archived: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Return event counts per UTC date and wiki from the raw, archive and aggregate tables."""

    def to_count_rows(events: DataFrame, count_column: str) -> DataFrame:
        return events.select(event_date(), "wiki", F.lit(1).alias(count_column))

    totals = stored_counts.withColumnsRenamed(
        {"total_events": "counted_events", "bot_events": "counted_bots"}
    )
    count_columns = ["raw_rows", "archived_rows", "counted_events", "counted_bots"]
    return (
        to_count_rows(changes, "raw_rows")
        .unionByName(to_count_rows(archived, "archived_rows"), allowMissingColumns=True)
        .unionByName(totals, allowMissingColumns=True)
        .groupBy("event_date", "wiki")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )


def reconcile_deliveries(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Find events whose latest message is absent from the raw table (``missing``) or doesn't match it (``differs``).

    Each row includes the offset to replay. Only the compared columns are shuffled, and the JSON is never built.
    """
    compare_columns = [
        "title",
        "user_name",
        "change_type",
        "bot",
        "server_name",
        "comment",
    ]
    stored = F.col("stored")
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(stored[name]), name)
            for name in compare_columns
        ),
    )
    return (
        get_latest_events(messages)
        .join(
            changes.select(*EVENT_KEY, F.struct(*compare_columns).alias("stored")),
            list(EVENT_KEY),
            "left",
        )
        .filter(stored.isNull() | (differing_columns != ""))
        .select(
            *EVENT_KEY,
            "msg_offset",
            F.when(stored.isNull(), "missing").otherwise("differs").alias("status"),
            F.when(stored.isNotNull(), differing_columns).alias("differing_columns"),
        )
    )

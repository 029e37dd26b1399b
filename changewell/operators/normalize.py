"""Decode, validate and flatten topic messages into raw table rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import event_date, event_hour
from changewell.functions.event_fields import event_id, event_time
from changewell.functions.json_values import (
    EVENT,
    canonical_json,
    parse_json_strictly,
    with_column_once,
)
from changewell.layouts import ARRIVAL_COLUMNS, EVENT_KEY, RAW_CHANGES
from changewell.operators.ranking import latest_per_key

# Maps each text column in the raw table to its source event field.
TEXT_FIELDS = {
    "wiki": "wiki",
    "title": "title",
    "user_name": "user",
    "change_type": "type",
    "server_name": "server_name",
    "comment": "comment",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the message value into ``payload`` (null if it is not valid UTF-8) and parse it as JSON."""
    decoded = messages.withColumn(
        "payload", F.try_validate_utf8(F.col("msg_value").cast("string"))
    )
    return parse_json_strictly(decoded, "payload")


def parse_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``timestamp_event``, which is null if the event's timestamp is missing or invalid."""
    return with_column_once(parsed, "timestamp_event", event_time())


def validate_events(parsed: DataFrame) -> DataFrame:
    """Add ``timestamp_event`` and ``reject_reason`` (the first failed check, or null for a valid event)."""
    meta = EVENT["meta"]
    has_valid_meta = meta.is_object() | ~meta.is_truthy()
    has_valid_text = reduce(
        operator.and_,
        (EVENT[field].is_text_or_missing() for field in TEXT_FIELDS.values()),
    )
    reason = (
        F.when(EVENT.is_absent(), "invalid_json")
        .when(~EVENT.is_object(), "not_object")
        .when(F.col("timestamp_event").isNull(), "invalid_timestamp")
        .when(~EVENT["wiki"].is_truthy(), "missing_wiki")
        .when(~(has_valid_meta & has_valid_text), "invalid_field")
    )
    return with_column_once(parse_event_time(parsed), "reject_reason", reason)


def is_accepted() -> Column:
    """Return a predicate that matches messages that passed validation."""
    return F.col("reject_reason").isNull()


def derive_time_buckets(events: DataFrame) -> DataFrame:
    """Add or overwrite ``event_date`` and ``event_hour``, derived from ``timestamp_event`` in UTC."""
    return events.withColumns({"event_date": event_date(), "event_hour": event_hour()})


def canonicalize_json(events: DataFrame) -> DataFrame:
    """Add ``raw_json``, the payload with normalized key order, whitespace and escaping."""
    return events.withColumn("raw_json", canonical_json(F.col("payload")))


def assign_event_ids(events: DataFrame) -> DataFrame:
    """Add ``source_event_id``. It doesn't depend on ``raw_json``, so jobs that drop that column never compute it."""
    return events.withColumn("source_event_id", event_id(F.col("payload")))


def coerce_bot_flag(events: DataFrame) -> DataFrame:
    """Add ``bot`` as a non-null boolean based on the source field's truthiness."""
    return events.withColumn("bot", EVENT["bot"].is_truthy())


def normalize_events(validated: DataFrame) -> DataFrame:
    """Add the raw table's columns. Text is copied as is, without trimming or case folding."""
    return (
        validated.withColumns(
            {name: EVENT[field].as_string() for name, field in TEXT_FIELDS.items()}
        )
        .transform(derive_time_buckets)
        .transform(canonicalize_json)
        .transform(assign_event_ids)
        .transform(coerce_bot_flag)
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse every message and add its ``reject_reason``."""
    return validate_events(decode_messages(messages))


def accepted_events(messages: DataFrame) -> DataFrame:
    """Return the valid messages with the raw table's columns added. Duplicates are retained."""
    return normalize_events(validate_messages(messages).filter(is_accepted()))


def get_latest_events(messages: DataFrame) -> DataFrame:
    """Deduplicate a batch of messages by event key, keeping the entire record from the latest delivery."""
    return latest_per_key(
        accepted_events(messages).select(*RAW_CHANGES.columns, *ARRIVAL_COLUMNS),
        EVENT_KEY,
        ARRIVAL_COLUMNS,
    )


def deduplicate_event_stream(messages: DataFrame) -> DataFrame:
    """Deduplicate a message stream by event key and drop ``raw_json``, for monitors that can't retract rows.

    Each event is taken from the first micro-batch that contains it, so later corrections are ignored.
    """
    return (
        accepted_events(messages)
        .select(*RAW_CHANGES.columns)
        .drop("raw_json")
        .dropDuplicates(list(EVENT_KEY))
    )

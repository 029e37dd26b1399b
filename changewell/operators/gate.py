"""Filter the feed before publishing to the topic, dropping only frames that are not real events.

Events are validated for storage downstream, in :mod:`changewell.operators.normalize`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.json_values import EVENT, parse_json_strictly

# The meta.domain value that identifies the feed's test events.
CANARY_DOMAIN = "canary"


def drop_empty_payloads(frames: DataFrame) -> DataFrame:
    """Drop frames with an empty payload, such as keep-alive frames."""
    return frames.filter(~_is_empty())


def drop_malformed_json(frames: DataFrame) -> DataFrame:
    """Parse the payloads and keep those that are exactly one strict JSON value."""
    return parse_json_strictly(frames, "payload").filter(~EVENT.is_absent())


def keep_json_objects(parsed: DataFrame) -> DataFrame:
    """Drop payloads that are valid JSON but not objects: arrays, scalars and null."""
    return parsed.filter(EVENT.is_object())


def drop_canary_events(parsed: DataFrame) -> DataFrame:
    """Drop canary events and events whose ``meta`` is too malformed to check."""
    return parsed.filter(~_has_bad_meta() & ~_is_canary())


def gate(frames: DataFrame) -> DataFrame:
    """Parse the frames and return those eligible for publishing."""
    return (
        frames.transform(drop_empty_payloads)
        .transform(drop_malformed_json)
        .transform(keep_json_objects)
        .transform(drop_canary_events)
    )


def gate_drop_reason() -> Column:
    """Return the reason :func:`gate` drops a parsed frame, or null if the frame passes."""
    return (
        F.when(_is_empty(), "empty_payload")
        .when(EVENT.is_absent(), "malformed_json")
        .when(~EVENT.is_object(), "not_object")
        .when(_has_bad_meta(), "bad_meta")
        .when(_is_canary(), "canary")
    )


def to_messages(frames: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert frames to topic messages plus ``extra_cols``. Payloads are unchanged, preserving fields and precision.

    Each message reuses its frame's position, which preserves feed order without a sort or count.
    """
    return frames.select(
        F.col("capture_id").alias("msg_offset"),
        F.col("frame_no").cast("bigint"),
        F.lit(0).alias("msg_partition"),
        F.current_timestamp().alias("received_at"),
        F.col("payload").cast("binary").alias("msg_value"),
        "frame_id",
        *extra_cols,
    )


def _is_empty() -> Column:
    return F.col("payload") == ""


def _has_bad_meta() -> Column:
    return ~EVENT["meta"].is_object() & ~EVENT["meta"].is_absent()


def _is_canary() -> Column:
    return EVENT["meta"]["domain"].cast("string").eqNullSafe(CANARY_DOMAIN)

"""Delivery quality metrics: dropped, duplicate, late and missing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.aggregates import approx_quantiles, share_of_group_total
from changewell.functions.json_values import (
    EVENT,
    parse_json_strictly,
    with_column_once,
)
from changewell.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_start,
    utc_date,
)
from changewell.layouts import EVENT_KEY
from changewell.operators.frames import FRAME_POSITION
from changewell.operators.gate import gate_drop_reason
from changewell.operators.normalize import (
    accepted_events,
    is_accepted,
    normalize_events,
    validate_events,
    validate_messages,
)
from changewell.operators.ordered import OrderedRows
from changewell.operators.sessions import aggregate_into_slots

# Group upstream offsets into blocks of 2**12 to bound the size of each array that a task sorts.
_OFFSET_BLOCK_BITS = 12


def count_frame_outcomes(frames: DataFrame) -> DataFrame:
    """Count all frames by pipeline outcome.

    The outcome is a gate drop reason, an ingest reject reason, ``overwritten`` (replaced by a later frame),
    ``untyped`` (stored without a change type) or ``reported``.
    """
    validated = validate_events(parse_json_strictly(frames, "payload"))
    events = normalize_events(
        with_column_once(
            validated, "fault", F.coalesce(gate_drop_reason(), "reject_reason")
        )
    )
    # Group valid frames by event key and invalid frames by failure reason alone, in a single pass.
    key_cols = [
        F.when(F.col("fault").isNull(), F.col(name)).alias(name) for name in EVENT_KEY
    ]
    delivery = F.struct(
        *FRAME_POSITION, F.col("change_type").isNotNull().alias("typed")
    )
    groups = (
        events.select("fault", *key_cols, delivery.alias("delivery"))
        .groupBy("fault", *EVENT_KEY)
        .agg(F.count("*").alias("deliveries"), F.max("delivery").alias("last"))
    )
    last_outcome = F.coalesce(
        "fault", F.when(F.col("last.typed"), "reported").otherwise("untyped")
    )
    earlier_outcome = F.coalesce("fault", F.lit("overwritten"))
    counts = F.array(
        F.struct(last_outcome.alias("outcome"), F.lit(1).alias("frames")),
        F.struct(
            earlier_outcome.alias("outcome"), (F.col("deliveries") - 1).alias("frames")
        ),
    )
    return (
        groups.select(F.inline(counts))
        .filter("frames > 0")
        .groupBy("outcome")
        .agg(F.sum("frames").alias("frames"))
    )


def count_hourly_rejects(messages: DataFrame) -> DataFrame:
    """Count rejected messages by arrival hour and reason, with their share of all messages in that hour.

    A spike in the share shows when a producer broke, and ``first_offset`` shows where to start investigating.
    """
    return (
        validate_messages(messages)
        .groupBy(period_start("received_at", HOUR).alias("hour_start"), "reject_reason")
        .agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
        .withColumn("share", share_of_group_total("messages", "hour_start"))
        .filter(~is_accepted())
    )


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Find events delivered more than once. Multiple versions mean that an overwrite changed the payload."""
    digest = F.unhex(F.sha2("raw_json", 256)).alias("digest")
    return (
        accepted_events(messages)
        .select(*EVENT_KEY, "msg_offset", digest)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("digest").alias("versions"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .filter("deliveries > 1")
    )


def arrival_delays(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Summarise the latency of valid messages per arrival date, in seconds from event time to topic arrival.

    Counts are exact. Quantiles have a relative rank error of at most about 1/``accuracy``.
    """
    delay = F.unix_seconds("received_at") - F.unix_seconds("timestamp_event")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        accepted_events(messages)
        .select(utc_date("received_at").alias("received_date"), delay.alias("delay"))
        .groupBy("received_date")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("delay") > HOUR).alias("over_an_hour"),
            *approx_quantiles("delay", quantiles, accuracy),
        )
    )


def find_missing_offset_ranges(changes: DataFrame) -> DataFrame:
    """Find the offset ranges missing from the stored events, per upstream partition."""
    offsets = parse_json_strictly(changes, "raw_json").select(
        EVENT["meta"]["partition"].integer().alias("upstream_partition"),
        EVENT["meta"]["offset"].integer().alias("offset"),
    )
    blocks = (
        offsets.filter("upstream_partition >= 0 AND offset >= 0")
        .groupBy("upstream_partition", F.shiftright("offset", _OFFSET_BLOCK_BITS))
        .agg(F.sort_array(F.collect_set("offset")).alias("seen"))
    )
    # Collapse each block into contiguous ranges, so only the ranges need sorting across blocks.
    starts = F.filter(
        "seen", lambda offset, i: ~(offset - F.get("seen", i - 1)).eqNullSafe(1)
    )
    ends = F.filter(
        "seen", lambda offset, i: ~(F.get("seen", i + 1) - offset).eqNullSafe(1)
    )
    ranges = blocks.select(
        "upstream_partition",
        F.inline(F.arrays_zip(starts, ends)).alias("first", "last"),
    )
    return (
        OrderedRows.of(ranges, ["upstream_partition"], ["first"])
        .with_previous("before", F.col("last"))
        .rows.filter(F.col("first") - F.col("before") > 1)
        .select(
            "upstream_partition",
            (F.col("before") + 1).alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
            (F.col("first") - F.col("before") - 1).alias("missing_events"),
        )
    )


def find_event_gaps(
    changes: DataFrame, longer_than_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find periods with no events in any wiki, which suggest an outage rather than low traffic."""
    slots = aggregate_into_slots(changes, [], longer_than_seconds)
    gap_micros = F.unix_micros("started_at") - F.unix_micros("last_before")
    return (
        OrderedRows.of(slots, [], ["slot"])
        .with_previous("last_before", F.col("ended_at"))
        .rows.filter(gap_micros > longer_than_seconds * MICROS_PER_SECOND)
        .select(
            "last_before",
            F.col("started_at").alias("first_after"),
            F.call_function("div", gap_micros, F.lit(MICROS_PER_SECOND)).alias(
                "silent_seconds"
            ),
        )
    )

"""Plans that run the pipeline up to a given stage, for inspecting that stage's output on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.json_values import EVENT
from changewell.jobs import backfill
from changewell.layouts import LEGACY_CHANGES, RAW_CHANGES, TOPIC_MESSAGES
from changewell.operators import gate, normalize, report
from changewell.operators.frames import FRAME_POSITION
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from changewell.sources.topic import EARLIEST, subscribe
from changewell.streaming.runner import append_and_read

_FRAME_COLUMNS = [*FRAME_POSITION, "payload"]


def drop_empty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames with a non-empty payload."""
    return gate.drop_empty_payloads(data_folder.frames(spark, data_dir)).select(
        _FRAME_COLUMNS
    )


def drop_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames whose payload is a single, strictly valid JSON value."""
    return gate.drop_malformed_json(data_folder.frames(spark, data_dir)).select(
        _FRAME_COLUMNS
    )


def keep_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames whose payload is a JSON object."""
    return gate.keep_json_objects(
        gate.drop_malformed_json(data_folder.frames(spark, data_dir))
    ).select(_FRAME_COLUMNS)


def drop_canary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames that pass all ingestion filters, including the canary filter."""
    return gate.gate(data_folder.frames(spark, data_dir)).select(_FRAME_COLUMNS)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the filtered frames to a topic directory in one batch and read the messages back."""
    topic = Workspace(spark).store(TOPIC_MESSAGES)
    backfill.backfill_topic(data_folder.frames(spark, data_dir), topic)
    text = F.col("msg_value").cast("string").alias("message")
    return topic.read(spark, TOPIC_MESSAGES).select(
        "msg_offset", F.col("frame_no").cast("int"), "msg_partition", text
    )


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return the messages."""
    workspace = Workspace(spark)
    messages = subscribe(
        spark,
        data_folder.locate(data_dir, TOPIC_MESSAGES),
        workspace.settings.checkpoint,
        EARLIEST,
    )
    received = append_and_read(
        messages, workspace.store(TOPIC_MESSAGES), workspace.settings
    )
    return received.select(
        "msg_offset",
        "msg_partition",
        "received_at",
        F.hex("msg_value").alias("value_hex"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message as UTF-8 (null if invalid) and flag whether it is strictly valid JSON."""
    decoded = normalize.decode_messages(data_folder.messages(spark, data_dir))
    return decoded.select(
        "msg_offset", "payload", (~EVENT.is_absent()).alias("is_json")
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time, or null if it is missing or invalid."""
    decoded = normalize.decode_messages(data_folder.messages(spark, data_dir))
    return normalize.parse_event_time(decoded).select("msg_offset", "timestamp_event")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's rejection reason, or null if it is valid."""
    return normalize.validate_messages(data_folder.messages(spark, data_dir)).select(
        "msg_offset", "reject_reason"
    )


def derive_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date and hour buckets of each valid message."""
    return _select_accepted_events(
        spark, data_dir, "timestamp_event", "event_date", "event_hour"
    )


def canonicalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message as canonical JSON."""
    return _select_accepted_events(spark, data_dir, "raw_json")


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ID assigned to each valid message."""
    return _select_accepted_events(spark, data_dir, "source_event_id")


def coerce_bot_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coerced bot flag of each valid message."""
    return _select_accepted_events(spark, data_dir, "bot")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages in the raw table's schema, including duplicates."""
    return _select_accepted_events(spark, data_dir, *RAW_CHANGES.columns)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by key, keeping the latest delivery."""
    return normalize.get_latest_events(data_folder.messages(spark, data_dir)).select(
        "msg_offset", *RAW_CHANGES.columns
    )


def write_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw table from the whole topic in one batch, and read it back."""
    table = Workspace(spark).table(RAW_CHANGES)
    backfill.rebuild_raw_table(data_folder.messages(spark, data_dir), table)
    return table.read()


def rederive_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events' keys, with date and hour recomputed from the timestamp as in the report."""
    return normalize.derive_time_buckets(data_folder.changes(spark, data_dir)).select(
        *RAW_CHANGES.key
    )


def adapt_legacy_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy table with its type column renamed to match the raw table."""
    return report.adapt_legacy_schema(
        data_folder.table(spark, data_dir, LEGACY_CHANGES)
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy rows that have a timestamp and a wiki."""
    return report.drop_incomplete_rows(adapt_legacy_schema(spark, data_dir))


def drop_null_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy rows whose report grouping keys are all non-null, with date and hour added."""
    return report.drop_null_group_keys(
        normalize.derive_time_buckets(drop_incomplete_rows(spark, data_dir))
    )


def count_bot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot changes per report group, returning 0 for groups where no bot flag is true."""
    return report.hourly_counts(data_folder.changes(spark, data_dir)).drop(
        "total_events"
    )


def _select_accepted_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return normalize.accepted_events(data_folder.messages(spark, data_dir)).select(
        "msg_offset", *columns
    )

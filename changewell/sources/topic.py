"""Read and write the topic: a directory of message files, or a Kafka topic if the store's format is ``kafka``."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.event_fields import event_id
from changewell.layouts import ARRIVAL_COLUMNS, TOPIC_MESSAGES
from changewell.operators.normalize import decode_messages
from changewell.operators.skew import has_few_partitions, repartition_across_cores
from changewell.sources.files import Files
from changewell.sources.store import Store

KAFKA = "kafka"
EARLIEST, LATEST = "earliest", "latest"

# Marker file for a topic that stores each published batch in its own subdirectory.
_BATCH_LOG_MARKER = "_in_batches"

# Default limit on Kafka messages per core in a micro-batch. The topic's options can override it.
_BATCH_MESSAGES_PER_CORE = 1_000_000

# Matches Spark's default minimum file split size.
_ROW_GROUP_BYTES = 4 * 2**20


def read_topic(spark: SparkSession, topic: Store) -> DataFrame:
    """Read all messages in the topic."""
    if topic.format == KAFKA:
        return from_kafka_records(
            spark.read.load(format=KAFKA, **_kafka_read_options(spark, topic))
        )
    messages = _with_recursive_lookup(spark, topic).read(spark, TOPIC_MESSAGES)
    return (
        repartition_across_cores(messages, ARRIVAL_COLUMNS)
        if has_few_partitions(messages)
        else messages
    )


def stream_topic(spark: SparkSession, topic: Store) -> DataFrame:
    """Stream the topic's messages, starting from the earliest."""
    if topic.format == KAFKA:
        rate_limit = {
            "maxOffsetsPerTrigger": str(
                _BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
            )
        }
        return from_kafka_records(
            spark.readStream.load(
                format=KAFKA, **(rate_limit | _kafka_read_options(spark, topic))
            )
        )
    topic = _with_recursive_lookup(spark, topic)
    messages = topic.stream(spark, TOPIC_MESSAGES)
    return (
        repartition_across_cores(messages, ARRIVAL_COLUMNS)
        if has_few_partitions(topic.read(spark, TOPIC_MESSAGES))
        else messages
    )


def subscribe(
    spark: SparkSession,
    topic: Store,
    checkpoint: str,
    start: str = LATEST,
    as_of: datetime | None = None,
) -> DataFrame:
    """Stream the topic for the consumer whose progress is saved in ``checkpoint``.

    Args:
        start: Starting position for a new consumer: ``earliest``, or ``latest`` to skip the backlog. An existing
            consumer always resumes from its checkpoint.
        as_of: For a file-based topic, end the backlog at the last message received before this timestamp
            instead of at the last available message.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"The start position must be {EARLIEST!r} or {LATEST!r}, not {start!r}"
        )
    if topic.format == KAFKA:
        return stream_topic(spark, topic.with_options(startingOffsets=start))

    backlog_end_offset = Files(spark).remembered(
        f"{checkpoint}/backlog-end.json",
        lambda: _last_offset(spark, topic, as_of) if start == LATEST else None,
    )
    messages = stream_topic(spark, topic)
    return (
        messages
        if backlog_end_offset is None
        else messages.filter(F.col("msg_offset") > backlog_end_offset)
    )


def with_small_row_groups(topic: Store) -> Store:
    """Configure the topic to write small Parquet row groups, so a single-file batch can be parsed in parallel."""
    if topic.format != "parquet" or "parquet.block.size" in topic.options:
        return topic
    return topic.with_options(**{"parquet.block.size": str(_ROW_GROUP_BYTES)})


def publish(messages: DataFrame, topic: Store) -> None:
    """Append a batch of messages to the topic."""
    if topic.format == KAFKA:
        to_kafka_records(messages).write.save(
            format=KAFKA, mode="append", **topic.options
        )
    elif topic.is_stream_output(messages.sparkSession):
        raise ValueError(
            f"A stream writes {topic.path}, and readers would not see files added in another way"
        )
    else:
        with_small_row_groups(topic).write(messages, TOPIC_MESSAGES, "append")


def enable_batch_log(spark: SparkSession, topic: Store) -> None:
    """Prepare a topic for :func:`publish_once`."""
    if topic.format != KAFKA and not has_batch_log(spark, topic):
        if topic.is_stream_output(spark):
            raise ValueError(
                f"A stream writes {topic.path}, and readers would not see files added in another way"
            )
        Files(spark).write_text(topic.child(_BATCH_LOG_MARKER).path)


def has_batch_log(spark: SparkSession, topic: Store) -> bool:
    return Files(spark).has_child(topic.path, _BATCH_LOG_MARKER)


def publish_once(messages: DataFrame, topic: Store, token: str) -> None:
    """Append a batch. For a file-based topic, the write is atomic and idempotent per ``token``."""
    files = Files(messages.sparkSession)
    if topic.format == KAFKA:
        publish(messages, topic)
    elif not files.has_child(topic.path, f"batch-{token}"):
        staging = with_small_row_groups(topic).child(f".draft-{uuid.uuid4().hex}")
        staging.write(messages, TOPIC_MESSAGES, "errorifexists")
        files.rename(staging.path, topic.child(f"batch-{token}").path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.lit(None).cast("bigint").alias("frame_no"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("msg_value"),
        F.lit(None).cast("string").alias("frame_id"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed and partitioned by event id and sorted in arrival order.

    Kafka guarantees ordering only within a partition. The key routes all versions of an event to the same one,
    so the highest offset is still its latest version on a multi-partition topic.
    """
    keyed_df = decode_messages(messages).select(
        event_id(F.col("payload")).alias("key"),
        F.col("msg_value").alias("value"),
        *ARRIVAL_COLUMNS,
    )
    return (
        keyed_df.repartition("key")
        .sortWithinPartitions(*ARRIVAL_COLUMNS)
        .select("key", "value")
    )


def _with_recursive_lookup(spark: SparkSession, topic: Store) -> Store:
    return (
        topic.with_options(recursiveFileLookup="true")
        if has_batch_log(spark, topic)
        else topic
    )


def _kafka_read_options(spark: SparkSession, topic: Store) -> dict[str, str]:
    # Without minPartitions, a topic with one partition would be read and parsed by one task.
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {"startingOffsets": EARLIEST, "minPartitions": num_cores, **topic.options}


def _last_offset(
    spark: SparkSession, topic: Store, received_before: datetime | None
) -> int | None:
    messages = _with_recursive_lookup(spark, topic).read(spark, TOPIC_MESSAGES)
    if received_before is not None:
        messages = messages.filter(F.col("received_at") < received_before)
    return messages.agg(F.max("msg_offset")).first()[0]

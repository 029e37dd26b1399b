"""Relay job: validate frames from the captured feed and publish them to the topic."""

import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.json_values import EVENT
from changewell.layouts import TOPIC_MESSAGES
from changewell.operators.frames import extract_payloads, join_lines
from changewell.operators.gate import gate, to_messages
from changewell.scratch import cached
from changewell.sources.feed import TEXT, stream_frames, stream_lines
from changewell.sources.store import Store
from changewell.sources.topic import (
    KAFKA,
    publish_once,
    with_small_row_groups,
    enable_batch_log,
    has_batch_log,
)
from changewell.streaming.progress import ProgressLog, run_with_progress
from changewell.streaming.runner import (
    Handler,
    StreamSettings,
    append_to_folder,
    for_each_batch,
)

log = logging.getLogger(__name__)


def relay_feed(
    spark: SparkSession,
    feed: Store,
    topic: Store,
    settings: StreamSettings,
    progress: ProgressLog | None = None,
) -> int:
    """Relay a stored feed as :func:`relay` does. Text captures are read in splits, so they may be of any size."""
    if feed.format != TEXT:
        return relay(stream_frames(spark, feed), topic, settings, progress)
    return _relay_batches(
        stream_lines(spark, feed), _lines_to_messages, topic, settings, progress
    )


def relay(
    frames: DataFrame,
    topic: Store,
    settings: StreamSettings,
    progress: ProgressLog | None = None,
) -> int:
    """Publish the frames of a stream that pass validation, and return the number sent in this run.

    Delivery to a file-based topic is exactly-once. Delivery to Kafka is at-least-once: a batch may be resent after
    a failure, and the raw table deduplicates it by key.

    Args:
        progress: Optional log that records progress after messages are published.
    """
    if progress or topic.format == KAFKA or has_batch_log(frames.sparkSession, topic):
        return _relay_batches(
            _frames_to_messages(frames),
            lambda batch_df: batch_df,
            topic,
            settings,
            progress,
        )
    messages = to_messages(gate(frames)).observe("relay", F.count("*").alias("sent"))
    return append_to_folder(messages, with_small_row_groups(topic), settings)["sent"]


def _frames_to_messages(frames: DataFrame) -> DataFrame:
    progress_cols = [
        EVENT["title"].text().alias("title"),
        EVENT["type"].text().alias("change_type"),
    ]
    return to_messages(gate(frames), *progress_cols, F.lit(True).alias("is_handled"))


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    return _frames_to_messages(extract_payloads(join_lines(lines)))


def _relay_batches(
    stream: DataFrame,
    build_messages: Callable[[DataFrame], DataFrame],
    topic: Store,
    settings: StreamSettings,
    progress: ProgressLog | None,
) -> int:
    enable_batch_log(stream.sparkSession, topic)
    sent_counts: dict[str, int] = {}

    def run_job(run_settings: StreamSettings, report_progress: Handler) -> Counter[str]:
        def publish_batch(batch_df: DataFrame, token: str) -> None:
            with cached(build_messages(batch_df)) as messages:
                publish_once(messages.select(*TOPIC_MESSAGES.columns), topic, token)
                report_progress(messages, token)
                sent_counts[token] = messages.count()
            log.info("relay: %d events sent", sum(sent_counts.values()))

        return for_each_batch(stream, publish_batch, run_settings, stateless=True)

    run_with_progress(run_job, settings, progress)
    return sum(sent_counts.values())

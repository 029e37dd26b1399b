"""Ingest messages from the topic into the raw table."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.layouts import ARRIVAL_COLUMNS, RAW_CHANGES
from changewell.operators.normalize import (
    is_accepted,
    normalize_events,
    validate_messages,
)
from changewell.sources.batch_log import BatchLog
from changewell.sources.keyed_table import KeyedTable
from changewell.streaming.progress import ProgressLog, run_with_progress
from changewell.streaming.runner import Handler, StreamSettings, for_each_batch


@dataclass(frozen=True)
class IngestCounts:
    """Counts of messages stored or rejected in one run. A redelivered event counts as inserted again."""

    inserted: int
    skipped: int


def ingest(
    messages: DataFrame,
    table: KeyedTable,
    rejects: BatchLog,
    settings: StreamSettings,
    progress: ProgressLog | None = None,
) -> IngestCounts:
    """Upsert a stream's valid messages into the raw table, and log invalid ones with their reject reason.

    The job has no state and no watermark: an event is stored under its own date and hour however late it is, and the
    table keeps each event's latest delivery. Every message is parsed once for all outputs. The table is compacted
    at the end of the run.

    Args:
        progress: Optional log that records progress after messages are stored.
    """
    parsed_df = normalize_events(validate_messages(messages)).select(
        *RAW_CHANGES.columns,
        *ARRIVAL_COLUMNS,
        "msg_partition",
        "reject_reason",
        F.when(~is_accepted(), F.col("msg_value")).alias("msg_value"),
    )
    metrics = [
        F.count_if(is_accepted()).alias("inserted"),
        F.count("reject_reason").alias("skipped"),
    ]

    def run_job(run_settings: StreamSettings, report_progress: Handler) -> Counter[str]:
        def write_batch(batch_df: DataFrame, token: str) -> None:
            rejects.append(batch_df.filter(~is_accepted()).hint("rebalance"), token)
            table.upsert(batch_df.filter(is_accepted()), token)
            report_progress(batch_df.withColumn("is_handled", is_accepted()), token)

        return for_each_batch(
            parsed_df.observe("ingest", *metrics),
            write_batch,
            run_settings,
            stateless=True,
        )

    totals = run_with_progress(run_job, settings, progress)
    table.fold()
    return IngestCounts(totals["inserted"], totals["skipped"])


def quarantine(
    messages: DataFrame, rejects: BatchLog, settings: StreamSettings
) -> None:
    """Validate a stream and write only its rejected messages, with their original bytes."""
    rejected_df = (
        validate_messages(messages)
        .filter(~is_accepted())
        .select(*rejects.layout.columns)
    )
    for_each_batch(
        rejected_df,
        lambda batch_df, token: rejects.append(batch_df.hint("rebalance"), token),
        settings,
    )

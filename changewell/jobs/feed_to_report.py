"""The end-to-end pipeline as a single job: feed, topic, raw table, report."""

from dataclasses import dataclass

from changewell.jobs.hourly_report import ReportResult, run_report
from changewell.layouts import RAW_CHANGES, REJECTED_MESSAGES
from changewell.sources.batch_log import BatchLog
from changewell.sources.catalog import Namespace
from changewell.sources.store import Store
from changewell.sources.topic import stream_topic
from changewell.streaming.ingest import IngestCounts, ingest
from changewell.streaming.relay import relay_feed
from changewell.streaming.runner import StreamSettings


@dataclass(frozen=True)
class PipelineResult:
    """Results of the relay, ingest and report stages of one run."""

    sent: int
    ingested: IngestCounts
    reported: ReportResult


def run_pipeline(
    feed: Store,
    topic: Store,
    namespace: Namespace,
    checkpoint_dir: str,
    report_dir: str,
) -> PipelineResult:
    """Relay and ingest the data captured since the last run, then report on the full raw table.

    Missing tables are created first. Rejected messages are written to ``rejected_messages`` in the same namespace.
    """
    spark = namespace.spark
    namespace.create()
    raw_table = namespace.table(RAW_CHANGES)
    rejects = BatchLog(
        spark, REJECTED_MESSAGES, namespace.store.child(REJECTED_MESSAGES.name)
    )

    sent_count = relay_feed(
        spark, feed, topic, StreamSettings(f"{checkpoint_dir}/relay")
    )
    ingest_counts = ingest(
        stream_topic(spark, topic),
        raw_table,
        rejects,
        StreamSettings(f"{checkpoint_dir}/ingest"),
    )
    return PipelineResult(
        sent_count, ingest_counts, run_report(raw_table.read(), report_dir)
    )

"""Test that streaming results are independent of micro-batch boundaries and crash points."""

import re
from collections import defaultdict
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.jobs.feed_to_report import run_pipeline
from changewell.layouts import (
    EVENT_KEY,
    FEED_CAPTURES,
    RAW_CHANGES,
    REJECTED_MESSAGES,
    TOPIC_MESSAGES,
    TableLayout,
)
from changewell.plans.cross_checks import load_statements
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from changewell.sources.feed import stream_frames
from changewell.sources.files import Files
from changewell.sources.store import Store
from changewell.sources.topic import read_topic, stream_topic
from changewell.streaming import pages, windows
from changewell.streaming.bursts import BurstMonitor
from changewell.streaming.followups import FollowupMonitor
from changewell.streaming.ingest import ingest
from changewell.streaming.live_counts import LiveCounts
from changewell.streaming.progress import ProgressLog
from changewell.streaming.redeliveries import FORWARDED_MESSAGES, forward_new_versions
from changewell.streaming.relay import relay
from changewell.streaming.runner import upsert_and_read
from changewell.streaming.surges import SurgeRule, SurgeMonitor
from tests import awkward
from tests.builders import StreamInputFolder
from tests.compare import assert_matches_sql, assert_same_rows

CRASH_MESSAGE = "simulated crash"


class CrashRecoveryHarness:
    """Runs a job over an edge-case table in three batches, restarting it for each batch and after every crash.

    In one batch, the write to each output crashes twice: just before and just after writing its commit marker.
    """

    def __init__(self, folder, awkward_dir, monkeypatch):
        self._folder = folder
        self._awkward_dir = awkward_dir
        self.crashes, self.crashing_batch = 0, 2
        attempts = defaultdict(int)
        original_write_text = Files.write_text

        def write_with_injected_crash(files, path, text=""):
            output_dir = re.sub(r"/after-fold-\d+", "", path.rpartition("/")[0])
            if output_dir.endswith("_batches"):
                attempts[output_dir] += 1
            if attempts[output_dir] != self.crashing_batch:
                original_write_text(files, path, text)
            if attempts[output_dir] in (self.crashing_batch, self.crashing_batch + 1):
                raise RuntimeError(CRASH_MESSAGE)

        monkeypatch.setattr(Files, "write_text", write_with_injected_crash)

    def run(self, layout: TableLayout, job: Callable[[Store], object]):
        """Run the job on each input batch and return the result of the final run."""
        source = StreamInputFolder(self._folder / "inbox", layout)
        rows = awkward.tables()[layout.name]
        batch_size = len(rows) // 3
        for batch in (
            rows[:batch_size],
            rows[batch_size : 2 * batch_size],
            rows[2 * batch_size :],
        ):
            source.deliver(*batch)
            result = self._until_done(lambda: job(source.store))
        return result

    def check(self, actual_df: DataFrame, plan_name: str) -> None:
        assert_matches_sql(actual_df, load_statements()[plan_name], self._awkward_dir)

    def _until_done(self, job: Callable[[], object]):
        while True:
            try:
                return job()
            except (StreamingQueryException, RuntimeError) as exc:
                if CRASH_MESSAGE not in str(exc):
                    raise
                self.crashes += 1


@pytest.fixture
def ordeal(tmp_path, awkward_dir, monkeypatch):
    return CrashRecoveryHarness(tmp_path, awkward_dir, monkeypatch)


@pytest.fixture
def work(spark):
    return Workspace(spark)


def test_ingest_into_preloaded_table_recovers_from_crashes(
    spark, ordeal, work, awkward_dir
):
    raw_table = work.table(RAW_CHANGES)
    reject_log = work.log(REJECTED_MESSAGES)
    raw_table.load(data_folder.changes(spark, awkward_dir))
    ordeal.run(
        TOPIC_MESSAGES,
        lambda topic: ingest(
            stream_topic(spark, topic), raw_table, reject_log, work.settings
        ),
    )
    assert ordeal.crashes == 6
    ordeal.check(raw_table.read(), "resume_ingest_into_raw")
    rejected_df = (
        reject_log.read()
        .withColumn("value_hex", F.hex("msg_value"))
        .drop("frame_no", "msg_value")
    )
    ordeal.check(rejected_df, "quarantine_invalid_messages")


def test_end_to_end_pipeline_recovers_from_crashes(spark, ordeal, work):
    topic = work.store(TOPIC_MESSAGES)
    namespace = work.new_namespace()
    checkpoint = work.settings.checkpoint
    result = ordeal.run(
        FEED_CAPTURES,
        lambda feed: run_pipeline(
            feed, topic, namespace, checkpoint, work.report_folder
        ),
    )
    assert ordeal.crashes == 6
    ordeal.check(result.reported.report, "feed_to_report")
    catalog_df = spark.table(namespace.qualified(RAW_CHANGES)).select(
        *RAW_CHANGES.columns
    )
    assert_same_rows(catalog_df, namespace.table(RAW_CHANGES).read())


def test_relay_progress_survives_restarts(spark, ordeal, work):
    topic = work.store(TOPIC_MESSAGES)
    progress = ProgressLog(spark, work.folder.child("progress"))
    ordeal.run(
        FEED_CAPTURES,
        lambda feed: relay(stream_frames(spark, feed), topic, work.settings, progress),
    )
    progress_df = progress.read().select(
        "handled", "msg_offset", F.col("frame_no").cast("int"), "title", "change_type"
    )
    ordeal.check(
        progress_df.toDF(
            "sent_count", "capture_id", "frame_no", "last_title", "last_type"
        ),
        "relay_progress",
    )
    assert (
        read_topic(spark, topic).count() == progress_df.agg(F.max("handled")).first()[0]
    )


def test_ingest_progress_survives_restarts(spark, ordeal, work):
    raw_table = work.table(RAW_CHANGES)
    reject_log = work.log(REJECTED_MESSAGES)
    progress = ProgressLog(spark, work.folder)
    ordeal.run(
        TOPIC_MESSAGES,
        lambda topic: ingest(
            stream_topic(spark, topic), raw_table, reject_log, work.settings, progress
        ),
    )
    progress_df = progress.read().select("handled", "msg_offset", "skipped")
    ordeal.check(
        progress_df.toDF("inserted_count", "msg_offset", "skipped_count"),
        "ingest_progress",
    )


def test_seeded_live_counts_survive_restarts(spark, ordeal, work, awkward_dir):
    live_counts = LiveCounts(spark, work.folder)
    live_counts.seed(data_folder.changes(spark, awkward_dir))
    ordeal.run(
        TOPIC_MESSAGES,
        lambda topic: live_counts.follow(stream_topic(spark, topic), work.settings),
    )
    ordeal.check(live_counts.counts.read(), "accept_late_events")


def test_redelivery_deduplication_survives_restarts(spark, ordeal, work):
    output_log = work.log(FORWARDED_MESSAGES)
    ordeal.run(
        TOPIC_MESSAGES,
        lambda topic: forward_new_versions(
            stream_topic(spark, topic), output_log, work.settings
        ),
    )
    ordeal.check(
        output_log.read().select("msg_offset", *EVENT_KEY, "version_no"),
        "stream_drop_redeliveries",
    )


@pytest.mark.parametrize("crashing_batch", [1, 2, 3])
def test_surge_alerts_survive_restarts(
    spark, ordeal, work, awkward_dir, crashing_batch
):
    ordeal.crashing_batch = crashing_batch
    rule = SurgeRule(date(2024, 2, 26), date(2024, 3, 10))
    monitor = SurgeMonitor(data_folder.changes(spark, awkward_dir), rule, work.folder)
    ordeal.run(
        TOPIC_MESSAGES,
        lambda topic: monitor.follow(stream_topic(spark, topic), work.settings),
    )
    ordeal.check(monitor.alerts.read(), "stream_surge_alerts")


def test_page_state_survives_restarts(spark, ordeal, work):
    def run_job(topic):
        state_df = pages.page_state(stream_topic(spark, topic))
        return upsert_and_read(
            state_df, pages.PAGE_STATE, work.store(pages.PAGE_STATE), work.settings
        )

    ordeal.check(ordeal.run(TOPIC_MESSAGES, run_job), "stream_page_state")


def test_sliding_activity_survives_restarts(spark, ordeal, work):
    def run_job(source):
        activity_df = windows.sliding_activity(source.stream(spark, RAW_CHANGES))
        return upsert_and_read(
            activity_df,
            windows.SLIDING_ACTIVITY,
            work.store(windows.SLIDING_ACTIVITY),
            work.settings,
        )

    ordeal.check(ordeal.run(RAW_CHANGES, run_job), "stream_sliding_activity")


def test_burst_detection_survives_restarts(spark, ordeal, work):
    monitor = BurstMonitor(spark, work.folder)
    ordeal.run(
        RAW_CHANGES,
        lambda source: monitor.follow(source.stream(spark, RAW_CHANGES), work.settings),
    )
    ordeal.check(monitor.read(), "stream_page_bursts")


def test_new_page_followups_survive_restarts(spark, ordeal, work):
    monitor = FollowupMonitor(spark, work.folder)
    ordeal.run(
        RAW_CHANGES,
        lambda source: monitor.follow(source.stream(spark, RAW_CHANGES), work.settings),
    )
    ordeal.check(monitor.pairs.read(), "stream_new_page_followups")

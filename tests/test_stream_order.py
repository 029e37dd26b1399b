"""Tests for offset-ordered processing regardless of file order, and date partition pruning in micro-batches."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.readwriter import DataFrameReader

from changewell.layouts import (
    FEED_CAPTURES,
    RAW_CHANGES,
    REJECTED_MESSAGES,
    TOPIC_MESSAGES,
)
from changewell.operators.normalize import accepted_events
from changewell.plans.workspace import Workspace
from changewell.sources.feed import stream_frames
from changewell.sources.topic import read_topic, stream_topic
from changewell.streaming import in_order
from changewell.streaming.bursts import BurstRule, BurstMonitor
from changewell.streaming.followups import FollowupMonitor
from changewell.streaming.in_order import OutOfOrderError, for_each_offset_range
from changewell.streaming.ingest import ingest
from changewell.streaming.live_counts import LiveCounts
from changewell.streaming.progress import ProgressLog
from changewell.streaming.redeliveries import FORWARDED_MESSAGES, forward_new_versions
from changewell.streaming.relay import relay
from changewell.streaming.surges import SurgeRule, SurgeMonitor
from tests.builders import (
    StreamInputFolder,
    timestamp_at,
    make_capture,
    make_change,
    changes,
    make_event,
    make_message,
)
from tests.compare import to_sorted_tuples

DAY = 86_400


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def topic(tmp_path):
    return StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES)


def test_offset_ranges_run_in_order_resume_after_interrupt_and_reject_late_offsets(
    spark, topic, work, monkeypatch
):
    processed_ranges = []
    injected_errors = [None, KeyboardInterrupt]

    def process_range(range_df, token):
        if injected_errors and (error := injected_errors.pop(0)):
            raise error
        processed_ranges.append(sorted(row.msg_offset for row in range_df.collect()))

    def run_stream(**overrides):
        for_each_offset_range(
            stream_topic(spark, topic.store),
            process_range,
            replace(work.settings, rows_per_range=2, **overrides),
        )

    topic.deliver(*(make_message(offset, "") for offset in (6, 2, 5)))
    topic.deliver(*(make_message(offset, "") for offset in (4, 1, 3)))
    with pytest.raises(KeyboardInterrupt):
        run_stream()
    run_stream()
    assert processed_ranges == [[1, 2], [3, 4], [5, 6]]

    topic.deliver(make_message(0, ""))
    with pytest.raises(
        OutOfOrderError, match="Offset 0 of partition 0 arrived after 6"
    ):
        run_stream()

    def interrupt(seconds):
        raise KeyboardInterrupt(seconds)

    monkeypatch.setattr(in_order, "sleep", interrupt)
    with pytest.raises(KeyboardInterrupt, match="120"):
        run_stream(accept_disorder=True, interval="2 minutes")
    assert processed_ranges[3:] == [[0]]


def test_deduplicates_in_offset_order_within_each_partition(spark, topic, work):
    other_partition = [
        make_message(offset, make_event(event_id)) | {"msg_partition": 1}
        for offset, event_id in enumerate("bc")
    ]
    topic.deliver(make_message(1, make_event("a")), other_partition[1])
    topic.deliver(make_message(0, make_event("a")), other_partition[0])
    output_log = work.log(FORWARDED_MESSAGES)
    forward_new_versions(stream_topic(spark, topic.store), output_log, work.settings)
    assert to_sorted_tuples(
        output_log.read().select("source_event_id", "msg_offset")
    ) == [("a", 0), ("b", 0), ("c", 1)]


def test_relay_and_ingest_progress_follow_offset_order_not_file_order(
    spark, work, tmp_path
):
    feed = StreamInputFolder(tmp_path / "feed", FEED_CAPTURES)
    topic_store = work.store(TOPIC_MESSAGES)
    ingest_work = Workspace(spark)
    feed.deliver(make_capture(2, make_event("c"), make_event("d")))
    feed.deliver(make_capture(1, make_event("a"), "junk", "{}"))
    relay_progress, ingest_progress = (
        ProgressLog(spark, workspace.folder.child("progress"), every=2)
        for workspace in (work, ingest_work)
    )
    assert (
        relay(
            stream_frames(spark, feed.store),
            topic_store,
            replace(work.settings, rows_per_range=2),
            relay_progress,
        )
        == 4
    )
    assert read_topic(spark, topic_store).count() == 4
    raw_table = ingest_work.table(RAW_CHANGES)
    reject_log = ingest_work.log(REJECTED_MESSAGES)
    ingest(
        stream_topic(spark, topic_store),
        raw_table,
        reject_log,
        ingest_work.settings,
        ingest_progress,
    )
    assert [entry[:4] for entry in to_sorted_tuples(relay_progress.read())] == [
        (2, 0, 1, 3),
        (4, 0, 2, 2),
    ]
    assert [entry[:4] for entry in to_sorted_tuples(ingest_progress.read())] == [
        (2, 1, 2, 1),
        (3, 1, 2, 2),
    ]


def follow_counts(messages, work):
    LiveCounts(messages.sparkSession, work.folder).follow(messages, work.settings)


def follow_versions(messages, work):
    forward_new_versions(messages, work.log(FORWARDED_MESSAGES), work.settings)


def follow_surges(messages, work):
    rule = SurgeRule(date(2020, 1, 1), date(2020, 1, 1))
    SurgeMonitor(changes(messages.sparkSession), rule, work.folder).follow(
        messages, work.settings
    )


def follow_bursts(messages, work):
    monitor = BurstMonitor(
        messages.sparkSession, work.folder, BurstRule(min_edits=1, min_editors=1)
    )
    monitor.follow(accepted_events(messages), work.settings)


def follow_new_pages(messages, work):
    FollowupMonitor(messages.sparkSession, work.folder).follow(
        accepted_events(messages), work.settings
    )


@pytest.mark.parametrize(
    "follow",
    [follow_counts, follow_versions, follow_surges, follow_bursts, follow_new_pages],
)
def test_batch_reads_only_affected_date_partitions(
    spark, topic, work, monkeypatch, follow
):
    def deliver_and_process(*days):
        topic.deliver(
            *(
                make_message(
                    int(10 * day),
                    make_event(str(day), int(day * DAY), title="P", user="Ada"),
                )
                for day in days
            )
        )
        follow(stream_topic(spark, topic.store), work)

    deliver_and_process(0.5, 9.5)
    loaded_paths = []
    original_load = DataFrameReader.load

    def spy_load(reader, path, *args, **options):
        loaded_paths.extend([path] if isinstance(path, str) else path)
        return original_load(reader, path, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    deliver_and_process(9.6)
    loaded_partitions = {
        path.rpartition("/")[2]
        for path in loaded_paths
        if "_folds" in path or "_upserts" in path
    }
    assert loaded_partitions == {"event_date=2024-01-10"}


def test_late_edit_merges_bursts_spanning_multiple_days(spark, work, tmp_path):
    source = StreamInputFolder(tmp_path / "changes", RAW_CHANGES)
    source.deliver(*(make_change(str(n), n * DAY // 2) for n in range(19) if n != 12))
    source.deliver(make_change("late", 6 * DAY))
    monitor = BurstMonitor(
        spark, work.folder, BurstRule(gap_seconds=DAY // 2, min_editors=1)
    )
    monitor.follow(source.store.stream(spark, RAW_CHANGES), work.settings)
    assert to_sorted_tuples(monitor.read()) == [
        ("w", "Page", timestamp_at(0), timestamp_at(9 * DAY), 19, 1)
    ]

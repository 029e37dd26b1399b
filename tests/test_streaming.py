"""Streaming tests that span multiple micro-batches. The malformed messages are synthetic test data."""

import os
import threading
import time
from datetime import UTC, datetime

import pytest

from changewell.layouts import (
    FEED_CAPTURES,
    RAW_CHANGES,
    REJECTED_MESSAGES,
    TOPIC_MESSAGES,
)
from changewell.operators.normalize import accepted_events
from changewell.plans.live import stream_closed_minutes, stream_sliding_activity
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from changewell.sources.feed import stream_frames
from changewell.sources.keyed_table import FileTable
from changewell.sources.store import Store
from changewell.sources.topic import (
    EARLIEST,
    LATEST,
    from_kafka_records,
    publish,
    stream_topic,
    subscribe,
    to_kafka_records,
)
from changewell.streaming.bursts import BurstRule, BurstMonitor
from changewell.streaming.ingest import IngestCounts, ingest
from changewell.streaming.live_counts import LiveCounts
from changewell.streaming.progress import ProgressLog
from changewell.streaming.relay import relay
from changewell.streaming.runner import StreamSettings, append_and_read
from changewell.streaming.surges import SurgeRule, SurgeMonitor
from changewell.streaming.windows import closed_minutes
from tests.builders import (
    START,
    START_SECOND,
    StreamInputFolder,
    timestamp_at,
    make_capture,
    make_change,
    changes,
    make_event,
    make_message,
    make_messages_df,
    make_df,
)
from tests.compare import to_sorted_tuples


@pytest.fixture
def work(spark):
    return Workspace(spark)


@pytest.fixture
def topic(tmp_path):
    return StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES)


def consume(
    spark, topic, work, starting_offsets=EARLIEST, settings=None, progress=None
):
    settings = settings or work.settings
    stream_df = subscribe(spark, topic.store, settings.checkpoint, starting_offsets)
    return ingest(
        stream_df,
        work.table(RAW_CHANGES),
        work.log(REJECTED_MESSAGES),
        settings,
        progress,
    )


def read_stored_ids(work):
    return [
        event_id
        for (event_id,) in to_sorted_tuples(
            work.table(RAW_CHANGES).read().select("source_event_id")
        )
    ]


def test_relay_returns_sent_count_and_resumes_with_new_captures(spark, work, tmp_path):
    feed = StreamInputFolder(tmp_path / "feed", FEED_CAPTURES)
    topic_store = work.store(TOPIC_MESSAGES)
    feed.deliver(make_capture(1, make_event("a"), "junk", make_event("a")))
    feed.deliver(make_capture(2, make_event("b")))
    assert relay(stream_frames(spark, feed.store), topic_store, work.settings) == 3
    assert relay(stream_frames(spark, feed.store), topic_store, work.settings) == 0
    feed.deliver(make_capture(3, make_event("c")))
    assert relay(stream_frames(spark, feed.store), topic_store, work.settings) == 1
    positions_df = topic_store.read(spark, TOPIC_MESSAGES).select(
        "msg_offset", "frame_no"
    )
    assert to_sorted_tuples(positions_df) == [(1, 1), (1, 3), (2, 1), (3, 1)]
    with pytest.raises(ValueError, match="A stream writes"):
        publish(make_messages_df(spark, make_event("unseen")), topic_store)


def test_relay_rejects_backfilled_topic(spark, work, topic, tmp_path):
    topic.deliver(make_message(1, make_event("backfilled")))
    feed = StreamInputFolder(tmp_path / "feed", FEED_CAPTURES)
    with pytest.raises(ValueError, match="no longer see"):
        relay(stream_frames(spark, feed.store), topic.store, work.settings)


def test_relay_reads_text_file_stream(spark, work, tmp_path):
    (tmp_path / "capture-7.sse").write_text(
        make_capture(7, make_event("a"), make_event("b"))["body"]
    )
    frames_df = stream_frames(spark, Store(str(tmp_path), "text"))
    assert relay(frames_df, work.store(TOPIC_MESSAGES), work.settings) == 2


def test_ingest_quarantines_invalid_message_and_counts_redelivery_as_insert(
    spark, topic, work
):
    topic.deliver(
        make_message(1, make_event("a")),
        make_message(2, b"\xff"),
        make_message(3, make_event("b")),
    )
    topic.deliver(make_message(4, make_event("a")))
    assert consume(spark, topic, work) == IngestCounts(inserted=3, skipped=1)
    assert read_stored_ids(work) == ["a", "b"]
    assert to_sorted_tuples(work.log(REJECTED_MESSAGES).read()) == [
        (2, None, 0, "invalid_json", b"\xff")
    ]


def test_latest_starting_offsets_skip_backlog_only_on_first_run(spark, topic, work):
    topic.deliver(make_message(1, make_event("backlog")))
    assert consume(spark, topic, work, LATEST) == IngestCounts(0, 0)
    topic.deliver(make_message(2, make_event("sent while stopped", -86400)))
    consume(spark, topic, work, LATEST)
    consume(spark, topic, work, EARLIEST)
    assert read_stored_ids(work) == ["sent while stopped"]


def test_checkpoint_overrides_latest_starting_offsets(spark, topic, work):
    topic.deliver(make_message(1, make_event("a")))
    consume(spark, topic, work, EARLIEST)
    topic.deliver(make_message(2, make_event("b")))
    assert consume(spark, topic, work, LATEST) == IngestCounts(1, 0)


def test_new_consumer_adds_rows_to_existing_table(spark, topic, work, tmp_path):
    topic.deliver(make_message(1, make_event("old")))
    consume(spark, topic, work)
    other_topic = StreamInputFolder(tmp_path / "other", TOPIC_MESSAGES)
    other_topic.deliver(make_message(1, make_event("new")))
    consume(
        spark, other_topic, work, settings=StreamSettings(str(tmp_path / "checkpoint"))
    )
    assert read_stored_ids(work) == ["new", "old"]


def test_ingest_reads_new_file_with_old_modification_time(spark, topic, work, tmp_path):
    topic.deliver(make_message(1, make_event("recent")))
    consume(spark, topic, work)
    topic.deliver(make_message(2, make_event("restored")))
    os.utime(tmp_path / "topic" / "part-1.parquet", (1, 1))
    consume(spark, topic, work)
    assert read_stored_ids(work) == ["recent", "restored"]


def test_date_partitioned_table_can_be_streamed(spark, tmp_path):
    FileTable(spark, RAW_CHANGES, data_folder.locate(tmp_path, RAW_CHANGES)).load(
        changes(spark, make_change("a"))
    )
    windows_df = stream_sliding_activity(spark, str(tmp_path)).select("window_start")
    assert to_sorted_tuples(windows_df) == [
        (timestamp_at(seconds),) for seconds in (-2700, -1800, -900, 0)
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, topic, work):
    results = []
    settings = StreamSettings(work.settings.checkpoint, interval="200 milliseconds")
    job_thread = threading.Thread(
        target=lambda: results.append(consume(spark, topic, work, settings=settings)),
        daemon=True,
    )
    topic.deliver(make_message(1, make_event("a")))
    job_thread.start()
    deadline = time.monotonic() + 60
    while (
        not any(query.recentProgress for query in spark.streams.active)
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    [query] = spark.streams.active
    topic.deliver(make_message(2, make_event("b")))
    query.processAllAvailable()
    query.stop()
    job_thread.join()
    assert results == [IngestCounts(2, 0)]


def test_correction_retracts_previous_count_and_removes_empty_group(spark, topic, work):
    live_counts = LiveCounts(spark, work.folder)

    def process_and_read_counts(*messages):
        topic.deliver(*messages)
        live_counts.follow(stream_topic(spark, topic.store), work.settings)
        return to_sorted_tuples(
            live_counts.counts.read().select(
                "event_hour", "change_type", "total_events", "bot_events"
            )
        )

    assert process_and_read_counts(make_message(5, make_event("a", bot=True))) == [
        (0, "edit", 1, 1)
    ]
    correction_message = make_message(6, make_event("a", type="new"))
    late_message = make_message(7, make_event("b", -90000))
    assert process_and_read_counts(correction_message, late_message) == [
        (0, "new", 1, 0),
        (23, "edit", 1, 0),
    ]
    stale_message = make_message(1, make_event("a", type="log"))
    null_type_message = make_message(8, make_event("b", -90000, type=None))
    assert process_and_read_counts(stale_message, null_type_message) == [
        (0, "new", 1, 0)
    ]


def test_progress_accumulates_skipped_count_across_batch_without_inserts(
    spark, topic, work
):
    topic.deliver(make_message(10, make_event("a")), make_message(20, "junk"))
    topic.deliver(make_message(30, "junk"))
    topic.deliver(
        make_message(40, make_event("a")),
        make_message(50, make_event("b")),
        make_message(60, "junk"),
    )
    progress = ProgressLog(spark, work.folder, every=2)
    consume(spark, topic, work, progress=progress)
    assert to_sorted_tuples(
        progress.read().select("handled", "msg_offset", "skipped")
    ) == [(2, 40, 2), (3, 50, 2)]


def test_surge_monitor_deduplicates_across_batches_and_alerts_once(spark, topic, work):
    baseline_date = timestamp_at(-86400).date()
    rule = SurgeRule(baseline_date, baseline_date, min_events=2)
    monitor = SurgeMonitor(
        changes(spark, make_change("usual", -86400)), rule, work.folder
    )
    topic.deliver(
        make_message(10, make_event("a")),
        make_message(11, make_event("a")),
        make_message(12, make_event("b", bot=True)),
    )
    topic.deliver(
        make_message(13, make_event("a")),
        make_message(14, make_event("b")),
        make_message(15, make_event("c")),
    )
    # Simulate a parallel write, which can put lower offsets in a later file.
    topic.deliver(
        make_message(3, make_event("f")),
        make_message(2, make_event("e")),
        make_message(1, make_event("d")),
    )
    topic.deliver(make_message(16, make_event("g")))
    monitor.follow(
        stream_topic(spark, topic.store),
        StreamSettings(work.settings.checkpoint, rows_per_range=4),
    )
    assert to_sorted_tuples(monitor.alerts.read()) == [("w", START, 10, 4, 1.0)]


def test_late_edit_merges_two_bursts(spark, work, tmp_path):
    source = StreamInputFolder(tmp_path / "changes", RAW_CHANGES)
    monitor = BurstMonitor(spark, work.folder, BurstRule(min_edits=2, min_editors=1))

    def process_and_read_bursts(*edits):
        source.deliver(*edits)
        monitor.follow(source.store.stream(spark, RAW_CHANGES), work.settings)
        return to_sorted_tuples(monitor.read().drop("wiki", "title"))

    separate_bursts = process_and_read_bursts(
        *(make_change(str(second), second) for second in (0, 1, 3601, 3602))
    )
    assert separate_bursts == [
        (timestamp_at(0), timestamp_at(1), 2, 1),
        (timestamp_at(3601), timestamp_at(3602), 2, 1),
    ]
    assert process_and_read_bursts(make_change("late", 1801, user_name="Bo")) == [
        (timestamp_at(0), timestamp_at(3602), 5, 2)
    ]


def test_minute_window_emits_once_after_one_hour_watermark_and_drops_late_events(
    spark, topic, work
):
    offsets = iter(range(100))

    def process_and_read_minutes(*seconds):
        topic.deliver(
            *(
                make_message(
                    next(offsets), make_event(seconds=second), timestamp_at(10_000)
                )
                for second in seconds
            )
        )
        minutes_df = closed_minutes(stream_topic(spark, topic.store))
        return to_sorted_tuples(
            append_and_read(
                minutes_df, work.folder.child("minutes"), work.settings
            ).drop("wiki")
        )

    pre_epoch_window = (datetime(1969, 12, 31, 23, 59, tzinfo=UTC), 1)
    assert process_and_read_minutes(-START_SECOND - 1) == []
    assert process_and_read_minutes(0, 3659, 99_999) == [pre_epoch_window]
    assert process_and_read_minutes(59) == [pre_epoch_window]
    assert process_and_read_minutes(3660) == [pre_epoch_window, (START, 2)]
    assert process_and_read_minutes(30, 3661) == [pre_epoch_window, (START, 2)]


def test_closed_minutes_count_every_message_in_single_batch(spark, awkward_dir):
    events_df = accepted_events(data_folder.messages(spark, awkward_dir))
    valid_events = [
        row[:2]
        for row in to_sorted_tuples(
            events_df.select("wiki", "timestamp_event", "received_at")
        )
        if row[1] <= row[2]
    ]
    max_event_time = max(event_time for _, event_time in valid_events)
    window_keys = [
        (wiki, event_time.replace(second=0)) for wiki, event_time in valid_events
    ]
    closed_keys = {
        key for key in window_keys if (max_event_time - key[1]).total_seconds() >= 3660
    }
    assert to_sorted_tuples(stream_closed_minutes(spark, awkward_dir)) == sorted(
        (*key, window_keys.count(key)) for key in closed_keys
    )


def test_kafka_records_are_keyed_by_event_and_preserve_version_order(spark, many_tasks):
    payloads = [make_event(f"id{i % 3}", comment=str(i)) for i in range(30)]
    records = to_kafka_records(
        make_messages_df(spark, *payloads).repartition(5)
    ).collect()
    for i in range(3):
        assert [
            row.value.decode() for row in records if row.key == f"id{i}"
        ] == payloads[i::3]


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = {
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    messages_df = from_kafka_records(
        make_df(spark, [(b"{}", 2, 7, START)], **kafka_schema)
    )
    assert dict(messages_df.dtypes) == TOPIC_MESSAGES.columns
    assert to_sorted_tuples(messages_df) == [(7, None, 2, START, b"{}", None)]

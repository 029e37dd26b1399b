"""Streaming analyses that run until all input in the data folder has been processed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changewell.layouts import EVENT_KEY
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from changewell.streaming import pages, windows
from changewell.streaming.bursts import BurstMonitor
from changewell.streaming.followups import FollowupMonitor
from changewell.streaming.live_counts import LiveCounts
from changewell.streaming.redeliveries import FORWARDED_MESSAGES, forward_new_versions
from changewell.streaming.runner import append_and_read, upsert_and_read
from changewell.streaming.surges import SurgeRule, SurgeMonitor


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly counts directly from the topic."""
    workspace = Workspace(spark)
    live_counts = LiveCounts(spark, workspace.folder)
    live_counts.follow(data_folder.message_stream(spark, data_dir), workspace.settings)
    return live_counts.counts.read()


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per wiki and minute, emitting each window once after allowing an hour for late data."""
    workspace = Workspace(spark)
    minute_counts = windows.closed_minutes(data_folder.message_stream(spark, data_dir))
    return append_and_read(
        minute_counts, workspace.folder.child("closed_minutes"), workspace.settings
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unchanged redeliveries and return the remaining messages with per-event version numbers."""
    workspace = Workspace(spark)
    output = workspace.log(FORWARDED_MESSAGES)
    forward_new_versions(
        data_folder.message_stream(spark, data_dir), output, workspace.settings
    )
    return output.read().select("msg_offset", *EVENT_KEY, "version_no")


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 10),
) -> DataFrame:
    """Alert when a wiki's hourly human activity in the topic exceeds three times its baseline from the given days."""
    workspace = Workspace(spark)
    monitor = SurgeMonitor(
        data_folder.changes(spark, data_dir),
        SurgeRule(first_day, last_day),
        workspace.folder,
    )
    monitor.follow(data_folder.message_stream(spark, data_dir), workspace.settings)
    return monitor.alerts.read()


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wiki's change count and bot share over a one-hour window that slides every 15 minutes."""
    workspace = Workspace(spark)
    activity = windows.sliding_activity(data_folder.change_stream(spark, data_dir))
    return upsert_and_read(
        activity,
        windows.SLIDING_ACTIVITY,
        workspace.folder.child("activity"),
        workspace.settings,
    )


def stream_page_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which several people edited the same page in quick succession."""
    workspace = Workspace(spark)
    monitor = BurstMonitor(spark, workspace.folder)
    monitor.follow(data_folder.change_stream(spark, data_dir), workspace.settings)
    return monitor.read()


def stream_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest known revision and size of each page."""
    workspace = Workspace(spark)
    state = pages.page_state(data_folder.message_stream(spark, data_dir))
    return upsert_and_read(
        state, pages.PAGE_STATE, workspace.folder.child("pages"), workspace.settings
    )


def stream_new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new page to the edits that other users made to it within a day."""
    workspace = Workspace(spark)
    monitor = FollowupMonitor(spark, workspace.folder)
    monitor.follow(data_folder.change_stream(spark, data_dir), workspace.settings)
    return monitor.pairs.read()

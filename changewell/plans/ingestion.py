"""Plans that relay the captured feed to the topic and ingest the topic into the raw table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.json_values import EVENT
from changewell.jobs.feed_to_report import run_pipeline
from changewell.layouts import (
    EVENT_KEY,
    FEED_CAPTURES,
    RAW_CHANGES,
    REJECTED_MESSAGES,
    TOPIC_MESSAGES,
)
from changewell.operators.normalize import decode_messages
from changewell.plans.workspace import Workspace
from changewell.scratch import checkpointed
from changewell.sources import data_folder
from changewell.sources.topic import LATEST, stream_topic, subscribe
from changewell.streaming.ingest import ingest, quarantine
from changewell.streaming.progress import ProgressLog
from changewell.streaming.relay import relay


def read_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every captured feed frame that contains data, with its id and payload."""
    return data_folder.frames(spark, data_dir)


def relay_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured feed through the relay filter into a topic folder and return the published messages."""
    workspace = Workspace(spark)
    topic = workspace.store(TOPIC_MESSAGES)
    relay(data_folder.frame_stream(spark, data_dir), topic, workspace.settings)
    return decode_messages(topic.read(spark, TOPIC_MESSAGES)).select(
        F.col("msg_offset").alias("capture_id"),
        F.col("frame_no").cast("int"),
        EVENT["wiki"].text().alias("wiki"),
        EVENT["title"].text().alias("title"),
        F.col("payload").alias("message"),
    )


def ingest_topic_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into an empty raw table, and return that table."""
    workspace = Workspace(spark)
    table = workspace.table(RAW_CHANGES)
    ingest(
        data_folder.message_stream(spark, data_dir),
        table,
        workspace.log(REJECTED_MESSAGES),
        workspace.settings,
    )
    return table.read()


def resume_ingest_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored events into a raw table, stream the topic into it, and return that table."""
    workspace = Workspace(spark)
    table = workspace.loaded_table(RAW_CHANGES, data_dir)
    ingest(
        data_folder.message_stream(spark, data_dir),
        table,
        workspace.log(REJECTED_MESSAGES),
        workspace.settings,
    )
    return table.read()


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = datetime(2024, 3, 14, tzinfo=UTC),
) -> DataFrame:
    """Ingest from the latest offsets as of ``subscribed_at`` and return each stored event's key and last offset."""
    workspace = Workspace(spark)
    table = workspace.table(RAW_CHANGES)
    topic = data_folder.locate(data_dir, TOPIC_MESSAGES)
    messages = subscribe(
        spark, topic, workspace.settings.checkpoint, LATEST, as_of=subscribed_at
    )
    ingest(messages, table, workspace.log(REJECTED_MESSAGES), workspace.settings)
    return table.read_with_versions().select(*EVENT_KEY, "msg_offset")


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid topic messages into a rejects table and return each with its reason and hex-encoded value."""
    workspace = Workspace(spark)
    rejects = workspace.log(REJECTED_MESSAGES)
    quarantine(data_folder.message_stream(spark, data_dir), rejects, workspace.settings)
    return rejects.read().select(
        "msg_offset",
        "msg_partition",
        "reject_reason",
        F.hex("msg_value").alias("value_hex"),
    )


def relay_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay and return its running count at every 100th sent event and at the last one."""
    workspace = Workspace(spark)
    progress = ProgressLog(spark, workspace.folder.child("progress"))
    relay(
        data_folder.frame_stream(spark, data_dir),
        workspace.store(TOPIC_MESSAGES),
        workspace.settings,
        progress,
    )
    return _read_frame_progress(progress, "sent_count")


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return its running counts at every 100th inserted message and at the last one."""
    workspace = Workspace(spark)
    progress = ProgressLog(spark, workspace.folder.child("progress"))
    messages = data_folder.message_stream(spark, data_dir)
    ingest(
        messages,
        workspace.table(RAW_CHANGES),
        workspace.log(REJECTED_MESSAGES),
        workspace.settings,
        progress,
    )
    entries = progress.read().withColumnsRenamed(
        {"handled": "inserted_count", "skipped": "skipped_count"}
    )
    return entries.select("inserted_count", "msg_offset", "skipped_count")


def flow_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed, ingest the resulting topic, and return the progress log entries of both stages."""
    relay_workspace = Workspace(spark)
    ingest_workspace = Workspace(spark)
    relay_log, ingest_log = (
        ProgressLog(spark, ws.folder.child("progress"))
        for ws in (relay_workspace, ingest_workspace)
    )
    topic = relay_workspace.store(TOPIC_MESSAGES)
    relay(
        data_folder.frame_stream(spark, data_dir),
        topic,
        relay_workspace.settings,
        relay_log,
    )
    table = ingest_workspace.table(RAW_CHANGES)
    rejects = ingest_workspace.log(REJECTED_MESSAGES)
    ingest(
        stream_topic(spark, topic),
        table,
        rejects,
        ingest_workspace.settings,
        ingest_log,
    )

    def read_stage_progress(stage: str, progress: ProgressLog) -> DataFrame:
        return _read_frame_progress(progress, "event_count").select(
            F.lit(stage).alias("stage"), "*"
        )

    return read_stage_progress("relay", relay_log).unionByName(
        read_stage_progress("ingest", ingest_log)
    )


def check_ingest_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a namespace's preloaded raw table, querying it by name in SQL to compare before and after."""
    workspace = Workspace(spark)
    namespace = workspace.new_namespace()
    namespace.create()
    namespace.load(RAW_CHANGES, data_folder.changes(spark, data_dir))
    summary_sql = f"""
        SELECT event_date, wiki, count(*) AS stored_rows, count_if(bot) AS bot_rows, count(title) AS titled_rows,
               max(timestamp_event) AS newest_event
        FROM {namespace.qualified(RAW_CHANGES)}
        GROUP BY event_date, wiki
    """
    before = checkpointed(
        spark.sql(summary_sql).select(
            "event_date", "wiki", F.col("stored_rows").alias("rows_before")
        )
    )
    messages = data_folder.message_stream(spark, data_dir)
    ingest(
        messages,
        namespace.table(RAW_CHANGES),
        workspace.log(REJECTED_MESSAGES),
        workspace.settings,
    )
    after = spark.sql(summary_sql).withColumnRenamed("stored_rows", "rows_after")
    return before.join(after, ["event_date", "wiki"], "full").fillna(0)


def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the captured feed and return the hourly report."""
    workspace = Workspace(spark)
    feed = data_folder.locate(data_dir, FEED_CAPTURES)
    topic = workspace.store(TOPIC_MESSAGES)
    return run_pipeline(
        feed,
        topic,
        workspace.new_namespace(),
        workspace.settings.checkpoint,
        workspace.report_folder,
    ).reported.report


def _read_frame_progress(progress: ProgressLog, count_name: str) -> DataFrame:
    return progress.read().select(
        F.col("handled").alias(count_name),
        F.col("msg_offset").alias("capture_id"),
        F.col("frame_no").cast("int"),
        F.col("title").alias("last_title"),
        F.col("change_type").alias("last_type"),
    )

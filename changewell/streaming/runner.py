"""Run streaming queries, either until the available input is processed or indefinitely."""

import logging
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from changewell.layouts import TableLayout
from changewell.scratch import cached, checkpointed
from changewell.session import overridden
from changewell.sources.files import Files
from changewell.sources.keyed_table import open_table
from changewell.sources.store import Store

log = logging.getLogger(__name__)

_POLL_SECONDS = 5

# A callback that takes a batch and an idempotency token, which stays the same if the batch is replayed.
Handler = Callable[[DataFrame, str], None]

# Explicit session configuration takes precedence over these defaults.
_STREAM_DEFAULTS = {
    # With artifact isolation, a stream would recompile all its code and start its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # RocksDB keeps state on disk, so it can grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    Attributes:
        checkpoint: The checkpoint directory for progress and state. A restarted job resumes from it.
        interval: The trigger interval, such as "30 seconds", for a job that runs until stopped.
            If unset, the job processes the available input and returns.
        rows_per_range: The approximate number of messages per range for jobs that process in offset order.
        accept_disorder: Let those jobs process out-of-order messages as they arrive. By default they fail when a
            message arrives after higher offsets were processed, since their results would then depend on timing.
    """

    checkpoint: str
    interval: str | None = None
    rows_per_range: int = 500_000_000
    accept_disorder: bool = False


def append_to_folder(
    stream: DataFrame, store: Store, settings: StreamSettings
) -> Counter[str]:
    """Append a stream's rows to a directory exactly once, and return the totals of its observed metrics."""
    spark = stream.sparkSession
    if not store.is_stream_output(spark) and Files(spark).names_in(store.path):
        raise ValueError(
            f"{store.path} holds files that readers would no longer see if a stream wrote there"
        )
    writer = (
        stream.writeStream.format(store.format)
        .options(**store.options)
        .option("path", store.path)
    )
    return _run_query(spark, writer, settings)


def append_and_read(
    stream: DataFrame, store: Store, settings: StreamSettings
) -> DataFrame:
    """Append a stream's rows to a directory, and return the directory's full contents."""
    append_to_folder(stream, store, settings)
    return store.read(stream.sparkSession, TableLayout("appended", dict(stream.dtypes)))


def upsert_and_read(
    aggregate_df: DataFrame, layout: TableLayout, store: Store, settings: StreamSettings
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return its contents. Each batch writes only changed groups."""
    table = open_table(aggregate_df.sparkSession, layout, store)
    for_each_batch(aggregate_df, table.upsert, settings, output_mode="update")
    table.fold()
    return table.read()


def for_each_batch(
    stream: DataFrame,
    handler: Handler,
    settings: StreamSettings,
    output_mode: str = "append",
    stateless: bool = False,
) -> Counter[str]:
    """Call ``handler(df, token)`` for each non-empty micro-batch, and return the totals of the observed metrics.

    Progress is committed only after ``handler`` returns, so an interrupted batch is replayed with the same rows
    and token. The rows are checkpointed first, so the streaming plan, with its state updates and observed
    metrics, runs exactly once, whether ``handler`` reads the rows several times or not at all.

    Args:
        stateless: Whether the plan is safe to recompute. If so, its rows are cached instead of checkpointed.
    """
    # Batch IDs restart with every new checkpoint, so tokens also include a per-checkpoint ID.
    stream_id = Files(stream.sparkSession).remembered(
        f"{settings.checkpoint}/stream-id.json", lambda: uuid.uuid4().hex
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if stateless:
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, f"{stream_id}-{batch_id}")
            return
        # Spark disables adaptive query execution for stateful streams, but the handler needs it to mitigate skew.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            checkpointed_df = checkpointed(batch_df)
            if not checkpointed_df.isEmpty():
                handler(checkpointed_df, f"{stream_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _run_query(stream.sparkSession, writer, settings)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> Counter[str]:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with overridden(
        spark,
        {
            name: spark.conf.get(name, default)
            for name, default in _STREAM_DEFAULTS.items()
        },
    ):
        query = (
            writer.option("checkpointLocation", settings.checkpoint)
            .trigger(**trigger)
            .start()
        )

    totals: Counter[str] = Counter()
    last_reported_batch_id, finished = -1, False
    try:
        while not finished:
            finished = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_reported_batch_id
                    and progress.observedMetrics
                ):
                    last_reported_batch_id = progress.batchId
                    for name, metrics in progress.observedMetrics.items():
                        totals.update(metrics.asDict())
                        log.info(
                            "%s, up to batch %d: %s",
                            name,
                            progress.batchId,
                            dict(totals),
                        )
    finally:
        query.stop()
    return totals

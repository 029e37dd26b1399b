"""One-off batch versions of the relay and ingest streams, for backfills that need no checkpoint."""

from pyspark.sql import DataFrame

from changewell.operators.gate import gate, to_messages
from changewell.operators.normalize import get_latest_events
from changewell.sources.keyed_table import KeyedTable
from changewell.sources.store import Store
from changewell.sources.topic import publish


def backfill_topic(frames: DataFrame, topic: Store) -> None:
    """Validate frames from historical captures and publish the valid ones to the topic."""
    publish(to_messages(gate(frames)), topic)


def rebuild_raw_table(messages: DataFrame, table: KeyedTable) -> None:
    """Populate an empty raw table from a topic. Rows are deduplicated before loading, so no merge on read is needed."""
    table.load(get_latest_events(messages))

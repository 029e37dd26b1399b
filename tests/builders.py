"""Builders for small test inputs. All events, names and addresses in the tests are synthetic."""

import json
import os
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from changewell.layouts import (
    EDIT_REVIEWS,
    FEED_CAPTURES,
    HOURLY_COUNTS,
    LEGACY_CHANGES,
    RAW_CHANGES,
    TOPIC_MESSAGES,
    TableLayout,
)
from changewell.sources.store import Store

ALL_TABLES = (
    FEED_CAPTURES,
    TOPIC_MESSAGES,
    RAW_CHANGES,
    LEGACY_CHANGES,
    HOURLY_COUNTS,
    EDIT_REVIEWS,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
START_SECOND = int(START.timestamp())

# Sentinel value that marks a field to be omitted.
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_event(event_id: str = "e1", seconds: int = 0, **fields) -> str:
    """Build a JSON event from valid defaults and optional field overrides."""
    defaults = {
        "meta": {"id": event_id},
        "timestamp": START_SECOND + seconds,
        "wiki": "w",
        "type": "edit",
        "bot": False,
    }
    return json.dumps(drop_absent_fields(defaults | fields))


def make_message(
    offset: int, value: str | bytes | None, received_at: datetime = START
) -> dict:
    encoded = value.encode() if isinstance(value, str) else value
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "received_at": received_at,
        "msg_value": encoded,
    }


def make_capture(capture_id: int, *payloads: str) -> dict:
    return {
        "capture_id": capture_id,
        "opened_at": START,
        "body": "".join(f"data: {p}\n\n" for p in payloads),
    }


def make_change(event_id: str, seconds: float = 0, **columns) -> dict:
    """Build a row of the raw changes table, with optional column overrides."""
    event_time = timestamp_at(seconds)
    defaults = {
        "event_date": event_time.date(),
        "wiki": "w",
        "event_hour": event_time.hour,
        "timestamp_event": event_time,
        "source_event_id": event_id,
        "title": "Page",
        "user_name": "Ada",
        "change_type": "edit",
        "bot": False,
    }
    return defaults | columns


def make_arrow_table(layout: TableLayout, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in layout.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, layout: TableLayout, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, rows))


def make_df(spark: SparkSession, rows: Sequence[tuple], **columns: str) -> DataFrame:
    return table(
        spark, TableLayout("rows", columns), [dict(zip(columns, row)) for row in rows]
    )


def changes(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, RAW_CHANGES, rows)


def make_messages_df(spark: SparkSession, *values: str | bytes | None) -> DataFrame:
    return table(
        spark,
        TOPIC_MESSAGES,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )


def write_file(path: Path, layout: TableLayout, rows: Sequence[dict]) -> None:
    pq.write_table(make_arrow_table(layout, rows), path)


class StreamInputFolder:
    """Input directory for a streaming file source that reads one file per micro-batch."""

    def __init__(self, folder: Path, layout: TableLayout):
        folder.mkdir()
        self._folder, self._layout = folder, layout
        self.store = Store(str(folder), options={"maxFilesPerTrigger": "1"})

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self._folder.iterdir()))
        path = self._folder / f"part-{file_index}.parquet"
        write_file(path, self._layout, rows)
        # The file source orders by modification time. Set it explicitly, as the clock is too coarse for rapid writes.
        os.utime(path, (START_SECOND + file_index, START_SECOND + file_index))

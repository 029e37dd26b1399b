"""Track page state over a stream. This module builds the streaming plan; use ``runner`` to write it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import PAGE_KEY, is_page_change
from changewell.functions.json_values import EVENT
from changewell.layouts import ARRIVAL_COLUMNS, TableLayout
from changewell.operators.normalize import accepted_events

PAGE_STATE = TableLayout(
    "page_state",
    {
        "wiki": "string",
        "title": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "last_revision": "bigint",
        "last_len": "bigint",
    },
    key=PAGE_KEY,
)


def page_state(messages: DataFrame) -> DataFrame:
    """Aggregate each page's first and latest change, for upserting by page key.

    Changes are ordered by event time, with arrival as the tiebreaker, so a late older event can update only
    ``first_seen``.
    """
    change_struct = F.struct(
        F.col("timestamp_event").alias("last_seen"),
        *ARRIVAL_COLUMNS,
        EVENT["revision"]["new"].integer().alias("last_revision"),
        EVENT["new_len"].integer().alias("last_len"),
    )
    return (
        accepted_events(messages)
        .filter(is_page_change())
        .select(*PAGE_KEY, "timestamp_event", change_struct.alias("change"))
        .groupBy(*PAGE_KEY)
        .agg(
            F.min("timestamp_event").alias("first_seen"),
            F.max("change").alias("latest"),
        )
        .select(
            *PAGE_KEY,
            "first_seen",
            "latest.last_seen",
            "latest.last_revision",
            "latest.last_len",
        )
    )

"""Detect edit bursts: several people editing one page in quick succession."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewell.functions.changes import PAGE_KEY, editor, is_human, is_page_change
from changewell.functions.times import DAY, MINUTE, period_no
from changewell.layouts import TableLayout
from changewell.operators.sessions import (
    aggregate_into_slots,
    span_aggregates,
    number_sessions,
)
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed, materialize_to_parquet
from changewell.sources.keyed_table import DELETED, FileTable
from changewell.sources.store import Store
from changewell.streaming.runner import StreamSettings, for_each_batch

_SPAN_COLUMNS = {"started_at": "timestamp", "ended_at": "timestamp", "edits": "bigint"}

_PAGE_DATE_KEY = ["event_date", *PAGE_KEY]

# Slots are partitioned by their start date, and bursts by the start date of their first slot.
PAGE_BURSTS = TableLayout(
    "page_bursts",
    {
        "event_date": "date",
        "wiki": "string",
        "title": "string",
        **_SPAN_COLUMNS,
        "editors": "bigint",
    },
    key=(*_PAGE_DATE_KEY, "started_at"),
    partition_by="event_date",
)

EDITOR_SLOTS = TableLayout(
    "editor_slots",
    {
        "event_date": "date",
        "wiki": "string",
        "title": "string",
        "slot": "bigint",
        "user_name": "string",
        **_SPAN_COLUMNS,
    },
    key=(*_PAGE_DATE_KEY, "slot", "user_name"),
    partition_by="event_date",
)


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for a burst: a session of human edits at most ``gap_seconds`` apart, with enough edits and editors."""

    gap_seconds: int = 30 * MINUTE
    min_edits: int = 5
    min_editors: int = 3


class BurstMonitor:
    """Maintains a table of all bursts, including those still in progress.

    State is stored in a date-partitioned table with one small row per page, time slot and editor, so a hot page is
    spread across tasks and its editors are never collected in one place. Each batch recomputes the bursts its edits
    could affect, so a late edit can extend a burst or merge two. Only the relevant date partitions are read.
    """

    def __init__(
        self, spark: SparkSession, store: Store, rule: BurstRule = BurstRule()
    ):
        self._bursts = FileTable(spark, PAGE_BURSTS, store.child(PAGE_BURSTS.name))
        self._slots = FileTable(spark, EDITOR_SLOTS, store.child(EDITOR_SLOTS.name))
        self._rule = rule

    def read(self) -> DataFrame:
        return self._bursts.read().drop("event_date")

    def follow(self, changes: DataFrame, settings: StreamSettings) -> None:
        edits = changes.filter(is_page_change() & is_human()).fillna({"user_name": ""})
        for_each_batch(
            edits.select(*PAGE_KEY, "user_name", "timestamp_event"),
            self._apply,
            settings,
        )

    def _apply(self, edits: DataFrame, token: str) -> None:
        aggregated_edits = aggregate_into_slots(
            edits, [*PAGE_KEY, "user_name"], self._rule.gap_seconds
        )
        new_slots = materialize_to_parquet(
            aggregated_edits.withColumn("event_date", self._date_of(F.col("slot")))
        )
        page_dates, slots = self._within_reach(new_slots)
        first_slot = period_no("started_at", self._rule.gap_seconds)
        current_bursts = checkpointed(
            find_bursts(slots, self._rule).withColumn(
                "event_date", self._date_of(first_slot)
            )
        )
        stale_bursts = self._bursts.matching(page_dates).join(
            current_bursts, list(PAGE_BURSTS.key), "left_anti"
        )
        tombstones = stale_bursts.withColumn(DELETED, F.lit(True))
        # Write the slots last: until they are committed, a replayed batch merges into the same prior state.
        self._bursts.upsert(
            current_bursts.unionByName(tombstones, allowMissingColumns=True), token
        )
        self._slots.upsert(
            slots.join(new_slots, list(EDITOR_SLOTS.key), "left_semi"), token
        )

    def _within_reach(self, new_slots: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the page dates that sessions containing ``new_slots`` may span, and their stored and new slots.

        Whenever a slot is adjacent to an unread date, the search expands, doubling its step on each iteration.
        """
        page_dates = self._bordering(new_slots).select(_PAGE_DATE_KEY)
        step_days = 1
        while True:
            combined_slots = self._slots.matching(page_dates).unionByName(new_slots)
            slots = materialize_to_parquet(
                combined_slots.groupBy(*EDITOR_SLOTS.key).agg(*span_aggregates())
            )
            unread_dates = materialize_to_parquet(
                self._bordering(slots).join(page_dates, _PAGE_DATE_KEY, "left_anti")
            )
            if unread_dates.isEmpty():
                return page_dates, slots
            day_range = F.sequence(
                F.unix_date("event_date"),
                F.unix_date("event_date") + F.col("side") * step_days,
            )
            next_dates = unread_dates.withColumn(
                "day", F.explode(day_range)
            ).withColumn("event_date", F.date_from_unix_date("day"))
            page_dates = page_dates.unionByName(next_dates.select(_PAGE_DATE_KEY))
            step_days = 2 * step_days

    def _bordering(self, slots: DataFrame) -> DataFrame:
        """Return the distinct page dates of each slot (``side`` 0), its previous slot (-1) and its next slot (1)."""
        exploded_slots = slots.withColumn("side", F.explode(F.lit([-1, 0, 1])))
        return exploded_slots.select(
            self._date_of(F.col("slot") + F.col("side")).alias("event_date"),
            *PAGE_KEY,
            "side"
        ).distinct()

    def _date_of(self, slot: Column) -> Column:
        return F.date_from_unix_date(
            F.floor(slot * self._rule.gap_seconds / DAY).cast("int")
        )


def find_bursts(editor_slots: DataFrame, rule: BurstRule) -> DataFrame:
    """Find bursts in edits pre-aggregated by page, time slot and editor."""
    page_slots = editor_slots.groupBy(*PAGE_KEY, "slot").agg(*span_aggregates())
    session_edits = F.sum("edits").over(Window.partitionBy(*PAGE_KEY, "session_no"))
    candidate_slots = (
        number_sessions(page_slots, PAGE_KEY, rule.gap_seconds)
        .select(*PAGE_KEY, "slot", "session_no", session_edits.alias("run_edits"))
        .filter(F.col("run_edits") >= rule.min_edits)
    )
    return (
        salted_join(editor_slots, candidate_slots, [*PAGE_KEY, "slot"])
        .groupBy(*PAGE_KEY, "session_no")
        .agg(*span_aggregates(), F.count_distinct(editor()).alias("editors"))
        .filter(F.col("editors") >= rule.min_editors)
        .drop("session_no")
    )

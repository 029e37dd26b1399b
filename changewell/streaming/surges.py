"""Alerts for hours in which a wiki's live human activity far exceeds its baseline."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import event_hour, is_between_dates, is_human
from changewell.functions.times import HOUR, period_start, utc_hour
from changewell.layouts import ARRIVAL_COLUMNS, EVENT_KEY, RAW_CHANGES, TableLayout
from changewell.operators.normalize import accepted_events
from changewell.operators.ordered import OrderedRows
from changewell.operators.ranking import first_per_key
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed
from changewell.sources.batch_log import BatchLog
from changewell.sources.keyed_table import FileTable
from changewell.sources.store import Store
from changewell.streaming.in_order import for_each_offset_range
from changewell.streaming.runner import StreamSettings

_WIKI_HOUR_KEY = ["event_date", "wiki", "hour_start"]

SURGE_ALERTS = TableLayout(
    "surge_alerts",
    {
        "wiki": "string",
        "hour_start": "timestamp",
        "alert_offset": "bigint",
        "human_events": "bigint",
        "usual_events": "double",
    },
    key=("wiki", "hour_start"),
)

HOURLY_SURGE_COUNTS = TableLayout(
    "hour_tallies",
    {
        "event_date": "date",
        "wiki": "string",
        "hour_start": "timestamp",
        "counted": "bigint",
        "alerted": "boolean",
    },
    key=tuple(_WIKI_HOUR_KEY),
    partition_by="event_date",
)

_EVENT_KEY = ("event_date", *EVENT_KEY)

SEEN_EVENTS = TableLayout(
    "seen_events",
    RAW_CHANGES.pick(*_EVENT_KEY),
    key=_EVENT_KEY,
    partition_by="event_date",
)


@dataclass(frozen=True)
class SurgeRule:
    """Surge thresholds: at least ``min_events`` human events in an hour, and more than ``factor`` times the baseline.

    The baseline is the wiki's mean for that hour of the day, over the days from ``first_day`` to ``last_day``.
    """

    first_day: date
    last_day: date
    factor: int = 3
    min_events: int = 10

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1


class SurgeMonitor:
    """Counts human events per wiki and hour as they arrive, and appends one alert per surging hour.

    Only an event's first delivery is counted, however late it is, and events are counted in offset order. Seen events
    and hourly counts are stored in date-partitioned tables, so a batch reads only the partitions of its own events.
    """

    def __init__(self, history: DataFrame, rule: SurgeRule, store: Store):
        spark = history.sparkSession
        self.alerts = BatchLog(spark, SURGE_ALERTS, store.child(SURGE_ALERTS.name))
        self._tallies = FileTable(
            spark, HOURLY_SURGE_COUNTS, store.child(HOURLY_SURGE_COUNTS.name)
        )
        self._seen = FileTable(spark, SEEN_EVENTS, store.child(SEEN_EVENTS.name))
        self._rule = rule
        baseline_df = history.filter(
            is_human() & is_between_dates(rule.first_day, rule.last_day)
        )
        self._past_counts = checkpointed(
            baseline_df.groupBy("wiki", event_hour()).agg(
                F.count("*").alias("past_events")
            )
        )

    def follow(self, messages: DataFrame, settings: StreamSettings) -> None:
        deliveries_df = accepted_events(messages).select(
            *_EVENT_KEY, *ARRIVAL_COLUMNS, "msg_partition", "bot"
        )
        for_each_offset_range(deliveries_df, self._apply, settings)

    def _apply(self, batch_df: DataFrame, token: str) -> None:
        events_df = batch_df.withColumn(
            "position", F.struct(*ARRIVAL_COLUMNS, "msg_partition")
        )
        seen_df = self._seen.matching(batch_df.select(*_EVENT_KEY))
        unseen_df = checkpointed(
            first_per_key(events_df, _EVENT_KEY, ["position"]).join(
                seen_df, list(_EVENT_KEY), "left_anti"
            )
        )
        human_events_df = unseen_df.filter(is_human()).withColumn(
            "hour_start", period_start("timestamp_event", HOUR)
        )
        # Commit the seen events last so that a replay before that commit treats the same events as new.
        self._count(human_events_df.select(*_WIKI_HOUR_KEY, "position"), token)
        self._seen.upsert(unseen_df, token)

    def _count(self, new_events_df: DataFrame, token: str) -> None:
        hourly_counts_df = checkpointed(self._hours_after(new_events_df))
        candidates_df = salted_join(
            new_events_df,
            hourly_counts_df.filter("alerted AND NOT alerted_before"),
            _WIKI_HOUR_KEY,
        )
        alerts_df = (
            OrderedRows.of(candidates_df, _WIKI_HOUR_KEY, ["position"])
            .with_row_number("place")
            .rows.withColumn("human_events", F.col("counted_before") + F.col("place"))
            .filter(
                F.col("human_events")
                == F.greatest("threshold", F.col("counted_before") + 1)
            )
            .withColumn("alert_offset", F.col("position.msg_offset"))
        )
        # Commit the counts after the alerts so that a replay before that commit produces the same alerts.
        self.alerts.append(alerts_df, token)
        self._tallies.upsert(hourly_counts_df, token)

    def _hours_after(self, new_events_df: DataFrame) -> DataFrame:
        """Return the updated count, previous count and surge threshold for each affected wiki and hour."""
        rule = self._rule
        past_events = F.zeroifnull("past_events")
        threshold = F.greatest(
            F.lit(rule.min_events), F.floor(past_events * rule.factor / rule.days) + 1
        )
        return (
            new_events_df.groupBy(_WIKI_HOUR_KEY)
            .agg(F.count("*").alias("added"))
            .join(
                self._tallies.matching(new_events_df.select(_WIKI_HOUR_KEY)),
                _WIKI_HOUR_KEY,
                "left",
            )
            .fillna({"counted": 0, "alerted": False})
            .withColumnsRenamed(
                {"counted": "counted_before", "alerted": "alerted_before"}
            )
            .withColumn("event_hour", utc_hour("hour_start"))
            .join(self._past_counts, ["wiki", "event_hour"], "left")
            .withColumns(
                {"usual_events": past_events / rule.days, "threshold": threshold}
            )
            .withColumn("counted", F.col("counted_before") + F.col("added"))
            .withColumn(
                "alerted",
                F.col("alerted_before") | (F.col("counted") >= F.col("threshold")),
            )
        )

"""Activity time series. Events are pre-aggregated by period, so window functions run over periods, not events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewell.functions.aggregates import to_decimal, share_of_group_total
from changewell.functions.changes import (
    event_count_aggs,
    event_date,
    event_hour,
    is_bot,
    is_human,
)
from changewell.functions.times import DAY, HOUR, MINUTE, period_no, utc_weekday
from changewell.operators.ordered import with_trailing_sum

_MINUTES_PER_DAY = DAY // MINUTE
_MINUTES_PER_HOUR = HOUR // MINUTE


def get_changes_per_minute(changes: DataFrame) -> DataFrame:
    """Return per-minute counts and a trailing one-hour mean, zero-filled to 1,440 minutes per date with changes."""
    minute_counts = changes.groupBy(
        period_no("timestamp_event", MINUTE).alias("minute")
    ).agg(*event_count_aggs())
    day_start = F.col("minute") - F.pmod("minute", F.lit(_MINUTES_PER_DAY))
    counts_by_day = minute_counts.groupBy(day_start.alias("day_start")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("minute", F.struct("total_events", "bot_events")))
        ).alias("counts")
    )
    day_minutes = F.sequence("day_start", F.col("day_start") + (_MINUTES_PER_DAY - 1))
    zero_filled = (
        counts_by_day.select("counts", F.explode(day_minutes).alias("minute"))
        .select("minute", F.try_element_at("counts", "minute").alias("counts"))
        .select("minute", "counts.*")
        .fillna(0)
    )
    return with_trailing_sum(
        zero_filled, [], "minute", "total_events", _MINUTES_PER_HOUR, "hour_total"
    ).select(
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
        "total_events",
        "bot_events",
        (F.col("hour_total") / _MINUTES_PER_HOUR).alias("hour_mean"),
    )


def get_weekly_activity_profile(changes: DataFrame) -> DataFrame:
    """Count changes by wiki, weekday (1 is Monday) and hour, with each row's share of the wiki's human changes."""
    return (
        changes.groupBy(
            "wiki", utc_weekday("timestamp_event").alias("weekday"), event_hour()
        )
        .agg(
            F.count_if(is_human()).alias("human_events"),
            F.count_if(is_bot()).alias("bot_events"),
        )
        .withColumn("human_share", share_of_group_total("human_events", "wiki"))
    )


def detect_spikes(
    changes: DataFrame,
    baseline_hours: int = 24,
    deviations: int = 3,
    min_events: int = 10,
) -> DataFrame:
    """Find hours when a wiki's human change count is over ``deviations`` standard deviations above its trailing mean.

    Hours without changes count as zero. The comparison uses integer arithmetic to avoid rounding errors.
    """
    hourly_counts = (
        changes.filter(is_human())
        .groupBy("wiki", period_no("timestamp_event", HOUR).alias("hour"))
        .agg(F.count("*").alias("human_events"))
    )
    baseline_window = (
        Window.partitionBy("wiki").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    events = to_decimal("human_events")
    total = F.col("total")
    # The difference from the mean is scaled by baseline_hours, and the variance by baseline_hours squared.
    scaled_diff = events * baseline_hours - total
    scaled_var = F.col("squares") * baseline_hours - total * total
    return (
        hourly_counts.withColumns(
            {
                "total": F.zeroifnull(F.sum(events).over(baseline_window)),
                "squares": F.zeroifnull(F.sum(events * events).over(baseline_window)),
            }
        )
        .filter(
            (events >= min_events)
            & (scaled_diff > 0)
            & (scaled_diff * scaled_diff > scaled_var * deviations**2)
        )
        .select(
            "wiki",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "human_events",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_var) / baseline_hours).alias("baseline_sd"),
        )
    )


def get_daily_trend(changes: DataFrame) -> DataFrame:
    """Return daily change counts per wiki with the day-over-day delta, seven-day moving average and running total.

    Days without changes produce no row and count as zero.
    """
    daily_window = Window.partitionBy("wiki").orderBy(F.unix_date("event_date"))
    event_sum = F.sum("events")
    return (
        changes.groupBy("wiki", event_date())
        .agg(F.count("*").alias("events"))
        .withColumns(
            {
                "day_change": F.col("events")
                - F.zeroifnull(event_sum.over(daily_window.rangeBetween(-1, -1))),
                "week_mean": event_sum.over(daily_window.rangeBetween(-6, 0)) / 7,
                "events_to_date": event_sum.over(daily_window),
            }
        )
    )

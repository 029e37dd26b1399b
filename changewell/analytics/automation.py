"""Change rates of flagged bots and suspected unflagged bots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.aggregates import sum_columns
from changewell.functions.changes import has_editor, is_bot, is_human
from changewell.functions.times import MICROS_PER_SECOND, MINUTE, period_no
from changewell.operators.ordered import with_trailing_sum


def get_peak_bot_rates(changes: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each bot's change and wiki counts, its peak sliding-window rate, and when it first reached that peak."""
    bot_changes = changes.filter(is_bot() & has_editor())
    totals = bot_changes.groupBy("user_name").agg(
        F.count("*").alias("events"), F.count_distinct("wiki").alias("wikis")
    )
    counts = bot_changes.groupBy(
        "user_name", F.unix_micros("timestamp_event").alias("micros")
    ).count()
    rates = with_trailing_sum(
        counts,
        ["user_name"],
        "micros",
        "count",
        window_seconds * MICROS_PER_SECOND,
        "rate",
    )
    peaks = rates.groupBy("user_name").agg(
        F.max("rate").alias("peak_rate"),
        F.timestamp_micros(
            F.min_by("micros", F.struct(-F.col("rate"), "micros"))
        ).alias("peak_time"),
    )
    return totals.join(peaks, "user_name")


def get_suspected_bot_share(changes: DataFrame, fast_per_minute: int = 10) -> DataFrame:
    """Return each wiki's share of unflagged changes made at a bot-like rate.

    A change qualifies when its account made at least ``fast_per_minute`` changes to the wiki in that clock minute.
    """
    fast_events = F.when(F.col("count") >= fast_per_minute, F.col("count")).otherwise(0)
    return (
        changes.filter(is_human() & has_editor())
        .groupBy("wiki", "user_name", period_no("timestamp_event", MINUTE))
        .count()
        .groupBy("wiki", "user_name")
        .agg(
            F.sum("count").alias("human_events"),
            F.sum(fast_events).alias("fast_events"),
        )
        .groupBy("wiki")
        .agg(
            *sum_columns("human_events", "fast_events"),
            F.count_if(F.col("fast_events") > 0).alias("fast_accounts")
        )
        .withColumn("fast_share", F.col("fast_events") / F.col("human_events"))
    )

"""Day-ahead forecasts of hourly human activity per wiki."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import (
    event_date,
    event_hour,
    is_between_dates,
    is_human,
)
from changewell.functions.times import HOUR, HOURS_PER_DAY
from changewell.functions.vectors import dot, scattered, vector_sum

# Smoothing kernel weights, keyed by hour offset.
_NEIGHBOUR_WEIGHTS = {-2: 1 / 6, -1: 2 / 6, 1: 2 / 6, 2: 1 / 6}

# An hour's own history always gets at least half of the weight.
_MAX_SMOOTHING = 0.5


def forecast_day(changes: DataFrame, day: date, training_days: int = 13) -> DataFrame:
    """Return hourly forecasts and actual counts for ``day``, for each wiki active in the training period.

    The forecast is the wiki's mean for that hour of the day, smoothed toward the neighbouring hours. The smoothing
    factor is fitted per wiki by leave-one-day-out cross-validation. Sparse wikis get a smooth curve, while wikis
    with sharp daily peaks keep them.
    """
    daily_counts = (
        changes.filter(
            is_human() & is_between_dates(day - timedelta(days=training_days), day)
        )
        .groupBy("wiki", event_date(), event_hour())
        .count()
        .groupBy("wiki", "event_date")
        .agg(scattered("event_hour", "count", HOURS_PER_DAY).alias("counts"))
        .withColumn("pull", _smoothing_deltas(F.col("counts")))
    )
    is_train = F.col("event_date") < day
    wiki_stats = (
        daily_counts.groupBy("wiki")
        .agg(
            vector_sum(F.when(is_train, F.col("counts")), HOURS_PER_DAY).alias(
                "totals"
            ),
            F.sum(F.when(is_train, dot("counts", "pull"))).alias("own_agreement"),
            F.sum(F.when(is_train, dot("pull", "pull"))).alias("own_strength"),
            F.max(F.when(~is_train, F.col("counts"))).alias("actual"),
        )
        .filter(F.col("own_strength").isNotNull())
        .withColumn("pull", _smoothing_deltas(F.col("totals")))
    )
    # Least squares over the leave-one-day-out errors reduces to these sums because smoothing is linear.
    optimal_smoothing = F.try_divide(
        dot("totals", "pull") - training_days * F.col("own_agreement"),
        (training_days - 2) * dot("pull", "pull") + F.col("own_strength"),
    )
    smoothing = F.least(
        F.greatest(optimal_smoothing, F.lit(0.0)), F.lit(_MAX_SMOOTHING)
    )
    hour = F.col("hour")
    midnight_epoch = int(datetime.combine(day, time.min, UTC).timestamp())
    return (
        wiki_stats.withColumn("smoothing", smoothing)
        .select("*", F.posexplode("totals").alias("hour", "total"))
        .select(
            "wiki",
            F.timestamp_seconds(hour.cast("bigint") * HOUR + midnight_epoch).alias(
                "hour_start"
            ),
            F.zeroifnull(F.col("actual")[hour]).alias("actual_events"),
            (
                (F.col("total") + F.col("smoothing") * F.col("pull")[hour])
                / training_days
            ).alias("forecast"),
        )
    )


def _smoothing_deltas(counts: Column) -> Column:
    """Return the weighted mean of each hour's neighbours minus its own count, wrapping around at midnight."""

    def compute_delta(count: Column, hour: Column) -> Column:
        weighted_neighbours = (
            counts[F.pmod(hour + offset, HOURS_PER_DAY)] * weight
            for offset, weight in _NEIGHBOUR_WEIGHTS.items()
        )
        return sum(weighted_neighbours) - count

    return F.transform(counts, compute_delta)

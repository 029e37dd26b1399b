"""Detect anomalies in each wiki's hourly activity relative to its own baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changewell.functions.changes import CHANGE_TYPES, event_date, event_hour, has_type
from changewell.functions.event_fields import size_change
from changewell.functions.json_values import parse_json_strictly, with_column_once
from changewell.functions.times import DAY, HOUR

_TYPE_COUNTS = [f"{name}_events" for name in (*CHANGE_TYPES, "other")]


def score_hours(changes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute four z-scores per wiki and hour, their combined anomaly ``score`` and its ``main_reason``.

    Volume is compared with the wiki's mean for that hour of the day; bot share, change type distribution and
    typical edit size are compared with the wiki's overall baseline. Each deviation is scaled by the standard
    error at the hour's volume, then by the wiki's root mean square deviation, to avoid constantly flagging
    low-volume or bursty wikis.

    Every hour with a change is returned. An hour with no changes, on a day when the wiki was active, is returned
    only if it ``is_unusual``, meaning its score is at least ``threshold``.
    """
    wiki_window = Window.partitionBy("wiki")
    hourly_metrics = _aggregate_hourly_metrics(changes).withColumn(
        "expected_events",
        F.avg("events").over(Window.partitionBy("wiki", "event_hour")),
    )
    raw_scores = _compute_z_scores(wiki_window)
    scales = {
        name: F.greatest(F.sqrt(F.avg(F.col(name) ** 2).over(wiki_window)), F.lit(1.0))
        for name in raw_scores
    }
    z_scores = {
        f"{name}_z": F.zeroifnull(F.col(name) / scale) for name, scale in scales.items()
    }
    reasons = [
        F.struct(F.abs(f"{name}_z").alias("size"), F.lit(name).alias("name"))
        for name in raw_scores
    ]
    score = F.sqrt(sum(F.col(name) ** 2 for name in z_scores))
    hour_start = F.timestamp_seconds(
        F.unix_date("event_date").cast("bigint") * DAY + F.col("event_hour") * HOUR
    )
    return (
        hourly_metrics.withColumns(raw_scores)
        .withColumns(z_scores)
        .select(
            "wiki",
            hour_start.alias("hour_start"),
            "events",
            "expected_events",
            *z_scores,
            score.alias("score"),
            F.greatest(*reasons)["name"].alias("main_reason"),
            (score >= threshold).alias("is_unusual"),
        )
        .filter("events > 0 OR is_unusual")
    )


def _aggregate_hourly_metrics(changes: DataFrame) -> DataFrame:
    """Aggregate counts and sums for all 24 hours of each day a wiki was active, zero-filling missing hours."""
    edit_json = changes.withColumn(
        "raw_json", F.when(has_type("edit"), F.col("raw_json"))
    )
    changes_with_size = with_column_once(
        parse_json_strictly(edit_json, "raw_json"), "size", size_change()
    )
    # Edit sizes are heavy-tailed, so compare them on a log scale.
    log_size = F.log1p(F.abs("size"))
    change_type = F.when(has_type(*CHANGE_TYPES), F.col("change_type")).otherwise(
        "other"
    )
    metrics = F.struct(
        F.count("*").alias("events"),
        F.count_if("bot").alias("bot_events"),
        *(
            F.count_if(change_type == name).alias(f"{name}_events")
            for name in (*CHANGE_TYPES, "other")
        ),
        F.count("size").alias("sized_edits"),
        F.sum(log_size).alias("size_sum"),
        F.sum(log_size**2).alias("size_squares"),
    )
    return (
        changes_with_size.groupBy("wiki", event_date(), event_hour())
        .agg(metrics.alias("measures"))
        .groupBy("wiki", "event_date")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("event_hour", "measures"))
            ).alias("by_hour")
        )
        .withColumn("event_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "wiki",
            "event_date",
            "event_hour",
            F.try_element_at("by_hour", "event_hour").alias("measures"),
        )
        .select("wiki", "event_date", "event_hour", "measures.*")
        .fillna(0)
    )


def _compute_z_scores(wiki_window: WindowSpec) -> dict[str, Column]:
    """Return each metric's deviation from baseline in standard errors, or null if the hour has no data for it."""
    events = F.when(F.col("events") > 0, F.col("events"))

    def wiki_total(name: str) -> Column:
        return F.sum(name).over(wiki_window)

    def baseline_share(name: str, num_categories: int) -> Column:
        # Additive smoothing: a pseudocount of 0.5 per category keeps the share strictly between 0 and 1.
        return (wiki_total(name) + 0.5) / (wiki_total("events") + 0.5 * num_categories)

    def deviance(name: str, expected: Column) -> Column:
        count = F.col(name)
        return 2 * (
            F.when(count > 0, count * F.log(count / expected)).otherwise(0)
            - count
            + expected
        )

    bot_share = baseline_share("bot_events", 2)
    type_deviance = sum(
        deviance(name, events * baseline_share(name, len(_TYPE_COUNTS)))
        for name in _TYPE_COUNTS
    )
    size_mean = F.try_divide(wiki_total("size_sum"), wiki_total("sized_edits"))
    size_variance = (
        F.try_divide(wiki_total("size_squares") + 1, wiki_total("sized_edits"))
        - size_mean**2
    )
    size_residual = F.col("size_sum") - F.col("sized_edits") * size_mean
    return {
        "volume": 2
        * (F.sqrt(F.col("events") + 3 / 8) - F.sqrt(F.col("expected_events") + 3 / 8)),
        "bot_share": (F.col("bot_events") - events * bot_share)
        / F.sqrt(events * bot_share * (1 - bot_share)),
        "type_mix": F.sqrt(F.abs(type_deviance) / (len(_TYPE_COUNTS) - 1)),
        "edit_size": F.try_divide(
            size_residual, F.sqrt(F.col("sized_edits") * size_variance)
        ),
    }

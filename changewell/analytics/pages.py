"""Page metrics: growth, edit frequency and popularity."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewell.functions.changes import (
    PAGE_KEY,
    editor,
    event_date,
    has_type,
    is_human,
    is_page_change,
    is_page_edit,
)
from changewell.functions.event_fields import namespace, page_length
from changewell.functions.json_values import (
    EVENT,
    parse_json_strictly,
    with_column_once,
)
from changewell.functions.times import MICROS_PER_SECOND, WEEK
from changewell.operators.ordered import OrderedRows
from changewell.operators.ranking import top_per_group

ARTICLE_NAMESPACE = 0


def growth(changes: DataFrame) -> DataFrame:
    """Return the bytes added, bytes removed and latest length of each page. New pages start at length zero."""
    old_len = F.when(has_type("new"), 0).otherwise(page_length("old_len"))
    lengths = F.struct(old_len.alias("old"), page_length("new_len").alias("new"))
    size_delta = F.col("lengths.new") - F.col("lengths.old")
    parsed = parse_json_strictly(changes.filter(is_page_change()), "raw_json")
    return (
        with_column_once(parsed, "lengths", lengths)
        .filter(size_delta.isNotNull())
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.greatest(size_delta, F.lit(0))).alias("bytes_added"),
            F.sum(F.greatest(-size_delta, F.lit(0))).alias("bytes_removed"),
            F.sum(size_delta).alias("net_growth"),
            F.max_by(
                "lengths.new", F.struct("timestamp_event", "source_event_id")
            ).alias("last_len"),
        )
    )


def get_most_edited_pages(changes: DataFrame, top: int = 10) -> DataFrame:
    """Return each wiki's top pages by human edit count, breaking ties by most editors, then by title."""
    pages = (
        changes.filter(is_page_edit() & is_human())
        .groupBy(*PAGE_KEY)
        .agg(F.count("*").alias("edits"), F.count_distinct(editor()).alias("editors"))
    )
    ranked = top_per_group(
        pages, ["wiki"], [F.desc("edits"), F.desc("editors"), "title"], top, "page_rank"
    )
    return ranked.select(*PAGE_KEY, "page_rank", "edits", "editors")


def get_edit_frequency(changes: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum gap between edits, in seconds, for each page with multiple edits.

    The median buffers one entry per distinct gap, and gaps totalling T seconds have at most sqrt(2T) distinct values.
    """
    edits_per_second = (
        changes.filter(is_page_edit())
        .groupBy(*PAGE_KEY, F.unix_seconds("timestamp_event").alias("second"))
        .agg(F.count("*").alias("edits"))
    )
    # A second with n edits contributes one gap from the previous second with edits, plus n - 1 gaps of zero.
    gaps = F.array(
        F.struct(
            (F.col("second") - F.col("previous")).alias("gap"), F.lit(1).alias("times")
        ),
        F.struct(F.lit(0).alias("gap"), (F.col("edits") - 1).alias("times")),
    )
    return (
        OrderedRows.of(edits_per_second, PAGE_KEY, ["second"])
        .with_previous("previous", F.col("second"))
        .rows.select(*PAGE_KEY, F.inline(gaps))
        .filter("gap IS NOT NULL AND times > 0")
        .groupBy(*PAGE_KEY)
        .agg(
            (F.sum("times") + 1).alias("edits"),
            (F.sum("gap") / F.sum("times")).alias("mean_gap"),
            F.percentile("gap", 0.5, F.col("times")).alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def get_trending_pages(
    changes: DataFrame, top: int = 20, prior_days: int = 7, min_edits: int = 3
) -> DataFrame:
    """Return each day's top pages by trend score: human edits / (1 + daily mean over the preceding ``prior_days``)."""
    baseline_window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-prior_days, -1)
    )
    scored = (
        changes.filter(is_page_change() & is_human())
        .groupBy(event_date(), *PAGE_KEY)
        .agg(F.count("*").alias("edits"))
        .withColumn("prior_edits", F.zeroifnull(F.sum("edits").over(baseline_window)))
        .filter(F.col("edits") >= min_edits)
        .withColumn(
            "trend_score",
            prior_days * F.col("edits") / (prior_days + F.col("prior_edits")),
        )
    )
    ranked = top_per_group(
        scored, ["event_date"], [F.desc("trend_score"), *PAGE_KEY], top, "trend_rank"
    )
    return ranked.select(
        "event_date", *PAGE_KEY, "trend_rank", "edits", "prior_edits", "trend_score"
    )


def find_cross_wiki_titles(changes: DataFrame, min_wikis: int = 3) -> DataFrame:
    """Find article titles edited by humans in several wikis on one day (likely news), and the wiki edited first."""
    first_edit = F.min(F.struct("first_time", "wiki"))
    return (
        parse_json_strictly(changes.filter(is_page_change() & is_human()), "raw_json")
        .filter(namespace() == ARTICLE_NAMESPACE)
        .groupBy(event_date(), "title", "wiki")
        .agg(F.count("*").alias("edits"), F.min("timestamp_event").alias("first_time"))
        .groupBy("event_date", "title")
        .agg(
            F.count("*").alias("wikis"),
            F.sum("edits").alias("edits"),
            first_edit["first_time"].alias("first_time"),
            first_edit["wiki"].alias("first_wiki"),
        )
        .filter(F.col("wikis") >= min_wikis)
    )


def find_hot_pages(changes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find pages with at least ``min_share`` of a day's changes, using a frequent-items sketch.

    Only one small sketch per task and date is shuffled, regardless of page cardinality. The count error is under
    a quarter of the threshold, so no qualifying page is missed and no page below half the threshold is returned.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    page_key_json = F.to_json(F.array(*PAGE_KEY))
    top_pages = F.call_function(
        "approx_top_k", page_key_json, F.lit(top_k), F.lit(max_items_tracked)
    )
    key_parts = F.from_json("item", "array<string>")
    return (
        changes.filter(F.col("title").isNotNull())
        .groupBy(event_date())
        .agg(F.count("*").alias("day_events"), top_pages.alias("leaders"))
        .select("event_date", "day_events", F.inline("leaders").alias("item", "events"))
        .filter(F.col("events") >= 0.75 * min_share * F.col("day_events"))
        .select(
            "event_date",
            key_parts[0].alias("wiki"),
            key_parts[1].alias("title"),
            "events",
            "day_events",
        )
    )


def get_page_survival(changes: DataFrame, within_seconds: int = WEEK) -> DataFrame:
    """Count pages created per wiki and day, and those deleted within ``within_seconds`` with their mean lifetime.

    Creations and deletions are unioned and scanned per page in reverse time order, which matches each creation
    to the next deletion without a many-to-many join.
    """
    titled_changes = changes.filter(F.col("title").isNotNull())
    is_deletion = (EVENT["log_type"].text() == "delete") & (
        EVENT["log_action"].text() == "delete"
    )
    deletions = parse_json_strictly(
        titled_changes.filter(has_type("log")), "raw_json"
    ).filter(is_deletion)
    lifecycle_events = (
        titled_changes.filter(has_type("new"))
        .unionByName(deletions.select(titled_changes.columns))
        .groupBy(*PAGE_KEY, "timestamp_event")
        .agg(
            F.count_if(has_type("new")).alias("created"),
            F.bool_or(has_type("log")).alias("has_deletion"),
        )
    )
    lifetime = F.unix_micros("deleted_at") - F.unix_micros("timestamp_event")
    deleted_count = F.when(
        lifetime <= within_seconds * MICROS_PER_SECOND, F.col("created")
    )
    return (
        OrderedRows.of(lifecycle_events, PAGE_KEY, [F.desc("timestamp_event")])
        .with_last_known(
            "deleted_at", F.when(F.col("has_deletion"), F.col("timestamp_event"))
        )
        .rows.filter("created > 0")
        .groupBy("wiki", event_date())
        .agg(
            F.sum("created").alias("created"),
            F.zeroifnull(F.sum(deleted_count)).alias("deleted"),
            (
                F.sum(deleted_count * (lifetime / MICROS_PER_SECOND))
                / F.sum(deleted_count)
            ).alias("mean_lifetime"),
        )
    )

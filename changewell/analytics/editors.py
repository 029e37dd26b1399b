"""Editor population metrics. Results are aggregated and contain no user names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewell.functions.aggregates import (
    to_decimal,
    share_of_group_total,
    sum_columns,
)
from changewell.functions.changes import (
    editor,
    event_date,
    has_editor,
    has_type,
    is_bot,
    is_human,
)
from changewell.functions.text import is_address
from changewell.functions.times import MINUTE, period_start
from changewell.layouts import TableLayout
from changewell.operators.sessions import (
    aggregate_into_slots,
    span_aggregates,
    number_sessions,
)
from changewell.operators.skew import repartition_across_cores
from changewell.scratch import checkpointed

EDITOR_SKETCHES = TableLayout(
    "editor_sketches",
    {"wiki": "string", "event_date": "date", "sketch": "binary"},
    key=("event_date", "wiki"),
)


def get_editor_type_shares(changes: DataFrame) -> DataFrame:
    """Break down each wiki's daily changes by editor type: bot, unknown, unregistered or registered."""
    editor_type = (
        F.when(is_bot(), "bot")
        .when(editor().isNull(), "unknown")
        .when(is_address(F.col("user_name")), "unregistered")
        .otherwise("registered")
    )
    return (
        changes.groupBy(event_date(), "wiki", editor_type.alias("editor_kind"))
        .agg(F.count("*").alias("events"), F.count_distinct(editor()).alias("accounts"))
        .withColumn("share", share_of_group_total("events", "event_date", "wiki"))
    )


def summarise_sessions(changes: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Summarise the count, size and duration of human editing sessions per wiki. The median is exact."""
    account_key = ["wiki", "user_name"]
    edits = changes.filter(has_type("edit", "new") & is_human() & has_editor())
    truncated_edits = edits.withColumn(
        "timestamp_event", period_start("timestamp_event", 1)
    )
    slots = number_sessions(
        aggregate_into_slots(truncated_edits, account_key, gap_seconds),
        account_key,
        gap_seconds,
    )
    duration = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    return (
        slots.groupBy(*account_key, "session_no")
        .agg(*span_aggregates())
        .groupBy("wiki", duration.alias("seconds"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("session_no") == 1).alias("editors"),
            F.count_if(F.col("edits") == 1).alias("single_edit_sessions"),
            F.sum("edits").alias("edits"),
        )
        .groupBy("wiki")
        .agg(
            *sum_columns("sessions", "editors", "single_edit_sessions"),
            (F.sum("edits") / F.sum("sessions")).alias("mean_edits"),
            F.percentile("seconds", 0.5, F.col("sessions")).alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def get_cohort_retention(changes: DataFrame) -> DataFrame:
    """Compute day-N retention of human editors across all wikis, with cohorts defined by first-seen date."""
    active_days = (
        changes.filter(is_human() & has_editor())
        .select("user_name", event_date())
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_name"))
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("active_editors"))
        # The whole cohort is active on day 0, so the maximum daily count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_editors").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.col("active_editors") / F.col("cohort_size"))
    )


def get_editor_concentration(changes: DataFrame) -> DataFrame:
    """Compute each wiki's Gini coefficient of changes per human editor, and the top decile's share of changes.

    Both are derived from a histogram of per-editor counts, which has at most sqrt(2N) bins for N changes.
    """
    histogram = (
        changes.filter(is_human() & has_editor())
        .groupBy("wiki", "user_name")
        .agg(F.count("*").alias("each"))
        .groupBy("wiki", "each")
        .agg(F.count("*").alias("peers"))
    )
    window = Window.partitionBy("wiki")
    freq = F.col("peers")
    num_more_active = F.col("busier")
    num_editors = F.col("editors")
    num_less_active = num_editors - num_more_active - freq
    num_in_top_decile = F.greatest(
        F.lit(0), F.least(freq, F.ceil(num_editors / 10) - num_more_active)
    )
    total_events = F.sum(F.col("each") * freq)
    # Over all pairs, each count is added once per less active editor and subtracted once per more active editor.
    pairwise_diff_sum = F.sum(
        to_decimal("each") * freq * (num_less_active - num_more_active)
    )
    return (
        histogram.withColumns(
            {
                "editors": F.sum(freq).over(window),
                "busier": F.sum(freq).over(window.orderBy(F.desc("each"))) - freq,
            }
        )
        .groupBy("wiki", "editors")
        .agg(
            total_events.alias("events"),
            (pairwise_diff_sum.cast("double") / num_editors / total_events).alias(
                "gini"
            ),
            (F.sum(F.col("each") * num_in_top_decile) / total_events).alias(
                "top_tenth_share"
            ),
        )
    )


def get_wiki_overlap(changes: DataFrame) -> DataFrame:
    """Return the shared editor count and Jaccard index for each pair of wikis with a human editor in common.

    Editors are pre-aggregated by their set of wikis. Pairs are then generated per distinct set rather than
    per editor or change, and every generated pair appears in the result.
    """
    wiki_sets = checkpointed(
        changes.filter(is_human() & has_editor())
        .select("user_name", "wiki")
        .distinct()
        .groupBy("user_name")
        .agg(F.sort_array(F.collect_list("wiki")).alias("wikis"))
        .groupBy("wikis")
        .agg(F.count("*").alias("editors"))
    )
    editor_counts = (
        wiki_sets.select(F.explode("wikis").alias("wiki"), "editors")
        .groupBy("wiki")
        .sum("editors")
    )
    union_size = F.col("editors_a") + F.col("editors_b") - F.col("shared_editors")
    return (
        _explode_wiki_pairs(wiki_sets)
        .groupBy("wiki_a", "wiki_b")
        .agg(F.sum("editors").alias("shared_editors"))
        .join(editor_counts.toDF("wiki_a", "editors_a"), "wiki_a")
        .join(editor_counts.toDF("wiki_b", "editors_b"), "wiki_b")
        .select(
            "wiki_a",
            "wiki_b",
            "shared_editors",
            (F.col("shared_editors") / union_size).alias("jaccard"),
        )
    )


def _explode_wiki_pairs(wiki_sets: DataFrame, chunk_size: int = 32) -> DataFrame:
    """Explode each wiki set into sorted pairs. Large sets are chunked by ``wiki_a`` to spread them across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.size("wikis"), F.lit(chunk_size))
    chunks = wiki_sets.filter(F.size("wikis") > 1).withColumn(
        "start", F.explode(chunk_starts)
    )
    remaining_wikis = F.slice(
        "wikis", F.col("start") + F.col("place") + 1, F.size("wikis")
    )
    return (
        repartition_across_cores(chunks, ["wikis", "start"])
        .select(
            "*",
            F.posexplode(F.slice("wikis", "start", chunk_size)).alias(
                "place", "wiki_a"
            ),
        )
        .select("wiki_a", F.explode(remaining_wikis).alias("wiki_b"), "editors")
    )


def build_editor_sketches(changes: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of editors per wiki and date, including bots.

    At 14 bits a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    sketch = F.hll_sketch_agg("user_name", precision_bits).alias("sketch")
    return changes.filter(has_editor()).groupBy("wiki", event_date()).agg(sketch)


def estimate_distinct_editors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct editors per wiki and date, per wiki, per date and overall. A null dimension means "all"."""
    return sketches.cube("wiki", "event_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("editors")
    )

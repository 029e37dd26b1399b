"""Breakdowns of changes by wiki, site, namespace and type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.aggregates import (
    approx_quantiles,
    share_of_group_total,
    sum_columns,
)
from changewell.functions.changes import (
    CHANGE_TYPES,
    editor,
    event_count_aggs,
    event_date,
    has_type,
    is_bot,
    is_human,
)
from changewell.functions.event_fields import namespace, size_change
from changewell.functions.json_values import parse_json_strictly, with_column_once
from changewell.operators.ranking import with_count_rank
from changewell.scratch import checkpointed


def build_report_cube(changes: DataFrame) -> DataFrame:
    """Compute report totals for every combination of date, wiki and change type; null stands for "all"."""
    return (
        changes.filter(F.col("change_type").isNotNull())
        .groupBy(event_date(), "wiki", "change_type")
        .agg(*event_count_aggs())
        # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
        .cube("event_date", "wiki", "change_type")
        .agg(*sum_columns("total_events", "bot_events"))
        .withColumn("bot_share", F.col("bot_events") / F.col("total_events"))
    )


def rank_wikis_by_volume(changes: DataFrame) -> DataFrame:
    """Return each wiki's share of all changes and its rank with and without bots. Tied wikis share a rank."""
    volumes = checkpointed(
        changes.groupBy("wiki").agg(
            F.count("*").alias("total_events"),
            F.count_if(is_human()).alias("human_events"),
        )
    )
    share = F.col("total_events") / volumes.agg(F.sum("total_events")).scalar()
    return (
        volumes.transform(with_count_rank, "total_events", "total_rank")
        .transform(with_count_rank, "human_events", "human_rank")
        .select(
            "wiki",
            "total_events",
            "human_events",
            share.alias("share"),
            "total_rank",
            "human_rank",
        )
    )


def count_changes_by_namespace(changes: DataFrame) -> DataFrame:
    """Count changes per wiki and namespace, with a column for each documented type and one for all other types."""
    type_counts = [
        F.count_if(has_type(name)).alias(f"{name}_events") for name in CHANGE_TYPES
    ]
    other_count = F.count_if(
        F.col("change_type").isNull() | ~has_type(*CHANGE_TYPES)
    ).alias("other_events")
    parsed = parse_json_strictly(changes, "raw_json")
    return parsed.groupBy("wiki", namespace().alias("namespace")).agg(
        *type_counts, other_count
    )


def get_language_shares(changes: DataFrame) -> DataFrame:
    """Return each language's share of its site family, parsed from server names like ``language.family.example``.

    Server names in any other format are grouped under a null family and language.
    """
    server = F.lower("server_name")
    host_parts = F.split(server, r"\.")
    site = F.when(
        (F.size(host_parts) >= 3) & ~F.array_contains(host_parts, ""), host_parts
    )
    return (
        changes.select(
            site.alias("site"), F.when(is_human(), editor()).alias("human_editor")
        )
        .groupBy(
            F.col("site")[1].alias("site_family"),
            F.col("site")[0].alias("site_language"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("human_editor").alias("human_editors"),
        )
        .withColumn("family_share", share_of_group_total("events", "site_family"))
    )


def get_edit_size_quantiles(changes: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate quantiles of the signed edit size per wiki and bot flag, with a rank error of about 1/``accuracy``."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    edits = parse_json_strictly(changes.filter(has_type("edit")), "raw_json")
    return (
        with_column_once(edits, "size", size_change())
        .filter(F.col("size").isNotNull())
        .groupBy("wiki", is_bot().alias("is_bot"))
        .agg(
            F.count("*").alias("edits"), *approx_quantiles("size", quantiles, accuracy)
        )
    )

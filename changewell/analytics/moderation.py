"""Moderation signals: suspicious edits, reverts and edit wars. Results contain no user names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.functions.changes import (
    PAGE_KEY,
    has_type,
    is_bot,
    is_human,
    is_page_edit,
)
from changewell.functions.event_fields import is_blanking
from changewell.functions.json_values import EVENT, parse_json_strictly
from changewell.functions.text import has_letter_run, is_shouting
from changewell.layouts import EVENT_KEY
from changewell.operators.ordered import OrderedRows
from changewell.operators.ranking import first_per_key
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed

_EDIT_ORDER = ("timestamp_event", "source_event_id")


def flagged_edits(changes: DataFrame) -> DataFrame:
    """Return human edits that blank the page or whose comment contains shouting or a run of repeated letters."""
    comment = F.col("comment")
    return (
        parse_json_strictly(changes.filter(has_type("edit") & is_human()), "raw_json")
        .select(
            *EVENT_KEY,
            "title",
            is_blanking().alias("blanking"),
            is_shouting(comment).alias("shouting"),
            has_letter_run(comment).alias("repetition"),
        )
        .filter("blanking OR shouting OR repetition")
    )


def find_reverts(changes: DataFrame) -> DataFrame:
    """Find revisions that restore a page to its size before the parent revision.

    Revisions are deduplicated first, keeping the earliest row.
    """
    revision_cols = {
        "revision": EVENT["revision"]["new"].integer(),
        "parent": EVENT["revision"]["old"].integer(),
        "old_len": EVENT["old_len"].integer(),
        "new_len": EVENT["new_len"].integer(),
    }
    edits = (
        parse_json_strictly(changes.filter(has_type("edit")), "raw_json")
        .withColumns(revision_cols)
        .select(*EVENT_KEY, "title", is_bot().alias("by_bot"), *revision_cols)
        .dropna(subset=list(revision_cols))
    )
    deduped = first_per_key(edits, ["wiki", "revision"], _EDIT_ORDER)
    revisions = checkpointed(
        deduped.withColumn("second", F.unix_seconds("timestamp_event")).drop(
            *_EDIT_ORDER
        )
    )
    # Alias the columns to match the join keys of a reverting revision.
    candidates = revisions.filter("old_len != new_len").select(
        "wiki",
        F.col("revision").alias("parent"),
        F.col("old_len").alias("new_len"),
        "title",
        F.col("second").alias("made_at"),
    )
    return salted_join(
        revisions.drop("title"), candidates, ["wiki", "parent", "new_len"]
    ).select(
        "wiki",
        F.col("revision").alias("reverting_revision"),
        F.col("parent").alias("reverted_revision"),
        "title",
        (F.col("second") - F.col("made_at")).alias("seconds_to_revert"),
        "by_bot",
    )


def find_edit_wars(changes: DataFrame, min_reversals: int = 3) -> DataFrame:
    """Find runs of consecutive edits to a page in which each reverses another editor's preceding size change."""
    edits = parse_json_strictly(changes.filter(is_page_edit()), "raw_json").select(
        *PAGE_KEY,
        *_EDIT_ORDER,
        "user_name",
        EVENT["old_len"].integer().alias("old_len"),
        EVENT["new_len"].integer().alias("new_len"),
    )
    reverts_previous = (
        (F.col("previous.user_name") != F.col("user_name"))
        & (F.col("previous.old_len") != F.col("previous.new_len"))
        & (F.col("previous.old_len") == F.col("new_len"))
    )
    # Gaps and islands: reversals in the same run share the same running count of non-reversal edits.
    runs = (
        OrderedRows.of(edits, PAGE_KEY, _EDIT_ORDER)
        .with_previous("previous", F.struct("user_name", "old_len", "new_len"))
        .with_column("is_reversal", F.coalesce(reverts_previous, F.lit(False)))
        .with_running_sums(run=(~F.col("is_reversal")).cast("int"))
        .rows.filter("is_reversal")
        .groupBy(*PAGE_KEY, "run")
        .agg(
            F.min("timestamp_event").alias("started_at"),
            F.max("timestamp_event").alias("ended_at"),
            F.count("*").alias("reversals"),
            F.count_distinct("user_name").alias("editors"),
        )
        .filter(F.col("reversals") >= min_reversals)
    )
    numbered = OrderedRows.of(runs, PAGE_KEY, ["run"]).with_row_number("war_no").rows
    return numbered.select(
        *PAGE_KEY,
        F.col("war_no").cast("int"),
        "started_at",
        "ended_at",
        "reversals",
        "editors",
    )

"""Join page creations to follow-up edits made soon after by other users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.changes import PAGE_KEY, event_date, has_type, is_page_change
from changewell.functions.times import DAY, MICROS_PER_SECOND, period_no
from changewell.layouts import RAW_CHANGES, TableLayout
from changewell.scratch import checkpointed
from changewell.sources.batch_log import BatchLog
from changewell.sources.keyed_table import FileTable
from changewell.sources.store import Store
from changewell.streaming.runner import StreamSettings, for_each_batch

FOLLOWUPS = TableLayout(
    "followups",
    {
        **RAW_CHANGES.pick(*PAGE_KEY),
        "created_at": "timestamp",
        "creation_id": "string",
        "edited_at": "timestamp",
        "edit_id": "string",
    },
)

_KEY = ("event_date", *PAGE_KEY, "change_type", "timestamp_event", "source_event_id")

PAGE_CHANGES = TableLayout(
    "page_changes",
    RAW_CHANGES.pick(*_KEY, "user_name"),
    _KEY,
    partition_by="event_date",
)


class FollowupMonitor:
    """Appends a creation-edit pair for each edit by another user within ``within_seconds`` of a page's creation.

    Events may arrive out of order and arbitrarily late. Earlier changes are stored in a date-partitioned table
    instead of streaming state, and each batch reads only the partitions within its join window.
    """

    def __init__(self, spark: SparkSession, store: Store, within_seconds: int = DAY):
        self.pairs = BatchLog(spark, FOLLOWUPS, store.child(FOLLOWUPS.name))
        self._earlier = FileTable(spark, PAGE_CHANGES, store.child(PAGE_CHANGES.name))
        self._within_seconds = within_seconds

    def follow(self, changes: DataFrame, settings: StreamSettings) -> None:
        changes_with_user = changes.filter(
            is_page_change() & F.col("user_name").isNotNull()
        ).withColumn("event_date", event_date())
        for_each_batch(
            changes_with_user.select(*PAGE_CHANGES.columns), self._apply, settings
        )

    def _apply(self, batch_df: DataFrame, token: str) -> None:
        day_offset = F.explode(
            F.sequence(F.lit(0), F.lit(-(-self._within_seconds // DAY)))
        )
        signed_offset = F.when(has_type("new"), F.col("days")).otherwise(-F.col("days"))
        lookup_keys = batch_df.withColumn("days", day_offset).select(
            F.date_add("event_date", signed_offset).alias("event_date"),
            *PAGE_KEY,
            F.when(has_type("new"), "edit").otherwise("new").alias("change_type"),
        )
        history_df = self._earlier.matching(lookup_keys).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = checkpointed(
            history_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
        )
        # Write the changes last: until they are committed, a replayed batch produces the same pairs.
        self.pairs.append(find_new_pairs(combined_df, self._within_seconds), token)
        self._earlier.upsert(batch_df, token)


def find_new_pairs(
    changes: DataFrame, within_seconds: int, num_salts: int = 8
) -> DataFrame:
    """Return the pairs of a creation and a follow-up edit where at least one side is flagged ``is_new``.

    The join key is the page, the edit's time period and a salt. This spreads a hot page's edits across ``num_salts``
    tasks per period. Only the creations, which are rare, are replicated.
    """

    def build_join_side(
        change_type: str, time_alias: str, id_alias: str, user_alias: str
    ) -> DataFrame:
        return changes.filter(has_type(change_type)).select(
            *PAGE_KEY,
            F.col("timestamp_event").alias(time_alias),
            F.col("source_event_id").alias(id_alias),
            F.col("user_name").alias(user_alias),
            F.col("is_new").alias(f"{id_alias}_is_new"),
            period_no("timestamp_event", within_seconds).alias("period"),
        )

    edits = build_join_side("edit", "edited_at", "edit_id", "editor").withColumn(
        "salt", F.pmod(F.hash("edit_id", "edited_at"), F.lit(num_salts))
    )
    creations = (
        build_join_side("new", "created_at", "creation_id", "creator")
        .withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
        .withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
    )
    delay_micros = F.unix_micros("edited_at") - F.unix_micros("created_at")
    return (
        creations.join(edits, [*PAGE_KEY, "period", "salt"])
        .filter(
            delay_micros.between(0, within_seconds * MICROS_PER_SECOND)
            & (F.col("editor") != F.col("creator"))
        )
        .filter(F.col("creation_id_is_new") | F.col("edit_id_is_new"))
        .select(*FOLLOWUPS.columns)
    )

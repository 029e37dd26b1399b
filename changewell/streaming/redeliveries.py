"""Deduplicate the topic by forwarding its messages without unchanged redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.layouts import (
    ARRIVAL_COLUMNS,
    EVENT_KEY,
    RAW_CHANGES,
    TOPIC_MESSAGES,
    TableLayout,
)
from changewell.operators.normalize import accepted_events
from changewell.operators.ordered import OrderedRows
from changewell.operators.skew import salted_join
from changewell.scratch import checkpointed
from changewell.sources.batch_log import BatchLog
from changewell.sources.keyed_table import FileTable
from changewell.streaming.in_order import for_each_offset_range
from changewell.streaming.runner import StreamSettings

_EVENT_KEY_COLUMNS = RAW_CHANGES.pick("event_date", *EVENT_KEY)
_VERSION_COLUMNS = {"digest": "binary", "version_no": "int"}

FORWARDED_MESSAGES = TableLayout(
    "forwarded_messages",
    {**TOPIC_MESSAGES.columns, **_EVENT_KEY_COLUMNS, **_VERSION_COLUMNS},
    tuple(ARRIVAL_COLUMNS),
    partition_by="event_date",
)

LAST_DIGESTS = TableLayout(
    "last_digests",
    {**_EVENT_KEY_COLUMNS, **_VERSION_COLUMNS},
    tuple(_EVENT_KEY_COLUMNS),
    partition_by="event_date",
)


def forward_new_versions(
    messages: DataFrame, output: BatchLog, settings: StreamSettings
) -> None:
    """Forward each valid message that is its event's first delivery or differs from the previous one, by offset.

    Payloads are compared in canonical form. Each event's latest digest is stored in a date-partitioned table under
    the output directory, so a duplicate is dropped however late it arrives, and only its own partition is read.
    """
    digests = FileTable(
        output.spark, LAST_DIGESTS, output.store.child(f"_{LAST_DIGESTS.name}")
    )

    def forward_batch(batch_df: DataFrame, token: str) -> None:
        output.append(
            find_new_versions(
                batch_df, digests.matching(batch_df.select(*_EVENT_KEY_COLUMNS))
            ),
            token,
        )
        # Commit the digests last so that a replay before that commit compares against the same ones.
        latest_version = F.max(F.struct("version_no", "digest")).alias("newest")
        digests.upsert(
            output.read_last_batch()
            .groupBy(*_EVENT_KEY_COLUMNS)
            .agg(latest_version)
            .select(*_EVENT_KEY_COLUMNS, "newest.*"),
            token,
        )

    deliveries_df = accepted_events(messages).select(
        *TOPIC_MESSAGES.columns,
        *_EVENT_KEY_COLUMNS,
        F.unhex(F.sha2("raw_json", 256)).alias("digest"),
    )
    for_each_offset_range(deliveries_df, forward_batch, settings)


def find_new_versions(
    deliveries_df: DataFrame, last_forwarded_df: DataFrame
) -> DataFrame:
    """Return the deliveries that change their event's digest, numbered after its last forwarded version.

    Only the keys and digests of the few events with multiple deliveries are sorted.
    """
    key_cols = list(EVENT_KEY)
    position = F.struct(*ARRIVAL_COLUMNS, "msg_partition").alias("position")
    stored_df = checkpointed(
        last_forwarded_df.select(
            *key_cols, "digest", F.col("version_no").alias("known_version")
        )
    )
    history_df = deliveries_df.select(*key_cols, position, "digest").unionByName(
        stored_df, allowMissingColumns=True
    )
    duplicate_keys_df = (
        history_df.groupBy(key_cols).count().filter(F.col("count") > 1).select(key_cols)
    )
    redeliveries_df = (
        OrderedRows.of(
            salted_join(history_df, duplicate_keys_df, key_cols),
            key_cols,
            [F.desc("known_version"), "position"],
        )
        .with_previous("previous_digest", F.col("digest"))
        .with_column("is_repeat", F.col("digest").eqNullSafe(F.col("previous_digest")))
        .with_running_sums(
            version_no=F.coalesce("known_version", (~F.col("is_repeat")).cast("int"))
        )
        .rows.filter(F.col("previous_digest").isNotNull())
        .select(*key_cols, "position", "is_repeat", F.col("version_no").cast("int"))
    )
    return (
        deliveries_df.select("*", position)
        .join(redeliveries_df, [*key_cols, "position"], "left")
        .fillna({"is_repeat": False, "version_no": 1})
        .filter(~F.col("is_repeat"))
        .drop("position", "is_repeat")
    )

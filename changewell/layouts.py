"""Explicit schemas and keys for the pipeline's tables. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Deduplication key: deliveries that share these columns are the same event.
EVENT_KEY = ("wiki", "timestamp_event", "source_event_id")

# Arrival order of messages in the topic. A file-backed topic written by the relay stores an entire
# capture at one offset, and ``frame_no`` orders the messages within it. Elsewhere ``frame_no`` is null.
ARRIVAL_COLUMNS = {"msg_offset": "bigint", "frame_no": "bigint"}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key and partitioning.

    Attributes:
        name: The table's name in a namespace or data directory.
        columns: Mapping of column names to Spark SQL types.
        key: Primary key columns, which also define the sort order within files.
        partition_by: The date column to partition by, if any.
        derived: Key columns that should be derivable from the others and are excluded from row identity.
        version: Extra upsert columns that determine the latest of two rows with the same key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    derived: tuple[str, ...] = ()
    version: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def identity(self) -> list[str]:
        return [name for name in self.key if name not in self.derived]

    def pick(self, *names: str) -> dict[str, str]:
        """Return the named columns and their types, for declaring a related table."""
        return {name: self.columns[name] for name in names}


FEED_CAPTURES = TableLayout(
    "feed_captures",
    {"capture_id": "bigint", "opened_at": "timestamp", "body": "string"},
    key=("capture_id",),
)

# In a file-backed topic written by the relay, ``frame_id`` is the feed's own id, used to resume after a reconnect.
TOPIC_MESSAGES = TableLayout(
    "topic_messages",
    {
        **ARRIVAL_COLUMNS,
        "msg_partition": "int",
        "received_at": "timestamp",
        "msg_value": "binary",
        "frame_id": "string",
    },
    key=tuple(ARRIVAL_COLUMNS),
)

REJECTED_MESSAGES = TableLayout(
    "rejected_messages",
    {
        **ARRIVAL_COLUMNS,
        "msg_partition": "int",
        "reject_reason": "string",
        "msg_value": "binary",
    },
    key=tuple(ARRIVAL_COLUMNS),
)

RAW_CHANGES = TableLayout(
    "changes_raw",
    {
        "event_date": "date",
        "wiki": "string",
        "event_hour": "int",
        "timestamp_event": "timestamp",
        "source_event_id": "string",
        "title": "string",
        "user_name": "string",
        "change_type": "string",
        "bot": "boolean",
        "server_name": "string",
        "comment": "string",
        "raw_json": "string",
    },
    key=("event_date", "wiki", "event_hour", "timestamp_event", "source_event_id"),
    partition_by="event_date",
    derived=("event_date", "event_hour"),
    version=ARRIVAL_COLUMNS,
)

LEGACY_CHANGES = TableLayout(
    "changes_legacy",
    {
        "id": "string",
        "title": "string",
        "user_name": "string",
        "type": "string",
        "wiki": "string",
        "bot": "boolean",
        "server_name": "string",
        "comment": "string",
        "timestamp_event": "timestamp",
        "parsed_date": "string",
    },
    key=("id",),
)

HOURLY_COUNTS = TableLayout(
    "stored_hourly_counts",
    {
        "event_date": "date",
        "wiki": "string",
        "event_hour": "int",
        "change_type": "string",
        "total_events": "bigint",
        "bot_events": "bigint",
    },
    key=("event_date", "wiki", "event_hour", "change_type"),
    partition_by="event_date",
)

EDIT_REVIEWS = TableLayout(
    "edit_reviews",
    {
        "source_event_id": "string",
        "wiki": "string",
        "timestamp_event": "timestamp",
        "is_vandalism": "boolean",
    },
)

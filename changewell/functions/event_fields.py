"""Expressions for event fields that need more than a type check. All read from the parsed event."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewell.functions.json_values import EVENT, INT32_MAX, INT32_MIN, canonical_json

# Minimum and maximum epoch seconds for the years 1 to 9999.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"


def event_time() -> Column:
    """Parse the ``timestamp`` field from epoch seconds, returning null if it is invalid.

    Numbers are truncated toward zero, booleans become 1 or 0, and strings must represent an integer. The range
    check rejects epochs sent in milliseconds.
    """
    field = EVENT["timestamp"]
    seconds = field.cast("bigint")
    is_well_formed = ~field.is_text() | field.cast("string").rlike(_INTEGER_PATTERN)
    return F.timestamp_seconds(
        F.when(is_well_formed & seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    )


def event_id(payload: Column) -> Column:
    """Return ``meta.id`` as a string, falling back to the canonical JSON's SHA-1, which is stable across replays."""
    meta_id = EVENT["meta"]["id"]
    return F.when(meta_id.is_truthy(), meta_id.as_exact_string(payload)).otherwise(
        F.sha1(canonical_json(payload))
    )


def emitted_at() -> Column:
    """``meta.dt`` if it is a valid time of the form 2024-03-01T22:00:05Z, with up to six fraction digits."""
    text = EVENT["meta"]["dt"].text()
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def namespace() -> Column:
    """Return the page's namespace if it is a 32-bit integer, else null. Articles are in namespace 0."""
    return EVENT["namespace"].integer_between(INT32_MIN, INT32_MAX).cast("int")


def page_length(field: str) -> Column:
    """Return ``old_len`` or ``new_len`` if it is a valid page size (a non-negative 32-bit integer), else null."""
    return EVENT[field].integer_between(0, INT32_MAX)


def size_change() -> Column:
    """Return the bytes added to the page, negative for a removal; null unless both lengths are valid."""
    return page_length("new_len") - page_length("old_len")


def is_blanking() -> Column:
    """True for an edit that shrinks a page of at least 500 bytes to less than 10% of its size; never null."""
    old_len = page_length("old_len")
    new_len = page_length("new_len")
    return F.coalesce((new_len * 10 < old_len) & (old_len >= 500), F.lit(False))

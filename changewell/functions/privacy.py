"""Column expressions for masking PII in exports."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from changewell.functions.text import ADDRESS

USER_PREFIX = "User:"

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonym(name: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of a name, which is deterministic for a given secret and not derivable without it.

    The key is sent to the executors as a single-row DataFrame. A literal would leak into query plans and event logs.
    """
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def keyed_hash(pad: int, message: Column) -> Column:
        key_block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        key_subquery = (
            SparkSession.active()
            .createDataFrame(pa.table({"block": [key_block]}))
            .scalar()
        )
        return F.sha2(F.concat(key_subquery, message), 256)

    return keyed_hash(_OUTER_PAD, F.unhex(keyed_hash(_INNER_PAD, name.cast("binary"))))


def mask_user_page(title: Column) -> Column:
    """Truncate user page titles to their prefix, leaving other titles unchanged."""
    return F.when(title.startswith(USER_PREFIX), USER_PREFIX).otherwise(title)


def mask_comment(comment: Column) -> Column:
    """Replace user links with ``[user]``, then whitespace-delimited IP addresses with ``[address]``.

    A user link runs from ``[[User:`` through the next ``]]``; unclosed links are left unchanged.
    """
    # No link can follow the last "]]". Excluding that text avoids a wasted scan for each unclosed link.
    tail = F.substring_index(comment, "]]", -1)
    head = F.left(comment, F.length(comment) - F.length(tail))
    without_links = F.concat(
        F.regexp_replace(head, rf"(?s)\[\[{USER_PREFIX}.*?\]\]", "[user]"), tail
    )
    return F.regexp_replace(
        without_links, rf"(?<![^ \t\r\n]){ADDRESS}(?![^ \t\r\n])", "[address]"
    )

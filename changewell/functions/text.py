"""Column expressions for edit comments and user names. Every regex runs in linear time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An IPv4 address, or IPv6-like hex digits with at least two colons. Used as the user name of unregistered editors.
ADDRESS = (
    r"(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9a-fA-F]*+:[0-9a-fA-F]*+:[0-9a-fA-F:]*+)"
)

_ADDRESS_IN_TEXT = rf"(?<![\w:]){ADDRESS}(?![\w:])"
_LINK = r"\[\[[^\[\]]*+\]\]"


def is_address(name: Column) -> Column:
    """Check whether the entire name is an IP address."""
    return name.rlike(rf"\A{ADDRESS}\z")


def terms(text: Column | str) -> Column:
    """Extract lowercased tokens of at least three letters or combining marks, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]{3,}+"), 0)


def section_name(comment: Column | str) -> Column:
    """Extract the name from a leading ``/* section */`` marker, or return an empty string if there is none."""
    return F.trim(F.regexp_extract(comment, r"(?s)\A/\*(.*?)\*/", 1))


def is_shouting(comment: Column) -> Column:
    """Check whether the comment has at least five uppercase letters and no lowercase letters. Never null."""
    is_all_caps = ~comment.rlike(r"\p{Ll}") & comment.rlike(r"\A(?:\P{Lu}*+\p{Lu}){5}")
    return F.coalesce(is_all_caps, F.lit(False))


def has_letter_run(comment: Column) -> Column:
    """Check whether the same letter occurs at least six times in a row. Never null."""
    return F.coalesce(comment.rlike(r"(\p{L})\1{5}"), F.lit(False))


def prose(comment: Column) -> Column:
    """Replace the links and IP addresses in a comment with spaces."""
    return F.regexp_replace(comment, f"{_LINK}|{_ADDRESS_IN_TEXT}", " ")


def comment_shape(comment: Column) -> Column:
    """Return a comment's punctuation pattern, such as ``a: a (a)`` for "Fix: dead link (12)".

    Each link, IP address and phrase collapses to a single placeholder, so the pattern reveals a tool's template
    without exposing any words or names.
    """
    masked = F.regexp_replace(
        F.regexp_replace(comment, _LINK, "[[]]"), _ADDRESS_IN_TEXT, "a"
    )
    return F.regexp_replace(
        masked, r"[\p{L}\p{M}\p{N}]++(?:[ _'.-][\p{L}\p{M}\p{N}]++)*+", "a"
    )

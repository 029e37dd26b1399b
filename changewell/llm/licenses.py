"""Detect licences by sentence matching.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code
Files" (2010). A text is split into sentences, each normalised sentence is mapped to the id of a known licence
sentence, and the sequence of ids is matched against ordered rules. Everything runs as built-in Spark expressions,
with no shuffle.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.llm.frames import (
    bind_once,
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from changewell.llm.license_catalog import (
    LicenseCatalog,
    LicenseRule,
    build_standard_catalog,
)

# Ids for unmatched sentences: one for those that mention a licence, and one for all others.
UNRECOGNISED = "unrecognised"
_OTHER_SENTENCE_ID = "-"

# Line prefixes that are not part of a sentence: comment markers and list item numbers.
_LINE_PREFIX_PATTERN = (
    r"(?m)^[ \t]*+(?:[#*;%!>]++|/[/*]++|-{2,}+|<!--)?[ \t]*+(?:\d[.)] )?"
)

# A sentence ends after terminal punctuation (except in an abbreviation), after a colon at the end of a line, at a
# blank line, or before a line that starts like a notice. Other line breaks are treated as line wrapping.
_SENTENCE_END_PATTERN = (
    r"(?=\s)(?:(?<=[.!?])(?<!\b(?:[vV]|Inc|Ltd|Corp|Co)\.)|(?<=:)[ \t\r]*+\n|\n[ \t\r]*+\n"
    r"|\n(?=Copyright|SPDX|Licen[sc]ed\b|Licen[sc]e:|Released|Distributed|All [rR]ights|This |Permission ))\s*+"
)


def scan_licenses(docs: DataFrame, catalog: LicenseCatalog | None = None) -> DataFrame:
    """Add the ``licenses`` detected in each text, in alphabetical order, and the ``sentence_ids`` found in it.

    ``sentence_ids`` are in document order and include ``unrecognised`` for each sentence that mentions a licence but
    matches no catalog pattern; those texts should be reviewed manually. Null or empty texts get two empty lists, and
    long texts are not truncated. Rows are processed independently, so null ids, duplicate rows and empty DataFrames
    pass through.
    """
    catalog = catalog or build_standard_catalog()
    sentences = F.split(
        F.regexp_replace(text_or_empty(), _LINE_PREFIX_PATTERN, ""),
        _SENTENCE_END_PATTERN,
    )

    def has_keyword(text: Column) -> Column:
        return bind_once(
            F.lower(text),
            lambda lower: reduce(operator.or_, map(lower.contains, catalog.keywords)),
        )

    def get_sentence_id(sentence: Column) -> Column:
        sentence_id = bind_once(
            _normalise_sentence(sentence),
            lambda normalised: _classify_sentence(normalised, catalog),
        )
        return F.when(has_keyword(sentence), sentence_id).otherwise(_OTHER_SENTENCE_ID)

    sentence_ids = F.when(
        has_keyword(text_or_empty()), F.transform(sentences, get_sentence_id)
    )
    empty_array = F.array().cast("array<string>")
    return restore_columns_with_results(
        alias_passthrough_columns(docs).withColumn("ids", sentence_ids),
        docs,
        licenses=F.when(F.col("ids").isNull(), empty_array).otherwise(
            _match_rules(F.col("ids"), catalog.rules)
        ),
        sentence_ids=F.coalesce(F.array_remove("ids", _OTHER_SENTENCE_ID), empty_array),
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(F.lower(sentence), r"(?<!\d)\.|\.(?!\d)", " ")
    return F.replace(
        F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}.+]+", " ")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _classify_sentence(normalised: Column, catalog: LicenseCatalog) -> Column:
    matches = (
        F.when(normalised.rlike(pattern), sentence_id)
        for sentence_id, pattern in catalog.sentences.items()
    )
    return F.coalesce(
        *matches,
        F.when(normalised.contains("licens"), UNRECOGNISED),
        F.lit(_OTHER_SENTENCE_ID),
    )


def _match_rules(sentence_ids: Column, rules: tuple[LicenseRule, ...]) -> Column:
    """Serialise the ids as "<id><id>...", apply each rule in order, and extract the resulting "[licence]" markers."""
    rewrites = F.array(
        *(
            F.array(F.lit(_build_rule_pattern(rule)), F.lit(f"[{rule.license}]"))
            for rule in rules
        )
    )
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    collapsed = F.regexp_replace(
        sequence, f"(?:<{_OTHER_SENTENCE_ID}>)++", f"<{_OTHER_SENTENCE_ID}>"
    )
    rewritten = F.aggregate(
        rewrites, collapsed, lambda acc, rule: F.regexp_replace(acc, rule[0], rule[1])
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]"), 1))
    )


def _build_rule_pattern(rule: LicenseRule) -> str:
    return "".join(
        rf"(?:\Q<{name.removesuffix('?')}>\E)" + "?" * name.endswith("?")
        for name in rule.sentences
    )

"""Remove boilerplate lines that appear in many documents, such as menus, footers and cookie notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.llm.frames import (
    WHITE_SPACE,
    digest,
    alias_passthrough_columns,
    materialise,
    text_or_empty,
    restore_columns_with_results,
    remove_at_positions,
)
from changewell.operators.skew import salted_join


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, which is the text with its common lines removed.

    Texts are split on line feeds. A line's deduplication key is the line with whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_chars`` characters and appears in at least ``min_documents`` documents, all its lines
    are dropped from every document. The remaining lines keep their content and order.

    A null or empty text counts as one empty line, and a text whose lines are all dropped becomes empty. Rows with
    the same ``doc_id`` (including null) and the same text count as one document, and each is kept in the output.
    Long texts are not truncated, and empty input produces empty output.

    Finding common lines shuffles only line hashes and positions. Each text is shuffled once, for the final join.
    """
    hashed_docs = alias_passthrough_columns(docs).withColumn(
        "text_hash", F.xxhash64("text")
    )
    doc_key = F.struct("doc_id", "text_hash").alias("document")
    lines = F.split(text_or_empty(), "\n")

    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    occurrences = materialise(
        hashed_docs.select(doc_key, F.posexplode(lines).alias("position", "line"))
        .filter(F.length(trimmed_line) >= min_chars)
        .select("document", "position", digest(_ascii_lower(trimmed_line)).alias("key"))
    )
    doc_frequencies = occurrences.groupBy("key").agg(
        F.count_distinct("document").alias("documents")
    )
    common_keys = materialise(
        doc_frequencies.filter(F.col("documents") >= min_documents).select("key")
    )
    dropped_positions = (
        salted_join(occurrences, common_keys, ["key"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set("position").alias("positions"))
    )

    positions = F.col("positions")
    filtered_text = F.array_join(remove_at_positions(lines, positions), "\n")
    return restore_columns_with_results(
        hashed_docs.select("*", doc_key).join(dropped_positions, "document", "left"),
        docs,
        n_lines=F.size(lines).cast("bigint"),
        n_dropped=F.zeroifnull(F.array_size(positions)).cast("bigint"),
        kept_text=F.when(positions.isNull(), text_or_empty()).otherwise(filtered_text),
    )


def _ascii_lower(text: Column) -> Column:
    # Fast path: on ASCII-only text, lower() gives the same result as translate() and is many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )

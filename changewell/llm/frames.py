"""DataFrame transformations and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.scratch import materialize_to_parquet
from changewell.session import overridden

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Shuffle files are not needed once a step's result is written to shared storage, so clean them up immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small row groups let the next step split a table of long texts into small partitions, and keep read buffers small.
_COMPACT_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(8 * 2**20),
}


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and write it to shared storage, so that the result survives executor loss."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF | _COMPACT_PARQUET_CONF):
        return materialize_to_parquet(df)


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid collisions with intermediate columns."""
    return docs.toDF(*_internal_column_names(docs))


def restore_columns_with_results(
    aliased_df: DataFrame, docs: DataFrame, **results: Column
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns`, returning only the original columns of ``docs`` plus ``results``."""
    names = {
        alias: name
        for alias, name in zip(_internal_column_names(docs), docs.columns)
        if name.lower() not in results
    }
    # The generator blocks predicate pushdown, which would recompute a result column when a caller filters on it.
    result_cols = (
        [
            F.inline(
                F.array(
                    F.struct(*(value.alias(name) for name, value in results.items()))
                )
            )
        ]
        if results
        else []
    )
    return aliased_df.select(*names, *result_cols).toDF(*names.values(), *results)


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name.lower() in ("doc_id", "text") else f"_input_{n}"
        for n, name in enumerate(docs.columns)
    ]


def sort_by_doc_id(docs: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort globally by ``doc_id`` with nulls last, breaking ties by text hash and then by ``tie_breakers``."""
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("_text_hash"), *tie_breakers]
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    return (
        hashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_text_hash")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used in place of the text in comparisons."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from the non-empty array ``items``, in linear time."""

    def select_remaining(array: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(array) - 1), positions),
            lambda i: array[i],
        )

    return bind_once(items, select_remaining)

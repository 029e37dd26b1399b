"""Top-N selection, deduplication and ranking without shuffling a large group into one task."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame,
    keys: Iterable[str],
    order_by: Iterable[Column | str],
    limit: int,
    rank_name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_name``.

    Spark applies the limit in every input task, so hot groups are truncated before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_name, rank).filter(F.col(rank_name) <= limit)


def first_per_key(
    rows: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str]
) -> DataFrame:
    """Return the full first row for each key. Unlike aggregating over a struct, this allows column pruning."""
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Iterable[str], version_cols: Iterable[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` for each key, nulls included."""
    return first_per_key(rows, keys, [F.desc(name) for name in version_cols])


def with_count_rank(rows: DataFrame, count_column: str, rank_name: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a greater count, so ties share a rank.

    Only the distinct counts are ranked and broadcast. Counts that sum to N have at most about
    sqrt(2N) distinct values, regardless of the number of rows.
    """
    preceding_window = Window.orderBy(F.desc(count_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.zeroifnull(F.sum("tied").over(preceding_window)) + 1).cast("int")
    ranks = (
        rows.groupBy(count_column)
        .agg(F.count("*").alias("tied"))
        .select(count_column, rank.alias(rank_name))
    )
    return rows.join(F.broadcast(ranks), count_column)

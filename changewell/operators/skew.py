"""Data skew handling: salted joins for hot keys, and repartitioning of small but compute-heavy inputs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.session import shuffle_partitions

# A key is hot if it has at least one in this many rows, which also bounds the number of hot keys.
_ONE_IN = 1000

# Keys with fewer rows than this are cheap for one task to process, regardless of their share.
_MIN_HOT_ROWS = 100


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join (inner, left or left semi) to a lookup with one row per key, salting hot keys across all partitions.

    Only the lookup rows of hot keys are replicated. These keys are detected in a first pass over ``df``, which
    should be cheap to read and have mostly distinct rows. Spark's skew join optimization doesn't cover these
    joins: it doesn't apply when one side is an aggregate, when the next step reuses the join's partitioning, or
    when the hot rows all come from one task.
    """
    keys = list(keys)
    # Equal numbers of different types hash differently, so cast both sides to the key types of ``df``.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_hashes = _find_hot_values(df, key_hash)
    if not hot_hashes:
        return df.join(lookup, keys, how)

    num_salts = F.when(
        key_hash.isin(hot_hashes), shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def has_hot_keys(df: DataFrame, keys: Iterable[str]) -> bool:
    """Return whether any key has too large a share of the rows for one task. Reads only the key columns."""
    return bool(_find_hot_values(df, F.xxhash64(*keys)))


def _find_hot_values(df: DataFrame, value: Column) -> list[int]:
    """Find hot values with a top-k sketch. Estimation errors only affect a join's balance, never its result."""
    top_k = F.call_function("approx_top_k", value, F.lit(_ONE_IN), F.lit(4 * _ONE_IN))
    total, counts = df.agg(F.count("*"), top_k).first()
    return [
        item for item, count in counts if count >= max(total / _ONE_IN, _MIN_HOT_ROWS)
    ]


def has_few_partitions(df: DataFrame, per_core: int = 1) -> bool:
    """Return whether a batch DataFrame has fewer than ``per_core`` partitions per cluster core."""
    return (
        df.rdd.getNumPartitions()
        < per_core * df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that Spark would otherwise process in only a few tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)

"""Helpers for building and configuring Spark sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    # Dates and hours are computed in UTC regardless of the session time zone; this makes displayed timestamps match.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default Parquet timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression takes longer than running a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch overflows the default codegen cache of 100 classes, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(
    app_name: str = "changewell", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Master, memory and cluster parallelism are left to the caller."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # Streams keep one state store per partition, and Spark's default of 200 is slow on one machine.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the duration of a ``with`` block, then restore the previous values."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

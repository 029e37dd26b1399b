"""Helpers for storing intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from changewell.session import is_local
from changewell.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, setting the SparkContext's checkpoint directory if it is unset.

    Uses ``spark.checkpoint.dir``, falling back to the context's checkpoint directory. If neither is set, a local
    session gets a temporary directory and any other session raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="changewell-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Use for results that a plan reads several times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpointed`, but as Parquet so the optimizer knows the actual size.

    A checkpoint inherits its plan's size estimate. Iterative self-joins would square
    that estimate on every iteration, so they use this instead.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "step"))


class IterationTable:
    """A table rewritten on each loop iteration. Only the latest version is retained in the shared directory."""

    def __init__(self):
        self._path: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` like :func:`materialize_to_parquet`, then delete the previous version.

        ``rows`` may depend on the previous version, but nothing can read that version after this call.
        """
        files = Files(rows.sparkSession)
        path = scratch_folder(rows.sparkSession, "pass")
        materialized = _write_and_read_back(rows, path)
        files.claim(path)
        if self._path:
            files.remove_own(self._path)
        self._path = path
        return materialized


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Prepare a Spark session for steps that run Python on the executors."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from changewell.scratch import scratch_folder
from changewell.sources.files import Files

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Processing a batch of text with NumPy uses tens of times its size in memory, outside the JVM heap.
_BATCH_BYTES = 4 * 2**20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_path = Path(__file__).parent
    # If the package is not a directory, it was loaded from an archive that spark-submit has already distributed.
    if spark.sparkContext not in _contexts_with_package and package_path.is_dir():
        files = Files(spark)
        archive_path = files.absolute(f"{scratch_folder(spark, package_path.name)}.zip")
        files.write_bytes(archive_path, _zip_package(package_path))
        spark.sparkContext.addPyFile(archive_path)
        _contexts_with_package.add(spark.sparkContext)


def _zip_package(package_path: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_path.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_path.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()

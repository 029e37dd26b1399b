"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable
from fnmatch import fnmatch

from pyspark.sql import SparkSession

# Files and directories created by this run.
_owned_paths: set[str] = set()


class Files:
    """Hadoop FileSystem wrapper for directory listings and small marker files. Only deletes paths this run created."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def absolute(self, path: str) -> str:
        return self._system(path).makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system(path).exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system(path).isFile(self._path(path))

    def has_child(self, path: str, name: str) -> bool:
        # Some file systems raise an error when checking a path whose parent is a file.
        return not self.is_file(path) and self.exists(f"{path}/{name}")

    def all_names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system(directory).listStatus(self._path(directory))
        if not statuses:
            return []
        # Fetch all paths as one "{path,path}" string, since a Py4J call per entry would cost more than the listing.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        return f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, excluding those starting with "_" or ".", which Spark ignores."""
        return [
            name
            for name in self.all_names_in(directory)
            if not name.startswith(("_", "."))
        ]

    def bytes_in(self, directory: str) -> int:
        """Return the total size in bytes of the files in a directory and its subdirectories."""
        return (
            self._system(directory).getContentSummary(self._path(directory)).getLength()
        )

    def make_folder(self, path: str) -> None:
        self._system(path).mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        if not self._system(path).rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not create {new_path}")

    def claim(self, path: str) -> None:
        """Register a newly created file or directory as owned by this run."""
        _owned_paths.add(path.rstrip("/"))

    def remove_own(self, path: str) -> bool:
        """Delete a path if this run owns it or its parent. Otherwise leave it in place and return False."""
        path = path.rstrip("/")
        is_owned = path in _owned_paths or path.rpartition("/")[0] in _owned_paths
        return is_owned and self._system(path).delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system(path).create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def remembered(self, path: str, default_factory: Callable[[], object]):
        """Return the JSON value stored at ``path``, initializing the file from ``default_factory`` if it is missing."""
        if self.exists(path):
            return json.loads(self.read_text(path))
        value = default_factory()
        self.write_text(path, json.dumps(value))
        return value

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._conf)


def check_safe_to_overwrite(
    spark: SparkSession, directory: str, file_format: str
) -> None:
    """Raise ``FileExistsError`` if the directory holds anything but a previous export, to catch mistyped paths."""
    spark_output_patterns = (
        f"part-*.{file_format}*",
        "_SUCCESS",
        "_temporary",
        ".*.crc",
    )
    for name in Files(spark).all_names_in(directory):
        if not any(fnmatch(name, pattern) for pattern in spark_output_patterns):
            raise FileExistsError(
                f"{directory} holds {name}, so it is not an earlier export and won't be replaced"
            )

"""An isolated scratch directory for the tables, exports and checkpoints of a single plan run."""

import uuid

from pyspark.sql import SparkSession

from changewell.layouts import TableLayout
from changewell.scratch import scratch_folder
from changewell.sources import data_folder
from changewell.sources.batch_log import BatchLog
from changewell.sources.catalog import Namespace
from changewell.sources.keyed_table import FileTable
from changewell.sources.store import Store
from changewell.streaming.runner import StreamSettings


class Workspace:
    """Provides storage locations under a new scratch directory, each named after its table layout."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = Store(scratch_folder(spark, "run"))
        self.settings = StreamSettings(self.folder.child("checkpoint").path)
        self.report_folder = self.folder.child("report").path

    def store(self, layout: TableLayout) -> Store:
        return self.folder.child(layout.name)

    def table(self, layout: TableLayout) -> FileTable:
        return FileTable(self._spark, layout, self.store(layout))

    def loaded_table(self, layout: TableLayout, data_dir: str) -> FileTable:
        """Return a workspace table loaded with a copy of the matching table in ``data_dir``."""
        table = self.table(layout)
        table.load(data_folder.table(self._spark, data_dir, layout))
        return table

    def log(self, layout: TableLayout) -> BatchLog:
        return BatchLog(self._spark, layout, self.store(layout))

    def new_namespace(self) -> Namespace:
        return Namespace(
            self._spark, f"changes_{uuid.uuid4().hex}", self.folder.child("tables")
        )

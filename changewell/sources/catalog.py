"""The catalog namespace for the raw, legacy and aggregate tables."""

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import HOURLY_COUNTS, LEGACY_CHANGES, RAW_CHANGES, TableLayout
from changewell.sources.files import Files
from changewell.sources.keyed_table import UNPARTITIONED, FileTable
from changewell.sources.store import Store

NAMESPACE_TABLES = (RAW_CHANGES, LEGACY_CHANGES, HOURLY_COUNTS)
_KEY_PROPERTY = "changewell.identified_by"


@dataclass(frozen=True)
class Namespace:
    """A database in the session catalog, with external tables backed by directories under ``store``.

    SQL queries see each table as of its last compaction. Upserts through :meth:`table` are compacted immediately,
    so every committed batch is visible. This rewrites the affected date partitions, so prefer large batches.
    """

    spark: SparkSession
    name: str
    store: Store
    _registered: dict[tuple[str, str], str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A namespace is named with letters, digits and underscores, not {self.name!r}"
            )
        if not self.store.holds_files:
            raise ValueError(
                f"Tables in {self.store.format!r} are created with that system's own tools"
            )

    def create(self) -> None:
        """Create the database and tables if missing, and sync the catalog with the latest compaction.

        Existing tables and files are preserved.
        """
        self._registered.clear()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {self._location(self.store.path)}"
        )
        for layout in NAMESPACE_TABLES:
            if not self.spark.catalog.tableExists(self.qualified(layout)):
                self._create_table(layout)
            self._register_files(layout)

    def table(self, layout: TableLayout) -> FileTable:
        table_store = self.store.child(layout.name)
        return FileTable(
            self.spark,
            layout,
            table_store,
            fold_every=1,
            after_fold=lambda: self._register_files(layout),
        )

    def qualified(self, layout: TableLayout) -> str:
        """Return the qualified table name, quoted for use in SQL."""
        return f"`{self.name}`.`{layout.name}`"

    def load(self, layout: TableLayout, df: DataFrame) -> None:
        self.table(layout).load(df)
        self._register_files(layout)

    def create_views(self) -> None:
        """Register a snapshot of each table's current rows as a temporary view with the same name."""
        for layout in NAMESPACE_TABLES:
            self.table(layout).read().createOrReplaceTempView(layout.name)

    def describe(self) -> DataFrame:
        """Return one row per catalog table and column, with its data type, key position and table row count."""
        return reduce(DataFrame.unionByName, map(self._describe, NAMESPACE_TABLES))

    def _create_table(self, layout: TableLayout) -> None:
        table_path = self.table(layout).store.path
        Files(self.spark).make_folder(table_path)
        partition_clause = (
            f"PARTITIONED BY ({layout.partition_by})" if layout.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(layout)} ({layout.ddl}) USING {self.store.format}"
            f" {partition_clause} LOCATION {self._location(table_path)}"
            f" TBLPROPERTIES ('{_KEY_PROPERTY}' = '{','.join(layout.key)}')"
        )

    def _register_files(self, layout: TableLayout) -> None:
        """Point the catalog table, if it exists, at the current data directories."""
        table_name = self.qualified(layout)
        locations = self.table(layout).folders()
        if not locations or not self.spark.catalog.tableExists(table_name):
            return
        changed = {
            part: path
            for part, path in locations.items()
            if self._registered.get((layout.name, part)) != path
        }
        if layout.partition_by:
            self._register_partitions(
                table_name,
                {p: path for p, path in changed.items() if p != UNPARTITIONED},
            )
        elif changed:
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {self._location(changed[UNPARTITIONED])}"
            )
        self.spark.catalog.refreshTable(table_name)
        self._registered.update(
            {(layout.name, part): path for part, path in changed.items()}
        )

    def _register_partitions(self, table_name: str, locations: dict[str, str]) -> None:
        existing = {
            part
            for (part,) in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        add_clauses = []
        for part, path in locations.items():
            partition_spec = "PARTITION ({} = '{}')".format(*part.split("="))
            if part in existing:
                self.spark.sql(
                    f"ALTER TABLE {table_name} {partition_spec} SET LOCATION {self._location(path)}"
                )
            else:
                add_clauses.append(f"{partition_spec} LOCATION {self._location(path)}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(add_clauses)}")

    def _describe(self, layout: TableLayout) -> DataFrame:
        table_name = self.qualified(layout)
        df = self.spark.table(table_name)
        key_cols = (
            self.spark.sql(f"SHOW TBLPROPERTIES {table_name} ('{_KEY_PROPERTY}')")
            .first()["value"]
            .split(",")
        )
        column_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.lit(key_cols.index(column) + 1 if column in key_cols else None)
                .cast("int")
                .alias("key_position"),
            )
            for column, data_type in df.dtypes
        ]
        count_df = df.agg(F.count("*").alias("table_rows"))
        return count_df.select(
            F.lit(layout.name).alias("table_name"),
            F.inline(F.array(column_structs)),
            "table_rows",
        )

    def _location(self, path: str) -> str:
        """Return the absolute path as a SQL literal. A relative path would resolve under the warehouse directory."""
        escaped = (
            Files(self.spark).absolute(path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"'{escaped}'"

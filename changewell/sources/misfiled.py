"""Index of bulk-loaded events whose stored date or hour does not match their timestamp."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.functions.changes import event_date, event_hour
from changewell.layouts import TableLayout
from changewell.sources.batch_log import BatchLog
from changewell.sources.files import Files
from changewell.sources.store import Store

_INDEX_FOLDER = "_misfiled"


@dataclass(frozen=True)
class MispartitionedRowIndex:
    """A lazily built index of a table's mispartitioned bulk-loaded rows, partitioned by actual event date.

    When such an event is redelivered, its key differs from that of the stored row. The index lets the upsert delete
    the stale row, so reads can rely on the key alone without scanning other date partitions.
    """

    spark: SparkSession
    layout: TableLayout
    table: Store

    def are_possible(self) -> bool:
        files = Files(self.spark)
        was_loaded = files.names_in(self.table.path) or files.has_child(
            self.table.path, _INDEX_FOLDER
        )
        return bool(self.layout.derived and was_loaded)

    def replaced_by(self, df: DataFrame) -> DataFrame:
        """Return the stored keys of events that ``df`` moves to another date or hour, with the incoming versions."""
        identity_columns = self.layout.identity
        version_columns = self.layout.version
        incoming_df = df.select(
            *identity_columns,
            event_date(),
            F.struct(*self.layout.derived).alias("new"),
            *version_columns,
        )
        # Filter by date so Spark can prune the other index partitions.
        dates = df.agg(F.collect_set(event_date())).scalar()
        index_df = self._index().filter(F.array_contains(dates, F.col("event_date")))
        moved_df = incoming_df.join(index_df, [*identity_columns, "event_date"]).filter(
            F.col("filed") != F.col("new")
        )
        return moved_df.select(*identity_columns, "filed.*", *version_columns)

    def _index(self) -> DataFrame:
        identity_columns = self.layout.identity
        derived_columns = self.layout.derived
        stored_columns = {
            f"filed_{name}": self.layout.columns[name] for name in derived_columns
        }
        columns = {
            **self.layout.pick("event_date", *identity_columns),
            **stored_columns,
        }
        index = BatchLog(
            self.spark,
            TableLayout("misfiled", columns, (), "event_date"),
            self.table.child(_INDEX_FOLDER),
        )
        if not index.tokens():
            is_mispartitioned = (F.col("event_date") != event_date()) | (
                F.col("event_hour") != event_hour()
            )
            mispartitioned_df = self.table.read(self.spark, self.layout).filter(
                is_mispartitioned
            )
            index.append(
                mispartitioned_df.select(
                    event_date(), *identity_columns, *derived_columns
                ).toDF(*columns),
                "loaded",
            )
        stored_values = F.struct(
            *(F.col(f"filed_{name}").alias(name) for name in derived_columns)
        )
        return index.read().select(
            *identity_columns, "event_date", stored_values.alias("filed")
        )

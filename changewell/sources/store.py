"""The location and format of a dataset."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import TableLayout
from changewell.operators.skew import salted_join
from changewell.sources.files import Files

FILE_FORMATS = ("parquet", "orc", "json", "avro", "csv", "text")

# On write, offset ranges of this size are hashed into this many buckets per date.
_OFFSETS_PER_RUN = 50_000
_BUCKETS_PER_DATE = 16

# Approximate micro-batch size per core, used unless the stream's options set a limit.
_BATCH_BYTES_PER_CORE = 256 * 2**20

_PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class Store:
    """A path and a Spark data source format, with options for its reader and writer.

    Formats other than :data:`FILE_FORMATS` are connectors, such as ``kafka``. They are configured through their
    options and need no path.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def holds_files(self) -> bool:
        return self.format in FILE_FORMATS

    def child(self, name: str) -> "Store":
        if not self.holds_files:
            raise ValueError(
                f"This output needs a folder of files, not the connector {self.format!r}"
            )
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def with_options(self, **options: str) -> "Store":
        return replace(self, options={**self.options, **options})

    def is_stream_output(self, spark: SparkSession) -> bool:
        """Return whether a streaming file sink writes here. If so, readers see only files in its metadata log."""
        return Files(spark).has_child(self.path, "_spark_metadata")

    def read(self, spark: SparkSession, layout: TableLayout) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        if self.holds_files:
            reader = reader.schema(layout.ddl)
        return reader.load(self.path).select(*layout.columns)

    def read_folders(
        self, spark: SparkSession, layout: TableLayout, paths: Sequence[str]
    ) -> DataFrame:
        """Read the given directories of the store without listing any others."""
        if not paths:
            return empty_df(spark, layout)
        df = spark.read.load(
            list(paths), self.format, layout.ddl, **self.options, basePath=self.path
        )
        return df.select(*layout.columns)

    def stream(self, spark: SparkSession, layout: TableLayout) -> DataFrame:
        """Stream files oldest first, in bounded micro-batches so progress through a large backlog is checkpointed.

        Set the ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` option to control the batch size.
        """
        path = self.path
        if Files(spark).is_file(path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        # By default Spark would skip a file that arrives with a modification time over a week old.
        defaults = {"maxFileAge": "36500d"}
        if not any(name.lower().endswith("pertrigger") for name in self.options):
            defaults["maxBytesPerTrigger"] = str(
                _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            )
        return spark.readStream.load(
            path, self.format, layout.ddl, **{**defaults, **self.options}
        )

    def stream_folders(
        self, spark: SparkSession, layout: TableLayout, paths: Sequence[str]
    ) -> DataFrame:
        """Stream the files in the given directories of the store."""
        relative_globs = (
            path.removeprefix(self.child("").path).rstrip("/") or "[^_.]*"
            for path in paths
        )
        glob_store = self.child(f"{{{','.join(relative_globs) or 'nothing'}}}")
        options = {"basePath": self.path} if paths else {}
        return (
            glob_store.with_options(**options)
            .stream(spark, layout)
            .select(*layout.columns)
        )

    def write(
        self, df: DataFrame, layout: TableLayout, mode: str, clustered: bool = False
    ) -> None:
        """Write ``df``, partitioning files by the layout's date and sorting by its key to enable data skipping.

        Args:
            clustered: Whether ``df`` is already partitioned by date and sorted by key, so needs no shuffle.
        """
        partition_columns = (
            [layout.partition_by] if self.holds_files and layout.partition_by else []
        )
        if partition_columns and not clustered:
            df = _rebalance_and_sort(df, layout)
        writer = df.write
        if self.format == "parquet":
            # Zstandard compresses events far better than Spark's default. The store's options take precedence.
            writer = writer.option(
                "parquet.compression",
                df.sparkSession.conf.get(_PARQUET_CODEC_SETTING, "zstd"),
            )
        writer.save(
            self.path, self.format, mode, partition_columns or None, **self.options
        )


def _rebalance_and_sort(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Rebalance by date and sort by key. Rebalancing splits large partitions and coalesces small ones.

    Most messages in a batch share one date, so they are first bucketed by offset range. A small batch spans
    only one range, so it still produces a single file per date.
    """
    if "msg_offset" in df.columns:
        bucket = F.pmod(
            F.hash(F.floor(F.col("msg_offset") / _OFFSETS_PER_RUN)), _BUCKETS_PER_DATE
        )
        rebalanced_df = (
            df.withColumn("_share", bucket)
            .hint("rebalance", layout.partition_by, "_share")
            .drop("_share")
        )
    else:
        rebalanced_df = df.hint("rebalance", layout.partition_by)
    return rebalanced_df.sortWithinPartitions(
        *dict.fromkeys([layout.partition_by, *layout.key])
    )


def single_row_df(
    spark: SparkSession, layout: TableLayout, values: Mapping[str, object]
) -> DataFrame:
    """Build a one-row DataFrame with nulls for missing values. Unlike a local list, it starts no Python worker."""
    columns = [
        F.lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in layout.columns.items()
    ]
    return spark.range(1, numPartitions=1).select(columns)


def empty_df(spark: SparkSession, layout: TableLayout) -> DataFrame:
    """Build an empty DataFrame that the optimiser prunes from any query plan."""
    null_columns = (
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in layout.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


class KeyFilter(NamedTuple):
    """A row filter (``rows``) and a partition-pruning predicate on directory names (``may_be_in``)."""

    rows: Callable[[DataFrame], DataFrame]
    may_be_in: Callable[[str], bool]


def build_key_filter(layout: TableLayout, keys: DataFrame) -> KeyFilter:
    """Build a filter that semi-joins a table with ``keys``, which should be cheap to evaluate.

    If ``keys`` includes the table's partition column, all other date partitions are pruned.
    """
    distinct_keys, prefix, dates = keys.distinct(), f"{layout.partition_by}=", None
    if layout.partition_by in keys.columns:
        dates = {
            date
            for (date,) in keys.select(F.col(layout.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def may_contain_keys(partition: str) -> bool:
        return (
            dates is None
            or not partition.startswith(prefix)
            or partition.removeprefix(prefix) in dates
        )

    # A full key matches only the versions of one row. A partial key can match any number, so that join is salted.
    if set(layout.key) <= set(keys.columns):
        return KeyFilter(
            lambda df: df.join(distinct_keys, keys.columns, "left_semi"),
            may_contain_keys,
        )
    return KeyFilter(
        lambda df: salted_join(df, distinct_keys, keys.columns, "left_semi"),
        may_contain_keys,
    )

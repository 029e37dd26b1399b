"""Keyed tables that store one row per key and support upserts."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import LEGACY_CHANGES, RAW_CHANGES, TableLayout
from changewell.operators.ranking import latest_per_key
from changewell.operators.skew import has_hot_keys
from changewell.session import shuffle_partitions
from changewell.sources.batch_log import BATCH_NO, BatchLog
from changewell.sources.files import Files
from changewell.sources.misfiled import MispartitionedRowIndex
from changewell.sources.store import Store, build_key_filter, empty_df

# Tombstone column: upserting a row with this set to true deletes its key from the table.
DELETED = "deleted"

_UPSERTS, _FOLDS = "_upserts", "_folds"

# Partitions are named after their date directories. Files outside those directories form one partition.
UNPARTITIONED = ""

# A stream replays only its last batch, so the manifest only needs to retain recent idempotency tokens.
_MAX_RETAINED_TOKENS = 100

# Approximate limit on the on-disk bytes each compaction task sorts, so the decompressed rows fit in memory.
_FOLD_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class _CompactionManifest:
    """A compaction's number, its recent tokens, and the compaction that last wrote each compacted partition."""

    number: int = -1
    tokens: list[str] = field(default_factory=list)
    holders: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class FileTable:
    """A file-based, merge-on-read keyed table.

    The initial load is stored in the table directory, partitioned by date. Upserts are appended to a short log in
    ``_upserts``, so write cost is proportional to batch size. A compaction (:meth:`fold`) rewrites the affected
    partitions to ``_folds``, with one versioned row per key, and starts a new log. It commits through a single
    marker, so it is safe to interrupt at any point. Readers merge only the partitions affected by the current log.

    Attributes:
        fold_every: Number of batches in the log that triggers a compaction.
        after_fold: Called after each compaction, and after each replayed upsert in case the call was missed.
    """

    spark: SparkSession
    layout: TableLayout
    store: Store
    fold_every: int = 16
    after_fold: Callable[[], None] = lambda: None

    def load(self, df: DataFrame) -> None:
        """Bulk load a new table with rows that are unique by key, preserving any version columns."""
        files = Files(self.spark)
        if files.names_in(self.store.path) or has_upsert_log(self.spark, self.store):
            raise ValueError(
                f"{self.store.path} is loaded already; upsert further rows instead"
            )
        if files.has_child(self.store.path, "_temporary"):
            raise ValueError(
                f"{self.store.path} holds an unfinished load, whose rows another one would double"
            )
        self.store.write(self._completed(df).drop(DELETED), self.layout, "append")
        for name in files.names_in(self.store.path):
            files.claim(self.store.child(name).path)

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Insert rows with new keys and fully replace rows with existing keys.

        Duplicate keys resolve to the highest version by the layout's version columns, with ties going to the
        latest write. Without version columns, ``df`` must be unique by key. The upsert is skipped if its
        idempotency ``token`` was used recently. ``df`` may be evaluated more than once.
        """
        token = token or uuid.uuid4().hex
        manifest = self._last_fold()
        df = self._completed(df)
        log = self._log_after(manifest.number)
        if token in manifest.tokens:
            self.after_fold()
        elif not self._settled(manifest) and not log.tokens():
            self._write_fold(
                self._merged(df.withColumn(BATCH_NO, F.lit(0))), manifest, [token], []
            )
        else:
            mispartitioned_index = MispartitionedRowIndex(
                self.spark, self.layout, self.store
            )
            if mispartitioned_index.are_possible():
                tombstones = mispartitioned_index.replaced_by(df).withColumn(
                    DELETED, F.lit(True)
                )
                df = df.unionByName(tombstones, allowMissingColumns=True)
            log.append(df, token)
            if len(log.tokens()) >= self.fold_every:
                self.fold()

    def fold(self) -> None:
        """Compact only the partitions with pending upserts, so they can be read without merging."""
        manifest = self._last_fold()
        if tokens := self._log_after(manifest.number).tokens():
            keyed_by_date = self.layout.key[:1] == (self.layout.partition_by,)
            affected, merged_df = (
                self._touched_in_order(manifest)
                if keyed_by_date
                else self._touched(manifest, lambda df: df)
            )
            self._write_fold(
                merged_df,
                manifest,
                [token for _, token in sorted(tokens.items())],
                affected,
                keyed_by_date,
            )

    def compact(self) -> list[str]:
        """Compact the table and delete the superseded directories written by this run.

        Returns the remaining superseded paths, which are safe to delete. DataFrames previously read from the
        table may become invalid.
        """
        self.fold()
        manifest = self._last_fold()
        files = Files(self.spark)
        loaded_names = [
            name
            for name in files.names_in(self.store.path)
            if name in manifest.holders or UNPARTITIONED in manifest.holders
        ]
        superseded = [self.store.child(name) for name in loaded_names]
        for compaction_no in sorted(
            {-1, *self._folds.numbers_used()} - {manifest.number}
        ):
            log, directory = self._log_after(compaction_no), self._folds.folder(
                compaction_no
            )
            superseded += map(log.folder, log.numbers_used())
            superseded += (
                directory.child(partition)
                for partition in self._parts_in(directory)
                if manifest.holders.get(partition) != compaction_no
            )
        return [
            store.path
            for store in superseded
            if files.exists(store.path) and not files.remove_own(store.path)
        ]

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to all files."""
        return self.read_with_versions().drop(*self.layout.version)

    def read_with_versions(self) -> DataFrame:
        """Return the current rows with the layout's version columns, which are null for unversioned rows."""
        return self._current(self._last_fold(), lambda df: df)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the current rows with ``keys`` on all of its columns, which must be key columns."""
        manifest = self._last_fold()
        if (
            not self._settled(manifest)
            and not self._log_after(manifest.number).tokens()
        ):
            return empty_df(self.spark, self.layout)
        key_filter = build_key_filter(self.layout, keys)
        return self._current(manifest, key_filter.rows, key_filter.may_be_in).drop(
            *self.layout.version
        )

    def folders(self) -> dict[str, str]:
        """Return each partition's path as of the last compaction, for readers that don't use the manifest."""
        base_partitions = self._settled(self._last_fold())
        return {
            partition: self._holder(compaction_no).child(partition).path
            for partition, compaction_no in base_partitions.items()
        }

    def stream(self) -> DataFrame:
        """Stream the current rows without duplicates. A restarted stream picks up newly added keys."""
        manifest = self._last_fold()
        if self._log_after(manifest.number).tokens():
            raise ValueError(
                f"{self.store.path} has upserts that are not folded; compact it to read it as a stream"
            )
        loaded_paths, compacted_paths = self._paths(self._settled(manifest))
        df = self.store.stream_folders(self.spark, self.layout, loaded_paths)
        df = df.unionByName(
            self._folds.store.stream_folders(self.spark, self.layout, compacted_paths)
        )
        # Recompacting a partition writes new files, so the stream reads its rows again.
        return df.dropDuplicates(self.layout.identity)

    @property
    def _versioned(self) -> TableLayout:
        return replace(
            self.layout, columns={**self.layout.columns, **self.layout.version}
        )

    @property
    def _folds(self) -> BatchLog:
        return BatchLog(self.spark, self._versioned, self.store.child(_FOLDS))

    def _log_after(self, compaction_no: int) -> BatchLog:
        layout = replace(
            self.layout, columns={**self._versioned.columns, DELETED: "boolean"}
        )
        log_dir = (
            _UPSERTS if compaction_no < 0 else f"{_UPSERTS}/after-fold-{compaction_no}"
        )
        return BatchLog(self.spark, layout, self.store.child(log_dir))

    def _last_fold(self) -> _CompactionManifest:
        return _CompactionManifest(**json.loads(self._folds.last_note() or "{}"))

    def _holder(self, compaction_no: int | None) -> Store:
        return (
            self.store if compaction_no is None else self._folds.folder(compaction_no)
        )

    def _parts_in(self, directory: Store) -> list[str]:
        names = Files(self.spark).names_in(directory.path)
        return [
            name for name in names if name.startswith(f"{self.layout.partition_by}=")
        ] or [UNPARTITIONED] * bool(names)

    def _settled(self, manifest: _CompactionManifest) -> dict[str, int | None]:
        """Map each base partition to the compaction that last wrote it, or None if it was never compacted."""
        base_partitions = dict.fromkeys(self._parts_in(self.store)) | manifest.holders
        if self.layout.partition_by and UNPARTITIONED in manifest.holders:
            del base_partitions[UNPARTITIONED]
        return base_partitions

    def _paths(
        self, partitions: Mapping[str, int | None]
    ) -> tuple[list[str], list[str]]:
        """Return the paths of the bulk-loaded partitions and of the compacted partitions."""
        paths: tuple[list[str], list[str]] = [], []
        for partition, compaction_no in partitions.items():
            paths[compaction_no is not None].append(
                self._holder(compaction_no).child(partition).path
            )
        return paths

    def _read_parts(self, partitions: Mapping[str, int | None]) -> DataFrame:
        loaded_paths, compacted_paths = self._paths(partitions)
        df = self.store.read_folders(self.spark, self._versioned, loaded_paths)
        return (
            df.unionByName(self._folds.read_folders(compacted_paths).drop(BATCH_NO))
            if compacted_paths
            else df
        )

    def _current(
        self,
        manifest: _CompactionManifest,
        row_filter: Callable[[DataFrame], DataFrame],
        partition_filter: Callable[[str], bool] = lambda partition: True,
    ) -> DataFrame:
        affected, merged_df = self._touched(manifest, row_filter, partition_filter)
        unaffected = {
            partition: compaction_no
            for partition, compaction_no in self._settled(manifest).items()
            if partition not in affected
        }
        df = row_filter(
            self._read_parts(
                {
                    partition: compaction_no
                    for partition, compaction_no in unaffected.items()
                    if partition_filter(partition)
                }
            )
        )
        return df.unionByName(merged_df) if affected else df

    def _touched(
        self,
        manifest: _CompactionManifest,
        row_filter: Callable[[DataFrame], DataFrame],
        partition_filter: Callable[[str], bool] = lambda partition: True,
    ) -> tuple[set[str], DataFrame]:
        """Return the partitions affected by the upsert log and their merged rows."""
        log_partitions, base_partitions = self._to_merge(manifest, partition_filter)
        if not log_partitions:
            return set(), empty_df(self.spark, self._versioned)
        upserts = self._log_after(manifest.number).read_folders(list(log_partitions))
        df = upserts.unionByName(
            self._read_parts(base_partitions), allowMissingColumns=True
        )
        return {*base_partitions, *log_partitions.values()}, self._merged(
            row_filter(df)
        )

    def _touched_in_order(
        self, manifest: _CompactionManifest
    ) -> tuple[set[str], DataFrame]:
        """Like :meth:`_touched`, but range-partitioned and sorted by key so the merge and write share one shuffle."""
        log_partitions, base_partitions = self._to_merge(
            manifest, lambda partition: True
        )
        if not log_partitions:
            return set(), empty_df(self.spark, self._versioned)
        key = self.layout.key
        upserts = self._log_after(manifest.number).read_folders(list(log_partitions))
        # All versions of a key land in the same range partition, so deduplicate first if there are hot keys.
        if has_hot_keys(upserts, key):
            upserts = self._latest(upserts)
        df = upserts.unionByName(
            self._read_parts(base_partitions), allowMissingColumns=True
        )
        total_bytes = sum(
            map(
                Files(self.spark).bytes_in,
                chain(log_partitions, *self._paths(base_partitions)),
            )
        )
        num_tasks = math.ceil(total_bytes / _FOLD_BYTES_PER_TASK)
        # Spark coalesces small range partitions unless given an explicit partition count.
        is_large = num_tasks > shuffle_partitions(self.spark)
        repartitioned_df = (
            df.repartitionByRange(num_tasks, *key)
            if is_large
            else df.repartitionByRange(*key)
        )
        return {*base_partitions, *log_partitions.values()}, self._merged(
            repartitioned_df
        ).sortWithinPartitions(*key)

    def _to_merge(
        self, manifest: _CompactionManifest, partition_filter: Callable[[str], bool]
    ) -> tuple[dict[str, str], dict[str, int | None]]:
        """Return two mappings: log path to partition, and affected base partition to compaction number."""
        log = self._log_after(manifest.number)
        batches = [log.folder(batch_no) for batch_no in log.tokens()]
        log_partitions = {
            batch.child(partition).path: partition
            for batch in batches
            for partition in self._parts_in(batch)
            if partition_filter(partition)
        }
        base_partitions = self._settled(manifest) if log_partitions else {}
        return log_partitions, {
            partition: compaction_no
            for partition, compaction_no in base_partitions.items()
            if partition in {UNPARTITIONED, *log_partitions.values()}
        }

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.layout.key, [*self.layout.version, BATCH_NO])

    def _merged(self, df: DataFrame) -> DataFrame:
        return (
            self._latest(df)
            .filter(~F.col(DELETED).eqNullSafe(True))
            .select(*self._versioned.columns)
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        optional_columns = {**self.layout.version, DELETED: "boolean"}
        null_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in optional_columns.items()
            if name not in df.columns
        }
        return df.withColumns(null_columns).select(
            *self.layout.columns, *optional_columns
        )

    def _write_fold(
        self,
        df: DataFrame,
        previous: _CompactionManifest,
        tokens: list[str],
        affected: Iterable[str],
        clustered: bool = False,
    ) -> None:
        def prepare_manifest(compaction_no: int) -> str:
            directory = self._folds.folder(compaction_no)
            partitions = {*affected, *self._parts_in(directory)}
            # Represent a partition whose rows were all deleted as an empty directory.
            for partition in affected:
                Files(self.spark).make_folder(directory.child(partition).path)
            compaction_by_partition = previous.holders | dict.fromkeys(
                sorted(partitions), compaction_no
            )
            return json.dumps(
                asdict(
                    _CompactionManifest(
                        compaction_no,
                        [*previous.tokens, *tokens][-_MAX_RETAINED_TOKENS:],
                        compaction_by_partition,
                    )
                )
            )

        self._folds.append(df, uuid.uuid4().hex, prepare_manifest, clustered)
        self.after_fold()


@dataclass(frozen=True)
class ConnectorTable:
    """A keyed table in a database whose connector upserts on append, as wide-column stores do."""

    spark: SparkSession
    layout: TableLayout
    store: Store

    def load(self, df: DataFrame) -> None:
        self.store.write(df.select(*self.layout.columns), self.layout, "append")

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Write the latest row for each key. The write is idempotent, so ``token`` is unused."""
        version_columns = [name for name in self.layout.version if name in df.columns]
        self.load(
            latest_per_key(df, self.layout.key, version_columns)
            if version_columns
            else df
        )

    def fold(self) -> None:
        """Do nothing, as the database handles its own compaction."""

    def read(self) -> DataFrame:
        return self.store.read(self.spark, self.layout)


KeyedTable = FileTable | ConnectorTable


def open_table(spark: SparkSession, layout: TableLayout, store: Store) -> KeyedTable:
    """Open the keyed table in a store. A missing directory is treated as an empty table."""
    return (
        FileTable(spark, layout, store)
        if store.holds_files
        else ConnectorTable(spark, layout, store)
    )


def read_current(spark: SparkSession, layout: TableLayout, store: Store) -> DataFrame:
    """Read the current rows of an existing table. Unlike :func:`open_table`, this fails on a missing path."""
    return (
        FileTable(spark, layout, store).read()
        if has_upsert_log(spark, store)
        else store.read(spark, layout)
    )


def read_changes(spark: SparkSession, store: Store) -> DataFrame:
    """Read a changes table, using the legacy layout if it has a ``type`` column and the raw layout otherwise."""
    has_schema = not store.holds_files or Files(spark).names_in(store.path)
    is_legacy = (
        has_schema
        and "type" in spark.read.load(store.path, store.format, **store.options).columns
    )
    return read_current(spark, LEGACY_CHANGES if is_legacy else RAW_CHANGES, store)


def stream_rows(spark: SparkSession, layout: TableLayout, store: Store) -> DataFrame:
    """Read a table as a stream. Streams can't retract rows, so later updates to a row are not emitted."""
    return (
        FileTable(spark, layout, store).stream()
        if has_upsert_log(spark, store)
        else store.stream(spark, layout)
    )


def has_upsert_log(spark: SparkSession, store: Store) -> bool:
    """Return whether the store is a file-based table that has received upserts."""
    return store.holds_files and any(
        Files(spark).has_child(store.path, name) for name in (_UPSERTS, _FOLDS)
    )

"""Window functions for groups too large for one task.

``Window.partitionBy(page)`` sends all rows of a page to one task, and one page may hold a third of the
table. These operators split large groups across partitions and carry over only the state the next one needs.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changewell.scratch import cached, checkpointed
from changewell.session import shuffle_partitions

# Unique row id that increases with the sort order and is consecutive within a slice.
ROW_POSITION = "_place"

# Use one slice per shuffle partition, unless that would leave fewer rows per slice than this.
MIN_SLICE_ROWS = 2000

_SLICE = "_slice"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_POSITIONS_PER_SLICE = 2**33


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted within groups and range-partitioned into similarly sized slices, regardless of group boundaries.

    Window functions run within each slice. Only the first group of a slice can have started in an earlier
    one, so carrying over one partial aggregate per slice is enough to correct the results.
    """

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _slices: int
    _first_groups: DataFrame
    _one_slice_per_task: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str]
    ) -> "OrderedRows":
        """Sort ``df`` within the groups defined by ``keys``. With no keys, all rows form one group.

        ``order_by`` should be unique within a group, since tied rows stay in the same slice.
        """
        keys = tuple(keys)
        sort_cols = [*keys, *order_by]
        id_cols = {
            _SLICE: F.spark_partition_id(),
            ROW_POSITION: F.monotonically_increasing_id(),
        }
        # Cache the input because it is counted and sampled before the sort. Checkpoint the slices because
        # recomputing them would sample different range boundaries.
        with cached(df):
            num_slices = min(
                1 + df.count() // MIN_SLICE_ROWS, shuffle_partitions(df.sparkSession)
            )
            sliced = checkpointed(
                df.repartitionByRange(num_slices, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumns(id_cols)
            )
        first_rows = sliced.filter(
            F.col(ROW_POSITION) == F.col(_SLICE).cast("bigint") * _POSITIONS_PER_SLICE
        )
        first_groups = first_rows.select(
            F.col(_SLICE).alias("_into"), _group(keys).alias("_group")
        )
        return cls(sliced, keys, sliced.rdd.getNumPartitions(), first_groups)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE, ROW_POSITION)

    def with_column(self, name: str, value: Column) -> "OrderedRows":
        return replace(self, _sliced=self._sliced.withColumn(name, value))

    def with_previous(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` lagged by one row within the group, or null for the group's first row."""
        is_first = F.row_number().over(self.slice_window) == 1
        return self._scan(
            {
                name: (
                    F.lag(value).over(self.slice_window),
                    F.max_by(value, ROW_POSITION),
                )
            },
            combine=F.last,
            correct=lambda local, carry: F.when(is_first, carry).otherwise(local),
        )

    def with_last_known(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` forward-filled: the group's last non-null value up to and including the current row."""
        local_fill = F.last(value, ignorenulls=True).over(self._so_far)
        return self._scan(
            {
                name: (
                    local_fill,
                    F.max_by(value, F.when(value.isNotNull(), F.col(ROW_POSITION))),
                )
            },
            combine=lambda partial_agg: F.last(partial_agg, ignorenulls=True),
            correct=F.coalesce,
        )

    def with_running_sums(self, **values: Column) -> "OrderedRows":
        """Add the running sum of each non-null value within the group, including the current row."""
        return self._scan(
            {
                name: (F.sum(value).over(self._so_far), F.sum(value))
                for name, value in values.items()
            },
            combine=F.sum,
            correct=lambda local, carry: local + F.zeroifnull(carry),
        )

    def with_row_number(self, name: str) -> "OrderedRows":
        return self.with_running_sums(**{name: F.lit(1)})

    @property
    def slice_window(self) -> WindowSpec:
        """Ordered window over a group's rows within one slice. Use it with :meth:`with_slice_columns`."""
        return Window.partitionBy(_SLICE, *self._keys).orderBy(ROW_POSITION)

    def with_slice_columns(self, columns: Mapping[str, Column]) -> "OrderedRows":
        """Add window expressions over :attr:`slice_window` that need no state from earlier slices."""
        sliced = self._sliced
        if not self._one_slice_per_task:
            # Hash partitioning could send all slices of a hot group to the same task.
            num_partitions = max(
                self._slices, sliced.sparkSession.sparkContext.defaultParallelism
            )
            sliced = sliced.repartitionById(num_partitions, _SLICE)
        return replace(
            self, _sliced=sliced.withColumns(dict(columns)), _one_slice_per_task=True
        )

    @property
    def _so_far(self) -> WindowSpec:
        return self.slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _scan(
        self,
        columns: Mapping[str, tuple[Column, Column]],
        combine: Callable[[Column], Column],
        correct: Callable[[Column, Column], Column],
    ) -> "OrderedRows":
        """Run a prefix scan to add columns that depend on all preceding rows of the group.

        Args:
            columns: Maps each output name to its slice-local expression and its per-slice partial aggregate.
            combine: Window aggregate that merges the partial aggregates of a group's preceding slices.
            correct: Computes the final value from the slice-local value and the merged aggregate, if any.
        """
        if self._slices <= 1:
            return self.with_slice_columns(
                {name: local for name, (local, _) in columns.items()}
            )

        # Both broadcasts hold at most one row per slice. Each range boundary is an actual row, so no slice is skipped.
        same_group = _group(self._keys) == F.col("_group")
        carry_window = Window.partitionBy("_group").orderBy("_into")
        carries = (
            self._sliced.join(
                F.broadcast(self._first_groups),
                (F.col(_SLICE) + 1 == F.col("_into")) & same_group,
            )
            .groupBy("_into", "_group")
            .agg(
                *(partial_agg.alias(name) for name, (_, partial_agg) in columns.items())
            )
            .withColumn(
                "_carry",
                F.struct(
                    *(
                        combine(F.col(name)).over(carry_window).alias(name)
                        for name in columns
                    )
                ),
            )
            .drop(*columns)
        )
        joined = self._sliced.join(
            F.broadcast(carries), (F.col(_SLICE) == F.col("_into")) & same_group, "left"
        )
        corrected = replace(
            self, _sliced=joined.drop("_into", "_group")
        ).with_slice_columns(
            {
                name: correct(local, F.col("_carry")[name])
                for name, (local, _) in columns.items()
            }
        )
        return replace(corrected, _sliced=corrected._sliced.drop("_carry"))


def _group(keys: Iterable[str]) -> Column:
    """Pack the keys into a struct for null-safe comparison. The constant field supports an empty key list."""
    return F.struct(F.lit(True).alias("_all"), *keys)


def with_trailing_sum(
    df: DataFrame,
    keys: Iterable[str],
    tick: str,
    value: str,
    window_size: int,
    name: str,
) -> DataFrame:
    """Add a per-group rolling sum of ``value`` over integer ``tick`` values in (current - window_size, current].

    Ticks are bucketed into blocks sixteen windows long. Rows in a block's last window are replicated to the
    next block, so each block can be summed independently. Aggregate to one row per key and tick first.
    """
    block_size = 16 * window_size

    def floor_to_block(position: Column) -> Column:
        return position - F.pmod(position, F.lit(block_size))

    own_block = floor_to_block(F.col(tick))
    overlap_block = floor_to_block(F.col(tick) + (window_size - 1))
    block_window = Window.partitionBy(*keys, "_block").orderBy(tick)
    # Two cumulative frames take one pass; a sliding frame would be recomputed for every row.
    running_sum = F.sum(value).over(
        block_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_sum = F.sum(value).over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_size)
    )
    return (
        df.withColumn(
            "_block", F.explode(F.array_distinct(F.array(own_block, overlap_block)))
        )
        .withColumn(name, running_sum - F.zeroifnull(expired_sum))
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )

"""Process a stream in offset order, regardless of file order.

A file stream orders files by modification time, and the files of a parallel write finish in any order. Order-sensitive
jobs therefore run in passes. Each pass first stages the few columns that the job needs from all available input, in
bounded batches. It then processes them in ascending offset ranges. Progress is checkpointed after every batch and
every range.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import TableLayout
from changewell.sources.batch_log import BatchLog
from changewell.sources.files import Files
from changewell.sources.store import Store
from changewell.streaming.runner import Handler, StreamSettings, for_each_batch


class OutOfOrderError(RuntimeError):
    """A message arrived after messages with higher offsets in its partition had been processed."""


@dataclass(frozen=True)
class _BacklogPass:
    """The plan for one pass: its staged batch IDs, range end offsets, and each partition's high-water mark."""

    batches: list[int] = field(default_factory=list)
    range_ends: list[int] = field(default_factory=list)
    reached: dict[str, list[int]] = field(default_factory=dict)


class Backlog:
    """Pending rows with ``msg_partition``, ``msg_offset`` and ``frame_no``, staged in a job's checkpoint directory."""

    def __init__(
        self, spark: SparkSession, columns: Mapping[str, str], settings: StreamSettings
    ):
        self._spark = spark
        self._files = Files(spark)
        self._settings = settings
        self._waiting = BatchLog(
            spark,
            TableLayout("waiting", columns),
            Store(f"{settings.checkpoint}/waiting"),
        )
        self._passes = f"{settings.checkpoint}/passes"

    def add(self, df: DataFrame, token: str) -> None:
        self._waiting.append(df, token)

    def follow(
        self, stage_input: Callable[[StreamSettings], Counter[str]], handler: Handler
    ) -> Counter[str]:
        """Stage available input with ``stage_input``, a stream that calls :meth:`add`, then pass it to ``handler``.

        If the settings specify an interval, repeat until interrupted.
        """
        while True:
            totals = stage_input(replace(self._settings, interval=None))
            self._work_off(handler)
            if not self._settings.interval:
                return totals
            delay = (
                self._spark.range(1)
                .select(F.expr(f"INTERVAL {self._settings.interval}"))
                .first()[0]
            )
            sleep(delay.total_seconds())

    def _work_off(self, handler: Handler) -> None:
        num_passes, last_pass = len(self._files.names_in(self._passes)), _BacklogPass()
        if num_passes:
            last_pass = _BacklogPass(
                **json.loads(self._files.read_text(f"{self._passes}/{num_passes - 1}"))
            )
            self._finish(last_pass, handler)
        if new_ids := [
            i
            for i in sorted(self._waiting.tokens())
            if i > max(last_pass.batches, default=-1)
        ]:
            plan = self._plan(new_ids, last_pass.reached)
            self._files.write_text(
                f"{self._passes}/{num_passes}", json.dumps(asdict(plan))
            )
            self._finish(plan, handler)

    def _plan(
        self, batch_ids: list[int], previous_high_water_marks: Mapping[str, list[int]]
    ) -> _BacklogPass:
        df = self._waiting.read_batches(batch_ids)
        high_water_marks = dict(previous_high_water_marks)
        position = F.array("msg_offset", F.zeroifnull("frame_no"))
        partition_stats = (
            df.groupBy("msg_partition")
            .agg(F.min(position), F.max(position), F.count("*"))
            .collect()
        )
        for partition, first, last, _ in partition_stats:
            high_water = high_water_marks.get(str(partition), [])
            if first <= high_water and not self._settings.accept_disorder:
                raise OutOfOrderError(
                    f"Offset {first[0]} of partition {partition} arrived after {high_water[0]} was handled. Start the job"
                    " afresh for exact results, or let it accept disorder to count such messages as they come."
                )
            high_water_marks[str(partition)] = max(last, high_water)

        end_offsets = (
            {max(last[0] for _, _, last, _ in partition_stats)}
            if partition_stats
            else set()
        )
        num_ranges = -(
            -sum(count for *_, count in partition_stats)
            // self._settings.rows_per_range
        )
        if num_ranges > 1:
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            end_offsets |= set(
                df.agg(
                    F.percentile_approx(
                        "msg_offset", quantiles, max(10 * num_ranges, 10_000)
                    )
                ).first()[0]
            )
        return _BacklogPass(batch_ids, sorted(end_offsets), high_water_marks)

    def _finish(self, plan: _BacklogPass, handler: Handler) -> None:
        pass_token = self._waiting.tokens()[plan.batches[-1]]
        for range_index, end_offset in enumerate(plan.range_ends):
            marker_path = f"{self._passes}/_done/{pass_token}-{range_index}"
            if not self._files.exists(marker_path):
                range_df = self._waiting.read_batches(plan.batches).filter(
                    F.col("msg_offset") <= end_offset
                )
                if range_index:
                    range_df = range_df.filter(
                        F.col("msg_offset") > plan.range_ends[range_index - 1]
                    )
                handler(range_df, f"{pass_token}-{range_index}")
                self._files.write_text(marker_path)
        for batch_id in plan.batches:
            self._files.remove_own(self._waiting.folder(batch_id).path)


def for_each_offset_range(
    stream: DataFrame, handler: Handler, settings: StreamSettings
) -> None:
    """Call ``handler(df, token)`` for each offset range of a stateless stream, in ascending order.

    An interrupted range is replayed with the same rows and token. The rows are cheap to read repeatedly.
    """
    backlog = Backlog(stream.sparkSession, dict(stream.dtypes), settings)
    backlog.follow(
        lambda run_settings: for_each_batch(
            stream, backlog.add, run_settings, stateless=True
        ),
        handler,
    )

"""Progress logging for the relay and ingest jobs: running counts, recorded every 100 events by default."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import ARRIVAL_COLUMNS, TableLayout
from changewell.operators.ordered import OrderedRows
from changewell.sources.batch_log import BatchLog
from changewell.sources.store import Store, single_row_df
from changewell.streaming.in_order import Backlog
from changewell.streaming.runner import Handler, StreamSettings

PROGRESS_INTERVAL = 100

_EVENT_COLUMNS = {**ARRIVAL_COLUMNS, "title": "string", "change_type": "string"}
_STEP_COLUMNS = {**_EVENT_COLUMNS, "msg_partition": "int", "is_handled": "boolean"}
_TOTALS = TableLayout("totals", {"handled": "bigint", "skipped": "bigint"})
_PROGRESS_RECORDS = TableLayout("marks", {**_TOTALS.columns, **_EVENT_COLUMNS})

# A streaming job that runs with the given settings and reports each batch's messages after writing them.
ReportingJob = Callable[[StreamSettings, Handler], Counter[str]]


class ProgressLog:
    """A log of a job's cumulative ``handled`` and ``skipped`` counts by position, with the event at that position.

    Counts accumulate in offset order across batches and restarts. A record appears only after all the messages it
    counts have been written.
    """

    def __init__(
        self, spark: SparkSession, store: Store, every: int = PROGRESS_INTERVAL
    ):
        self._spark, self._every = spark, every
        self._marks = BatchLog(
            spark, _PROGRESS_RECORDS, store.child(_PROGRESS_RECORDS.name)
        )
        self._totals = BatchLog(spark, _TOTALS, store.child(_TOTALS.name))

    def read(self) -> DataFrame:
        """Return the progress records whose handled count is a multiple of ``every``, plus the latest one."""
        return self._marked(self._marks.read(), self._saved_totals()["handled"])

    def follow(self, job: ReportingJob, settings: StreamSettings) -> Counter[str]:
        backlog = Backlog(self._spark, _STEP_COLUMNS, settings)
        return backlog.follow(
            lambda run_settings: job(run_settings, backlog.add), self._record
        )

    def _record(self, batch_df: DataFrame, token: str) -> None:
        previous_totals = self._saved_totals()
        handled = F.col("is_handled").cast("int")
        increments = {"handled": handled, "skipped": 1 - handled}
        batch_counts = batch_df.agg(*map(F.sum, increments.values())).first()
        new_totals = {
            name: previous_totals[name] + count
            for name, count in zip(increments, batch_counts)
        }
        running_counts_df = (
            OrderedRows.of(batch_df, [], [*ARRIVAL_COLUMNS, "msg_partition"])
            .with_running_sums(**increments)
            .rows.filter("is_handled")
            .withColumns(
                {name: F.col(name) + count for name, count in previous_totals.items()}
            )
        )
        # Commit the totals last so that a replay before that commit starts from the same counts.
        self._marks.append(
            self._marked(running_counts_df, new_totals["handled"]), token
        )
        self._totals.append(single_row_df(self._spark, _TOTALS, new_totals), token)

    def _saved_totals(self) -> dict[str, int]:
        totals_row = self._totals.read_last_batch().first()
        return totals_row.asDict() if totals_row else dict.fromkeys(_TOTALS.columns, 0)

    def _marked(self, df: DataFrame, total_handled: int) -> DataFrame:
        return df.filter(
            (F.col("handled") % self._every == 0) | (F.col("handled") == total_handled)
        )


def run_with_progress(
    job: ReportingJob, settings: StreamSettings, progress: ProgressLog | None
) -> Counter[str]:
    """Run a job, logging its progress to ``progress`` if provided."""
    return (
        progress.follow(job, settings)
        if progress
        else job(settings, lambda df, token: None)
    )

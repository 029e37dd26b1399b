"""An append-only output directory with exactly-once batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from changewell.layouts import TableLayout
from changewell.sources.files import Files
from changewell.sources.store import Store

BATCH_NO = "batch_no"


@dataclass(frozen=True)
class BatchLog:
    """A log of numbered batches, stored in partition directories ``batch_no=0``, ``batch_no=1`` and so on.

    A batch is committed once a marker in ``_batches`` records its number and idempotency token. A replayed
    micro-batch has the same token and is skipped. Nothing is ever overwritten: a failed write has no commit
    marker, so its directory is ignored and its number is not reused. Concurrent writers are not supported.
    """

    spark: SparkSession
    layout: TableLayout
    store: Store

    def append(
        self,
        df: DataFrame,
        token: str,
        marker_fn: Callable[[int], str] = lambda batch_no: "",
        clustered: bool = False,
    ) -> None:
        """Append ``df`` as the next batch, unless a batch with this token is already committed.

        Args:
            marker_fn: Called with the batch number after the rows are written. Returns the commit marker's content.
            clustered: See :meth:`Store.write`.
        """
        files = Files(self.spark)
        committed = self.tokens()
        if token in committed.values():
            return
        batch_no = max(committed, default=-1) + 1
        while files.exists(self.folder(batch_no).path):
            batch_no += 1
        self.folder(batch_no).write(
            df.select(*self.layout.columns), self.layout, "errorifexists", clustered
        )
        files.claim(self.folder(batch_no).path)
        files.write_text(self._marker(batch_no, token), marker_fn(batch_no))

    def read(self) -> DataFrame:
        return self.read_batches(sorted(self.tokens()))

    def read_last_batch(self) -> DataFrame:
        return self.read_batches(sorted(self.tokens())[-1:])

    def read_batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        return self.read_folders(
            [self.folder(batch_no).path for batch_no in batch_numbers]
        ).drop(BATCH_NO)

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given batch directories or their date partitions, including the ``batch_no`` column."""
        batch_layout = replace(
            self.layout, columns={**self.layout.columns, BATCH_NO: "bigint"}
        )
        return self.store.read_folders(self.spark, batch_layout, paths)

    def tokens(self) -> dict[int, str]:
        """Return the idempotency token of each committed batch, keyed by batch number."""
        markers = (
            name.split("-", 1)
            for name in Files(self.spark).names_in(self.store.child("_batches").path)
        )
        return {int(batch_no): token for batch_no, token in markers}

    def numbers_used(self) -> list[int]:
        """Return the batch numbers that have a directory, including those of failed writes."""
        names = Files(self.spark).names_in(self.store.path)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{BATCH_NO}=")
        )

    def last_note(self) -> str | None:
        committed = self.tokens()
        return (
            Files(self.spark).read_text(self._marker(*max(committed.items())))
            if committed
            else None
        )

    def folder(self, batch_no: int) -> Store:
        return self.store.child(f"{BATCH_NO}={batch_no}")

    def _marker(self, batch_no: int, token: str) -> str:
        return self.store.child(f"_batches/{batch_no}-{token}").path

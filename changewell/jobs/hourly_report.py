"""Hourly report job: aggregate counts, export them as CSV and optionally upsert them into the aggregate table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from changewell.operators.report import (
    REPORT_KEY,
    drop_null_group_keys,
    stage_counts,
    count_by_report_key,
)
from changewell.scratch import checkpointed
from changewell.sources.csv_export import export_csv
from changewell.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportResult:
    """The exported rows and reconciliation counts of one run."""

    report: DataFrame
    rows_read: int
    rows_cleaned: int
    report_rows: int


def run_report(
    changes: DataFrame,
    output_dir: str,
    aggregate_table: KeyedTable | None = None,
    single_file: bool = True,
) -> ReportResult:
    """Export the hourly report for ``changes``, which may use the raw or legacy schema.

    The source is scanned once; the export, table write and reconciliation counts all reuse the checkpointed result.

    Args:
        aggregate_table: If given, report rows are upserted into this table. Rows with other keys are unchanged.
        single_file: Set to False to write the CSV in parallel as multiple ordered part files.
    """
    aggregated_df = checkpointed(count_by_report_key(changes))
    report_df = drop_null_group_keys(aggregated_df)
    export_csv(report_df, output_dir, REPORT_KEY, single_file)
    if aggregate_table is not None:
        aggregate_table.upsert(report_df)
    counts = stage_counts(aggregated_df).first().asDict()
    log.info("Report written to %s: %s", output_dir, counts)
    return ReportResult(report_df, **counts)

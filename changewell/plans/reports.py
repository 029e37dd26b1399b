"""Plans that build, export and refresh the hourly report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.analytics.table_health import diff_report_counts
from changewell.jobs.hourly_report import run_report
from changewell.layouts import HOURLY_COUNTS, LEGACY_CHANGES, RAW_CHANGES, TableLayout
from changewell.operators import report
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from changewell.sources.csv_export import read_csv
from changewell.streaming.live_counts import LiveCounts


def changes_by_wiki_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and bot changes per date, wiki, hour and change type."""
    return report.hourly_counts(data_folder.changes(spark, data_dir))


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly report sorted by date, wiki, hour and change type."""
    return report.sort_report(changes_by_wiki_hour(spark, data_dir))


def hourly_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report on the raw table as one sorted CSV file, and return the exported rows."""
    return run_report(
        data_folder.changes(spark, data_dir), Workspace(spark).report_folder
    ).report


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report in parallel as sorted CSV part files, and read them back."""
    folder = Workspace(spark).report_folder
    run_report(data_folder.changes(spark, data_dir), folder, single_file=False)
    return read_csv(spark, folder, HOURLY_COUNTS)


def legacy_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report on the legacy table, and return the exported rows."""
    return run_report(
        data_folder.table(spark, data_dir, LEGACY_CHANGES),
        Workspace(spark).report_folder,
    ).report


def hourly_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a recomputed report, upsert it into a table preloaded with the stored counts, and return that table."""
    workspace = Workspace(spark)
    counts_table = workspace.loaded_table(HOURLY_COUNTS, data_dir)
    run_report(
        data_folder.changes(spark, data_dir),
        workspace.report_folder,
        aggregate_table=counts_table,
    )
    return counts_table.read()


def report_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report job's control counts for the raw and legacy tables."""

    def get_stage_counts(layout: TableLayout) -> DataFrame:
        counts = report.stage_counts(
            report.count_by_report_key(data_folder.table(spark, data_dir, layout))
        )
        return counts.select(F.lit(layout.name).alias("source_table"), "*")

    return get_stage_counts(RAW_CHANGES).unionByName(get_stage_counts(LEGACY_CHANGES))


def accept_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's new, late and corrected events into the stored report, and return the result."""
    _, after = _report_before_and_after(spark, data_dir)
    return after


def refresh_report_for_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's events into the stored report, and return the groups whose counts changed."""
    return diff_report_counts(*_report_before_and_after(spark, data_dir))


def _report_before_and_after(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark)
    live_counts = LiveCounts(spark, workspace.folder)
    live_counts.seed(data_folder.changes(spark, data_dir))
    before = live_counts.counts.read()
    live_counts.follow(data_folder.message_stream(spark, data_dir), workspace.settings)
    return before, live_counts.counts.read()

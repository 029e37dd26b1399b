"""Analyses of editor and bot activity."""

from pyspark.sql import DataFrame, SparkSession

from changewell.analytics import automation, editors
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder


def editor_kind_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each wiki's daily changes by editor type."""
    return editors.get_editor_type_shares(data_folder.changes(spark, data_dir))


def editing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise human editing sessions per wiki."""
    return editors.summarise_sessions(data_folder.changes(spark, data_dir))


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention of human editors by days since their first activity."""
    return editors.get_cohort_retention(data_folder.changes(spark, data_dir))


def editor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each wiki's human activity is among its top editors."""
    return editors.get_editor_concentration(data_folder.changes(spark, data_dir))


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in human editors for each pair of wikis."""
    return editors.get_wiki_overlap(data_folder.changes(spark, data_dir))


def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an editor sketch per wiki and day, then estimate distinct editors for every grouping of the two."""
    sketches = Workspace(spark).table(editors.EDITOR_SKETCHES)
    sketches.load(editors.build_editor_sketches(data_folder.changes(spark, data_dir)))
    return editors.estimate_distinct_editors(sketches.read())


def bot_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bot account's volume, reach and peak rate over a 60-second window."""
    return automation.get_peak_bot_rates(data_folder.changes(spark, data_dir))


def unflagged_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each wiki's activity without a bot flag that is fast enough to suggest automation."""
    return automation.get_suspected_bot_share(data_folder.changes(spark, data_dir))

"""Plans that compute change volume metrics by time and wiki."""

from pyspark.sql import DataFrame, SparkSession

from changewell.analytics import activity, wikis
from changewell.sources import data_folder


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and bot share for every combination of date, wiki and change type."""
    return wikis.build_report_cube(data_folder.changes(spark, data_dir))


def wiki_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wikis by change volume, with and without bots."""
    return wikis.rank_wikis_by_volume(data_folder.changes(spark, data_dir))


def namespace_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of change types by wiki and namespace."""
    return wikis.count_changes_by_namespace(data_folder.changes(spark, data_dir))


def language_family_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's share of the changes in its site family."""
    return wikis.get_language_shares(data_folder.changes(spark, data_dir))


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit size quantiles per wiki, separately for bots and humans."""
    return wikis.get_edit_size_quantiles(data_folder.changes(spark, data_dir))


def activity_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of changes per minute across all wikis."""
    return activity.get_changes_per_minute(data_folder.changes(spark, data_dir))


def weekday_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's change volume by weekday and hour, separately for bots and humans."""
    return activity.get_weekly_activity_profile(data_folder.changes(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a wiki's human activity spiked relative to the preceding day."""
    return activity.detect_spikes(data_folder.changes(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wiki's daily change volume with the previous day and the seven-day average."""
    return activity.get_daily_trend(data_folder.changes(spark, data_dir))

"""Machine learning models trained on the stored events."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from changewell.layouts import EDIT_REVIEWS
from changewell.models.bots import score_bots
from changewell.models.forecast import forecast_day
from changewell.models.rhythms import cluster_activity_profiles
from changewell.models.topics import learn_topics
from changewell.models.unusual_hours import score_hours
from changewell.models.vandalism import score_vandalism
from changewell.sources import data_folder

DEFAULT_SPLIT = datetime(2024, 3, 7, tzinfo=UTC)


def vandalism_classifier(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return vandalism scores for human edits from ``split_at`` onwards, and log the holdout metrics."""
    reviews = data_folder.table(spark, data_dir, EDIT_REVIEWS)
    return score_vandalism(data_folder.changes(spark, data_dir), reviews, split_at).rows


def bot_classifier(
    spark: SparkSession, data_dir: str, split_at: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Return bot scores for changes from ``split_at`` onwards, and log the holdout metrics."""
    return score_bots(data_folder.changes(spark, data_dir), split_at).rows


def activity_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 10)
) -> DataFrame:
    """Return forecast and actual human change counts per wiki and hour for ``day``."""
    return forecast_day(data_folder.changes(spark, data_dir), day)


def wiki_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wikis into four clusters by the daily activity profile of their human editors."""
    return cluster_activity_profiles(data_folder.changes(spark, data_dir))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to human comments and return each topic's top terms and share per wiki."""
    return learn_topics(data_folder.changes(spark, data_dir))


def unusual_wiki_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores against each wiki's baseline volume, bot share, change types and edit sizes."""
    return score_hours(data_folder.changes(spark, data_dir))

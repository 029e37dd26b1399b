"""Data quality audits of the feed, the topic and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from changewell.analytics import delivery, table_health
from changewell.layouts import EDIT_REVIEWS, HOURLY_COUNTS
from changewell.sources import data_folder


def feed_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed frames by processing outcome."""
    return delivery.count_frame_outcomes(data_folder.frames(spark, data_dir))


def hourly_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate of topic messages by arrival hour and reason."""
    return delivery.count_hourly_rejects(data_folder.messages(spark, data_dir))


def reconcile_topic_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid topic events that are missing or different in the raw table, with the offsets to replay."""
    return table_health.reconcile_deliveries(
        data_folder.messages(spark, data_dir), data_folder.changes(spark, data_dir)
    )


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that the topic delivered more than once, with their version counts."""
    return delivery.find_redeliveries(data_folder.messages(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between event time and arrival in the topic, per day."""
    return delivery.arrival_delays(data_folder.messages(spark, data_dir))


def lost_event_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upstream offset ranges that are missing from the raw table."""
    return delivery.find_missing_offset_ranges(data_folder.changes(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes with no events from any wiki."""
    return delivery.find_event_gaps(data_folder.changes(spark, data_dir))


def reused_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that are stored more than once."""
    return table_health.find_duplicate_event_ids(data_folder.changes(spark, data_dir))


def doubled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate changes stored under different event ids."""
    return table_health.find_duplicate_changes(data_folder.changes(spark, data_dir))


def wiki_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt wiki names that split a wiki's counts, each with its canonical spelling."""
    return table_health.find_wiki_name_variants(data_folder.changes(spark, data_dir))


def review_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviewed edits per wiki that are unusable as vandalism labels."""
    reviews = data_folder.table(spark, data_dir, EDIT_REVIEWS)
    return table_health.summarise_label_quality(
        reviews, data_folder.changes(spark, data_dir)
    )


def raw_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored column values that are inconsistent with their row's timestamp or JSON."""
    return table_health.row_problems(data_folder.changes(spark, data_dir))


def event_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the stored events, and when each was seen."""
    return table_health.profile_json_fields(data_folder.changes(spark, data_dir))


def raw_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest (date, wiki, hour) partitions of the raw table."""
    return table_health.get_largest_partitions(data_folder.changes(spark, data_dir))


def aggregate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys where the aggregate table differs from a recomputed report."""
    stored_counts = data_folder.table(spark, data_dir, HOURLY_COUNTS)
    return table_health.reconcile_stored_counts(
        stored_counts, data_folder.changes(spark, data_dir)
    )

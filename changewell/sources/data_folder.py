"""Readers for a data directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from changewell.layouts import FEED_CAPTURES, RAW_CHANGES, TOPIC_MESSAGES, TableLayout
from changewell.sources.feed import read_frames, stream_frames
from changewell.sources.keyed_table import read_current, stream_rows
from changewell.sources.store import Store
from changewell.sources.topic import read_topic, stream_topic


def locate(data_dir: str, layout: TableLayout) -> Store:
    return Store(str(data_dir)).child(f"{layout.name}.parquet")


def table(spark: SparkSession, data_dir: str, layout: TableLayout) -> DataFrame:
    """Read a table's current rows using its declared schema."""
    return read_current(spark, layout, locate(data_dir, layout))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, RAW_CHANGES)


def change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_rows(spark, RAW_CHANGES, locate(data_dir, RAW_CHANGES))


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames(spark, locate(data_dir, FEED_CAPTURES))


def frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_frames(spark, locate(data_dir, FEED_CAPTURES))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, locate(data_dir, TOPIC_MESSAGES))


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic(spark, locate(data_dir, TOPIC_MESSAGES))

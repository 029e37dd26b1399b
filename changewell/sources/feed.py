"""Readers for the captured feed, stored as a table of captures or a directory with one text file per connection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewell.layouts import FEED_CAPTURES, TableLayout
from changewell.operators.frames import (
    FRAME_POSITION,
    extract_payloads,
    join_lines,
    split_frames,
)
from changewell.operators.skew import has_few_partitions, repartition_across_cores
from changewell.sources.files import Files
from changewell.sources.store import Store

TEXT = "text"

_TEXT_FILES = TableLayout("text_files", {"value": "string"})


def read_frames(spark: SparkSession, feed: Store) -> DataFrame:
    """Read the frames of all captures. Text files are read in splits, so they can be any size."""
    if feed.format == TEXT:
        return extract_payloads(
            join_lines(_to_capture_lines(spark, feed, feed.read(spark, _TEXT_FILES)))
        )
    return _parse_frames(spark, feed, _load_captures(spark, feed, Store.read))


def stream_frames(spark: SparkSession, feed: Store) -> DataFrame:
    """Stream frames from incoming captures. Each capture is read whole; for large files see :func:`stream_lines`."""
    return _parse_frames(spark, feed, _load_captures(spark, feed, Store.stream))


def stream_lines(spark: SparkSession, feed: Store) -> DataFrame:
    """Stream text capture lines for ``join_lines`` to assemble into frames. Each micro-batch contains whole files."""
    return _to_capture_lines(spark, feed, feed.stream(spark, _TEXT_FILES))


def _to_capture_lines(
    spark: SparkSession, feed: Store, text_df: DataFrame
) -> DataFrame:
    split_offset = F.col("_metadata.file_block_start").alias("split")
    return text_df.select(
        _capture_id(spark, feed), split_offset, F.col("value").alias("line")
    )


def _capture_id(spark: SparkSession, feed: Store) -> Column:
    """Extract the first number in the file name, e.g. 1017 in capture-1017.sse. A single-file feed defaults to 0."""
    digits = F.regexp_extract("_metadata.file_name", r"\d+", 0)
    is_single_file = Files(spark).is_file(feed.path)
    return (
        F.zeroifnull(digits.try_cast("bigint"))
        if is_single_file
        else digits.cast("bigint")
    ).alias("capture_id")


def _parse_frames(spark: SparkSession, feed: Store, captures: DataFrame) -> DataFrame:
    if not has_few_partitions(_load_captures(spark, feed, Store.read), per_core=2):
        return extract_payloads(split_frames(captures))
    # A capture can't be much larger than a full input split, but in a feed this small one long-lived connection
    # can account for much of the data. Repartition the frames as well to avoid skew.
    frames = split_frames(repartition_across_cores(captures, ["capture_id"]))
    return extract_payloads(repartition_across_cores(frames, FRAME_POSITION))


def _load_captures(
    spark: SparkSession,
    feed: Store,
    read_fn: Callable[[Store, SparkSession, TableLayout], DataFrame],
) -> DataFrame:
    if feed.format != TEXT:
        return read_fn(feed, spark, FEED_CAPTURES)
    text_df = read_fn(feed.with_options(wholetext="true"), spark, _TEXT_FILES)
    return text_df.select(_capture_id(spark, feed), F.col("value").alias("body"))

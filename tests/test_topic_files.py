"""Test that topic files can be read in parallel, regardless of the number of files in a batch."""

import pytest
from pyspark.sql import functions as F

from changewell.layouts import TOPIC_MESSAGES
from changewell.sources.store import Store
from changewell.sources.topic import publish, publish_once


@pytest.mark.parametrize(
    "send",
    [publish, lambda messages_df, topic: publish_once(messages_df, topic, "token")],
)
def test_single_large_file_is_split_across_partitions_without_shuffle(
    spark, tmp_path, send
):
    column_exprs = {
        "msg_offset": F.col("id"),
        "msg_value": F.unhex(F.sha2(F.col("id").cast("string"), 512)),
    }
    columns = [
        column_exprs.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in TOPIC_MESSAGES.columns.items()
    ]
    send(spark.range(300_000, numPartitions=1).select(columns), Store(str(tmp_path)))

    (parquet_file,) = tmp_path.rglob("*.parquet")
    partition_counts = [
        count
        for _, count in spark.read.parquet(str(parquet_file))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_counts) == 300_000
    assert len(partition_counts) >= min(4, spark.sparkContext.defaultParallelism)

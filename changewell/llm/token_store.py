"""ORC storage for a tokenised corpus, sorted by ``doc_id``.

A store is a directory with two tables. ``documents`` has one file per shard and one row per document, with token
ids stored as a run-length encoded integer array. Stripes can be read in parallel, and their row indexes and Bloom
filters let a ``doc_id`` lookup skip nearly all of them. ``shards`` records each file's offset in the global token
stream. It is written last, so a store without it is incomplete and cannot be read.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changewell.llm.arrays import to_binary_array, lengths_to_offsets
from changewell.llm.frames import SHUFFLE_CLEANUP_CONF, sort_by_doc_id, text_or_empty
from changewell.llm.tokenizing import DocumentEncoder
from changewell.session import overridden
from changewell.workers import prepare_workers

_DOCUMENT_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, token_ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
    bloom_error: float = 0.01,
) -> None:
    """Tokenise every document and write the store to ``path``, which must not already contain one.

    Null and empty texts are stored as just the end-of-document token, and long texts are never truncated. Duplicate
    rows are kept: ties on id are broken by a hash of the text, and null ids sort last. Empty input produces an
    empty store. Columns other than ``doc_id`` and ``text`` are ignored.

    Args:
        stripe_bytes: ORC stripe size, the unit of read parallelism.
        index_stride: Documents per row index entry, the unit of data skipping. ORC requires at least 1000.
        bloom_error: False positive probability of each entry's ``doc_id`` Bloom filter.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sorted_df = sort_by_doc_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    encoded_df = sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        partial(_encode, encoder), _DOCUMENT_SCHEMA
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_error,
    }
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        encoded_df.write.options(**options).orc(f"{path}/documents")

    # An unpartitioned window is safe here: one row per shard, and at most one shard per shuffle partition.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shards = shard_sizes.select(
        "shard",
        F.zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("shard_start"),
    )
    shards.write.orc(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` from a store, optionally filtered to ``doc_ids``.

    ``start`` is the document's offset in the global token stream. Filters on ``doc_id`` are pushed down to ORC.
    """
    documents = _read_documents(spark, path)
    if doc_ids is not None:
        documents = documents.filter(F.col("doc_id").isin(list(doc_ids)))
    # Small enough to broadcast: twelve bytes per shard.
    shards = F.broadcast(spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards"))
    start = F.col("shard_start") + F.col("start_in_shard")
    return documents.join(shards, "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "token_ids"
    )


def pack_token_ids(token_ids: Column) -> Column:
    """Serialise an array of token ids to binary as little-endian uint32 values."""
    prepare_workers(SparkSession.active())
    return F.arrow_udf(_pack, "binary")(token_ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(f"{path}/documents")


def _encode(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "start_in_shard": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), token_ids.view(np.int32)
                ),
            }
        )
        tokens_written += len(token_ids)


def _pack(lists: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return to_binary_array(
        lists.flatten().to_numpy().astype("<u4"), lengths_to_offsets(lengths)
    )

"""Find all word n-grams that occur more than once in a corpus.

A corpus has about as many n-grams as words, so one Spark row per n-gram would shuffle several times the input size.
Instead, n-grams are shuffled in packed blocks, at about seven bytes each:

1. Each batch of texts deduplicates its n-grams and hash-partitions them into buckets, so even a very common phrase
   is sent once per batch. Its other occurrences, the *local duplicates*, only reference the first one in the batch.
2. Each bucket reports its repeated n-grams. Bucket size does not grow with the corpus.
3. The results are routed back to their batch, where local duplicates inherit the result of their first occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewell.llm.arrays import Words, positions_within_rows, mix64, is_run_start
from changewell.llm.frames import materialise, text_or_empty
from changewell.llm.packed_shuffle import BLOCK_SCHEMA, PackedShuffle
from changewell.workers import prepare_workers

# About a million n-grams of prose.
_TEXT_BYTES_PER_BUCKET = 6 * 2**20

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_INDEX_BITS = 33


@dataclass(frozen=True)
class NumberedTexts:
    """Materialised rows with a ``text`` and a unique, monotonically increasing ``row`` number.

    A word's global position (``place``) is ``row * stride`` plus its index in the text. It serves as both a sort
    key and an address.
    """

    rows: DataFrame
    stride: int
    text_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "NumberedTexts":
        size = F.octet_length(text_or_empty())
        numbered_df = materialise(
            df.withColumns({"row": F.monotonically_increasing_id(), "size": size})
        )
        partition_id = F.shiftright("row", _INDEX_BITS)
        row_index = F.col("row") % 2**_INDEX_BITS
        stats = numbered_df.agg(
            F.max(partition_id), F.max(row_index), F.max("size"), F.sum("size")
        ).first()
        max_partition_id, max_row_index, max_size, text_bytes = (
            value or 0 for value in stats
        )
        stride = max_size // 2 + 2
        if (max_partition_id + 1) * (max_row_index + 1) * stride >= 2**63:
            raise OverflowError(
                "Too many rows for a corpus with so long a text; split the longest texts"
            )
        return cls(
            numbered_df.withColumn(
                "row", partition_id * (max_row_index + 1) + row_index
            ).drop("size"),
            stride,
            text_bytes,
        )

    def row_of(self, place: str) -> Column:
        return F.expr(f"{place} div {self.stride}")

    def position_of(self, place: str) -> Column:
        return (F.col(place) % self.stride).cast("int")


class RepeatedNgrams(NamedTuple):
    """N-gram occurrences sorted by global position, with each n-gram's earliest position and document count."""

    places: np.ndarray
    earliest: np.ndarray
    texts: np.ndarray


def map_repeated_ngrams(
    corpus: NumberedTexts,
    width: int,
    map_fn: Callable[[RepeatedNgrams], pa.Table],
    schema: str,
    ignore_case: bool = False,
    fingerprint_bytes: int = 5,
) -> DataFrame:
    """Apply ``map_fn`` to the repeated n-grams of each batch of whole texts, returning rows of ``schema``.

    ``map_fn`` receives every occurrence of a ``width``-word n-gram that is not the earliest, or that also appears in
    another text. Within a bucket, n-grams are compared by a hash of ``fingerprint_bytes`` bytes. With five bytes,
    about one n-gram in a million collides, regardless of corpus size. There are no false negatives.
    """
    if width < 1 or not 1 <= fingerprint_bytes <= 7:
        raise ValueError(
            "The width must be positive, and a fingerprint one to seven bytes long"
        )
    prepare_workers(corpus.rows.sparkSession)
    shuffle = PackedShuffle.over(1 + corpus.text_bytes // _TEXT_BYTES_PER_BUCKET)
    # A materialised table yields the same batches on task retry, so blocks from different attempts are consistent.
    emit_blocks = partial(
        _emit_ngram_blocks,
        shuffle,
        corpus.stride,
        width,
        ignore_case,
        fingerprint_bytes,
    )
    ngram_blocks = corpus.rows.select("row", "text").mapInArrow(
        emit_blocks, BLOCK_SCHEMA
    )
    repeat_blocks = shuffle.deliver(
        ngram_blocks,
        lambda records, bucket: shuffle.blocks(
            _find_repeats_in_bucket(records), bucket
        ),
        BLOCK_SCHEMA,
    )
    return shuffle.deliver(
        repeat_blocks, lambda records, _: map_fn(_settled(records)), schema
    )


def _emit_ngram_blocks(
    shuffle: PackedShuffle,
    stride: int,
    width: int,
    ignore_case: bool,
    fingerprint_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of (destination, position, return bucket, fingerprint, document count, distance) records.

    The distance points back to the n-gram's first occurrence in the batch. The return bucket collects the batch's
    results. Local duplicates are sent directly to it, with a document count of zero.
    """
    for unsorted_batch in batches:
        batch = unsorted_batch.sort_by("row")
        row_ids = batch["row"].to_numpy()
        hashes, ngram_counts = Words.of(batch["text"]).gram_hashes(width, ignore_case)
        doc_idx = np.repeat(np.arange(len(row_ids)), ngram_counts)
        positions = row_ids[doc_idx] * stride + positions_within_rows(ngram_counts)
        fingerprints = (hashes & (256**fingerprint_bytes - 1)).view(np.int64)
        buckets = (mix64(hashes) % shuffle.buckets).view(np.int64)

        order = np.argsort(hashes)
        is_group_start = is_run_start(hashes[order])
        first_idx = np.empty(len(order), np.int64)
        first_idx[order] = np.minimum.reduceat(order, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        distances = positions - positions[first_idx]
        in_other_doc = doc_idx != doc_idx[first_idx]
        cross_doc_refs = np.unique(
            first_idx[in_other_doc] * len(row_ids) + doc_idx[in_other_doc]
        ) // len(row_ids)
        is_first = distances == 0
        doc_counts = is_first + np.bincount(cross_doc_refs, minlength=len(first_idx))

        return_bucket = int(mix64(row_ids[:1].view(np.uint64))[0] % shuffle.buckets)
        fields = [
            np.where(is_first, buckets, return_bucket),
            positions,
            np.full(len(positions), return_bucket),
            fingerprints * is_first,
        ]
        yield from shuffle.blocks(
            np.stack([*fields, doc_counts, distances]), return_bucket
        ).to_batches()


def _find_repeats_in_bucket(records: np.ndarray) -> np.ndarray:
    """Return (return bucket, position, distance, document count) for local duplicates and cross-document n-grams."""
    _, positions, return_buckets, fingerprints, doc_counts, distances = records
    candidate_idx = np.flatnonzero(doc_counts)
    order = candidate_idx[np.argsort(fingerprints[candidate_idx])]
    is_group_start = is_run_start(fingerprints[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    distances[order] = (
        positions[order]
        - np.minimum.reduceat(positions[order], group_starts)[group_ids]
    )
    doc_counts[order] = np.add.reduceat(doc_counts[order], group_starts)[group_ids]
    repeated_idx = np.flatnonzero(doc_counts != 1)
    return np.stack(
        [
            field[repeated_idx]
            for field in (return_buckets, positions, distances, doc_counts)
        ]
    )


def _settled(records: np.ndarray) -> RepeatedNgrams:
    _, positions, distances, doc_counts = records.take(np.argsort(records[1]), axis=1)
    earliest = positions - distances
    duplicate_idx = np.flatnonzero(doc_counts == 0)
    first_idx = np.searchsorted(positions, earliest[duplicate_idx])
    has_result = positions[first_idx] == earliest[duplicate_idx]
    earliest[duplicate_idx] = np.where(
        has_result, earliest[first_idx], earliest[duplicate_idx]
    )
    doc_counts[duplicate_idx] = np.where(has_result, doc_counts[first_idx], 1)
    return RepeatedNgrams(positions, earliest, doc_counts)

"""Near-duplicate document clustering with weighted MinHash.

Each text is represented as a weighted set of lowercased word shingles. Shingles are weighted by TF-IDF, so
boilerplate shared by many texts contributes less than distinctive content. The steps are:

1. Remove exact duplicates.
2. Compute each shingle's document frequency across the corpus.
3. Apply consistent weighted sampling and hash the samples into LSH bands. Texts that share a band are candidates.
4. Link candidates whose exact weighted Jaccard similarity meets the threshold. Each connected component is a cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changewell.llm.arrays import (
    Words,
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
)
from changewell.llm.bucket_links import cluster_sketches
from changewell.llm.frames import (
    digest,
    alias_passthrough_columns,
    materialise,
    text_or_empty,
    restore_columns_with_results,
)
from changewell.llm.repeated_grams import (
    NumberedTexts,
    RepeatedNgrams,
    map_repeated_ngrams,
)
from changewell.llm.weighted_minhash import (
    band_hashes,
    consistent_weighted_samples,
    serialize_weighted_set,
)
from changewell.operators.ranking import first_per_key
from changewell.operators.skew import salted_join

# IDF smoothing: the fraction of the corpus size added to every shingle's document frequency.
_SMOOTHING = 0.01

# Weights are stored in single precision, so a similarity within this tolerance of the threshold counts as a match.
_ROUNDING_TOLERANCE = 1e-6

_SKETCH_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "weight": pa.float64(),
        "reach": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH settings for near-duplicate detection.

    With the default bands, a pair exactly at the default threshold becomes a candidate with probability 0.99995.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5

    def __post_init__(self):
        if not _ROUNDING_TOLERANCE < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be at most 1")


def inverse_document_frequency(doc_freqs: np.ndarray, texts: int) -> np.ndarray:
    """Return the smoothed IDF: from 1 for a shingle in every text to about 5.6 for a rare one, at any corpus size.

    Without smoothing, a text's duplicates would lower the weight of its shingles relative to any edits. The more
    duplicates a text had, the lower their similarity would be.
    """
    prior = 1 + _SMOOTHING * texts
    return 1 + np.log((prior + texts) / (prior + doc_freqs))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ``doc_id`` among its exact and near duplicates.

    Null text is treated as empty. Texts shorter than one shingle match only if they are equal, and long texts are
    not truncated. Duplicate rows each produce an output row. ``class_id`` is null only if every id in the cluster
    is null. Empty input gives empty output, and other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    doc_digests = materialise(
        rows.select("doc_id", digest(text_or_empty()).alias("digest"))
    )
    texts = _deduplicate_texts(rows)
    clusters = materialise(
        texts.rows.join(_find_duplicates(texts, similarity), "row", "left").select(
            "digest", F.coalesce("original_id", "doc_id").alias("class_id")
        )
    )
    return salted_join(doc_digests, clusters, ["digest"]).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per :func:`cluster_near_duplicates` cluster."""
    texts = _deduplicate_texts(alias_passthrough_columns(docs))
    return restore_columns_with_results(
        texts.rows.join(_find_duplicates(texts, similarity), "row", "left_anti"), docs
    )


def _deduplicate_texts(docs: DataFrame) -> NumberedTexts:
    with_digest = docs.withColumn("digest", digest(text_or_empty()))
    return NumberedTexts.of(
        first_per_key(with_digest, ["digest"], [F.asc_nulls_last("doc_id")])
    )


def _find_duplicates(texts: NumberedTexts, similarity: SimilarityConfig) -> DataFrame:
    """Return each duplicate ``row`` with ``original_id``, the id of the first document in its cluster."""
    clusters = cluster_sketches(
        _build_sketches(texts, similarity), similarity.threshold - _ROUNDING_TOLERANCE
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    ranked = materialise(
        clusters.join(texts.rows, "row").select("row", "class", sort_key.alias("rank"))
    )
    originals = ranked.groupBy("class").agg(F.min("rank").alias("original"))
    duplicates = salted_join(ranked, originals, ["class"]).where(
        F.col("rank") != F.col("original")
    )
    return materialise(
        duplicates.select("row", F.col("original.doc_id").alias("original_id"))
    )


def _build_sketches(texts: NumberedTexts, similarity: SimilarityConfig) -> DataFrame:
    find_shared = partial(_find_shared_shingles, texts.stride)
    schema = "row bigint, shared binary"
    shared = materialise(
        map_repeated_ngrams(
            texts, similarity.shingle_words, find_shared, schema, ignore_case=True
        )
    )
    sketch = partial(_sketch_batches, similarity, texts.rows.count())
    return materialise(
        texts.rows.select("row", "text")
        .join(shared, "row")
        .mapInArrow(sketch, from_arrow_schema(_SKETCH_SCHEMA))
    )


def _find_shared_shingles(stride: int, repeats: RepeatedNgrams) -> pa.Table:
    """For each ``row``, return the position and document frequency of every shingle shared with another text."""
    is_shared = repeats.texts > 1
    rows, positions = np.divmod(repeats.places[is_shared], stride)
    starts = np.flatnonzero(is_run_start(rows))
    pairs = np.column_stack([positions, repeats.texts[is_shared]]).ravel()
    return pa.table(
        {
            "row": rows[starts],
            "shared": to_binary_array(pairs, 2 * np.append(starts, len(rows))),
        }
    )


def _sketch_batches(
    similarity: SimilarityConfig, texts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash sketches, skipping texts that cannot have a near duplicate.

    The weighted intersection of two texts cannot exceed the weight that either shares with the rest of the corpus.
    This gives an upper bound, ``reach``, on the weight of any match, and prunes texts that are mostly unique.
    """
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    for batch in batches:
        hashes, counts = Words.of(batch["text"]).gram_hashes(
            similarity.shingle_words, ignore_case=True
        )
        offsets, doc_freqs = lengths_to_offsets(counts), np.ones(len(hashes))
        pair_bytes, pair_offsets = to_bytes_and_offsets(batch["shared"])
        positions, shared_doc_freqs = pair_bytes.view(np.int64).reshape(-1, 2).T
        doc_freqs[np.repeat(offsets[:-1], np.diff(pair_offsets) // 16) + positions] = (
            shared_doc_freqs
        )
        idf = inverse_document_frequency(doc_freqs, texts)
        total_weight, shared_weight = (
            np.add.reduceat(values, offsets[:-1])
            for values in (idf, idf * (doc_freqs > 1))
        )

        sketches = []
        for text_idx in np.flatnonzero(shared_weight >= threshold * total_weight):
            text_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            shingles, inverse = np.unique(hashes[text_slice], return_inverse=True)
            weights = np.bincount(inverse, idf[text_slice])
            samples = consistent_weighted_samples(
                shingles, weights, similarity.bands * similarity.samples_per_band
            )
            sketches.append(
                {
                    "row": batch["row"][text_idx].as_py(),
                    "weight": total_weight[text_idx],
                    "reach": shared_weight[text_idx] * (1 + 1 / threshold)
                    - total_weight[text_idx],
                    "buckets": band_hashes(samples, similarity.bands),
                    "shingles": serialize_weighted_set(shingles, weights),
                }
            )
        yield pa.RecordBatch.from_pylist(sketches, _SKETCH_SCHEMA)

"""Weighted MinHash sketches and weighted Jaccard similarity for sets of shingles.

A weighted set is a sorted array of 64-bit shingle hashes and an array of their positive weights. Sampling follows
Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010): two sets give the same sample with
a probability equal to their weighted Jaccard similarity.
"""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from changewell.llm.arrays import positions_within_rows, mix64, lengths_to_offsets

# Each of a shingle's three random draws is indexed by a separate 14-bit slice of its hash.
_DRAW_BITS = 14

# Shingles are sampled in blocks that fit in the CPU cache.
_BLOCK = 512


def consistent_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` independent samples of a non-empty weighted set, each a hash of (shingle, quantised weight)."""
    r_table, beta_table, log_c_table = _build_sampling_tables(count)
    min_log_a = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    sample_idx = np.arange(count)
    for start in range(0, len(shingles), _BLOCK):
        block, log_weights = shingles[start : start + _BLOCK], np.log(
            weights[start : start + _BLOCK, None]
        )
        r, beta, log_c = (
            table[(block >> (table_idx * _DRAW_BITS)) & (2**_DRAW_BITS - 1)]
            for table_idx, table in enumerate((r_table, beta_table, log_c_table))
        )
        t = np.floor(log_weights.astype(np.float32) / r + beta)
        log_a = log_c - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        is_new_min = log_a[min_idx, sample_idx] < min_log_a
        min_log_a[is_new_min] = log_a[min_idx, sample_idx][is_new_min]
        samples[is_new_min] = (
            mix64(block[min_idx])
            + t[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return samples


def band_hashes(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash of each LSH band of samples, seeded with the band index."""
    hashes = np.arange(num_bands, dtype=np.uint64)
    for sample in samples.reshape(num_bands, -1).T:
        hashes = mix64(mix64(hashes) + sample)
    return hashes.view(np.int64)


def serialize_weighted_set(shingles: np.ndarray, weights: np.ndarray) -> bytes:
    return shingles.astype("<u8").tobytes() + weights.astype("<f4").tobytes()


def weighted_jaccard(packed_left: bytes, packed_right: bytes) -> float:
    """Return the weighted Jaccard similarity of two non-empty sets: sum of min weights over sum of max weights."""
    (left, left_weights), (right, right_weights) = _deserialize_weighted_set(
        packed_left
    ), _deserialize_weighted_set(packed_right)
    right_idx = np.searchsorted(right, left).clip(max=len(right) - 1)
    intersection = np.minimum(left_weights, right_weights[right_idx]).sum(
        where=right[right_idx] == left, dtype=float
    )
    return intersection / (
        left_weights.sum(dtype=float) + right_weights.sum(dtype=float) - intersection
    )


class WeightedSets:
    """A zero-indexed collection of non-empty weighted sets, laid out for one-to-many comparisons."""

    def __init__(self, packed_sets: Iterable[bytes]):
        shingles, weights = zip(*map(_deserialize_weighted_set, packed_sets))
        distinct_shingles, self._codes = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        self._weights = np.concatenate(weights)
        self._sizes = np.array([len(set_weights) for set_weights in weights])
        self._offsets = lengths_to_offsets(self._sizes)
        self._totals = np.add.reduceat(self._weights, self._offsets[:-1], dtype=float)
        self._spread = np.zeros(len(distinct_shingles), np.float32)

    def similarities(self, query_idx: int, candidate_idx: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity of set ``query_idx`` to each set in ``candidate_idx``."""
        query_slice = slice(self._offsets[query_idx], self._offsets[query_idx + 1])
        sizes = self._sizes[candidate_idx]
        entry_idx = np.repeat(
            self._offsets[candidate_idx], sizes
        ) + positions_within_rows(sizes)
        self._spread[self._codes[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._spread[self._codes[entry_idx]], self._weights[entry_idx]
        )
        self._spread[self._codes[query_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes)[:-1], dtype=float
        )
        return intersection / (
            self._totals[query_idx] + self._totals[candidate_idx] - intersection
        )


def _deserialize_weighted_set(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = len(packed) // 12
    return np.frombuffer(packed, "<u8", size), np.frombuffer(
        packed, "<f4", size, 8 * size
    )


@lru_cache(maxsize=1)
def _build_sampling_tables(count: int) -> tuple[np.ndarray, ...]:
    """Build lookup tables for the paper's r, beta and ln c. Values are hash-derived, so all machines agree."""
    counters = np.arange(1, 5 * 2**_DRAW_BITS * count + 1, dtype=np.uint64).reshape(
        5, 2**_DRAW_BITS, count
    )
    u1, u2, beta, u3, u4 = (
        ((mix64(seeds) >> 41).astype(np.float32) + 0.5) / 2**23 for seeds in counters
    )
    return -np.log(u1 * u2), beta, np.log(-np.log(u3 * u4))

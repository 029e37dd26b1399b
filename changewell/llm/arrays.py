"""NumPy views of the Arrow batches processed by tasks. Variable-length rows are flattened into a single array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The 64-bit golden ratio, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so that any subset of bits can serve as a hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(
    values: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every sliding window within each row, and the window count per row."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= _GOLDEN_RATIO_64
        hashes += values[offset : offset + num_windows]
    counts = np.maximum(lengths - window_size + 1, 0)
    return (
        mix64(
            hashes[
                np.repeat(lengths_to_offsets(lengths)[:-1], counts)
                + positions_within_rows(counts)
            ]
        ),
        counts,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` into a ``vocabulary``, with word ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = word_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(words.dictionary, words.indices.to_numpy(), counts)

    def gram_hashes(
        self, ngram_size: int, ignore_case: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of every word n-gram, and the n-gram count per text."""
        vocabulary = pc.utf8_lower(self.vocabulary) if ignore_case else self.vocabulary
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return window_hashes(hashes[self.codes], self.counts, ngram_size)

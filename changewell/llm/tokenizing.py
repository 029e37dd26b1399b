"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changewell.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Approximate size limit for each worker's cache of encoded words.
_MEMORY_BYTES = 48 * 2**20

# The library's Encoding objects are large, so keep batches small.
_TEXTS_PER_CALL = 64

# Per-text overhead is about the cost of encoding a word, so uncached words are concatenated with separators.
_WORDS_PER_TEXT = 32
_SEPARATOR = "|"

_SPACES = list(b" \n")
_STOPS = list(b".,:;!?")
_LETTERS = list(ascii_letters.encode())

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not directory:
        raise ValueError(
            f"Give the folder that holds {name}, or set {TOKENIZER_DIR_VARIABLE}"
        )
    return Path(directory, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer and its end-of-document token id. The vocabulary is embedded, so executors need no local file.

    The tokenizer adds no special tokens, and any that appear literally in a text are encoded as ordinary text.

    Attributes:
        by_word: Encode each distinct word once, with its leading whitespace, and reuse its ids. This is many times
            faster and uses little memory on long texts. The ids are identical provided the tokenizer adds no prefix
            and always splits a word from trailing whitespace or punctuation, as byte-level and end-of-word BPE do.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "DocumentEncoder":
        return cls(Path(path).read_text("utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null and empty texts encode to just ``end_id``."""
        data, text_offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self.by_word
            else np.unique(text_offsets)
        )
        parts = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids = (
            _worker_tokenizer(self.definition)
            .packed_ids(parts.dictionary)
            .take(parts.indices)
        )
        id_bytes, part_offsets = to_bytes_and_offsets(packed_ids)
        offsets = part_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return np.insert(
            id_bytes.view("<u4"), offsets[1:], self.end_id
        ), lengths_to_offsets(np.diff(offsets) + 1)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces or newlines after non-whitespace, and punctuation after a letter."""
    positions = np.flatnonzero(np.isin(data, _SPACES + _STOPS, kind="table"))
    follows_letter = np.isin(
        data.take(positions - 1, mode="clip"), _LETTERS, kind="table"
    )
    can_split = np.where(
        data[positions] <= ord(" "),
        _follows_non_whitespace(data, positions),
        follows_letter,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[can_split]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    last_byte = data.take(positions - 1, mode="clip")
    second_last_byte = data.take(positions - 2, mode="clip")
    return (last_byte > ord(" ")) & (
        (last_byte < 0x80)
        | ~np.isin(second_last_byte, _UNICODE_SPACE_BYTES, kind="table")
    )


class _CachingTokenizer:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark_ids, _ = self._ids([f" {_SEPARATOR}"])
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())

    def packed_ids(self, distinct_parts: pa.Array) -> pa.Array:
        # Build the hash table from the smaller side (the batch) and probe it with the cached parts.
        batch_idx = (
            pc.index_in(self._known, value_set=distinct_parts).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(distinct_parts), -1)
        cache_idx[batch_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        can_concat = _can_concatenate(distinct_parts.take(misses))
        concat_parts, standalone_parts = (
            distinct_parts.take(misses[mask]) for mask in (can_concat, ~can_concat)
        )
        cache_idx[np.append(misses[can_concat], misses[~can_concat])] = len(
            self._known
        ) + np.arange(len(misses))
        cached_parts = pa.concat_arrays([self._known, concat_parts, standalone_parts])
        cached_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encoded_together(concat_parts),
                self._encoded_apart(standalone_parts),
            ]
        )
        self._remember(cached_parts, cached_ids)
        return cached_ids.take(cache_idx).cast(pa.large_binary())

    def _encoded_together(self, parts: pa.Array) -> pa.Array:
        """Encode concatenated words and split the ids on the separator, or encode them separately if it's ambiguous."""
        words = _to_string_list(parts)
        separator = f" {_SEPARATOR}"
        starts = range(0, len(words), _WORDS_PER_TEXT)
        ids, _ = self._ids(
            [
                separator.join(words[start : start + _WORDS_PER_TEXT]) + separator
                for start in starts
            ]
        )
        separator_idx = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(self._mark_ids) != 1 or len(separator_idx) != len(words):
            return self._encoded_apart(parts)
        return to_binary_array(
            np.delete(ids, separator_idx),
            np.append(0, separator_idx - np.arange(len(separator_idx))),
        )

    def _encoded_apart(self, parts: pa.Array) -> pa.Array:
        return to_binary_array(*self._ids(_to_string_list(parts)))

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        ids, lengths = [np.zeros(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _remember(self, parts: pa.Array, packed_ids: pa.Array) -> None:
        # Evict the newest entries first, since frequent words tend to be cached early.
        while parts.nbytes + packed_ids.nbytes > _MEMORY_BYTES:
            new_size = len(parts) * 4 // 5
            parts = parts[:new_size]
            packed_ids = packed_ids[:new_size]
        self._known, self._known_ids = parts, packed_ids


def _can_concatenate(parts: pa.Array) -> np.ndarray:
    """Check whether each non-empty part contains no separator and would split cleanly from one on either side."""
    data, offsets = to_bytes_and_offsets(parts)
    has_separator = pc.match_substring(parts, _SEPARATOR).to_numpy(zero_copy_only=False)
    return (
        np.isin(data[offsets[:-1]], _SPACES)
        & _follows_non_whitespace(data, offsets[1:])
        & ~has_separator
    )


def _to_string_list(parts: pa.Array) -> list[str]:
    return parts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


_worker_tokenizer = lru_cache(maxsize=1)(_CachingTokenizer)

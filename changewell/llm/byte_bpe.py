"""Byte-level BPE tokenisation using ``tiktoken`` and a custom rank file."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewell.llm.frames import (
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from changewell.workers import prepare_workers

# The standard byte-level pre-tokenisation pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of the surrounding context: before whitespace that follows
# non-whitespace, and before punctuation that follows a letter or digit.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=[!-/:-@、。，])"
)

# tiktoken's regex engine keeps one state per character of a run, and fails on runs of about a million characters.
_LONG_RUN_CHARS = 50_000
_SPLITTER = regex.compile(SPLIT_PATTERN)

_IDS_PER_CALL = 2**16


@dataclass(frozen=True)
class ByteBpe:
    """A vocabulary of ranked byte sequences. The ranks are embedded, so executors do not need the rank file.

    Attributes:
        ranks: The contents of a rank file, with one Base64-encoded token and its rank per line.
        part_chars: Longer texts are encoded in chunks of about this length. This does not affect the token ids.
    """

    ranks: str = field(repr=False)
    part_chars: int = 2**14

    @classmethod
    def from_file(cls, path: str | Path, part_chars: int = 2**14) -> "ByteBpe":
        return cls(Path(path).read_text("ascii"), part_chars)

    def encode(self, text: str) -> bytes:
        encoding = _build_encoding(self.ranks, SPLIT_PATTERN)
        ids = []
        for chunk in split_at_safe_boundaries(text, self.part_chars):
            if len(chunk) < _LONG_RUN_CHARS:
                ids.append(encoding.encode_to_numpy(chunk, disallowed_special=()))
            else:
                no_split_encoding = _build_encoding(self.ranks, r"(?s).+")
                ids.extend(
                    no_split_encoding.encode_to_numpy(match, disallowed_special=())
                    for match in _SPLITTER.findall(chunk)
                )
        return b"".join(
            chunk_ids.astype("<u4", copy=False).tobytes() for chunk_ids in ids
        )

    def decode(self, packed_ids: bytes) -> bytes:
        decode_bytes = _build_encoding(self.ranks, SPLIT_PATTERN).decode_bytes
        ids = np.frombuffer(packed_ids, "<u4")
        return b"".join(
            decode_bytes(ids[i : i + _IDS_PER_CALL].tolist())
            for i in range(0, len(ids), _IDS_PER_CALL)
        )


def encode_texts(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add each text's packed ``token_ids`` and token count, ``n_tokens``, without a shuffle.

    No special tokens are used. Null or empty texts produce no ids, and long texts are not truncated. Rows are
    processed independently, so null ids, duplicate rows and empty DataFrames pass through.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [vocabulary.encode(text) for text in texts.to_pylist()], pa.binary()
        )

    encoded = alias_passthrough_columns(docs).withColumn("ids", encode(text_or_empty()))
    return restore_columns_with_results(
        encoded,
        docs,
        token_ids=F.col("ids"),
        n_tokens=(F.octet_length("ids") / 4).cast("bigint"),
    )


def decode_ids(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode the packed ``token_ids`` into a binary ``decoded`` column. Null ids decode to empty bytes.

    The result is binary because a slice of a document's ids may start or end in the middle of a character.
    Out-of-vocabulary ids raise an error.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            [vocabulary.decode(ids or b"") for ids in packed_ids.to_pylist()],
            pa.binary(),
        )

    return df.withColumn("decoded", decode("token_ids"))


def split_at_safe_boundaries(text: str, part_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``part_chars`` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + max(part_chars, 1))
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def _build_encoding(ranks: str, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in ranks.splitlines() if line)
    mergeable_ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )

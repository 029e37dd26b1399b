"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue, with its documents ordered by ``doc_id``. Queues are scheduled by deficit round-robin
(Shreedhar and Varghese, 1995). In every round a queue is credited its quantum, emits as many whole tokens as its
credit covers, and carries the remainder over as its deficit. The resulting token stream is split into sequences.

The number of tokens a queue has emitted after any round can be computed from its quantum alone. Every task can
therefore derive the deficits left by earlier sequences and partitions, and the result matches that of a single
scheduler run over the whole corpus.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewell.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    positions_within_rows,
    lengths_to_offsets,
    is_run_start,
)
from changewell.llm.frames import sort_by_doc_id, materialise, text_or_empty
from changewell.llm.tokenizing import DocumentEncoder
from changewell.workers import prepare_workers

# Fixed-point scale for quanta and deficits, which are integer credits. Supports 10^14 tokens per queue.
CREDITS_PER_TOKEN = 2**16

_QUEUED_DOC_SCHEMA = "doc_id bigint, source string, queue int, shard int, ahead bigint, doc_tokens bigint, token_ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, token_ids binary"
)


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule: queues of ``sizes`` tokens, served in order with ``quanta`` credits per round."""

    sizes: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(
        cls, sizes: Sequence[int], weights: Sequence[float], tokens_per_round: int
    ) -> "RoundRobin":
        """Build a schedule that splits ``tokens_per_round`` among non-empty queues in proportion to ``weights``."""
        sizes = np.array(sizes, np.int64)
        weights = np.where(sizes > 0, np.array(weights, float), 0)
        quanta = np.ceil(
            weights / (weights.sum() or 1) * tokens_per_round * CREDITS_PER_TOKEN
        )
        return cls(sizes, np.maximum(quanta, 1).astype(np.int64))

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the 0-based round in which the queue has enough credit to emit the token at ``token_idx``."""
        return ((token_idx + 1) * CREDITS_PER_TOKEN - 1) // self.quanta[queue]

    def given(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens the queue emits in ``rounds`` rounds. The remainder of the division is its deficit."""
        active_rounds = np.minimum(rounds, self.round_of(queue, self.sizes[queue]) + 1)
        return np.minimum(
            active_rounds * self.quanta[queue] // CREDITS_PER_TOKEN, self.sizes[queue]
        )

    def stream_position(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the token's 0-based position in the interleaved stream of all queues."""
        rounds = self.round_of(queue, token_idx)
        position = token_idx.copy()
        for other in range(len(self.sizes)):
            position += np.where(
                other == queue, 0, self.given(other, rounds + (other < queue))
            )
        return position

    def turns(
        self, queue: np.ndarray, start: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split documents into scheduler turns and return each turn's document index and first token index.

        Each document has ``size`` tokens and begins at offset ``start`` in its queue.
        """
        first_round = self.round_of(queue, start)
        turn_counts = np.minimum(
            self.round_of(queue, start + size - 1) - first_round + 1, size
        )
        doc_idx = np.repeat(np.arange(len(size)), turn_counts)
        turn = positions_within_rows(turn_counts)
        # A queue whose quantum is less than one token skips rounds and emits one token per turn.
        return doc_idx, np.maximum(
            self.given(queue[doc_idx], first_round[doc_idx] + turn),
            start[doc_idx] + turn,
        )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    sequences_per_round: int = 1,
    max_queues: int = 64,
) -> DataFrame:
    """Split the documents into pieces and assign them to sequences. Every sequence except the last is full.

    Each token belongs to exactly one piece. A piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its
    ``start`` in the document, its ``length``, its ``sequence_id``, its ``offset`` in that sequence, and its packed
    ``token_ids``.

    Null or empty text encodes to just the end token, and long texts span as many sequences as needed. Rows are not
    deduplicated: those with the same id are ordered by text hash, and null ids sort last. Empty input gives empty
    output. Columns other than ``doc_id``, ``text`` and ``source`` are ignored.

    Args:
        weights: Target proportions by source. Null and unlisted sources share the queue keyed by ``None``. When a
            queue is exhausted, the others keep their relative proportions. Defaults to each queue's share of all
            tokens, so that every sequence matches the corpus mix and all queues finish together.
        sequences_per_round: Number of sequences over which the proportions hold. Larger values give longer pieces.
        max_queues: Queue limit when ``weights`` is not set. The sources with the most documents get dedicated
            queues, while null and all remaining sources share the last one.
    """
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError(
            "Weights must be positive; to leave a source out, filter its documents"
        )
    prepare_workers(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        text_or_empty().alias("text"),
    )
    sources = (
        _get_largest_sources(rows, max_queues - 1)
        if weights is None
        else _sort_sources_by_weight(weights)
    )
    source_queue = (
        F.nullifzero(
            F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
        )
        - 1
    )
    queued = materialise(
        sort_by_doc_id(rows, "source")
        .withColumns(
            {
                "queue": F.coalesce(source_queue, F.lit(len(sources))).cast("int"),
                "shard": F.spark_partition_id(),
            }
        )
        .mapInArrow(partial(_enqueue, encoder), _QUEUED_DOC_SCHEMA)
    )

    # Each window partition has only one row per shard, regardless of how many documents the queue holds.
    preceding_shards = (
        Window.partitionBy("queue")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard_offsets = materialise(
        queued.groupBy("queue", "shard")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumn(
            "in_earlier_shards", F.zeroifnull(F.sum("tokens").over(preceding_shards))
        )
    )
    tokens_by_queue = dict(shard_offsets.groupBy("queue").sum("tokens").collect())
    sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    if weights is not None and sizes[-1] and None not in weights:
        raise ValueError(
            "Some documents have a source without a weight; give them one under the key None"
        )
    queue_weights = (
        sizes
        if weights is None
        else [weights.get(source, 0) for source in [*sources, None]]
    )
    schedule = RoundRobin.of(
        sizes, queue_weights, sequence_length * sequences_per_round
    )
    return (
        queued.join(shard_offsets.drop("tokens"), ["queue", "shard"])
        .withColumn("ahead", F.col("ahead") + F.col("in_earlier_shards"))
        .mapInArrow(
            partial(_split_into_pieces, schedule, sequence_length), _PIECE_SCHEMA
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and packed ``token_ids``.

    A short sequence is padded with ``pad_id`` unless its length is a power of two. ``n_tokens`` excludes the
    padding, and ``piece_offsets`` marks where the attention mask should reset.
    """
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    content = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    piece_offsets = F.col("pieces.offset").alias("piece_offsets")
    return grouped.select(
        "sequence_id",
        "n_tokens",
        piece_offsets,
        F.concat(content, padding).alias("token_ids"),
    )


def _get_largest_sources(docs: DataFrame, limit: int) -> list[str]:
    doc_counts = docs.filter(F.col("source").isNotNull()).groupBy("source").count()
    return [
        row.source for row in doc_counts.orderBy(F.desc("count"), "source").take(limit)
    ]


def _sort_sources_by_weight(weights: Mapping[str | None, float]) -> list[str]:
    return sorted(
        (source for source in weights if source is not None),
        key=lambda source: (-weights[source], source),
    )


def _enqueue(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a shard and record each document's shard-local token offset in its queue as ``ahead``."""
    queue_sizes: dict[int, int] = {}
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        sizes, queue_offsets = np.diff(offsets), []
        for queue, size in zip(batch["queue"].to_pylist(), sizes.tolist()):
            queue_offsets.append(queue_sizes.get(queue, 0))
            queue_sizes[queue] = queue_offsets[-1] + size
        passthrough_cols = {
            name: batch[name] for name in ("doc_id", "source", "queue", "shard")
        }
        new_cols = {
            "ahead": pa.array(queue_offsets, pa.int64()),
            "doc_tokens": sizes,
            "token_ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(passthrough_cols | new_cols)


def _split_into_pieces(
    schedule: RoundRobin, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and wherever another queue's tokens are interleaved."""
    for batch in batches:
        queue, queue_offsets, size = (
            batch[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
        )
        doc_idx, token_idx = schedule.turns(queue, queue_offsets, size)
        position = schedule.stream_position(queue[doc_idx], token_idx)
        is_piece_start = is_run_start(doc_idx) | is_run_start(position - token_idx)
        doc_idx, token_idx, position = (
            doc_idx[is_piece_start],
            token_idx[is_piece_start],
            position[is_piece_start],
        )

        doc_offsets = lengths_to_offsets(size)
        batch_offsets = doc_offsets[doc_idx] + token_idx - queue_offsets[doc_idx]
        last_position = position + np.diff(batch_offsets, append=doc_offsets[-1]) - 1
        n_sequences = last_position // sequence_length - position // sequence_length + 1
        doc_idx, batch_offsets, position = (
            np.repeat(values, n_sequences)
            for values in (doc_idx, batch_offsets, position)
        )
        sequence_id = position // sequence_length + positions_within_rows(n_sequences)
        tokens_to_skip = np.maximum(sequence_id * sequence_length - position, 0)
        piece_bounds = np.append(batch_offsets + tokens_to_skip, doc_offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "source": batch["source"].take(doc_idx),
                "start": piece_bounds[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_bounds),
                "doc_tokens": size[doc_idx],
                "sequence_id": sequence_id,
                "offset": (position + tokens_to_skip) % sequence_length,
                "token_ids": to_binary_array(
                    to_bytes_and_offsets(batch["token_ids"])[0], 4 * piece_bounds
                ),
            }
        )

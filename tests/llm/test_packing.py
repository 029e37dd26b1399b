"""Tests for sequence packing against a sequential, token-by-token reference scheduler."""

import zlib
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from changewell.llm.packing import (
    CREDITS_PER_TOKEN,
    RoundRobin,
    assemble_sequences,
    pack_documents,
)
from changewell.llm.queries import packed_pieces
from changewell.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

BYTE_BPE = "byte_bpe_50k.json"

ROWS = [
    *(
        (
            n,
            generate_text(3 + n % 17, n),
            ["web", "web", "web", "books", "books", "news"][n % 6],
        )
        for n in range(60)
    ),
    *((60 + n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(80, "the same row", "books")] * 2,
    (81, "rare", "tiny"),
    (None, "no id and no source", None),
]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.from_file(vocabulary_path(BYTE_BPE), end_id=0, by_word=True)


def interleave_by_weight(
    queue_names: list[str | None], weights: list[float] | None, tokens_per_round: int
) -> list[int]:
    queues = {name: deque() for name in queue_names}
    for (_, _, source), ids in zip(
        ROWS, reference_token_ids(BYTE_BPE, [text for _, text, _ in ROWS], 0)
    ):
        queues[source if source in queues else None].extend(ids)
    sizes = [len(queue) for queue in queues.values()]
    quanta = RoundRobin.of(sizes, weights or sizes, tokens_per_round).quanta
    deficits = Counter()
    stream = []
    while any(queues.values()):
        for (name, queue), quantum in zip(queues.items(), quanta):
            deficits[name] += quantum
            while queue and deficits[name] >= CREDITS_PER_TOKEN:
                stream.append(queue.popleft())
                deficits[name] -= CREDITS_PER_TOKEN
    return stream


def reconstruct_token_stream(pieces_df, sequence_length: int) -> list[int]:
    stream = []
    for sequence_id, offset, length, ids in to_sorted_tuples(
        pieces_df.select("sequence_id", "offset", "length", "token_ids")
    ):
        assert (sequence_id, offset) == divmod(len(stream), sequence_length)
        assert 0 < length == len(ids) // 4 <= sequence_length - offset
        stream += np.frombuffer(ids, "<u4").tolist()
    return stream


def test_explicit_weights_match_reference_scheduler(spark, small_batches, encoder):
    weights = {"news": 5, "books": 3, "web": 2, "absent": 1, "tiny": 0.01, None: 0.2}
    docs = with_clashing_columns(make_documents_df(spark, ROWS[::-1], "source"))
    pieces_df = pack_documents(docs, encoder, sequence_length=32, weights=weights)
    assert reconstruct_token_stream(pieces_df, 32) == interleave_by_weight(
        list(weights), list(weights.values()), 32
    )


def test_overflow_sources_share_last_queue(spark, small_batches, encoder):
    pieces_df = pack_documents(
        make_documents_df(spark, ROWS, "source"),
        encoder,
        16,
        sequences_per_round=5,
        max_queues=3,
    )
    assert reconstruct_token_stream(pieces_df, 16) == interleave_by_weight(
        ["web", "books", None], None, 80
    )


def test_single_source_document_is_split_only_at_sequence_boundaries(spark, encoder):
    text = generate_text(100_000, 1)
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, text, None)], "source"), encoder
    )
    assert [reconstruct_token_stream(pieces_df, 1024)] == reference_token_ids(
        BYTE_BPE, [text], 0
    )
    assert pieces_df.filter("offset > 0").isEmpty()


@pytest.mark.parametrize(
    ("words", "last_ids"),
    [(10, [257, 257, 0, 9, 9, 9, 9, 9]), (11, [257, 257, 257, 0])],
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, encoder, words, last_ids
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, " a" * words, "web")], "source"),
        encoder,
        sequence_length=8,
    )
    assert to_sorted_tuples(
        assemble_sequences(pieces_df, pad_id=9, sequence_length=8)
    ) == [
        (0, 8, [0], np.full(8, 257, "<u4").tobytes()),
        (1, words - 7, [0], np.array(last_ids, "<u4").tobytes()),
    ]


@pytest.mark.parametrize(
    ("weights", "complaint"),
    [({"web": 1}, "without a weight"), ({None: 0}, "positive")],
)
def test_rejects_missing_or_non_positive_weights(spark, encoder, weights, complaint):
    with pytest.raises(ValueError, match=complaint):
        pack_documents(
            make_documents_df(spark, ROWS, "source"), encoder, weights=weights
        )


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_documents(make_documents_df(spark, [], "source"), encoder).isEmpty()


def test_query_packs_each_token_once_and_preserves_source_mix_per_sequence(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir)
    ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(BYTE_BPE, [row["text"] for row in rows], 0),
        )
    )
    counts_by_doc = Counter()
    counts_by_source = Counter()
    counts_by_sequence = defaultdict(Counter)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        _,
        source,
    ) in to_sorted_tuples(packed_pieces(spark, sample_dir)):
        assert (start, doc_tokens) == (counts_by_doc[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        for counter, key in (
            (counts_by_doc, doc_id),
            (counts_by_source, source),
            (counts_by_sequence[sequence_id], source),
        ):
            counter[key] += length
    assert counts_by_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for sequence_id in range(counts_by_doc.total() // 1024):
        assert counts_by_sequence[sequence_id].total() == 1024
        targets = {
            source: 1024 * tokens / counts_by_doc.total()
            for source, tokens in counts_by_source.items()
        }
        assert sum(
            abs(counts_by_sequence[sequence_id][source] - target)
            for source, target in targets.items()
        ) <= len(targets)

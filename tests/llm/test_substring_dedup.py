"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from changewell.llm import cross_checks, packed_shuffle, repeated_grams
from changewell.llm.frames import sort_by_doc_id
from changewell.llm.queries import repeated_spans_removed
from changewell.llm.repeated_grams import NumberedTexts, map_repeated_ngrams
from changewell.llm.substring_dedup import compact, remove_repeated_spans
from tests.builders import make_df
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    words_in,
)


@pytest.fixture
def many_buckets(monkeypatch, small_batches):
    monkeypatch.setattr(repeated_grams, "_TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(packed_shuffle, "MOST_BLOCKS_PER_SENDER", 3)


def make_repetitive_texts(seed: int) -> list[str | None]:
    """Generate texts from a tiny vocabulary so that repeated spans overlap, nest and branch."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(120))) for _ in range(40)]
    return [
        *texts,
        texts[3],
        "a " * 300,
        "a b " * 150,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def deduplicate_by_brute_force(texts, width):
    seen = set()
    for words in map(words_in, texts):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        yield len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@pytest.mark.parametrize(("width", "fingerprint_bytes"), [(6, 5), (6, 1), (1, 5)])
def test_result_is_exact_even_when_fingerprints_collide(
    spark, many_buckets, width, fingerprint_bytes
):
    texts = make_repetitive_texts(width)
    result_df = remove_repeated_spans(
        make_numbered_documents_df(spark, texts).repartition(3),
        width,
        fingerprint_bytes,
    )
    actual = [
        (row.n_words, row.n_removed, words_in(row.kept_text))
        for row in sorted(result_df.collect())
    ]
    assert actual == list(deduplicate_by_brute_force(texts, width))


def test_repeated_ngrams_report_first_position_and_document_frequency(
    spark, many_buckets
):
    texts = make_repetitive_texts(0)
    corpus = NumberedTexts.of(sort_by_doc_id(make_numbered_documents_df(spark, texts)))
    row_by_doc_id = dict(corpus.rows.select("doc_id", "row").collect())
    ngrams = {
        row_by_doc_id[n] * corpus.stride + start: tuple(words[start : start + 5])
        for n, words in enumerate(map(words_in, texts))
        for start in range(len(words) - 4)
    }
    first_positions = {ngram: position for position, ngram in reversed(ngrams.items())}
    doc_frequencies = Counter(
        ngram
        for _, ngram in {
            (position // corpus.stride, ngram) for position, ngram in ngrams.items()
        }
    )
    occurrences = [
        (position, first_positions[ngram], doc_frequencies[ngram])
        for position, ngram in ngrams.items()
    ]
    schema = "places bigint, earliest bigint, texts bigint"
    result_df = map_repeated_ngrams(
        corpus, 5, lambda repeats: pa.table(repeats._asdict()), schema
    )
    assert to_sorted_tuples(result_df) == [
        (position, first, count)
        for position, first, count in occurrences
        if first < position or count > 1
    ]


def test_compact_splits_unitigs_at_walk_endpoints(spark):
    walks_df = make_df(
        spark,
        [(10, 8), (10, 8), (13, 9), (30, 2), (110, 1)],
        source="bigint",
        edges="bigint",
    )
    unitigs_df = compact(walks_df, NumberedTexts(walks_df, stride=100, text_bytes=0))
    assert to_sorted_tuples(unitigs_df) == [
        (10, 3),
        (13, 5),
        (18, 4),
        (30, 2),
        (110, 1),
    ]


def test_preserves_whitespace_and_keeps_first_occurrence_by_doc_id(spark):
    rows = [
        (None, "a b c z"),
        (7, " p\na  b\tc q\n\na b c a b c r "),
        (-1, "  a b c\n"),
        (9, "x y z"),
        (9, "x y z"),
    ]
    result_df = remove_repeated_spans(make_documents_df(spark, rows), window_words=3)
    assert result_df.orderBy("doc_id", "n_removed").select(
        "doc_id", "removed_spans", "kept_text"
    ).collect() == [
        (None, [(0, 3)], "z"),
        (-1, [], "  a b c\n"),
        (7, [(1, 4), (5, 11)], "p\nq\n\nr "),
        (9, [], "x y z"),
        (9, [(0, 3)], ""),
    ]


def test_deduplicates_long_span_and_high_frequency_passage(spark, many_tasks):
    long_text = generate_text(100_000, 1)
    passage = generate_text(60, 2)
    texts = [
        long_text,
        f"new {long_text}",
        *(f"before{n} {passage} after{n}" for n in range(300)),
    ]
    result_df = remove_repeated_spans(make_numbered_documents_df(spark, texts)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert to_sorted_tuples(result_df) == [
        (n, *counts)
        for n, (*counts, _) in enumerate(deduplicate_by_brute_force(texts, 20))
    ]


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        repeated_spans_removed(spark, sample_dir),
        cross_checks.REPEATED_SPANS_REMOVED_SQL,
        sample_dir,
    )

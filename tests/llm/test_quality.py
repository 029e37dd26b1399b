"""Tests for quality statistics against plain Python and predictions against held-out labels. Low-quality text is synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from changewell.llm import tables
from changewell.llm.quality import (
    LikenessModel,
    score_quality,
    select_trusted_documents,
)
from changewell.llm.queries import quality_verdicts
from tests.builders import make_df
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    read_sample_rows,
    words_in,
)

NEUTRAL_MODEL = LikenessModel((0.0,))
STATISTICS_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_statistics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    repeated_passage = generate_text(25, 1)
    random_texts = [
        "".join(
            rng.choices(["a", "b", "#", " ", " ", "\n", "\r"], k=rng.randrange(200))
        )
        for _ in range(60)
    ]
    boundary_texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        *(
            f"{repeated_passage} {generate_text(n_filler_words, 2)} {repeated_passage}"
            for n_filler_words in (49, 50)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a b",
        "a a a",
        "a a a a",
        "#*$%&|<>@",
        generate_text(100_000, 3),
    ]
    scored_df = score_quality(make_numbered_documents_df(spark, texts), NEUTRAL_MODEL)
    expected = [
        (
            n,
            *compute_expected_statistics(text),
            not compute_expected_statistics(text)[-1],
        )
        for n, text in enumerate(texts)
    ]
    assert to_sorted_tuples(scored_df.select(*STATISTICS_COLUMNS, "kept")) == expected
    assert [compute_expected_statistics(text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
    ]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    # Each text has two features: its unigram and a bigram with the end marker. Add-one smoothing brings the total count to 1600.
    model = LikenessModel.fit(
        make_numbered_documents_df(spark, "a" * 40),
        make_numbered_documents_df(spark, [*"a" * 99, *"b" * 199, None]),
        features=1004,
    )
    ratios = np.array(
        [
            (40 + 2) / (80 * 100 / 1600 + 2),
            2 / (80 * 200 / 1600 + 2),
            2 / (80 / 1600 + 2),
        ]
    )
    a, b, unseen = np.log(ratios / (ratios @ [2 * 100, 2 * 200, 1000] / 1600))
    scores = to_sorted_tuples(
        score_quality(
            make_numbered_documents_df(spark, ["a", "b", "b a", None]), model
        ).select("doc_id", "log_ratio")
    )
    assert [score for _, score in scores] == pytest.approx(
        [a, b, (b + unseen + 2 * a) / 4, 0], abs=1e-4
    )


@pytest.mark.parametrize(("log_ratio", "kept"), [(-0.25, True), (-0.2501, False)])
def test_score_threshold_is_inclusive(spark, log_ratio, kept):
    assert (
        score_quality(
            make_numbered_documents_df(spark, [generate_text(64, 0)]),
            LikenessModel((log_ratio,)),
        )
        .first()
        .kept
        == kept
    )


def test_model_is_neutral_without_trusted_documents(spark):
    assert set(
        LikenessModel.fit(
            make_documents_df(spark, []), make_numbered_documents_df(spark, ["a b"]), 64
        ).log_ratios
    ) == {0}


def test_trusted_documents_require_consistently_good_labels(spark):
    label_rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = make_df(spark, label_rows, doc_id="bigint", quality="int", toxic="int")
    assert to_sorted_tuples(
        select_trusted_documents(make_numbered_documents_df(spark, "abcdef"), labels)
    ) == [(0, "a"), (1, "b")]


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs = tables.read_documents(spark, sample_dir)
    labels = tables.read_labels(spark, sample_dir)
    model = LikenessModel.fit(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    scored_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    confusion_matrix = Counter(to_sorted_tuples(scored_df.select("quality", "kept")))
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    expected = sorted(
        (row["doc_id"], *compute_expected_statistics(row["text"]))
        for row in read_sample_rows(sample_dir)
    )
    assert (
        to_sorted_tuples(quality_verdicts(spark, sample_dir).select(STATISTICS_COLUMNS))
        == expected
    )

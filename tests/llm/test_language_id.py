"""Tests for mixture-based language identification on synthetic languages and held-out sample documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from changewell.llm import tables
from changewell.llm.language_id import LanguageModel, identify_languages
from changewell.llm.mixtures import fit_mixtures, select_mixtures
from changewell.llm.queries import predicted_languages
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    read_sample_rows,
)

SYLLABLES = {
    "aa": "ba de ki lo mu".split(),
    "bb": "sch ung ör tz ba".split(),
    "cc": "жа ли но ру ст".split(),
}


def generate_multilingual_text(**word_counts: int) -> str:
    return "\n".join(
        generate_text(count, 99, SYLLABLES[lang]) for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(200, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    rows += [
        (None, generate_multilingual_text(aa=5000), None),
        (1, None, "aa"),
        (2, "123", "digits"),
    ]
    return LanguageModel.fit(make_documents_df(spark, rows, "lang"))


def collect_language_predictions(spark, model, *texts):
    return sorted(
        identify_languages(make_numbered_documents_df(spark, texts), model).collect()
    )


def test_detects_languages_and_their_proportions(spark, small_batches, model):
    mixtures = [
        {"bb": 100_000},
        {"cc": 140, "aa": 60},
        {"aa": 100, "bb": 60, "cc": 40},
        {"aa": 1},
    ]
    for row, mixture in zip(
        collect_language_predictions(
            spark,
            model,
            *(generate_multilingual_text(**mixture) for mixture in mixtures),
        ),
        mixtures,
    ):
        assert [lang for lang, _ in row.languages] == list(mixture)
        proportions = [count / sum(mixture.values()) for count in mixture.values()]
        assert [proportion for _, proportion in row.languages] == pytest.approx(
            proportions, abs=0.02
        )
        assert (row.lang_pred, row.score) == (
            next(iter(mixture)),
            pytest.approx(proportions[0], abs=0.02),
        )


def test_a_few_foreign_words_do_not_add_a_language(spark, model):
    [row] = collect_language_predictions(
        spark, model, generate_multilingual_text(aa=500, cc=2).upper()
    )
    assert row.languages == [("aa", 1.0)]


def test_texts_without_letters_are_undetermined(spark, small_batches, model):
    rows = collect_language_predictions(
        spark,
        model,
        None,
        "",
        " \n",
        "12 + 3 \N{COMBINING ACUTE ACCENT} \U0001f600",
        "?",
        "1漢",
    )
    assert [row[2:] for row in rows[:-1]] == [("und", 0.0, [])] * 5
    assert rows[-1].lang_pred in model.languages == ("aa", "bb", "cc")


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageModel.fit(
        make_documents_df(
            spark, [(1, "same words", "zz"), (2, "same words", "yy")], "lang"
        )
    )
    assert collect_language_predictions(spark, tied_model, "same")[0][2:4] == (
        "yy",
        pytest.approx(0.5),
    )


def test_model_without_labels_predicts_undetermined(spark):
    assert collect_language_predictions(
        spark, LanguageModel.fit(make_documents_df(spark, [], "lang")), "text"
    )[0][2:] == ("und", 0.0, [])


def test_fit_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="max_languages"):
        LanguageModel.fit(
            make_documents_df(spark, [(n, "text", str(n)) for n in range(3)], "lang"),
            max_languages=2,
        )


def test_fit_matches_grid_search_and_penalty_controls_selection():
    likelihoods = np.random.default_rng(0).uniform(0.01, 1, (2, 300)) ** 3
    counts = np.array([100, 200])
    proportions, log_likelihoods = fit_mixtures(
        likelihoods, counts, np.ones((2, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)
    gains = []
    for doc_likelihoods, proportion, log_likelihood in zip(
        np.split(likelihoods, [100], axis=1), proportions[:, 0], log_likelihoods
    ):
        grid_scores = np.log(
            np.outer(grid, doc_likelihoods[0]) + np.outer(1 - grid, doc_likelihoods[1])
        ).sum(axis=1)
        assert (proportion, log_likelihood) == pytest.approx(
            (grid[grid_scores.argmax()], grid_scores.max()), abs=0.01
        )
        gains.append(grid_scores.max() - grid_scores[[0, -1]].max())
    selected, _ = select_mixtures(
        np.log(likelihoods), counts, np.array(gains) + [-0.1, 0.1]
    )
    assert np.count_nonzero(selected, axis=1).tolist() == [2, 1]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    predictions = predicted_languages(spark, sample_dir).toArrow()
    held_out = {
        doc_id: lang
        for doc_id, is_held_out, lang, _ in to_sorted_tuples(predictions)
        if is_held_out
    }
    assert set(held_out) == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out.items()])
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in to_sorted_tuples(predictions))

    corrupted_label = F.when(F.col("doc_id").isin(*held_out), "spoilt").otherwise(
        F.col("lang")
    )
    tables.read_documents(spark, sample_dir).withColumn(
        "lang", corrupted_label
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(predicted_languages(spark, str(tmp_path)), predictions)

"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changewell.llm.frames import materialise
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    make_documents_df,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)

FOOTER = generate_text(6, 100)
PASSAGE = generate_text(60, 101)
BASE_TEXTS = {n: generate_text(300, n) for n in range(14)} | {
    20: generate_text(50_000, 20),
    21: generate_text(90, 21, "жа ли но".split()),
}

TEXTS = (
    BASE_TEXTS
    | {n: f"{BASE_TEXTS[n]}\n{FOOTER}" for n in range(10)}
    | {12: f"{BASE_TEXTS[12]} {PASSAGE}", 13: f"{PASSAGE} {BASE_TEXTS[13]}"}
    | {
        30: None,
        31: "",
        32: "123 456",
        33: FOOTER,
        34: BASE_TEXTS[0],
        35: f"{BASE_TEXTS[11]} bade",
    }
)


def make_corpus_df(spark, texts):
    rows = [
        (n, text, {21: "cc", 5: None}.get(n, "aa"), [None, "web", "books"][n % 3])
        for n, text in texts.items()
    ]
    return make_documents_df(spark, rows + rows[:1], "lang", "source").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def exclude_docs(texts, *doc_ids):
    return {doc_id: text for doc_id, text in texts.items() if doc_id not in doc_ids}


AFTER_LANGUAGE_ID = exclude_docs(TEXTS, 30, 31, 32)
AFTER_LINE_DEDUP = exclude_docs(AFTER_LANGUAGE_ID, 33) | {
    n: BASE_TEXTS[n] for n in range(10)
}
AFTER_DOC_DEDUP = exclude_docs(AFTER_LINE_DEDUP, 34, 35)
FINAL_TEXTS = AFTER_DOC_DEDUP | {13: BASE_TEXTS[13]}


def test_each_stage_returns_expected_rows_and_preserves_schema(spark):
    docs = input_df = with_clashing_columns(make_corpus_df(spark, TEXTS))
    expected_by_stage = [
        (AFTER_LANGUAGE_ID, 2),
        (AFTER_LINE_DEDUP, 2),
        (AFTER_DOC_DEDUP, 1),
        (FINAL_TEXTS, 1),
    ]
    for (_, stage), (texts, first_row_copies) in zip(
        corpus_pipeline.STAGES, expected_by_stage
    ):
        docs = materialise(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        expected = [(doc_id, text, len(text)) for doc_id, text in sorted(texts.items())]
        assert (
            to_sorted_tuples(docs.select("doc_id", "text", "n_chars"))
            == expected[:1] * first_row_copies + expected[1:]
        )


@pytest.mark.parametrize(
    ("texts", "final"), [(TEXTS, FINAL_TEXTS), ({}, {})], ids=["planted", "empty"]
)
def test_run_packs_exactly_the_cleaned_documents(spark, tmp_path, texts, final):
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    ids_by_doc = {}
    for doc_id, _, ids in to_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start", "token_ids")
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert ids_by_doc == dict(
        zip(final, reference_token_ids("byte_bpe_50k.json", final.values(), 0))
    )

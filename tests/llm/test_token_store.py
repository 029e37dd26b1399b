"""Tests for encoding with the tokenizers library and for the ORC token store."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from changewell.llm import tokenizing
from changewell.llm.queries import stored_token_ids
from changewell.llm.token_store import read_token_store, write_token_store
from changewell.llm.tokenizing import (
    TOKENIZER_DIR_VARIABLE,
    DocumentEncoder,
    vocabulary_path,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

WORD_BPE = "word_bpe_49k.json"

_SPACES = [chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()]
_EDGE_CASE_CHARS = [
    *_SPACES,
    *"    \n\naaB7.,!|'séΣ漢\N{COMBINING ACUTE ACCENT}\N{MONGOLIAN VOWEL SEPARATOR}",
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_CHARS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder.from_file(vocabulary_path(WORD_BPE), end_id=2, by_word=True)


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [(WORD_BPE, True), ("byte_bpe_50k.json", True), (WORD_BPE, False)],
)
@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(edge_case_texts, min_size=60, max_size=60))
def test_token_ids_match_full_text_encoding(vocabulary, by_word, texts):
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        *(f"a{space} \n b{space}\n\nc" for space in _SPACES),
    ]
    encoder = DocumentEncoder.from_file(vocabulary_path(vocabulary), 7, by_word)
    ids, offsets = encoder.encode(pa.array(["x", *texts])[1:])
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(vocabulary, texts, 7)


def test_token_ids_are_correct_when_word_cache_overflows(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    for texts in (
        [generate_text(400, 1)],
        [],
        [None, ""],
        [generate_text(400, 2), generate_text(400, 1)],
        ["x" * 5000],
        [generate_text(400, 2)],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == reference_token_ids(WORD_BPE, texts, 2)


def test_word_normalized_to_separator_keeps_its_token_ids(encoder):
    definition = json.dumps(
        json.loads(encoder.definition) | {"normalizer": {"type": "NFKC"}}
    )
    text = "left of \N{FULLWIDTH VERTICAL LINE} and right of it"
    ids, _ = DocumentEncoder(definition, end_id=2, by_word=True).encode(
        pa.array([text])
    )
    assert ids.tolist() == [
        *Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids,
        2,
    ]


def test_unset_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_VARIABLE)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_VARIABLE):
        vocabulary_path(WORD_BPE)


def test_edge_case_rows_round_trip_in_order(spark, small_batches, encoder, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    rows = [
        (-(2**63), "lowest"),
        *enumerate(texts),
        (50, "twice"),
        (50, "twice"),
        (2**63 - 1, "high"),
        (None, "last"),
    ]
    write_token_store(
        with_clashing_columns(make_documents_df(spark, rows[::-1])),
        str(tmp_path),
        encoder,
    )
    expected = reference_token_ids(WORD_BPE, [text for _, text in rows], 2)
    start_offsets = accumulate(map(len, expected), initial=0)
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert stored_rows == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, start_offsets, expected)
    ]
    assert len(list((tmp_path / "documents").glob("*.orc"))) > 1


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, encoder, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            make_documents_df(spark, [(1, "new")]), str(tmp_path), encoder
        )


def count_scanned_rows(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while "Scan" not in plan.nodeName():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookup_skips_row_groups_using_indexes_and_bloom_filters(
    spark, encoder, tmp_path
):
    even_id_docs = make_documents_df(
        spark, [(2 * n, generate_text(8, n)) for n in range(12_000)]
    )
    write_token_store(
        even_id_docs, str(tmp_path), encoder, stripe_bytes=2**14, bloom_error=0.0001
    )
    files = [orc.ORCFile(path) for path in (tmp_path / "documents").glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }

    matched_df = read_token_store(spark, str(tmp_path), [9000])
    assert [row.token_ids for row in matched_df.collect()] == reference_token_ids(
        WORD_BPE, [generate_text(8, 4500)], 2
    )
    assert (
        0 < count_scanned_rows(read_token_store(spark, str(tmp_path), [9000])) <= 1000
    )
    # The missing odd id falls within a row group's min/max range, so only a Bloom filter can rule it out.
    assert count_scanned_rows(read_token_store(spark, str(tmp_path), [9001])) == 0


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    expected = reference_token_ids(WORD_BPE, [row["text"] for row in rows], 2)
    start_offsets = accumulate(map(len, expected), initial=0)
    assert to_sorted_tuples(stored_token_ids(spark, sample_dir)) == [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(rows, start_offsets, expected)
    ]

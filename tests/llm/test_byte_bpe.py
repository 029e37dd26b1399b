"""Tests for byte-level BPE, using tiktoken's encoding of unchunked text as the reference."""

import base64
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewell.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
    split_at_safe_boundaries,
)
from changewell.llm.queries import byte_bpe_round_trip
from changewell.llm.tokenizing import vocabulary_path
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_numbered_documents_df,
    generate_text,
    read_sample_rows,
)

_EDGE_CASE_CHARS = "   \n\n\t\r\x0b\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}''sdlret1.,!é漢。"


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, vocabulary.ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.text(st.sampled_from(_EDGE_CASE_CHARS) | st.characters(codec="utf-8")))
def test_splitting_at_every_safe_boundary_preserves_token_ids(
    vocabulary, plain_encode, text
):
    assert ByteBpe(vocabulary.ranks, part_chars=1).encode(text) == plain_encode(text)


def test_splits_long_text_without_spaces():
    assert max(map(len, split_at_safe_boundaries("漢字かな。" * 1000, 100))) <= 105


def test_encodes_long_runs_without_safe_boundaries(vocabulary, plain_encode):
    for text in ("a" + " " * 60_000 + "b c", "x1" * 40_000):
        assert vocabulary.encode(text) == plain_encode(text)
    text_over_tiktoken_limit = "\n" * 1_200_000 + "end"
    assert (
        vocabulary.decode(vocabulary.encode(text_over_tiktoken_limit))
        == text_over_tiktoken_limit.encode()
    )


def test_edge_case_texts_round_trip(spark, small_batches, vocabulary, plain_encode):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    result_df = decode_ids(
        encode_texts(make_numbered_documents_df(spark, texts), vocabulary), vocabulary
    )
    assert to_sorted_tuples(result_df) == [
        (
            n,
            text,
            plain_encode(text),
            len(plain_encode(text)) // 4,
            (text or "").encode(),
        )
        for n, text in enumerate(texts)
    ]


def test_token_ids_truncated_mid_character_decode_to_leading_bytes(spark, vocabulary):
    encoded_df = encode_texts(
        make_numbered_documents_df(spark, ["\U0001f600", None]), vocabulary
    )
    truncated_df = encoded_df.withColumn(
        "token_ids", F.when(F.col("n_tokens") > 0, F.substring("token_ids", 1, 4))
    )
    assert to_sorted_tuples(
        decode_ids(truncated_df, vocabulary).select("doc_id", "decoded")
    ) == [(0, b"\xf0\x9f\x98"), (1, b"")]


def test_query_matches_reference_on_sample_documents(spark, sample_dir, plain_encode):
    encoded = [
        (row["doc_id"], plain_encode(row["text"]), row["text"].encode())
        for row in read_sample_rows(sample_dir)
    ]
    expected = [
        (n, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for n, ids, text in encoded
    ]
    assert to_sorted_tuples(byte_bpe_round_trip(spark, sample_dir)) == sorted(expected)

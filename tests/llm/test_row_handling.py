"""Tests for the shared behaviour and physical plans of operators that add columns."""

import pytest
from pyspark.sql import functions as F

from changewell.llm import tables
from changewell.llm.byte_bpe import ByteBpe, encode_texts
from changewell.llm.language_id import LanguageModel, identify_languages
from changewell.llm.licenses import scan_licenses
from changewell.llm.line_dedup import drop_common_lines
from changewell.llm.quality import LikenessModel, score_quality
from changewell.llm.queries import byte_bpe_round_trip
from changewell.llm.substring_dedup import remove_repeated_spans
from changewell.llm.tokenizing import vocabulary_path
from tests.compare import to_sorted_tuples
from tests.llm.corpora import make_documents_df, with_clashing_columns


def encode(docs):
    return encode_texts(
        docs, ByteBpe.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))
    )


def identify(docs):
    return identify_languages(
        docs, LanguageModel.fit(docs.withColumn("lang", F.lit("en")))
    )


def judge(docs):
    return score_quality(docs, LikenessModel((0.5, -0.5)))


# Each operator paired with one of its output columns.
OPERATORS = [
    (encode, "n_tokens"),
    (identify, "score"),
    (judge, "n_words"),
    (scan_licenses, "licenses"),
    (drop_common_lines, "kept_text"),
    (remove_repeated_spans, "n_words"),
]


@pytest.mark.parametrize(("operator", "result_name"), OPERATORS)
def test_preserves_input_rows_and_columns(spark, operator, result_name):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)]
        )
    )
    result = operator(docs.withColumn(result_name.upper(), F.lit("stale"))).toArrow()
    assert result.column_names[: len(docs.columns)] == docs.columns
    assert [
        row[: len(docs.columns)] for row in to_sorted_tuples(result)
    ] == to_sorted_tuples(docs)
    assert result_name.upper() not in result.column_names
    assert "stale" not in result[result_name].to_pylist()


@pytest.mark.parametrize(("operator", "result_name"), OPERATORS)
def test_empty_input_returns_no_rows(spark, operator, result_name):
    assert operator(make_documents_df(spark, [])).select(result_name).collect() == []


@pytest.mark.parametrize("operator", [judge, scan_licenses])
def test_rule_based_operators_avoid_python_udfs_and_shuffles(
    spark, sample_dir, capsys, operator
):
    operator(tables.read_documents(spark, sample_dir)).explain()
    plan = capsys.readouterr().out
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]


def test_round_trip_encodes_each_text_once(spark, sample_dir, capsys):
    byte_bpe_round_trip(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("encode(") == 1

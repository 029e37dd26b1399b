"""Tests for line-level deduplication across documents."""

from changewell.llm import cross_checks
from changewell.llm.line_dedup import drop_common_lines
from changewell.llm.queries import common_lines_dropped
from tests.compare import assert_matches_sql, to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
)


def run_line_dedup(docs_df, **kwargs):
    return to_sorted_tuples(drop_common_lines(docs_df, **kwargs).drop("text"))


def test_drops_line_from_all_documents_when_key_reaches_min_documents(
    spark, small_batches
):
    texts = [
        "Menu\nown one\nmenu",
        " \tMENU\x0b\r\n\nÉté\npair",
        "own two\n\nété\nmenu\npair\npair\n",
        "\nÉTÉ",
        "menu",
    ]
    assert run_line_dedup(
        make_numbered_documents_df(spark, [*texts, None, ""]), min_documents=3
    ) == [
        (0, 3, 2, "own one"),
        (1, 4, 1, "\nÉté\npair"),
        (2, 7, 1, "own two\n\nété\npair\npair\n"),
        (3, 2, 0, "\nÉTÉ"),
        (4, 1, 1, ""),
        (5, 1, 0, ""),
        (6, 1, 0, ""),
    ]


def test_keeps_lines_with_keys_shorter_than_min_chars(spark):
    result = run_line_dedup(
        make_numbered_documents_df(spark, ["éé\nabc", " éé \nabc"]),
        min_documents=2,
        min_chars=3,
    )
    assert result == [(0, 2, 1, "éé"), (1, 2, 1, " éé ")]


def test_duplicate_rows_count_once_and_distinct_rows_with_same_id_stay_separate(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (None, "d\ne\na"), (None, "d\ne\na")]
    assert run_line_dedup(make_documents_df(spark, rows), min_documents=2) == [
        *[(None, 3, 1, "d\ne")] * 2,
        *[(1, 2, 1, "b")] * 2,
        (1, 2, 1, "c"),
    ]


def test_handles_skewed_line_key_and_very_long_text(spark, many_tasks):
    unique_lines = [f"line {n}" for n in range(50_000)]
    texts = ["\nhot\n".join(unique_lines), *(f"hot\nown {n}" for n in range(1, 400))]
    expected = [
        (0, 99_999, 49_999, "\n".join(unique_lines)),
        *((n, 2, 1, f"own {n}") for n in range(1, 400)),
    ]
    assert run_line_dedup(make_numbered_documents_df(spark, texts)) == expected


def test_query_matches_sql(spark, sample_dir, tmp_path):
    assert_matches_sql(
        common_lines_dropped(spark, sample_dir),
        cross_checks.COMMON_LINES_DROPPED_SQL,
        sample_dir,
    )
    make_numbered_documents_df(
        spark, EDGE_CASE_TEXTS * 9 + EDGE_CASE_TEXTS[:6]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        common_lines_dropped(spark, str(tmp_path)),
        cross_checks.COMMON_LINES_DROPPED_SQL,
        tmp_path,
    )

"""Tests for the shuffle cost and output files of compaction (`FileTable.fold`)."""

import re

import pyarrow.parquet as pq
import pytest

from changewell.layouts import RAW_CHANGES
from changewell.operators.normalize import accepted_events
from changewell.session import overridden
from changewell.sources import keyed_table
from changewell.sources.keyed_table import FileTable
from changewell.sources.store import Store
from tests.builders import make_change, changes, make_event, make_messages_df
from tests.compare import to_sorted_tuples

DAY = 86_400


@pytest.fixture
def raw(spark, tmp_path):
    table = FileTable(spark, RAW_CHANGES, Store(str(tmp_path)))
    table.load(
        changes(spark, *(make_change(f"e{n:03}", n % 2 * DAY) for n in range(200)))
    )
    return table


def capture_compaction_plan(table, monkeypatch, capsys) -> str:
    df_class = type(table.read())
    original_write = df_class.write
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or original_write.fget(df))
    )
    table.fold()
    return capsys.readouterr().out


def read_compacted_ids(tmp_path) -> list[list[str]]:
    return sorted(
        pq.read_table(path)["source_event_id"].to_pylist()
        for path in tmp_path.glob("_folds/**/*.parquet")
    )


def test_compaction_shuffles_once_and_writes_one_sorted_file_per_small_partition(
    spark, raw, tmp_path, monkeypatch, capsys
):
    raw.upsert(
        changes(
            spark,
            make_change("e100", title="New"),
            make_change("e101", DAY, title="New"),
        )
    )
    assert capture_compaction_plan(raw, monkeypatch, capsys).count("Exchange") == 1
    assert read_compacted_ids(tmp_path) == [
        [f"e{n:03}" for n in range(day, 200, 2)] for day in range(2)
    ]
    assert to_sorted_tuples(
        raw.read().filter("title = 'New'").select("source_event_id")
    ) == [("e100",), ("e101",)]


def test_hot_key_is_partially_deduplicated_before_shuffle(
    spark, raw, monkeypatch, capsys
):
    raw.upsert(
        accepted_events(
            make_messages_df(
                spark, *(make_event("e000", title=str(n)) for n in range(150))
            )
        )
    )
    assert re.search(
        r"(?s)Exchange hash.*WindowGroupLimit [^\n]*Partial",
        capture_compaction_plan(raw, monkeypatch, capsys),
    )
    assert to_sorted_tuples(
        raw.read().filter("title != 'Page'").select("source_event_id", "title")
    ) == [("e000", "149")]
    assert raw.read().count() == 200


def test_large_partition_is_compacted_with_more_tasks_than_shuffle_partitions(
    spark, raw, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_FOLD_BYTES_PER_TASK", 1000)
    raw.upsert(changes(spark, make_change("e100", title="New")))
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        raw.fold()
    ids_per_file = read_compacted_ids(tmp_path)
    assert len(ids_per_file) > 2 and [
        event_id for ids in ids_per_file for event_id in ids
    ] == [f"e{n:03}" for n in range(0, 200, 2)]


@pytest.mark.parametrize(
    ("options", "conf", "codec"),
    [
        ({}, {}, "ZSTD"),
        ({"compression": "gzip"}, {}, "GZIP"),
        ({}, {"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY"),
    ],
)
def test_compression_defaults_to_zstd_unless_overridden_by_store_or_session(
    spark, tmp_path, options, conf, codec
):
    with overridden(spark, conf):
        FileTable(spark, RAW_CHANGES, Store(str(tmp_path), options=options)).load(
            changes(spark, make_change("a"))
        )
    [path] = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec

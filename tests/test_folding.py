"""Tests for upsert compaction and the table maintenance jobs."""

import uuid
from datetime import date

import pytest

from changewell.jobs import upkeep
from changewell.layouts import HOURLY_COUNTS, LEGACY_CHANGES, RAW_CHANGES
from changewell.operators.normalize import accepted_events
from changewell.plans.workspace import Workspace
from changewell.sources.catalog import Namespace
from changewell.sources.files import Files
from changewell.sources.keyed_table import FileTable, stream_rows
from changewell.sources.store import Store
from changewell.streaming.runner import append_and_read
from tests.builders import (
    make_change,
    changes,
    make_event,
    make_messages_df,
    table,
    write_file,
)
from tests.compare import to_sorted_tuples

DAY = 86_400
JAN_1, JAN_2 = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def raw(spark, tmp_path):
    return FileTable(spark, RAW_CHANGES, Store(str(tmp_path)))


def collect_titles_and_count(df):
    return dict(to_sorted_tuples(df.select("source_event_id", "title"))), df.count()


def make_event_at_offset(spark, offset, event_id, title):
    return accepted_events(
        make_messages_df(spark, *["junk"] * offset, make_event(event_id, title=title))
    )


def test_compaction_survives_crash_and_preserves_offsets_and_other_partitions(
    spark, raw, tmp_path, monkeypatch, capsys
):
    raw.load(
        changes(
            spark,
            make_change("a"),
            make_change("other day", DAY),
            make_change("misfiled", event_date=date(2020, 1, 1)),
        )
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "event_date=2024-01-02").iterdir()
    }
    raw.upsert(make_event_at_offset(spark, 9, "a", "Ninth"))
    expected = {"a": "Ninth", "other day": "Page", "misfiled": "Page"}
    with monkeypatch.context() as crash_patch:
        crash_patch.setattr(Files, "write_text", lambda *_: None)
        raw.fold()
    assert collect_titles_and_count(raw.read()) == (expected, 3)

    assert raw.compact() == []
    raw.read().explain()
    assert "Window" not in capsys.readouterr().out
    assert (
        len(list(tmp_path.glob("**/event_date=2024-01-01/*.parquet"))) == 2
    ), "the fold and the misfiled index"
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes

    raw.upsert(
        make_event_at_offset(spark, 1, "a", "First").unionByName(
            make_event_at_offset(spark, 2, "misfiled", "Moved")
        )
    )
    assert collect_titles_and_count(raw.read()) == (expected | {"misfiled": "Moved"}, 3)


def test_compaction_reports_files_from_other_runs_without_deleting_them(
    spark, raw, tmp_path
):
    write_file(
        tmp_path / "given.parquet",
        RAW_CHANGES,
        [make_change("a"), make_change("b", DAY)],
    )
    raw.upsert(changes(spark, make_change("a", title="New")))
    assert raw.compact() == [str(tmp_path / "given.parquet")]
    assert (tmp_path / "given.parquet").exists()
    assert collect_titles_and_count(raw.read()) == ({"a": "New", "b": "Page"}, 2)


def test_upsert_log_compacts_at_threshold_and_still_skips_replays(spark, tmp_path):
    raw = FileTable(spark, RAW_CHANGES, Store(str(tmp_path)), fold_every=2)
    for token, title in (
        ("x", "First"),
        ("y", "Second"),
        ("z", "Third"),
        ("y", "Replayed"),
    ):
        raw.upsert(changes(spark, make_change("a", title=title)), token)
    assert collect_titles_and_count(raw.read()) == ({"a": "Third"}, 1)
    assert len(raw.read().inputFiles()) == 1


def test_compacted_table_streams_without_duplicates(spark, raw):
    workspace = Workspace(spark)
    raw.load(changes(spark, make_change("a"), make_change("b", DAY)))
    for new_row, expected_count in ((make_change("c"), 3), (make_change("d", DAY), 4)):
        raw.upsert(changes(spark, new_row))
        raw.fold()
        stream = stream_rows(spark, RAW_CHANGES, raw.store)
        assert to_sorted_tuples(
            append_and_read(stream, workspace.store(RAW_CHANGES), workspace.settings)
        ) == to_sorted_tuples(raw.read())
        assert raw.read().count() == expected_count


def test_new_catalog_discovers_compacted_and_emptied_partitions(spark, tmp_path):
    first, second = (
        Namespace(spark, f"test_{uuid.uuid4().hex}", Store(str(tmp_path)))
        for _ in range(2)
    )
    first.create()
    first.load(RAW_CHANGES, changes(spark, make_change("a", event_date=JAN_2)))
    first.table(RAW_CHANGES).upsert(changes(spark, make_change("a")))
    first.table(LEGACY_CHANGES).upsert(table(spark, LEGACY_CHANGES, [{"id": "old"}]))
    second.create()
    for namespace in (first, second):
        assert to_sorted_tuples(
            spark.sql(f"SELECT event_date FROM {namespace.name}.changes_raw")
        ) == [(JAN_1,)]
        assert to_sorted_tuples(
            spark.sql(f"SELECT id FROM {namespace.name}.changes_legacy")
        ) == [("old",)]


def test_repair_fixes_partitions_and_restores_columns_idempotently(spark, raw):
    unreadable_table = Workspace(spark).table(upkeep.UNREADABLE_EVENTS)
    raw.load(
        changes(
            spark,
            make_change("a", raw_json='{"title":"Kept"}'),
            make_change("b", event_date=JAN_2, raw_json="{"),
        )
    )
    assert [upkeep.repair_events(raw, unreadable_table) for _ in range(2)] == [2, 0]
    repaired_df = raw.read().select("event_date", "title", "user_name")
    assert to_sorted_tuples(repaired_df) == [
        (JAN_1, "Kept", None),
        (JAN_1, "Page", "Ada"),
    ]
    assert to_sorted_tuples(unreadable_table.read().select("source_event_id")) == [
        ("b",)
    ]


def test_archiving_is_idempotent_after_crash_and_adds_late_events_to_hourly_counts(
    spark, raw, monkeypatch
):
    workspace = Workspace(spark)
    counts_table = workspace.table(HOURLY_COUNTS)
    archive_table = workspace.table(upkeep.ARCHIVED_CHANGES)
    raw.load(
        changes(
            spark,
            make_change("old", DAY - 1, event_date=JAN_2),
            make_change("new", DAY, event_date=JAN_1),
        )
    )
    original_write_text = Files.write_text

    def skip_delete_commit(files, path, text=""):
        if not path.startswith(f"{raw.store.path}/_upserts"):
            original_write_text(files, path, text)

    with monkeypatch.context() as crash_patch:
        crash_patch.setattr(Files, "write_text", skip_delete_commit)
        upkeep.archive_events(raw, counts_table, archive_table, JAN_2)
    assert [
        upkeep.archive_events(raw, counts_table, archive_table, JAN_2) for _ in range(2)
    ] == [1, 0]
    raw.upsert(
        accepted_events(make_messages_df(spark, make_event("straggler", DAY - 2)))
    )
    assert upkeep.archive_events(raw, counts_table, archive_table, JAN_2) == 1
    assert collect_titles_and_count(raw.read()) == ({"new": "Page"}, 1)
    assert to_sorted_tuples(
        archive_table.read().select("source_event_id", "event_date")
    ) == [("old", JAN_2), ("straggler", JAN_1)]
    assert to_sorted_tuples(counts_table.read()) == [(JAN_1, "w", 23, "edit", 2, 0)]

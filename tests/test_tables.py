"""Tests for batch logs, keyed tables, the catalog namespace and the legacy migration."""

import os
import uuid
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from changewell.jobs.migration import REJECTED_LEGACY_ROWS, migrate_legacy
from changewell.layouts import LEGACY_CHANGES, RAW_CHANGES, TableLayout
from changewell.operators.normalize import accepted_events
from changewell.sources.batch_log import BatchLog
from changewell.sources.catalog import Namespace
from changewell.sources.files import Files
from changewell.sources.keyed_table import (
    DELETED,
    FileTable,
    open_table,
    read_changes,
    read_current,
    stream_rows,
)
from changewell.sources.store import Store
from tests.builders import (
    START,
    timestamp_at,
    make_change,
    changes,
    make_event,
    make_messages_df,
    make_df,
    table,
)
from tests.compare import to_sorted_tuples

PAIRS_LAYOUT = TableLayout("pairs", {"name": "string", "amount": "int"}, key=("name",))


@pytest.fixture
def store(tmp_path):
    return Store(str(tmp_path / "table"))


def pairs(spark, **amounts):
    return make_df(spark, list(amounts.items()), **PAIRS_LAYOUT.columns)


def test_log_append_is_idempotent_per_token(spark, store):
    log = BatchLog(spark, PAIRS_LAYOUT, store)
    assert to_sorted_tuples(log.read()) == []
    for token, amount in (("x-1", 1), ("x-2", 2), ("x-1", 3)):
        log.append(pairs(spark, a=amount), token)
    assert to_sorted_tuples(log.read()) == [("a", 1), ("a", 2)]
    assert to_sorted_tuples(log.read_last_batch()) == [("a", 2)]


def test_log_ignores_uncommitted_batch(spark, store, monkeypatch):
    log = BatchLog(spark, PAIRS_LAYOUT, store)
    with monkeypatch.context() as patch:
        patch.setattr(Files, "write_text", lambda *_: None)
        log.append(pairs(spark, lost=1), "x")
    assert to_sorted_tuples(log.read()) == []
    log.append(pairs(spark, kept=1), "x")
    assert to_sorted_tuples(log.read()) == [("kept", 1)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_upsert_updates_inserts_and_deletes_rows(spark, store, file_format):
    pairs_table = FileTable(spark, PAIRS_LAYOUT, Store(store.path, file_format))
    pairs_table.load(pairs(spark, a=1, b=1, c=1))
    pairs_table.upsert(pairs(spark, b=2, d=2, e=2))
    updates = [("b", None, False), ("c", 0, True), ("d", 0, True)]
    pairs_table.upsert(
        make_df(spark, updates, **PAIRS_LAYOUT.columns, **{DELETED: "boolean"})
    )
    assert to_sorted_tuples(pairs_table.read()) == [("a", 1), ("b", None), ("e", 2)]
    assert to_sorted_tuples(
        pairs_table.matching(pairs(spark, a=0, c=0, e=0, z=0).select("name"))
    ) == [("a", 1), ("e", 2)]


def test_load_rejects_already_loaded_table(spark, store):
    pairs_table = FileTable(spark, PAIRS_LAYOUT, store)
    pairs_table.load(pairs(spark, a=1))
    with pytest.raises(ValueError, match="loaded already"):
        pairs_table.load(pairs(spark, a=1))


def test_load_rejects_partial_output_from_interrupted_load(spark, store, tmp_path):
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="unfinished load"):
        FileTable(spark, PAIRS_LAYOUT, store).load(pairs(spark, a=1))


def test_upsert_keeps_highest_offset_regardless_of_write_order(spark, store):
    raw_table = FileTable(spark, RAW_CHANGES, store)
    events_df = accepted_events(
        make_messages_df(spark, make_event(title="Old"), make_event(title="New"))
    )
    raw_table.upsert(events_df.filter("msg_offset = 1"))
    raw_table.upsert(events_df.filter("msg_offset = 0"))
    assert to_sorted_tuples(raw_table.read().select("title")) == [("New",)]


def test_upsert_moves_row_to_correct_date_partition(spark, store):
    raw_table = FileTable(spark, RAW_CHANGES, store)
    wrong_date = date(2023, 12, 31)
    raw_table.load(
        changes(
            spark,
            make_change("e1", event_date=wrong_date),
            make_change("e2", event_date=wrong_date),
        )
    )
    raw_table.upsert(accepted_events(make_messages_df(spark, make_event("e1"))))
    result_df = raw_table.read().select("source_event_id", "event_date")
    assert to_sorted_tuples(result_df) == [("e1", START.date()), ("e2", wrong_date)]
    assert to_sorted_tuples(result_df.filter(result_df.event_date == wrong_date)) == [
        ("e2", wrong_date)
    ]


def test_connector_upsert_writes_latest_row_per_key(spark, monkeypatch):
    write_calls = []
    monkeypatch.setattr(
        Store, "write", lambda _store, df, _layout, mode: write_calls.append((df, mode))
    )
    raw_table = open_table(
        spark, RAW_CHANGES, Store(format="some.database", options={"table": "changes"})
    )
    raw_table.upsert(
        accepted_events(
            make_messages_df(spark, make_event(title="Old"), make_event(title="New"))
        )
    )
    [(written_df, mode)] = write_calls
    assert (written_df.columns, to_sorted_tuples(written_df.select("title")), mode) == (
        list(RAW_CHANGES.columns),
        [("New",)],
        "append",
    )


def test_reading_missing_table_raises(spark, store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_changes(spark, store)


def test_batch_read_applies_upserts_and_streaming_read_rejects_them(spark, store):
    for amount in (0, 1):
        FileTable(spark, PAIRS_LAYOUT, store).upsert(pairs(spark, a=amount))
    assert to_sorted_tuples(read_current(spark, PAIRS_LAYOUT, store)) == [("a", 1)]
    with pytest.raises(ValueError, match="has upserts"):
        stream_rows(spark, PAIRS_LAYOUT, store)


def test_namespace_create_is_idempotent_and_tables_and_views_include_upserts(
    spark, tmp_path
):
    namespace = Namespace(
        spark, f"test_{uuid.uuid4().hex}", Store(str(tmp_path / "it's here"))
    )
    namespace.create()
    namespace.load(RAW_CHANGES, changes(spark, make_change("loaded", wiki="007")))
    namespace.table(RAW_CHANGES).upsert(changes(spark, make_change("upserted")))
    namespace.create()
    namespace.create_views()
    assert to_sorted_tuples(
        spark.sql(f"SELECT wiki FROM {namespace.name}.changes_raw")
    ) == [("007",), ("w",)]
    assert to_sorted_tuples(spark.sql("SELECT wiki FROM changes_raw")) == [
        ("007",),
        ("w",),
    ]


@pytest.mark.parametrize("spell_path", [str, os.path.relpath])
def test_new_catalog_table_discovers_existing_files(spark, tmp_path, spell_path):
    namespace = Namespace(
        spark, f"test_{uuid.uuid4().hex}", Store(spell_path(tmp_path))
    )
    namespace.table(RAW_CHANGES).load(changes(spark, make_change("a")))
    namespace.create()
    assert spark.table(f"{namespace.name}.changes_raw").count() == 1
    assert read_current(
        spark, LEGACY_CHANGES, namespace.table(LEGACY_CHANGES).store
    ).isEmpty()


def test_namespace_name_rejects_sql_injection(spark, store):
    with pytest.raises(ValueError, match="letters, digits"):
        Namespace(spark, "a`; SELECT 1", store)


def test_migration_deduplicates_events_and_is_idempotent(spark, store, tmp_path):
    def make_legacy_row(legacy_id, seconds, **overrides):
        return {
            "id": legacy_id,
            "wiki": "w",
            "type": "edit",
            "timestamp_event": timestamp_at(seconds),
        } | overrides

    rows = [
        make_legacy_row("stored already", 0.9),
        make_legacy_row("key taken", 0, title="Other"),
        make_legacy_row("b", 5.1),
        make_legacy_row("a", 5.9),
        make_legacy_row("no wiki", 6, wiki=""),
        make_legacy_row("no time", 6, timestamp_event=None),
    ]
    raw_table = FileTable(spark, RAW_CHANGES, store)
    raw_table.load(changes(spark, make_change("key taken", title=None, user_name=None)))
    reject_table = FileTable(
        spark, REJECTED_LEGACY_ROWS, Store(str(tmp_path / "rejects"))
    )

    inserted_df = migrate_legacy(
        table(spark, LEGACY_CHANGES, rows), raw_table, reject_table
    )
    assert to_sorted_tuples(
        inserted_df.select("source_event_id", "timestamp_event", "bot")
    ) == [("a", timestamp_at(5), False)]
    assert migrate_legacy(
        table(spark, LEGACY_CHANGES, rows), raw_table, reject_table
    ).isEmpty()
    assert to_sorted_tuples(raw_table.read().select("source_event_id", "title")) == [
        ("a", None),
        ("key taken", None),
    ]
    reasons_df = reject_table.read().select("id", "reject_reason")
    assert to_sorted_tuples(reasons_df) == [
        ("no time", "invalid_timestamp"),
        ("no wiki", "missing_wiki"),
    ]

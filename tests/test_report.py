"""Tests for the hourly report, its CSV export and the aggregate table."""

import csv
from datetime import date

import pytest

from changewell.jobs.hourly_report import run_report
from changewell.layouts import HOURLY_COUNTS, LEGACY_CHANGES
from changewell.operators.report import hourly_counts
from changewell.plans.reports import sort_report
from changewell.sources import data_folder
from changewell.sources.keyed_table import FileTable
from changewell.sources.store import Store
from tests.builders import START, timestamp_at, make_change, changes, table
from tests.compare import to_sorted_tuples

HEADER = "event_date,wiki,event_hour,change_type,total_events,bot_events\n"
REPORT_DATE = START.date()


def read_csv_parts(folder):
    return [path.read_text("utf-8") for path in sorted(folder.glob("*.csv"))]


def test_report_derives_date_and_hour_from_event_timestamp(spark):
    mispartitioned_row = make_change(
        "a", 3599.9, event_date=date(2023, 12, 31), event_hour=19
    )
    assert to_sorted_tuples(hourly_counts(changes(spark, mispartitioned_row))) == [
        (REPORT_DATE, "w", 0, "edit", 1, 0)
    ]


def test_legacy_rows_are_cleaned_in_two_stages(spark, tmp_path):
    valid_row = {
        "wiki": "w",
        "type": "edit",
        "timestamp_event": timestamp_at(0),
        "bot": True,
    }
    rows = [
        valid_row | override
        for override in (
            {"timestamp_event": None},
            {"wiki": None},
            {"type": None},
            {"bot": None},
            {},
        )
    ]
    result = run_report(table(spark, LEGACY_CHANGES, rows), str(tmp_path / "out"))
    assert (result.rows_read, result.rows_cleaned, result.report_rows) == (5, 3, 1)
    assert to_sorted_tuples(result.report) == [(REPORT_DATE, "w", 0, "edit", 2, 1)]


def test_export_writes_single_sorted_csv_with_exact_content(
    spark, many_tasks, tmp_path
):
    rows = [
        make_change("a", wiki="\U0001f600"),
        make_change("b", wiki="～"),
        make_change("c", 36000),
        make_change("d", 7200, change_type='say "hi", twice', bot=None),
        make_change("e", 7200, change_type=""),
        make_change("f", wiki=" w", bot=True),
    ]
    run_report(changes(spark, *rows), str(tmp_path / "out"))
    expected_lines = [
        "2024-01-01, w,0,edit,1,1",
        '2024-01-01,w,2,"",1,0',
        '2024-01-01,w,2,"say ""hi"", twice",1,0',
        "2024-01-01,w,10,edit,1,0",
        "2024-01-01,～,0,edit,1,0",
        "2024-01-01,\U0001f600,0,edit,1,0",
    ]
    assert read_csv_parts(tmp_path / "out") == [
        HEADER + "\n".join(expected_lines) + "\n"
    ]


def test_export_overwrites_previous_output(spark, tmp_path):
    run_report(changes(spark, make_change("a")), str(tmp_path / "out"))
    result = run_report(changes(spark), str(tmp_path / "out"))
    assert read_csv_parts(tmp_path / "out") == [HEADER]
    assert (result.rows_read, result.rows_cleaned, result.report_rows) == (0, 0, 0)


@pytest.mark.parametrize("name", ["changes_raw", "_upserts", ".hidden"])
def test_export_does_not_overwrite_directory_with_unrelated_content(
    spark, tmp_path, name
):
    (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError, match=f"holds {name}"):
        run_report(changes(spark, make_change("a")), str(tmp_path))
    assert (tmp_path / name).exists()


def test_part_files_in_name_order_match_single_file_export(
    spark, many_tasks, sample_dir, tmp_path
):
    def read_records(folder):
        return [
            record
            for part in read_csv_parts(folder)
            for record in csv.reader(part.splitlines()[1:])
        ]

    run_report(data_folder.changes(spark, sample_dir), str(tmp_path / "one"))
    run_report(
        data_folder.changes(spark, sample_dir),
        str(tmp_path / "many"),
        single_file=False,
    )
    assert len(read_csv_parts(tmp_path / "many")) > 1
    assert read_records(tmp_path / "many") == read_records(tmp_path / "one")


def test_sorted_report_is_in_key_order(spark, many_tasks, sample_dir):
    rows = [tuple(row) for row in sort_report(spark, sample_dir).collect()]
    assert rows == sorted(rows)


def test_report_upserts_counts_and_preserves_other_keys(spark, tmp_path):
    counts_table = FileTable(spark, HOURLY_COUNTS, Store(str(tmp_path / "counts")))
    stale_row = {
        "event_date": REPORT_DATE,
        "event_hour": 0,
        "change_type": "edit",
        "total_events": 9,
        "bot_events": None,
    }
    counts_table.load(
        table(
            spark, HOURLY_COUNTS, [stale_row | {"wiki": "a"}, stale_row | {"wiki": "b"}]
        )
    )
    for _ in range(2):
        run_report(
            changes(spark, make_change("1", wiki="b"), make_change("2", wiki="c")),
            str(tmp_path / "out"),
            counts_table,
        )
        current_df = counts_table.read().select("wiki", "total_events", "bot_events")
        assert to_sorted_tuples(current_df) == [
            ("a", 9, None),
            ("b", 1, 0),
            ("c", 1, 0),
        ]

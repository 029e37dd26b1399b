"""End-to-end CLI tests covering argument parsing, output files and stdout."""

import shlex
import uuid

import pytest

from changewell.cli import build_parser
from changewell.layouts import (
    FEED_CAPTURES,
    LEGACY_CHANGES,
    RAW_CHANGES,
    TOPIC_MESSAGES,
)
from tests.builders import (
    StreamInputFolder,
    timestamp_at,
    make_capture,
    make_change,
    make_event,
    make_message,
    write_file,
)
from tests.compare import to_sorted_tuples


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a function that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run_command(command: str) -> str:
        args = build_parser().parse_args(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        )
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def feed(tmp_path):
    input_folder = StreamInputFolder(tmp_path / "feed", FEED_CAPTURES)
    input_folder.deliver(
        make_capture(
            1,
            make_event("a", bot=True),
            make_event("b", 1, user="Ada"),
            make_event(wiki=""),
            "junk",
        )
    )
    return input_folder


def read_report_lines(tmp_path):
    [part_file] = (tmp_path / "report").glob("*.csv")
    return part_file.read_text().splitlines()[1:]


def test_stages_run_individually(run, feed, tmp_path):
    raw_path = "~/tables/changes_raw"
    counts_path = "~/tables/stored_hourly_counts"
    run(f"create-tables --namespace cli_{uuid.uuid4().hex} --tables ~/tables")
    assert (
        run("relay --feed ~/feed --topic ~/topic --checkpoint ~/relay")
        == "events sent: 3\n"
    )
    ingest_output = run(
        f"ingest --topic ~/topic --table {raw_path} --rejects ~/rejects --checkpoint ~/ingest --start earliest"
    )
    assert ingest_output == "events inserted: 2\nmessages skipped: 1\n"

    assert "|2 " in run(f"count --table {raw_path}")
    assert "|b " in run(f"preview --table {raw_path}")
    lookup_output = run(
        f"lookup-hour --table {raw_path} --date 2024-01-01 --wiki w --hour 0"
    )
    assert lookup_output.index("|b ") < lookup_output.index("|a ")
    assert "|Ada " in run(
        "sql 'SELECT max(user_name) FROM changes_raw' --tables ~/tables"
    )

    report_command = (
        f"report --source {raw_path} --output ~/report --aggregates {counts_path}"
    )
    lookup_command = f"lookup-day --table {counts_path} --date 2024-01-01 --wiki w"
    assert (
        run(report_command) == "rows read: 2\nrows after cleaning: 2\nreport rows: 1\n"
    )
    assert read_report_lines(tmp_path) == ["2024-01-01,w,0,edit,2,1"]
    assert "|edit" not in run(lookup_command)
    run(f"{report_command} --write-aggregates")
    assert "|edit" in run(lookup_command)

    run(f"copy --table {raw_path} --target ~/compacted --target-format orc")
    assert "|2 " in run("count --table ~/compacted --table-format orc")


def test_relay_and_ingest_record_progress_and_populate_catalog_table(spark, run, feed):
    namespace = f"cli_{uuid.uuid4().hex}"
    run("relay --feed ~/feed --topic ~/topic --checkpoint ~/relay --progress ~/sent")
    command = f"ingest --topic ~/topic --namespace {namespace} --tables ~/tables --rejects ~/rejects --checkpoint ~/ingest"
    run(f"{command} --start earliest --progress ~/stored")
    assert "|3      |0 " in run("progress --progress ~/sent")
    assert "|2      |0 " in run("progress --progress ~/stored")
    assert spark.table(f"{namespace}.changes_raw").count() == 2


def test_table_is_repaired_archived_compacted_and_copied(spark, run, tmp_path):
    StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES).deliver(
        make_message(7, make_event("new", 86400))
    )
    StreamInputFolder(tmp_path / "raw", RAW_CHANGES).deliver(
        make_change("old", event_hour=5)
    )
    run(
        "ingest --topic ~/topic --table ~/raw --rejects ~/rejects --checkpoint ~/ingest --start earliest"
    )
    assert run("repair --table ~/raw --unreadable ~/unreadable") == "rows mended: 1\n"
    archive_output = run(
        "archive --table ~/raw --aggregates ~/counts --archive ~/archive --before 2024-01-02"
    )
    assert archive_output == "events archived: 1\n"
    assert (
        run("compact --table ~/raw")
        == f"no longer needed: {tmp_path}/raw/part-0.parquet\n"
    )
    for target, flag, offset in (("same", "", 7), ("fresh", "--forget-offsets", None)):
        run(f"copy --table ~/raw --target ~/{target} {flag}")
        assert to_sorted_tuples(
            spark.read.parquet(str(tmp_path / target)).select("msg_offset")
        ) == [(offset,)]


def test_ingest_starts_at_latest_offset_by_default(run, tmp_path):
    StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES).deliver(
        make_message(1, make_event())
    )
    assert "inserted: 0" in run(
        "ingest --topic ~/topic --table ~/raw --rejects ~/rejects --checkpoint ~/ingest"
    )


def test_feed_to_report_applies_correction_on_next_run(run, feed, tmp_path):
    command = f"feed-to-report --feed ~/feed --topic ~/topic --namespace cli_{uuid.uuid4().hex} --tables ~/tables"
    command += " --checkpoint ~/progress --output ~/report"
    assert "events sent: 3" in run(command)
    feed.deliver(make_capture(2, make_event("a", type="new")))
    assert "events sent: 1" in run(command)
    assert read_report_lines(tmp_path) == [
        "2024-01-01,w,0,edit,1,0",
        "2024-01-01,w,0,new,1,0",
    ]


def test_backfill_migration_and_exports(spark, run, feed, tmp_path):
    legacy_row = {
        "id": "old",
        "wiki": "w",
        "type": "log",
        "timestamp_event": timestamp_at(-1),
    }
    write_file(tmp_path / "legacy.parquet", LEGACY_CHANGES, [legacy_row])
    run("report --source ~/legacy.parquet --output ~/report")
    assert read_report_lines(tmp_path) == ["2023-12-31,w,23,log,1,0"]

    run("backfill-topic --feed ~/feed --topic ~/topic")
    run("rebuild --topic ~/topic --table ~/raw")
    assert (
        run("migrate --legacy ~/legacy.parquet --table ~/raw --rejects ~/rejects")
        == "events added: 1\n"
    )
    for command in ("flatten", "mask"):
        run(f"{command} --table ~/raw --target ~/{command}")
        assert spark.read.parquet(str(tmp_path / command)).count() == 3


@pytest.mark.parametrize(
    ("monitor", "column"),
    [
        ("hourly-counts --topic ~/topic", "total_events"),
        ("closed-minutes --topic ~/topic", "minute_start"),
        ("new-versions --topic ~/topic", "version_no"),
        ("page-state --topic ~/topic", "last_seen"),
        (
            "surges --topic ~/topic --history ~/changes --first-day 2024-01-01 --last-day 2024-01-02",
            "alert_offset",
        ),
        ("sliding-activity --changes ~/changes", "window_start"),
        ("bursts --changes ~/changes", "started_at"),
        ("followups --changes ~/changes", "created_at"),
    ],
)
def test_monitors_start_and_print_results(run, feed, tmp_path, monitor, column):
    StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES).deliver(
        make_message(1, make_event(title="Page"))
    )
    StreamInputFolder(tmp_path / "changes", RAW_CHANGES).deliver(make_change("a"))
    assert column in run(f"watch {monitor} --results ~/results --checkpoint ~/progress")


def test_create_tables_loads_from_data_folder(run, sample_dir):
    run(
        f"create-tables --namespace cli_{uuid.uuid4().hex} --tables ~/tables --load-from {sample_dir}"
    )
    assert run("count --table ~/tables/changes_raw") == run(
        f"query count_raw_events --data {sample_dir}"
    )


def test_streaming_counts_can_be_seeded_from_raw_table(spark, run, tmp_path):
    StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES).deliver(
        make_message(1, make_event("a")), make_message(2, make_event("c"))
    )
    StreamInputFolder(tmp_path / "changes", RAW_CHANGES).deliver(
        make_change("a"), make_change("b")
    )
    run(
        "watch hourly-counts --topic ~/topic --seed ~/changes --results ~/live --checkpoint ~/progress --save-to ~/out"
    )
    assert [
        row.total_events for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == [3]


@pytest.mark.parametrize(
    ("monitor", "rows"), [("sliding-activity", 4), ("bursts", 1), ("followups", 4)]
)
def test_change_monitors_consume_topic_and_ignore_duplicates(
    spark, run, tmp_path, monitor, rows
):
    topic = StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES)
    payloads = [
        make_event(
            f"e{n}", n, title="Page", user=f"user{n}", type="edit" if n else "new"
        )
        for n in range(5)
    ]
    for batch in range(2):
        topic.deliver(
            *(
                make_message(10 * batch + n, payload)
                for n, payload in enumerate(payloads)
            )
        )
        run(
            f"watch {monitor} --topic ~/topic --results ~/results --checkpoint ~/progress --save-to ~/out{batch}"
        )
    first, second = (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / f"out{batch}")))
        for batch in range(2)
    )
    assert len(first) == rows and second == first


def test_monitor_resumes_from_copied_tables(spark, run, tmp_path):
    topic = StreamInputFolder(tmp_path / "topic", TOPIC_MESSAGES)
    topic.deliver(make_message(1, make_event("a")), make_message(2, make_event("b")))
    run("watch hourly-counts --topic ~/topic --results ~/old --checkpoint ~/progress")
    for table_name in ("stored_hourly_counts", "counted_events"):
        run(
            f"copy --kind {table_name} --table ~/old/{table_name} --target ~/new/{table_name}"
        )
    topic.deliver(make_message(3, make_event("a", type="new")))
    run(
        "watch hourly-counts --topic ~/topic --results ~/new --checkpoint ~/progress --save-to ~/out"
    )
    counts_df = spark.read.parquet(str(tmp_path / "out")).select(
        "change_type", "total_events"
    )
    assert to_sorted_tuples(counts_df) == [("edit", 1), ("new", 1)]


def test_report_filters_by_date_range(run, tmp_path):
    write_file(
        tmp_path / "raw.parquet",
        RAW_CHANGES,
        [make_change(str(s), s) for s in (-1, 0, 86399, 86400)],
    )
    run("report --source ~/raw.parquet --output ~/report --days 2024-01-01 2024-01-01")
    assert read_report_lines(tmp_path) == [
        "2024-01-01,w,0,edit,1,0",
        "2024-01-01,w,23,edit,1,0",
    ]


def test_named_queries_are_listed_and_saved(spark, run, sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "edit_wars" in capsys.readouterr().out
    run(f"query preview_raw_events --data {sample_dir} --save-to ~/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_missing_path_option_is_reported_by_name(run):
    with pytest.raises(SystemExit, match="--table is required"):
        run("count")

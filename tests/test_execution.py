"""Tests for physical plan and scratch storage properties that matter at scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from changewell.analytics import delivery, moderation, pages, table_health
from changewell.layouts import RAW_CHANGES
from changewell.operators.gate import gate
from changewell.operators.lookups import get_events_for_hour
from changewell.operators.normalize import accepted_events
from changewell.operators.report import hourly_counts
from changewell.plans.workspace import Workspace
from changewell.scratch import SHARED_FOLDER_SETTING, shared_folder
from changewell.sources import data_folder
from tests.builders import make_change, changes


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def raw_table(spark):
    table = Workspace(spark).table(RAW_CHANGES)
    table.load(changes(spark, make_change("loaded")))
    table.upsert(changes(spark, make_change("upserted")))
    return table


def test_report_reads_four_columns_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(hourly_counts(data_folder.changes(spark, sample_dir)))
    assert (
        "ReadSchema: struct<wiki:string,timestamp_event:timestamp,change_type:string,bot:boolean>"
        in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_merge_on_read_prunes_columns_unused_by_report(raw_table, plan_of):
    assert "raw_json" not in plan_of(hourly_counts(raw_table.read()))


def test_keys_are_partially_deduplicated_before_shuffle(raw_table, plan_of):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan_of(raw_table.read()))


def test_lookup_prunes_both_loaded_and_upserted_files(raw_table, plan_of):
    plan = plan_of(
        raw_table.read().filter(
            "event_date = DATE'2024-01-01' AND wiki = 'w' AND event_hour = 0"
        )
    )
    scans = [node for node in plan.split("\n\n") if "ReadSchema" in node]
    assert len(scans) == 2
    for scan in scans:
        assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-01-01", scan)
        assert "EqualTo(wiki,w)" in scan and "EqualTo(event_hour,0)" in scan


def test_hour_lookup_prunes_partitions_in_every_scan_without_materialising(
    raw_table, plan_of
):
    plan = plan_of(get_events_for_hour(raw_table.read(), date(2024, 1, 1), "w", 0))
    scans = re.findall(r"(?s)\) Scan .*?\n\n", plan)
    assert scans and all(
        re.search(r"PartitionFilters: .*event_date#\d+ = 2024-01-01", scan)
        for scan in scans
    )


@pytest.mark.parametrize(
    ("source", "step"),
    [
        (data_folder.frames, gate),
        (data_folder.messages, delivery.arrival_delays),
        (data_folder.changes, pages.growth),
        (data_folder.changes, moderation.flagged_edits),
        (data_folder.changes, table_health.row_problems),
    ],
)
def test_json_is_parsed_once_and_only_oversized_payloads_use_python_udf(
    spark, sample_dir, plan_of, source, step
):
    plan = plan_of(step(source(spark, sample_dir)))
    assert (plan.count("parseJson"), plan.count(".stand_in")) == (2, 1)
    assert re.findall(r"read_all\((\w+)", plan) == ["_oversized"]


def test_filters_are_pushed_down_through_json_parsing(spark, sample_dir, plan_of):
    plan = plan_of(
        pages.growth(data_folder.changes(spark, sample_dir)).filter("wiki = 'w'")
    )
    assert re.search(r"PushedFilters: .*In\(change_type.*EqualTo\(wiki,w\)", plan)


def test_canonical_json_is_serialized_only_when_selected(spark, sample_dir, plan_of):
    events_df = accepted_events(data_folder.messages(spark, sample_dir))
    assert "ToJson" in plan_of(events_df.select("wiki", "raw_json"))
    assert "ToJson" not in plan_of(events_df.select("wiki", "bot"))


class FakeClusterSession:
    """Stub for a SparkSession running on a cluster, since tests can't start a real one."""

    def __init__(self, settings):
        self.conf, self.folder = settings, None
        self.sparkContext = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: self.folder,
            setCheckpointDir=lambda folder: setattr(self, "folder", folder),
        )


def test_cluster_requires_shared_folder_with_no_local_fallback():
    assert (
        shared_folder(FakeClusterSession({SHARED_FOLDER_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(FakeClusterSession({}))

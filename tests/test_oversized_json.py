"""Tests for valid JSON that exceeds the limits of Spark's built-in parser. All adversarial events are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changewell.analytics.table_health import profile_json_fields, row_problems
from changewell.functions.json_values import oversized_json
from changewell.functions.oversized_json import read_all
from changewell.jobs.feed_to_report import run_pipeline
from changewell.layouts import FEED_CAPTURES, RAW_CHANGES, TOPIC_MESSAGES
from changewell.operators.normalize import (
    accepted_events,
    decode_messages,
    validate_messages,
)
from changewell.plans.workspace import Workspace
from changewell.sources import data_folder
from tests.builders import (
    StreamInputFolder,
    make_capture,
    make_change,
    changes,
    make_event,
    make_messages_df,
)
from tests.compare import to_sorted_tuples
from tests.test_json_values import json_fragments, is_valid_python_json, values

# All values are already in canonical form.
OVERSIZED_VALUES = {
    "deep": '{"a":' * 300 + "1" + "}" * 300,
    "deeper": '{"a":' * 5000 + "null" + "}" * 5000,
    "deepest": "[" * 100_000 + "]" * 100_000,
    "near the parser's limit": "[" * 995 + "]" * 995,
    "long number": "9" * 1001,
    "long fraction": "1" * 600 + "." + "1" * 600,
    "long key": f'{{"{"k" * 50_001}":1}}',
    "half a pair": r'"cut \ud83d"',
}


def make_event_with_extra(event_id: str, extra: str) -> str:
    return make_event(event_id, extra="?").replace('"?"', extra)


def canonicalize_json(text: str) -> str | None:
    return read_all(pa.array([text], pa.string())).field("canonical")[0].as_py() or None


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(json_fragments, max_size=7).map("".join))
def test_fallback_parser_accepts_same_inputs_as_strict_parser(text):
    assert (canonicalize_json(text) is not None) == is_valid_python_json(text)


@settings(deadline=None, derandomize=True)
@given(values)
def test_fallback_parser_emits_compact_json_with_sorted_keys(value):
    expected = json.dumps(
        value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert canonicalize_json(json.dumps(value, indent=1)) == expected


def test_oversized_events_are_relayed_stored_intact_and_pass_health_checks(
    spark, tmp_path
):
    feed = StreamInputFolder(tmp_path / "feed", FEED_CAPTURES)
    workspace = Workspace(spark)
    valid_events = [
        make_event_with_extra(name, extra) for name, extra in OVERSIZED_VALUES.items()
    ]
    feed.deliver(
        make_capture(
            1,
            *valid_events,
            *(value[:-1] for value in valid_events),
            *(f"{value} x" for value in valid_events),
        )
    )
    namespace = workspace.new_namespace()
    result = run_pipeline(
        feed.store,
        workspace.store(TOPIC_MESSAGES),
        namespace,
        workspace.settings.checkpoint,
        workspace.report_folder,
    )
    assert (result.sent, result.ingested.inserted) == (
        len(valid_events),
        len(valid_events),
    )

    changes_df = spark.table(namespace.qualified(RAW_CHANGES))
    expected = {
        name: canonicalize_json(make_event(name, extra="?")).replace('"?"', extra)
        for name, extra in OVERSIZED_VALUES.items()
    }
    assert (
        dict(to_sorted_tuples(changes_df.select("source_event_id", "raw_json")))
        == expected
    )
    assert row_problems(changes_df).isEmpty()


def test_field_profile_covers_all_nesting_levels(spark):
    rows = [
        make_change(name, raw_json=OVERSIZED_VALUES[name])
        for name in ("deep", "deeper", "long key")
    ]
    profile_df = profile_json_fields(
        changes(spark, *rows, make_change("plain", raw_json='{"a":{}}'))
    )
    actual_counts = {
        (len(path), json_type): event_count
        for path, json_type, event_count, *_ in to_sorted_tuples(profile_df)
    }
    expected_object_counts = {
        (2 * depth - 1, "object"): 1 + (depth < 300) + (depth == 1)
        for depth in range(1, 5000)
    }
    assert actual_counts == expected_object_counts | {
        (599, "number"): 1,
        (9999, "null"): 1,
        (50_001, "number"): 1,
    }


def test_known_fields_of_oversized_events_use_standard_validation(spark):
    long_number = OVERSIZED_VALUES["long number"]
    nested_json = OVERSIZED_VALUES["deep"]
    invalid_fields = {
        "timestamp": long_number,
        "title": nested_json,
        "wiki": "0." + "0" * 1001,
    }
    texts = [
        make_event(**{field: "?"}).replace('"?"', value)
        for field, value in invalid_fields.items()
    ]
    reasons = validate_messages(
        make_messages_df(spark, *texts, OVERSIZED_VALUES["deepest"])
    ).select("msg_offset", "reject_reason")
    assert to_sorted_tuples(reasons) == list(
        enumerate(["invalid_timestamp", "invalid_field", "missing_wiki", "not_object"])
    )

    comment = "long " * 4_100_000
    [row] = accepted_events(
        make_messages_df(
            spark, make_event(title="cut \ud83d", comment=comment, bot=[[]])
        )
    ).collect()
    assert (row.title, row.comment == comment, row.bot) == (
        "cut \N{REPLACEMENT CHARACTER}",
        True,
        True,
    )


@pytest.mark.parametrize("digits", [40, 1001])
def test_long_integer_ids_preserve_precision(spark, digits):
    ids = [10**digits + 1, 10**digits + 2]
    events = accepted_events(
        make_messages_df(
            spark, *(make_event(meta={"id": event_id}) for event_id in ids)
        )
    )
    assert to_sorted_tuples(events.select("source_event_id")) == [
        (str(event_id),) for event_id in ids
    ]


def test_regular_events_skip_python_fallback_parser(spark, sample_dir):
    within_limit_events = [
        make_event(comment="[{" * 999, extra=[{}] * 999),
        make_event(title="\U0001f600 \\ud800 " + "9" * 60_000),
    ]
    messages_df = data_folder.messages(spark, sample_dir).unionByName(
        make_messages_df(spark, *within_limit_events)
    )
    assert (
        decode_messages(messages_df).filter(oversized_json().isNotNull()).count() == 0
    )

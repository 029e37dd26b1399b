"""Tests for SSE frame parsing and the gate filter. All malformed input is synthetic."""

import random

import pytest

from changewell.functions.json_values import parse_json_strictly
from changewell.layouts import FEED_CAPTURES
from changewell.operators.frames import extract_payloads, split_frames
from changewell.operators.gate import gate_drop_reason, gate
from changewell.session import overridden
from changewell.sources.feed import read_frames
from changewell.sources.store import Store
from tests.builders import ABSENT, make_event, make_df, table
from tests.compare import to_sorted_tuples

NON_DELIMITING_LINE_BREAKS = "\N{LINE SEPARATOR}\x85\x0b\x0c"


@pytest.mark.parametrize(
    ("body", "frames"),
    [
        (":note\n\ndata: a\ndata: b\n\ndata:\n\n", [(None, "a\nb"), (None, "")]),
        ("id: 1\r\ndata: a\r\n\r\nid:2\rdata:b\r\r", [("1", "a"), ("2", "b")]),
        ("id: 1\nid: 2\ndata:  a: b ", [("2", " a: b ")]),
        ("\n\n\ndata: a\n\n\n\n\ndata: a\n", [(None, "a"), (None, "a")]),
        ("data: a\n\rdata: b", [(None, "a"), (None, "b")]),
        (
            f"data: a{NON_DELIMITING_LINE_BREAKS}data: b\n \ndata: c",
            [(None, f"a{NON_DELIMITING_LINE_BREAKS}data: b\nc")],
        ),
        ("Data: a\n data: b\ndata\nretry: 5\n\nid: 7", []),
        ("", []),
        (None, []),
    ],
)
def test_splits_capture_into_frames(spark, body, frames):
    captures = table(spark, FEED_CAPTURES, [{"capture_id": 5, "body": body}])
    expected = [
        (5, frame_number, *frame) for frame_number, frame in enumerate(frames, 1)
    ]
    assert to_sorted_tuples(extract_payloads(split_frames(captures))) == expected


def test_derives_capture_id_from_text_file_name(spark, tmp_path):
    (tmp_path / "capture-10.sse").write_bytes(b"data: c\r\n\r\n")
    (tmp_path / "capture-9.sse").write_bytes("data: a\n\ndata: é".encode())
    frames = read_frames(spark, Store(str(tmp_path), "text"))
    assert to_sorted_tuples(frames) == [
        (9, 1, None, "a"),
        (9, 2, None, "é"),
        (10, 1, None, "c"),
    ]


def test_frames_are_independent_of_partition_boundaries(spark, many_tasks, tmp_path):
    fragments = [
        "data: é漢\U0001f600",
        "data:b",
        "id: 7",
        ":note",
        "\r\n",
        "\r\n",
        "\r",
        "\n",
        "\n\n",
        NON_DELIMITING_LINE_BREAKS,
    ]
    body = "".join(random.Random(0).choices(fragments, k=150))
    (tmp_path / "connection.sse").write_bytes(body.encode())
    expected_df = extract_payloads(
        split_frames(table(spark, FEED_CAPTURES, [{"capture_id": 0, "body": body}]))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "11"}):
        assert to_sorted_tuples(
            read_frames(spark, Store(str(tmp_path / "connection.sse"), "text"))
        ) == to_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (make_event(), None),
        ("{}", None),
        (make_event(meta=ABSENT, timestamp=ABSENT, title=7), None),
        (make_event(meta={"domain": "Canary"}), None),
        (make_event(meta={"domain": ["canary"]}), None),
        ('{"meta": {"domain": "canary"}, "meta": {}}', None),
        ("", "empty_payload"),
        (" ", "malformed_json"),
        (make_event()[:-1], "malformed_json"),
        (make_event() + " x", "malformed_json"),
        ("[]", "not_object"),
        ("null", "not_object"),
        (make_event(meta=None), "bad_meta"),
        (make_event(meta=[]), "bad_meta"),
        (make_event(meta={"domain": "canary"}), "canary"),
        ('{"meta": {"domain": "\\u0063anary"}}', "canary"),
    ],
)
def test_gate_drops_only_frames_with_a_drop_reason(spark, payload, reason):
    frames = make_df(spark, [(payload,)], payload="string")
    assert (
        parse_json_strictly(frames, "payload").select(gate_drop_reason()).first()[0]
        == reason
    )
    assert gate(frames).count() == (reason is None)

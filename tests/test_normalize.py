"""Tests for validating and flattening topic messages. All invalid messages are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from changewell.layouts import RAW_CHANGES
from changewell.operators.normalize import (
    accepted_events,
    get_latest_events,
    validate_messages,
)
from tests.builders import ABSENT, START, START_SECOND, make_event, make_messages_df
from tests.compare import to_sorted_tuples


def normalize_message(spark, value, *columns):
    return to_sorted_tuples(
        accepted_events(make_messages_df(spark, value)).select(*columns)
    )[0]


@pytest.mark.parametrize(
    ("reason", "values"),
    [
        (
            "invalid_json",
            [
                None,
                b"",
                b"{\xff}",
                make_event()[:-1],
                make_event() + "x",
                make_event().replace('"', "'"),
            ],
        ),
        (
            "invalid_json",
            [
                make_event(score=float("nan")),
                make_event().encode("utf-16"),
                b'"\xed\xa0\x80"',
            ],
        ),
        ("not_object", ["[]", "3", "null", '"text"']),
        (
            "invalid_timestamp",
            [
                "{}",
                make_event(timestamp=ABSENT, wiki=ABSENT),
                make_event(timestamp=ABSENT, Timestamp=1),
            ],
        ),
        (
            "invalid_timestamp",
            [
                make_event(timestamp=t)
                for t in (None, "", "1.5", "1e3", "2024-01-01", "1\n", "१", [1])
            ],
        ),
        (
            "invalid_timestamp",
            [
                make_event(timestamp=t)
                for t in (START_SECOND * 1000, 1e30, 253402300800, -62135596801)
            ],
        ),
        (
            "missing_wiki",
            [
                make_event(wiki=wiki, title=7)
                for wiki in (ABSENT, None, "", 0, 0.0, False, [], {})
            ],
        ),
        (
            "invalid_field",
            [
                make_event(wiki=7),
                make_event(title=7),
                make_event(user=False),
                make_event(type=[]),
                make_event(comment={}),
            ],
        ),
        (
            "invalid_field",
            [
                make_event(server_name=0),
                make_event(meta="x"),
                make_event(meta=[0]),
                make_event(meta=True),
            ],
        ),
        (
            None,
            [
                make_event(wiki=" "),
                make_event(wiki="0"),
                make_event(title=None),
                make_event(meta={"domain": "canary"}),
            ],
        ),
        (None, [make_event(meta=meta) for meta in (ABSENT, None, 0, "", [], False)]),
    ],
)
def test_reject_reason_is_first_failed_validation(spark, reason, values):
    reasons = validate_messages(make_messages_df(spark, *values)).select(
        "msg_offset", "reject_reason"
    )
    assert to_sorted_tuples(reasons) == [
        (offset, reason) for offset in range(len(values))
    ]


@pytest.mark.parametrize(
    ("timestamp", "instant"),
    [
        (START_SECOND, START),
        (f" +{START_SECOND} ", START),
        (START_SECOND + 3599.7, datetime(2024, 1, 1, 0, 59, 59, tzinfo=UTC)),
        (True, datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC)),
        (False, datetime(1970, 1, 1, tzinfo=UTC)),
        (-1.9, datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)),
        (-62135596800, datetime(1, 1, 1, tzinfo=UTC)),
        (253402300799.9, datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)),
    ],
)
def test_parses_event_time_and_derives_utc_date_and_hour(spark, timestamp, instant):
    row = normalize_message(
        spark,
        make_event(timestamp=timestamp),
        "timestamp_event",
        "event_date",
        "event_hour",
    )
    assert row == (instant, instant.date(), instant.hour)


def test_preserves_strings_verbatim_and_unknown_fields_in_raw_json(spark):
    value = '{"wiki": " W", "user": "", "timestamp": 0, "x": {"b": null, "a": "\\u00f1"}, "meta": {"id": 42}}'
    raw_json = (
        '{"meta":{"id":42},"timestamp":0,"user":"","wiki":" W","x":{"a":"ñ","b":null}}'
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    expected = (
        date(1970, 1, 1),
        " W",
        0,
        epoch,
        "42",
        None,
        "",
        None,
        False,
        None,
        None,
        raw_json,
    )
    assert normalize_message(spark, value, *RAW_CHANGES.columns) == expected


@pytest.mark.parametrize(
    "value",
    [
        '{"timestamp":1704067200,"title":"España","wiki":"eswiki"}',
        ' { "wiki": "eswiki", "title": "Espa\\u00F1a",\n"timestamp": 1704067200 }',
    ],
)
def test_fallback_id_ignores_key_order_spacing_and_escaping(spark, value):
    assert normalize_message(spark, value, "source_event_id") == (
        "a02d0fed83b2cdfc9dfd10611ad4d3d0745acdd7",
    )


@pytest.mark.parametrize("falsy_id", ["", 0, None, False, []])
def test_falsy_id_falls_back_to_content_hash(spark, falsy_id):
    assert (
        len(
            normalize_message(
                spark, make_event(meta={"id": falsy_id}), "source_event_id"
            )[0]
        )
        == 40
    )


@pytest.mark.parametrize(
    ("expected", "flags"),
    [
        (False, [ABSENT, None, False, 0, 0.0, "", [], {}]),
        (True, [True, 1, "0", "false", [0]]),
    ],
)
def test_bot_flag_uses_truthiness_instead_of_cast(spark, expected, flags):
    events = accepted_events(
        make_messages_df(spark, *(make_event(bot=flag) for flag in flags))
    )
    assert to_sorted_tuples(events.select("bot")) == [(expected,)] * len(flags)


@pytest.mark.parametrize(("opening", "closing"), [('{"a":', "}"), ("[", "]")])
def test_deeply_nested_json_is_stored_without_stack_overflow(spark, opening, closing):
    nested_values = [
        opening * (depth - 1) + "1" + closing * (depth - 1)
        for depth in (256, 257, 995, 100_000)
    ]
    accepted_df = accepted_events(
        make_messages_df(
            spark,
            *(make_event(extra="?").replace('"?"', extra) for extra in nested_values),
        )
    )
    stored_json = to_sorted_tuples(accepted_df.select("msg_offset", "raw_json"))
    assert [
        f'"extra":{nested_values[offset]},' in raw_json
        for offset, raw_json in stored_json
    ] == [True] * len(nested_values)


def test_lone_surrogates_stay_escaped_instead_of_becoming_question_marks(spark):
    valid_unicode_events = [
        make_event(title="\U0001f600"),
        make_event(title="\\ud800"),
        make_event(title="\N{HANGUL SYLLABLE HAN}"),
    ]
    lone_surrogate_events = [
        make_event(title="\ud800"),
        make_event(title="\\\udc00\ud800"),
        make_event(extra={"a": 1, "\ud800": 2}),
    ]
    accepted_df = accepted_events(
        make_messages_df(spark, *valid_unicode_events, *lone_surrogate_events)
    ).select("msg_offset", "raw_json")
    assert [json.loads(raw_json) for _, raw_json in to_sorted_tuples(accepted_df)] == [
        json.loads(value) for value in valid_unicode_events + lone_surrogate_events
    ]


def test_deduplication_keeps_latest_row_without_merging_fields(spark):
    messages_df = make_messages_df(
        spark,
        make_event(title="First"),
        make_event(seconds=1),
        make_event(wiki="other"),
        make_event(comment="Second"),
    )
    latest_df = get_latest_events(messages_df).select("msg_offset", "title", "comment")
    assert to_sorted_tuples(latest_df) == [
        (1, None, None),
        (2, None, None),
        (3, None, "Second"),
    ]

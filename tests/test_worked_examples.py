"""Test named queries on small datasets against hand-computed results, covering ties, nulls and threshold boundaries."""

import json
from datetime import date

import pytest

from changewell.layouts import (
    EDIT_REVIEWS,
    FEED_CAPTURES,
    HOURLY_COUNTS,
    RAW_CHANGES,
    TOPIC_MESSAGES,
)
from changewell.plans.registry import all_plans
from tests.builders import (
    ABSENT,
    ALL_TABLES,
    START,
    timestamp_at,
    make_capture,
    make_change,
    make_event,
    make_message,
    write_file,
)
from tests.compare import to_sorted_tuples

DAY = 86_400
JAN_1, JAN_2, JAN_7, JAN_8 = (date(2024, 1, day) for day in (1, 2, 7, 8))


def make_edit(seconds: float = 0, fields: dict | None = None, **columns) -> dict:
    """Build a raw change row with ``fields`` as its JSON payload. ``make_raw_changes_input`` fills missing IDs by row index."""
    return make_change(
        None, seconds, **({"raw_json": json.dumps(fields or {})} | columns)
    )


def make_length_fields(old_len: object, new_len: object, **fields) -> dict:
    return {"old_len": old_len, "new_len": new_len, **fields}


def make_revision_fields(
    old_rev_id: int, new_rev_id: int, old_len: int, new_len: int
) -> dict:
    return make_length_fields(
        old_len, new_len, revision={"old": old_rev_id, "new": new_rev_id}
    )


def make_raw_changes_input(*rows: dict) -> dict:
    rows_with_ids = [
        row | {"source_event_id": row["source_event_id"] or f"{n:03}"}
        for n, row in enumerate(rows)
    ]
    return {RAW_CHANGES.name: rows_with_ids}


def make_topic_input(*payloads: str) -> dict:
    return {
        TOPIC_MESSAGES.name: [
            make_message(10 * n, payload, timestamp_at(1800 * n))
            for n, payload in enumerate(payloads)
        ]
    }


def counts(*rows: tuple) -> dict:
    return {
        HOURLY_COUNTS.name: [
            dict(zip(HOURLY_COUNTS.columns, (JAN_1, "w", 0, *row))) for row in rows
        ]
    }


def make_reviews_input(*reviews: tuple) -> dict:
    return {
        EDIT_REVIEWS.name: [
            make_change(event_id, is_vandalism=label) for event_id, label in reviews
        ]
    }


def make_edit_war(title: str, user_names: str) -> list[dict]:
    return [
        make_edit(n, make_length_fields(n % 2, 1 - n % 2), title=title, user_name=name)
        for n, name in enumerate(user_names)
    ]


_VALID_FIELDS = {"wiki": "w", "title": "Page", "user": "Ada", "type": "edit"}
_INVALID_PAYLOADS = [
    "",
    "{",
    "[]",
    make_event(meta=None),
    make_event(meta={"domain": "canary"}),
    "{}",
    make_event(wiki=""),
    make_event(title=1),
]
_OUTCOMES = "bad_meta canary empty_payload invalid_field invalid_timestamp malformed_json missing_wiki not_object"

EXAMPLES = {
    "feed_outcome_counts": (
        {
            FEED_CAPTURES.name: [
                make_capture(2, make_event(type=ABSENT)),
                make_capture(
                    1, *_INVALID_PAYLOADS, make_event(), make_event(), make_event("b")
                ),
            ]
        },
        [
            *((outcome, 1) for outcome in _OUTCOMES.split()),
            ("overwritten", 2),
            ("reported", 1),
            ("untyped", 1),
        ],
    ),
    "redelivery_audit": (
        make_topic_input(
            make_event(),
            make_event().replace(" ", ""),
            make_event(seconds=1),
            make_event(wiki="x"),
            make_event(title="New"),
            "{",
            "{",
        ),
        [("w", START, "e1", 3, 2, 0, 40)],
    ),
    "hourly_reject_rates": (
        make_topic_input(make_event(), "{", "[]", "3", make_event()),
        [
            (START, "invalid_json", 1, 10, 0.5),
            (timestamp_at(3600), "not_object", 2, 20, 1.0),
        ],
    ),
    "reused_event_ids": (
        make_raw_changes_input(
            make_change("a"),
            make_change("a", 5, change_type=None),
            make_change("a", wiki="W"),
            make_change("A"),
        ),
        [("a", 3, 2, START, timestamp_at(5))],
    ),
    "doubled_events": (
        make_raw_changes_input(
            *(
                make_edit(n, {"id": 7}, source_event_id=event_id)
                for n, event_id in enumerate("aab", 1)
            ),
            *(make_edit(n, {"id": 8}, source_event_id="c") for n in (1, 2)),
            *(
                make_edit(0, {"id": "7"}),
                make_edit(0, {"id": 7}, wiki="x"),
                make_edit(),
                make_edit(),
            ),
        ),
        [("w", 7, 2, 3, timestamp_at(1))],
    ),
    "wiki_name_variants": (
        make_raw_changes_input(
            *(make_edit(wiki=wiki) for wiki in ("aw", "aw", " AW", "a w", "bw", "Bw"))
        ),
        [(" AW", 1, "aw", 2), ("bw", 1, "Bw", 1)],
    ),
    "review_label_quality": (
        make_raw_changes_input(make_change("a"), make_change("b"), make_change("c"))
        | make_reviews_input(
            ("a", True),
            ("a", False),
            ("b", None),
            ("c", None),
            ("c", True),
            ("d", False),
            (None, True),
        ),
        [("w", 4, 1, 1, 1)],
    ),
    "raw_table_audit": (
        make_raw_changes_input(
            make_edit(0, _VALID_FIELDS | {"comment": 5}),
            make_edit(
                0, _VALID_FIELDS | {"title": "page", "bot": "false"}, event_hour=1
            ),
            make_edit(0, _VALID_FIELDS, bot=None),
            make_edit(raw_json="[]", event_date=JAN_2),
        ),
        [
            ("w", START, *violation.split())
            for violation in (
                "001 bot",
                "001 event_hour",
                "001 title",
                "002 bot",
                "003 event_date",
                "003 raw_json",
            )
        ],
    ),
    "reconcile_topic_with_raw": (
        make_raw_changes_input(
            make_change("a", event_date=JAN_2),
            make_change("b", bot=None, comment=""),
            make_change("unmentioned"),
        )
        | make_topic_input(
            make_event("a"),
            *(make_event(event_id, **_VALID_FIELDS) for event_id in "abc"),
            "{",
        ),
        [
            ("w", START, "b", 20, "differs", "bot,comment"),
            ("w", START, "c", 30, "missing", None),
        ],
    ),
    "event_field_inventory": (
        make_raw_changes_input(
            make_edit(1, {"a": {"b": 1}, "a.b": 2.5}),
            make_edit(2, {"a": None, "a.b": 1, "c": [{"d": 1}]}),
            make_edit(raw_json="1"),
        ),
        [
            ("a", "null", 1, timestamp_at(2), timestamp_at(2)),
            ("a", "object", 1, timestamp_at(1), timestamp_at(1)),
            ("a.b", "number", 2, timestamp_at(1), timestamp_at(2)),
            ("c", "array", 1, timestamp_at(2), timestamp_at(2)),
        ],
    ),
    "raw_partition_sizes": (
        make_raw_changes_input(
            make_edit(raw_json="éé"),
            make_edit(raw_json=None),
            *(make_edit(wiki=f"{n:03}", raw_json="abc") for n in range(100)),
        ),
        [
            *((JAN_1, f"{n:03}", 0, n + 2, 1, 3, 101 / 102) for n in range(99)),
            (JAN_1, "w", 0, 1, 2, 4, 101 / 51),
        ],
    ),
    "aggregate_drift": (
        make_raw_changes_input(
            *(
                make_edit(change_type=change_type, bot=True)
                for change_type in ("a", "b", "c", None)
            )
        )
        | counts(("a", 1, 1), ("b", 1, None), ("d", 2, 0)),
        [
            (JAN_1, "w", 0, "b", "stale", 1, None, 1, 1),
            (JAN_1, "w", 0, "c", "not_stored", None, None, 1, 1),
            (JAN_1, "w", 0, "d", "left_behind", 2, 0, None, None),
        ],
    ),
    "report_rollup": (
        make_raw_changes_input(
            make_edit(bot=True, event_date=JAN_2),
            make_edit(change_type="", bot=None),
            make_edit(change_type=None),
        ),
        [
            (day, wiki, *by_type)
            for day in (None, JAN_1)
            for wiki in (None, "w")
            for by_type in ((None, 2, 1, 0.5), ("", 1, 0, 0.0), ("edit", 1, 1, 1.0))
        ],
    ),
    "wiki_volume_ranking": (
        make_raw_changes_input(
            *[make_edit(wiki="a", bot=True)] * 2,
            make_edit(wiki="b", bot=None),
            make_edit(wiki="b", bot=True),
            make_edit(wiki="c"),
        ),
        [("a", 2, 0, 0.4, 1, 3), ("b", 2, 1, 0.4, 1, 1), ("c", 1, 1, 0.2, 3, 1)],
    ),
    "namespace_type_mix": (
        make_raw_changes_input(
            *(
                make_edit(0, {"namespace": 2**31 - 1}, change_type=change_type)
                for change_type in ("new", "log", "Edit", None)
            ),
            *(make_edit(0, {"namespace": value}) for value in (2**31, "0", 0.5)),
        ),
        [("w", None, 3, 0, 0, 0, 0, 0), ("w", 2**31 - 1, 0, 1, 1, 0, 0, 2)],
    ),
    "language_family_shares": (
        make_raw_changes_input(
            *(
                make_edit(server_name=name)
                for name in ("en.f.x", "EN.F.x.y", "en.f", "en.f.", None)
            ),
            *(
                make_edit(server_name="de.f.x", bot=True),
                make_edit(server_name="de.f.x", user_name=""),
            ),
        ),
        [(None, None, 3, 1, 1.0), ("f", "de", 2, 0, 0.5), ("f", "en", 2, 1, 0.5)],
    ),
    "weekday_hour_pattern": (
        make_raw_changes_input(
            make_edit(-1, bot=None),
            make_edit(0, event_hour=5),
            make_edit(3599, bot=True),
            make_edit(wiki="x", bot=True),
        ),
        [("w", 1, 0, 1, 1, 0.5), ("w", 7, 23, 1, 0, 0.5), ("x", 1, 0, 0, 1, None)],
    ),
    "daily_volume_trend": (
        make_raw_changes_input(*(make_edit(day * DAY) for day in (0, 0, 1, 6, 7))),
        [
            ("w", JAN_1, 2, 2, 2 / 7, 2),
            ("w", JAN_2, 1, -1, 3 / 7, 3),
            ("w", JAN_7, 1, 1, 4 / 7, 4),
        ]
        + [("w", JAN_8, 1, 0, 3 / 7, 5)],
    ),
    "page_growth": (
        make_raw_changes_input(
            make_edit(0, make_length_fields(99, 10), change_type="new"),
            *(
                make_edit(1, make_length_fields(10, 4)),
                make_edit(1, make_length_fields(4, 5)),
                make_edit(2, make_length_fields(-1, 9)),
            ),
        ),
        [("w", "Page", 3, 11, 6, 5, 5)],
    ),
    "top_edited_pages": (
        make_raw_changes_input(
            *(make_edit(title=title) for title in "abcdefghiyz"),
            *(
                make_edit(title="z", user_name="Bo"),
                make_edit(title="y", user_name=""),
                make_edit(title="i", bot=True),
            ),
        ),
        [
            *(("w", title, n, 1, 1) for n, title in enumerate("abcdefgh", 3)),
            ("w", "y", 2, 2, 1),
            ("w", "z", 1, 2, 2),
        ],
    ),
    "page_edit_frequency": (
        make_raw_changes_input(
            *(make_edit(second) for second in (0, 0.9, 1, 5, 20)),
            make_edit(9, change_type="new"),
            make_edit(title="Once"),
        ),
        [("w", "Page", 5, 5.0, 2.5, 15)],
    ),
    "cross_wiki_news": (
        make_raw_changes_input(
            *(
                make_edit(second, {"namespace": 0}, wiki=wiki)
                for second, wiki in ((1, "c"), (1, "b"), (2, "a"), (3, "a"))
            ),
            *(
                make_edit(0, {"namespace": namespace}, wiki=wiki, title="Two")
                for namespace, wiki in ((0, "a"), (0, "b"), (1, "c"))
            ),
            make_edit(0, {"namespace": 0}, wiki="d", title="Two", bot=True),
        ),
        [(JAN_1, "Page", 3, 4, timestamp_at(1), "b")],
    ),
    "reverted_edits": (
        make_raw_changes_input(
            *(
                make_edit(10, make_revision_fields(1, 2, 5, 9)),
                make_edit(11, make_revision_fields(1, 2, 5, 9), title="Again"),
            ),
            make_edit(7, make_revision_fields(2, 3, 9, 5), title="Other", bot=True),
            *(
                make_edit(20, make_revision_fields(3, 4, 5, 5)),
                make_edit(30, make_revision_fields(4, 5, 5, 5)),
                make_edit(9, make_revision_fields(2, 6, 9, 5), wiki="x"),
            ),
        ),
        [("w", 3, 2, "Page", -3, True)],
    ),
    "edit_wars": (
        make_raw_changes_input(
            *make_edit_war("Long", "ababbacab"), *make_edit_war("Short", "aba")
        ),
        [
            ("w", "Long", 1, timestamp_at(1), timestamp_at(3), 3, 2),
            ("w", "Long", 2, timestamp_at(5), timestamp_at(8), 4, 3),
        ],
    ),
    "comment_top_terms": (
        make_raw_changes_input(
            *(
                make_edit(comment="Zoo1zoo ab"),
                make_edit(comment="[[ZOO]]", bot=None),
                make_edit(comment="zoo", bot=True),
            ),
            make_edit(
                comment=" ".join(letter * 3 for letter in "tsrqponmlkjihgfedcba")
            ),
        ),
        [
            *(
                ("w", letter * 3, n, 1, 1)
                for n, letter in enumerate("abcdefghijklmnopqrs", 2)
            ),
            ("w", "zoo", 1, 3, 2),
        ],
    ),
    "bot_human_terms": (
        make_raw_changes_input(
            *[make_edit(comment="fix fix link", bot=True)] * 4,
            make_edit(comment="FIX", bot=None),
            make_edit(comment=""),
            make_edit(),
        ),
        [("fix", 4, 1, (5 / 6) / (2 / 4))],
    ),
    "edited_sections": (
        make_raw_changes_input(
            *(
                make_edit(comment=text)
                for text in (
                    "/* A */ /* B */",
                    "/*a*/",
                    " /* A */",
                    "/*  */",
                    "/*/",
                    "/* A",
                )
            ),
            make_edit(comment="/*A*/", title=None, bot=True),
        ),
        [("w", "A", 2, 1), ("w", "a", 1, 1)],
    ),
    "editor_kind_shares": (
        make_raw_changes_input(
            *(
                make_edit(user_name=name)
                for name in (
                    None,
                    "",
                    "1.2.3.4",
                    "A::1",
                    "a:1",
                    "1.2.3.4 ",
                    "1.2.3.4444",
                )
            ),
            make_edit(user_name=None, bot=True),
        ),
        [
            (JAN_1, "w", "bot", 1, 0, 1 / 8),
            (JAN_1, "w", "registered", 3, 3, 3 / 8),
            (JAN_1, "w", "unknown", 2, 0, 2 / 8),
            (JAN_1, "w", "unregistered", 2, 2, 2 / 8),
        ],
    ),
    "editing_sessions": (
        make_raw_changes_input(
            *(make_edit(second) for second in (0, 1800, 3601, 9000)),
            *(
                make_edit(0, user_name="Bo"),
                make_edit(7, user_name="Bo"),
                make_edit(user_name=""),
                make_edit(2000, bot=True),
            ),
        ),
        [("w", 4, 2, 2, 1.5, 3.5, 1800)],
    ),
    "editor_retention": (
        make_raw_changes_input(
            make_edit(),
            make_edit(1),
            make_edit(2 * DAY, wiki="x"),
            make_edit(DAY - 1, user_name="Bo"),
            make_edit(DAY, user_name="Cy"),
        ),
        [(JAN_1, 0, 2, 2, 1.0), (JAN_1, 2, 1, 2, 0.5), (JAN_2, 0, 1, 1, 1.0)],
    ),
    "relay_progress": (
        {
            FEED_CAPTURES.name: [
                make_capture(
                    9, "", make_event(title="A"), make_event(title=1, type="log")
                ),
                make_capture(3, *["{}"] * 99),
            ]
        },
        [(100, 9, 2, "A", "edit"), (101, 9, 3, None, "log")],
    ),
    "refresh_report_for_late_events": (
        make_raw_changes_input(make_change("a"), make_change("same", change_type="log"))
        | make_topic_input(
            make_event("a", bot=True),
            make_event("a", type="new"),
            make_event("same", type="log"),
            make_event("late", -1, bot=True),
        ),
        [
            (date(2023, 12, 31), "w", 23, "edit", 0, 0, 1, 1),
            (JAN_1, "w", 0, "edit", 1, 0, 0, 0),
        ]
        + [(JAN_1, "w", 0, "new", 0, 0, 1, 0)],
    ),
    "stream_page_state": (
        make_topic_input(
            make_event("a", 5, title="P", new_len=1, revision={"new": 8}),
            make_event("b", 5, title="P", new_len=2),
            make_event("c", 1, title="P", new_len=3),
            make_event("d", 9, title="P", type="log"),
        ),
        [("w", "P", timestamp_at(1), timestamp_at(5), None, 2)],
    ),
    "stream_drop_redeliveries": (
        make_topic_input(
            make_event(),
            make_event().replace(" ", ""),
            make_event(title="B"),
            make_event(),
            make_event(seconds=1),
            "{",
        ),
        [
            (0, "w", START, "e1", 1),
            (20, "w", START, "e1", 2),
            (30, "w", START, "e1", 3),
            (40, "w", timestamp_at(1), "e1", 1),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    input_tables, expected = EXAMPLES[name]
    for table in ALL_TABLES:
        write_file(
            tmp_path / f"{table.name}.parquet", table, input_tables.get(table.name, [])
        )
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert to_sorted_tuples(all_plans()[name](spark, str(tmp_path))) == expected_approx

"""Small edge-case tables that still satisfy their key constraints. All data, including corrupt text, is synthetic.

The data is skewed: one page, one user and one event each account for about a third of the rows. Timestamps cover
the jobs' time boundaries, fractional seconds and dates before 1970. Any field may be missing or have the wrong type.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from functools import cache

from tests.builders import ABSENT, drop_absent_fields

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

WIKIS = ["qumawiki"] * 5 + [
    "Qumawiki",
    " qumawiki",
    "",
    "007",
    "вики",
    "\U0001f600wiki",
    "～wiki",
]
TITLES = ["Hot"] * 6 + [
    "hot",
    "",
    "A",
    "B",
    "C",
    "É",
    "User:Ada",
    "user:Ada",
    "\U0001f600",
    "～",
    'a,"b"\n',
    None,
]
USERS = ["Ada"] * 6 + [
    "Bo",
    "Bo",
    "Cy",
    "ada",
    "",
    None,
    "10.0.0.1",
    "10.0.0.1\n",
    "1.2.3",
    "::",
    "fe:80",
    "a:b:C",
]
TYPES = ["edit"] * 10 + [
    "new",
    "new",
    "log",
    "log",
    "log",
    "categorize",
    "external",
    "Edit",
    "",
    None,
    ' a,"b"\nc',
]
SERVERS = [
    "qa.lore.example",
    "QA.Lore.example",
    "qb.lore.example",
    "qa.shelf.example.x",
    "a..b",
    "a.b",
    "",
    None,
]
COMMENTS = [
    "/* Intro */ fixed the the typo",
    "/*  Intro\n two */ and /* other */",
    "/*/ not closed",
    "/* */ blank section",
    "/*\tTab*/",
    " /* indented */",
    "ALL CAPS HERE!",
    "ÉÉÉÉÉ 123",
    "ABCD",
    "loooooong",
    "looooong 1111111",
    "\U0001d400" * 6,
    "cafe\N{COMBINING ACUTE ACCENT} café नमस्ते ab",
    "see [[User:Bo]] and 10.0.0.1",
    "word " * 3000 + "last",
    "",
    None,
]
BUSY_HOURS = [
    datetime(2024, 3, 9, 22, tzinfo=UTC),
    datetime(2024, 3, 9, 22, tzinfo=UTC),
    datetime(2024, 2, 27, 23, tzinfo=UTC),
    datetime(1969, 12, 31, 23, tzinfo=UTC),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0,
    1,
    59,
    60,
    61,
    600,
    601,
    1800,
    1801,
    3599,
    3600,
    86400,
    86401,
    604800,
    604801,
]
NOT_INTEGERS = [ABSENT, None, "7", 7.5, 7.0, True, [7], 2**63]


@cache
def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng)
    return {
        "changes_raw": raw_rows,
        "topic_messages": _generate_messages(rng, raw_rows),
        "feed_captures": _generate_captures(rng),
        "changes_legacy": _generate_legacy_rows(rng, raw_rows),
        "stored_hourly_counts": _generate_hourly_counts(rng),
        "edit_reviews": _generate_reviews(rng, raw_rows),
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: random.Random) -> datetime:
    seconds = (
        rng.choice(OFFSET_SECONDS)
        + rng.choice(OFFSET_SECONDS)
        + _maybe_edge_case(rng, 0, [0.5, 0.999999, -0.000001])
    )
    extremes = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(1582, 10, 10, tzinfo=UTC),
        datetime(9999, 12, 1, tzinfo=UTC),
    ]
    return _maybe_edge_case(rng, rng.choice(BUSY_HOURS), extremes, 0.01) + timedelta(
        seconds=seconds
    )


def _epoch_second(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(seconds=1)


def _random_event(rng: random.Random, index: int) -> dict:
    def fuzz_integer(value: int):
        return _maybe_edge_case(rng, value, [*NOT_INTEGERS, -1, 2**31, 2**63 - 1])

    edge_case_times = [
        "2024-03-01T22:00:05.123456Z",
        "2024-02-30T00:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01",
        5,
    ]
    meta = {
        "id": _maybe_edge_case(rng, f"id{index}", [ABSENT, "", 0, 42, None, "shared"]),
        "domain": _maybe_edge_case(rng, "d", ["canary", "Canary", None, ["canary"]]),
        "dt": _maybe_edge_case(rng, "2024-03-01T22:00:05Z", edge_case_times, 0.3),
        "partition": fuzz_integer(rng.choice([0, 0, 1])),
        "offset": fuzz_integer(rng.choice([0, 4090, 8190, 10**12]) + rng.randrange(60)),
    }
    revision = {
        "new": fuzz_integer(index // 2),
        "old": fuzz_integer(index // 2 - rng.choice([1, 1, 1, 2, 0, -1, 50])),
    }
    return drop_absent_fields(
        {
            "meta": _maybe_edge_case(
                rng, drop_absent_fields(meta), [ABSENT, None, "x", [], 0, {}, [1]]
            ),
            "id": fuzz_integer(index // 2),
            "timestamp": _epoch_second(_random_timestamp(rng)),
            "wiki": rng.choice(WIKIS),
            "title": rng.choice(TITLES),
            "user": rng.choice(USERS),
            "type": rng.choice(TYPES),
            "bot": _maybe_edge_case(
                rng,
                rng.random() < 0.25,
                [ABSENT, None, 0, 1, 0.0, "", "false", [], {}, [0]],
            ),
            "server_name": rng.choice(SERVERS),
            "comment": rng.choice(COMMENTS),
            "namespace": fuzz_integer(rng.choice([0, 0, 1, -1])),
            "old_len": fuzz_integer(rng.choice([50, 500, 500])),
            "new_len": fuzz_integer(rng.choice([49, 50, 50, 500, 500])),
            "revision": _maybe_edge_case(
                rng, drop_absent_fields(revision), [ABSENT, None, 3]
            ),
            "log_type": rng.choice(["move", "move", "delete", ABSENT]),
            "log_action": rng.choice(["delete", "delete", "restore"]),
            "log_params": _maybe_edge_case(
                rng, {"target": rng.choice(TITLES)}, [[], {"target": 1}]
            ),
            "a": _maybe_edge_case(
                rng,
                ABSENT,
                [{"b": {"c": {"d": None}}}, {"b": 1.5}, [{"b": 1}], {"": {}}],
                0.3,
            ),
            "a.b": _maybe_edge_case(rng, ABSENT, [2, "x"], 0.3),
        }
    )


def _maybe_corrupt(rng: random.Random, text: str) -> str:
    variants = [
        text[:-1],
        text + " x",
        text + text,
        text + "]",
        f"[{text}]",
        text[:-1] + ",}",
        "",
        " ",
        "null",
        "3",
    ]
    variants += [
        text[:-1] + ',"x":NaN}',
        text[:-1] + ',"wiki":"repeated"}',
        f" {text}\t",
        "{}",
    ]
    return _maybe_edge_case(rng, text, variants)


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    events = [
        (_random_event(rng, index), _random_timestamp(rng)) for index in range(1200)
    ]
    for i in range(150):
        # Add edit wars long enough to span several slices of the sorted rows.
        lengths = {
            "old_len": [10, 20][i % 2],
            "new_len": [20, 10][i % 2] + (i % 70 == 0),
        }
        edit_fields = {
            "wiki": "qumawiki",
            "title": "Hot",
            "type": "edit",
            "user": ["Ada", "Bo", "Ada", ""][i % 4],
        }
        events.append(
            (
                _random_event(rng, 2000 + i) | lengths | edit_fields,
                BUSY_HOURS[0] + timedelta(days=2, seconds=i),
            )
        )
    rows = {}
    for index, (event, event_time) in enumerate(events):
        stored_time = event_time + timedelta(hours=_maybe_edge_case(rng, 0, [2, -5]))
        key = (
            event["wiki"],
            event_time,
            _maybe_edge_case(rng, f"id{index}", ["shared", "\U0001f600", "～"]),
        )
        rows[key] = dict(zip(("wiki", "timestamp_event", "source_event_id"), key)) | {
            "event_date": stored_time.date(),
            "event_hour": stored_time.hour,
            "title": event["title"],
            "user_name": event["user"],
            "change_type": event["type"],
            "bot": _maybe_edge_case(rng, bool(event.get("bot")), [None]),
            "server_name": event["server_name"],
            "comment": _maybe_edge_case(rng, event["comment"], COMMENTS),
            "raw_json": (
                _maybe_edge_case(rng, _maybe_corrupt(rng, json.dumps(event)), [None])
                if index < 1200
                else json.dumps(event)
            ),
        }
    return list(rows.values())


def _generate_payloads(
    rng: random.Random, count: int, existing_rows: list[dict]
) -> list[str]:
    hot_event = _random_event(rng, -1) | {"meta": {"id": "hot"}, "wiki": "qumawiki"}
    edge_case_fields = [
        {"timestamp": value}
        for value in (ABSENT, " +12 ", "1.5", "12\n", -1.9, True, 1e30, 10**12, [1])
    ]
    edge_case_fields += [{"wiki": value} for value in (ABSENT, None, 0, 7, " ")] + [
        {"title": 7},
        {"user": False},
    ]
    events = [hot_event]
    for index in range(count):
        event = _random_event(rng, 5000 + index)
        if existing_rows and rng.random() < 0.2:
            row = rng.choice(existing_rows)
            event |= {
                "wiki": row["wiki"],
                "timestamp": _epoch_second(row["timestamp_event"]),
            }
            event |= {"meta": {"id": row["source_event_id"]}}
        event = rng.choice(
            [event, event, event, hot_event, hot_event, rng.choice(events)]
        )
        correction = _maybe_edge_case(
            rng,
            {},
            [{"type": "new"}, {"type": None}, {"bot": True}, {"title": None}],
            0.3,
        )
        events.append(
            drop_absent_fields(
                event | correction | _maybe_edge_case(rng, {}, edge_case_fields)
            )
        )
    json_options = [
        {},
        {"sort_keys": True},
        {"ensure_ascii": False, "separators": (",", ":")},
    ]
    return [
        _maybe_corrupt(rng, json.dumps(event, **rng.choice(json_options)))
        for event in events
    ]


def _generate_messages(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    first_received_at = datetime(2024, 3, 13, 20, tzinfo=UTC)
    return [
        {
            "msg_offset": index**3 - 1000,
            "msg_partition": 0,
            "received_at": first_received_at
            + timedelta(minutes=index + rng.uniform(-20, 20)),
            "msg_value": _maybe_edge_case(
                rng, payload.encode(), [None, b"{\xff}", b'"\xed\xa0\x80"'], 0.02
            ),
        }
        for index, payload in enumerate(_generate_payloads(rng, 900, raw_rows))
    ]


def _generate_captures(rng: random.Random) -> list[dict]:
    def make_sse_frame(payload: str) -> str:
        header = rng.choice(
            ["event: message\nid: 1\n", "id:2\nid:  3\n", ": note\n", "ID: 4\n", ""]
        )
        data = _maybe_edge_case(
            rng, payload, [payload.replace("{", "{\ndata: ", 1)], 0.2
        )
        terminator = _maybe_edge_case(
            rng, "\n\n", ["\n\n\n", "\n\nretry: 5\n\n", "\n\ndata\n\n", "\n \n\n"], 0.3
        )
        return header + rng.choice(["data: ", "data:"]) + data + terminator

    frames = [
        make_sse_frame(payload.replace("Intro", "In\N{LINE SEPARATOR}tro"))
        for payload in _generate_payloads(rng, 600, [])
    ]
    bodies = ["".join(frames[:250]), None, "", "<html>\n\n</html>"]
    for start in range(250, len(frames), 30):
        body = "".join(frames[start : start + 30]).replace(
            "\n", rng.choice(["\n", "\r\n", "\r"])
        )
        bodies.append(body[: -rng.choice([1, 2, 40])])
    rng.shuffle(bodies)
    return [
        {"capture_id": n * 2**58 - 5, "opened_at": EPOCH, "body": body}
        for n, body in enumerate(bodies)
    ]


def _generate_legacy_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = {}
    for index in range(400):
        source_row = rng.choice(raw_rows[:150])
        legacy_id = _maybe_edge_case(
            rng, f"legacy{index}", [source_row["source_event_id"]]
        )
        event_time = source_row["timestamp_event"] + timedelta(
            seconds=rng.choice([0, 0.25, 0.999, 1])
        )
        overrides = _maybe_edge_case(
            rng,
            {},
            [{"wiki": None}, {"timestamp_event": None}, {"title": "Other"}],
            0.3,
        )
        rows[legacy_id] = (
            source_row
            | {
                "id": legacy_id,
                "type": source_row["change_type"],
                "timestamp_event": event_time,
            }
            | overrides
        )
    return list(rows.values())


def _generate_hourly_counts(rng: random.Random) -> list[dict]:
    return [
        {
            "event_date": date(2024, 2, 27),
            "wiki": wiki,
            "event_hour": hour,
            "change_type": change_type,
        }
        | {
            "total_events": rng.choice([1, 1, 2, None]),
            "bot_events": rng.choice([0, 0, 1, None]),
        }
        for wiki in sorted(set(WIKIS))
        for hour in (2, 23)
        for change_type in ("edit", "new", "log", "", "Edit")
    ]


def _generate_reviews(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    unmatched_keys = [
        {"wiki": None},
        {"source_event_id": "unknown"},
        {"timestamp_event": None},
    ]
    return [
        rng.choice(raw_rows)
        | {"is_vandalism": rng.choice([True, False, False, None])}
        | _maybe_edge_case(rng, {}, unmatched_keys)
        for _ in range(600)
    ]

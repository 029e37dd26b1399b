"""Tests comparing strict parsing and canonical JSON with Python's json module. All malformed input is synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changewell.functions.json_values import EVENT, canonical_json, parse_json_strictly
from tests.builders import make_df

hypothesis_settings = settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

# Restrict keys to below U+D800, where UTF-16 code unit order matches code point order.
keys = st.text(st.characters(max_codepoint=0xD7FF), max_size=4)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
values = st.recursive(
    scalars,
    lambda children: st.lists(children) | st.dictionaries(keys, children),
    max_leaves=8,
)
objects = st.dictionaries(keys, values, max_size=5)
json_fragments = st.sampled_from(
    [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        " ",
        '"a"',
        "'a'",
        "1",
        "0",
        "-",
        ".",
        "null",
        '{"a":1}',
    ]
)


def evaluate(spark, texts, column):
    parsed_df = parse_json_strictly(
        make_df(spark, [(text,) for text in texts], text="string"), "text"
    )
    return [row[0] for row in parsed_df.select(column).collect()]


def is_valid_python_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


@hypothesis_settings
@given(
    st.lists(
        st.lists(json_fragments, max_size=5).map("".join), min_size=60, max_size=60
    )
)
def test_accepts_same_inputs_as_strict_parser(spark, texts):
    assert evaluate(spark, texts, ~EVENT.is_absent()) == [
        is_valid_python_json(text) for text in texts
    ]


def test_rejects_nonstandard_json_extensions(spark):
    texts = [
        '{"a":NaN}',
        '{"a":Infinity}',
        '{"a":1 /* c */}',
        '{"a":"\t"}',
        '\N{BOM}{"a":1}',
        '{"a":1}\0',
        None,
    ]
    assert all(evaluate(spark, texts, EVENT.is_absent()))


@hypothesis_settings
@given(st.lists(objects, min_size=15, max_size=15))
def test_canonical_json_is_compact_with_sorted_keys(spark, events):
    indented_json = [json.dumps(event, indent=1) for event in events]
    expected = [
        json.dumps(event, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for event in events
    ]
    assert evaluate(spark, indented_json, canonical_json(F.col("text"))) == expected


@pytest.mark.parametrize(
    "number", ["1.0", "1.50", "-0.0", "1e-07", "1E400", "9" * 45, "0." + "1" * 45]
)
def test_canonical_json_preserves_number_literals(spark, number):
    text = f'{{"z": "1.0 \\" 2", "a": ["x", {number}]}}'
    assert evaluate(spark, [text], canonical_json(F.col("text"))) == [
        f'{{"a":["x",{number}],"z":"1.0 \\" 2"}}'
    ]


def test_canonical_json_preserves_integer_negative_zero(spark):
    texts = ['{"a":-0}', '{"a":-0,"b":1}', '{"a":[-0]}', '{"a":-0\n}']
    assert evaluate(spark, texts, canonical_json(F.col("text"))) == [
        text.replace("\n", "") for text in texts
    ]


def test_canonical_json_distinguishes_control_escapes_from_literal_text(spark):
    event = {"a": "".join(map(chr, range(32))) + r" \u001F \\u000B " + "\\\x1e"}
    assert evaluate(spark, [json.dumps(event)], canonical_json(F.col("text"))) == [
        json.dumps(event).replace(": ", ":")
    ]


def test_canonical_json_handles_very_long_strings(spark):
    event = {"comment": 'é "quoted" ' * 50_000, "ratio": 1.0}
    expected = json.dumps(event, separators=(",", ":"), ensure_ascii=False)
    assert evaluate(spark, [json.dumps(event)], canonical_json(F.col("text"))) == [
        expected
    ]


def test_duplicate_keys_keep_last_value_without_merging(spark):
    text = '{"a": {"x": 1}, "a": {"y": 2}}'
    assert evaluate(spark, [text], canonical_json(F.col("text"))) == ['{"a":{"y":2}}']


@hypothesis_settings
@given(st.lists(values, min_size=20, max_size=20))
def test_is_truthy_matches_python_truthiness(spark, fields):
    texts = [json.dumps({"a": field}) for field in fields]
    assert evaluate(spark, texts, EVENT["a"].is_truthy()) == [
        bool(field) for field in fields
    ]


def test_integer_accepts_only_int64_literals(spark):
    expected_by_literal = {
        "7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "7e0": None,
        '"7"': None,
        "true": None,
    }
    texts = [f'{{"a":{literal}}}' for literal in expected_by_literal]
    assert evaluate(spark, texts, EVENT["a"].integer()) == list(
        expected_by_literal.values()
    )

"""Fallback parser for the rare valid JSON that Spark's parser can't handle.

This covers JSON with hundreds of nesting levels, a very long number, key or string, or a lone surrogate. Recursion
is bounded regardless of the input, so deep nesting can't overflow the stack.
"""

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa

PARSE_RESULT_TYPE = pa.struct(
    {
        "stand_in": pa.string(),
        "canonical": pa.string(),
        "spellings": pa.map_(pa.string(), pa.string()),
    }
)
FIELD_LIST_TYPE = pa.list_(
    pa.struct({"field_path": pa.string(), "json_type": pa.string()})
)

_TOKEN = re.compile(
    r'[ \t\n\r]*+(?:(?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<literal>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|(?P<sign>[][{}:,])|(?P<end>\Z))"
)
_VALUE_START_TOKENS = ("text", "literal", "{", "[")
_SURROGATE = re.compile(r"[\ud800-\udfff]")

# Maximum object depth, key or string length, and number length that a placeholder preserves unchanged.
_KEPT_DEPTH = 8
_KEPT_CHARS = 10_000
_KEPT_DIGITS = 38


class _Literal(str):
    """A JSON token that is serialised verbatim: a number, true, false, null or punctuation."""


def read_all(texts: pa.Array) -> pa.Array:
    """Parse each string into a :data:`PARSE_RESULT_TYPE` struct, or null if it is null or not strict JSON.

    ``stand_in`` is placeholder JSON that Spark can parse, with the same field types and truthiness as the input.
    ``spellings`` maps the path of each shortened string or number to its full text.
    """
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), PARSE_RESULT_TYPE)
    return pa.array(
        [_parse_oversized_event(text) if text else None for text in texts.to_pylist()],
        PARSE_RESULT_TYPE,
    )


def fields_of_all(objects: pa.Array) -> pa.Array:
    """Return the dotted path and type of every field in each JSON object, including nested objects."""
    return pa.array(
        [list(_iter_fields(_parse(text)[0])) for text in objects.to_pylist()],
        FIELD_LIST_TYPE,
    )


def _parse_oversized_event(text: str) -> dict | None:
    if not (values := _parse(text)):
        return None
    full_values: dict[str, str] = {}
    placeholder = _build_placeholder(values[0], "", _KEPT_DEPTH, full_values)
    return {
        "stand_in": _serialise(placeholder),
        "canonical": _serialise(values[0]),
        "spellings": list(full_values.items()),
    }


def _parse(text: str) -> list:
    """Return the parsed value in a single-element list, or an empty list if the input is not strict JSON."""
    root: list = []
    stack = [root]
    expected = _VALUE_START_TOKENS
    key = None
    position = 0
    while token := _TOKEN.match(text, position):
        kind = token["sign"] or token.lastgroup
        position = token.end()
        if kind not in expected:
            break
        if kind == "end":
            return root
        if kind == ",":
            expected = ("text",) if isinstance(stack[-1], dict) else _VALUE_START_TOKENS
        elif kind == ":":
            expected = _VALUE_START_TOKENS
        elif kind == "text" and "literal" not in expected:
            key, expected = json.loads(token["text"]), (":",)
        elif kind in ("}", "]"):
            stack.pop()
            expected = _expected_tokens_after_value(stack)
        else:
            value = _value_from_token(token)
            if isinstance(stack[-1], dict):
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if token["sign"]:
                stack.append(value)
            expected = {"{": ("text", "}"), "[": (*_VALUE_START_TOKENS, "]")}.get(
                kind
            ) or _expected_tokens_after_value(stack)
    return []


def _value_from_token(token: re.Match) -> object:
    if token["sign"]:
        return {} if token["sign"] == "{" else []
    return json.loads(token["text"]) if token["text"] else _Literal(token["literal"])


def _expected_tokens_after_value(stack: list) -> tuple[str, ...]:
    if len(stack) == 1:
        return ("end",)
    return (",", "}") if isinstance(stack[-1], dict) else (",", "]")


def _serialise(value: object) -> str:
    """Serialise to compact JSON using Spark's key order. Lone surrogates stay escaped."""
    parts, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, str):
            parts.append(
                value
                if isinstance(value, _Literal)
                else json.dumps(value, ensure_ascii=False)
            )
            continue
        if isinstance(value, dict):
            keys = sorted(
                value, key=lambda key: key.encode("utf-16-be", "surrogatepass")
            )
            brackets = "{}"
            inner = [
                part
                for key in keys
                for part in (_Literal(","), key, _Literal(":"), value[key])
            ]
        else:
            brackets = "[]"
            inner = [part for item in value for part in (_Literal(","), item)]
        stack += [_Literal(brackets[1]), *reversed(inner[1:]), _Literal(brackets[0])]
    return "".join(parts).encode("utf-8", "backslashreplace").decode()


def _build_placeholder(
    value: object, path: str, remaining_depth: int, full_values: dict[str, str]
) -> object:
    if isinstance(value, dict) and remaining_depth:
        members = (
            (
                _replace_surrogates(key) if len(key) <= _KEPT_CHARS else _digest(key),
                item,
            )
            for key, item in value.items()
        )
        return {
            key: _build_placeholder(
                item, f'{path}["{key}"]', remaining_depth - 1, full_values
            )
            for key, item in members
        }
    if isinstance(value, dict):
        return value and {"": _digest(value)}
    if isinstance(value, list):
        return value and [_digest(value)]
    is_number = isinstance(value, _Literal)
    if len(value) <= (_KEPT_DIGITS if is_number else _KEPT_CHARS):
        return value if is_number else _replace_surrogates(value)
    full_values[path] = _replace_surrogates(value)
    return (
        _Literal(repr(float(value)).replace("inf", "1e999"))
        if is_number
        else full_values[path][:_KEPT_CHARS]
    )


def _iter_fields(event: dict) -> Iterator[tuple[str, str]]:
    stack = [("", event)]
    while stack:
        prefix, members = stack.pop()
        for key, value in members.items():
            path = prefix + _replace_surrogates(key)
            if isinstance(value, _Literal):
                yield path, {"true": "boolean", "false": "boolean", "null": "null"}.get(
                    value, "number"
                )
            else:
                yield path, {dict: "object", list: "array", str: "string"}[type(value)]
            if isinstance(value, dict):
                stack.append((f"{path}.", value))


def _replace_surrogates(text: str) -> str:
    return _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


def _digest(value: object) -> str:
    return hashlib.sha256(_serialise(value).encode()).hexdigest()

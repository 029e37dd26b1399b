"""Strict JSON parsing and typed access to the parsed event.

Events have no fixed schema: any field may be missing, null or of an unexpected type. They are therefore parsed
to Spark's ``VARIANT``, and every accessor checks the JSON type instead of casting.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changewell.functions import oversized_json as fallback
from changewell.workers import prepare_workers

PARSED_COLUMN = "parsed_json"
_OVERSIZED_RESULT_COLUMN = "oversized_reading"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# Spark's string representations of the falsy values other than null and "": false, zero and empty containers.
_FALSY_LITERALS = ("false", "0", "0.0", "-0.0", "[]", "{}")

# Spark traverses parsed values recursively, so one event nested much deeper than this could crash its executor.
_MAX_SAFE_DEPTH = 256

# Spark's parser rejects longer keys, far longer strings, and numbers over 1000 digits (integer + fraction + exponent).
_MAX_KEY_LENGTH = 50_000
_LONG_DIGIT_RUN = r"(?<!\d)\d{333}"

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# Group 1 captures everything before the next number outside a string literal; group 2 captures that number.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING_LITERAL})*+)([\d-][\d.eE+-]*+)'

# Matches all but the last digit of a control character escape, unless the backslash is itself escaped.
_CONTROL_ESCAPE_START = r"(?<!\\)((?:\\\\)*+\\u00[01])"


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimiser inlines a projected expression into every filter that references it. It can't do that
    through a generator, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def parse_json_strictly(df: DataFrame, text_column: str) -> DataFrame:
    """Parse a JSON string column so that its fields can be accessed through :data:`EVENT`.

    The event is absent unless the input is exactly one strict JSON value. Duplicate keys resolve to the last value;
    this enables ``spark.sql.variant.allowDuplicateKeys`` on the session. There is no size or depth limit: only inputs
    that Spark's parser can't handle fall back to Python, which returns a placeholder that Spark can parse. Lone
    surrogates, which UTF-8 can't encode, are replaced with U+FFFD.

    Spark's parser stops after the first value and ignores trailing content. To detect that without a second
    parse, the input is parsed as ``[text, checksum of text]``: the checksum is the second element only if the
    input contained exactly one value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    prepare_workers(df.sparkSession)
    text = F.col(text_column)
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(PARSED_COLUMN, "$[1]", "bigint").eqNullSafe(
        checksum
    )
    may_exceed_limits = (F.octet_length(text) > _MAX_KEY_LENGTH) | text.rlike(
        _LONG_DIGIT_RUN
    )
    is_oversized = (
        (F.col(PARSED_COLUMN).isNull() & may_exceed_limits)
        | _is_too_deep(text)
        | _has_lone_surrogate(text)
    )
    placeholder = F.try_parse_json(
        F.concat(F.lit("["), F.col(_OVERSIZED_RESULT_COLUMN)["stand_in"], F.lit("]"))
    )
    parsed_df = (
        df.withColumn(PARSED_COLUMN, F.try_parse_json(wrapped))
        .withColumns(
            {
                "_oversized": F.when(is_oversized, text),
                PARSED_COLUMN: F.when(is_single_value, F.col(PARSED_COLUMN)),
            }
        )
        .withColumn(
            _OVERSIZED_RESULT_COLUMN,
            F.arrow_udf(fallback.read_all, from_arrow_type(fallback.PARSE_RESULT_TYPE))(
                "_oversized"
            ),
        )
    )
    value = F.when(F.col("_oversized").isNull(), F.col(PARSED_COLUMN)).otherwise(
        placeholder
    )
    return with_column_once(parsed_df, PARSED_COLUMN, value).drop("_oversized")


def oversized_json() -> Column:
    """Return the canonical JSON of an event handled by the fallback parser, or null for other events."""
    return F.col(_OVERSIZED_RESULT_COLUMN)["canonical"]


def extract_fields(json_object: Column) -> Column:
    """Return the path and type of every field in an oversized event's JSON, at any depth."""
    return F.arrow_udf(
        fallback.fields_of_all, from_arrow_type(fallback.FIELD_LIST_TYPE)
    )(json_object)


def _is_too_deep(text: Column) -> Column:
    # Cheap checks rule out nearly all inputs first. Without arrays, each nesting level takes at least five bytes.
    is_long_enough = (F.octet_length(text) > 5 * _MAX_SAFE_DEPTH) | text.contains("[")
    has_enough_brackets = (
        F.size(F.split(text, r"\{")) + F.size(F.split(text, r"\[")) > _MAX_SAFE_DEPTH
    )
    brackets = F.translate(
        F.regexp_replace(text, rf"{_STRING_LITERAL}|[^\[\]{{}}]", ""), "[{]}", "<<>>"
    )
    safe_depth_pattern = (
        r"\A" + "(?:<" * _MAX_SAFE_DEPTH + ">)*+" * _MAX_SAFE_DEPTH + r"\z"
    )
    return is_long_enough & has_enough_brackets & ~brackets.rlike(safe_depth_pattern)


def _has_lone_surrogate(text: Column) -> Column:
    may_have_surrogate = text.contains(r"\u") & (
        text.contains(r"\ud") | text.contains(r"\uD")
    )
    escaped_backslash_or_pair = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F].."
    return may_have_surrogate & F.regexp_replace(
        text, escaped_backslash_or_pair, " "
    ).rlike(r"\\u[dD][89a-fA-F]")


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into the parsed event. Index it to access nested fields, as in ``EVENT["meta"]["id"].text()``."""

    path: str

    def __getitem__(self, key: str) -> "JsonValue":
        return JsonValue(f'{self.path}["{key}"]')

    @cache
    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's lenient rules, returning null on failure."""
        return F.try_variant_get(PARSED_COLUMN, f"$[0]{self.path}", data_type)

    @cache
    def as_string(self) -> Column:
        """Return strings untruncated, and other non-null values in Spark's string representation."""
        return F.coalesce(
            F.col(_OVERSIZED_RESULT_COLUMN)["spellings"][self.path], self.cast("string")
        )

    def as_exact_string(self, text: Column) -> Column:
        """Like :meth:`as_string`, but numbers that Spark would round keep their literal from the source ``text``."""
        tagged = F.try_variant_get(
            F.try_parse_json(_tag_numbers(text)), f"${self.path}", "string"
        )
        is_rounded = (self._type() == "DOUBLE") & F.col(
            _OVERSIZED_RESULT_COLUMN
        ).isNull()
        return F.when(is_rounded, F.substring_index(tagged, ":", -1)).otherwise(
            self.as_string()
        )

    def is_absent(self) -> Column:
        """Check whether the value is missing. A JSON null counts as present."""
        return self.cast("variant").isNull()

    def is_object(self) -> Column:
        # Only an object casts to a struct, and attempting the cast is much cheaper than inferring its schema.
        return self.cast("struct<unused: int>").isNotNull()

    def is_text(self) -> Column:
        return self._type().eqNullSafe("STRING")

    def is_text_or_missing(self) -> Column:
        return F.coalesce(self._type().isin("STRING", "VOID"), F.lit(True))

    @cache
    def is_truthy(self) -> Column:
        """Return false for a missing value, null, false, zero, "", [] and {}. The string "false" is truthy."""
        string_value = self.cast("string")
        is_falsy = (
            string_value.isNull()
            | (string_value == "")
            | (string_value.isin(*_FALSY_LITERALS) & ~self.is_text())
        )
        return ~is_falsy

    def text(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return F.when(self.is_text(), self.as_string())

    def integer(self) -> Column:
        """Return the value if it is a JSON integer (no fraction or exponent) that fits in 64 bits, otherwise null."""
        return F.when(self._type() == "BIGINT", self.cast("bigint"))

    def integer_between(self, min_value: int, max_value: int) -> Column:
        number = self.cast("bigint")
        return F.when(
            (self._type() == "BIGINT") & number.between(min_value, max_value), number
        )

    @cache
    def _type(self) -> Column:
        return F.schema_of_variant(self.cast("variant"))


EVENT = JsonValue("")


def canonical_json(text: Column) -> Column:
    """Serialise the parsed event as compact JSON with recursively sorted keys and minimal escaping.

    Numbers keep their literals from the source ``text``, and escapes use lowercase hex digits. Spark's
    writer differs on both points, so the few events that could be affected take a slower path.
    """

    def may_contain_non_integers(schema: Column) -> Column:
        return (
            schema.contains("DECIMAL")
            | schema.contains("DOUBLE")
            | schema.contains("VARIANT")
        )

    # Wrap the schema in an array so that it is inferred once rather than for each check.
    may_have_non_integer = F.exists(
        F.array(F.schema_of_variant(EVENT.cast("variant"))), may_contain_non_integers
    )
    may_have_control_escape = text.contains(r"\u000") | text.contains(r"\u001")
    # The map preserves the variant's sorted keys, and Spark serialises it a third faster than the variant itself.
    spark_json = F.to_json(EVENT.cast("map<string, variant>"))
    needs_slow_path = (
        may_have_non_integer | may_have_control_escape | text.rlike(r"-0[\s,\]}]")
    )
    return F.coalesce(
        oversized_json(),
        F.when(needs_slow_path, _canonical_json_preserving_numbers(text)).otherwise(
            spark_json
        ),
    )


def _number_tag(text: Column) -> Column:
    return F.concat(F.lit("number"), F.hex(F.xxhash64(text)), F.lit(":"))


def _tag_numbers(text: Column) -> Column:
    """Replace each JSON number with a string containing a tag followed by the original literal."""
    return F.regexp_replace(
        text,
        F.lit(_NEXT_NUMBER),
        F.concat(F.lit('$1"'), _number_tag(text), F.lit('$2"')),
    )


def _canonical_json_preserving_numbers(text: Column) -> Column:
    """Build canonical JSON, preserving numbers by round-tripping them through the parser as tagged strings."""
    tagged_number_pattern = F.concat(F.lit('"'), _number_tag(text), F.lit('([^"]*)"'))
    serialised = F.regexp_replace(
        F.to_json(F.try_parse_json(_tag_numbers(text))),
        tagged_number_pattern,
        F.lit("$1"),
    )
    for digit in "ABCDEF":
        serialised = F.regexp_replace(
            serialised, _CONTROL_ESCAPE_START + digit, f"$1{digit.lower()}"
        )
    return serialised

"""JSON parsing with strict syntax validation and lenient type coercion."""

import secrets
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from clickledger.schemas import DOUBLE, STRING, TIMESTAMP, schema_of

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A[+-]?+(\d++\.?+\d*+|\.\d++)([eE][+-]?+\d++)?+\z"
_TIMESTAMP_PATTERN = r"\A\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d++)?+\z"
_MILLIS_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+")'
_NUMBER_TOKEN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NORMALIZED_NUMBER_PATTERN = r'\A(?:-?+\d++\.\d++(?:E-?+\d++)?+|0|"?+-?+Infinity"?+)\z'
_ESCAPED_KEY_PATTERN = r"\w*+(?:\\u\w++)++"

# Randomized to avoid collisions with message content.
_END_SENTINEL = secrets.token_hex(8)


def parse_object(
    text: Column,
    fields: Iterable[str] | None = None,
    verbatim_fields: Sequence[str] = (),
) -> Column:
    """Parse ``text`` in a single-row generator, yielding null unless it is one JSON object.

    The result is a struct of ``fields``, or a map if ``fields`` is None; all values are strings.
    ``from_json`` ignores trailing content, so the text is wrapped in an array whose second
    element must be a sentinel. Using a generator stops the optimizer from inlining the parse
    into every filter on its fields, so each message is parsed once.

    Spark's parser normalizes numbers: ``1.50`` to "1.5" and ``0.0001`` to "1.0E-4". In the rare
    case that this may affect ``verbatim_fields``, the message is reparsed with their values quoted.
    """
    map_type = MapType(STRING, STRING)
    schema = (
        map_type
        if fields is None
        else schema_of(**dict.fromkeys([*fields, "_end"], STRING))
    )

    def parse(acc: Column, is_reparse: Column) -> Column:
        maybe_normalized = (
            F.get(acc, 0)[name].rlike(_NORMALIZED_NUMBER_PATTERN)
            for name in verbatim_fields
        )
        source = F.when(is_reparse, _quote_numbers(text, verbatim_fields)).otherwise(
            text
        )
        wrapped = F.concat(F.lit("["), source, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
        parsed = F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
        return F.when(reduce(or_, maybe_normalized, ~is_reparse), parsed).otherwise(acc)

    def extract_object(parsed: Column) -> Column:
        return F.array(
            F.when(F.get(parsed, 1)["_end"] == _END_SENTINEL, F.get(parsed, 0))
        )

    initial_value = F.lit(None).cast(ArrayType(schema))
    return F.explode(
        F.aggregate(F.lit([False, True]), initial_value, parse, extract_object)
    )


def may_have_field(text: Column, name: str) -> Column:
    """Cheaply prefilter unparsed JSON for the ASCII key ``name``, with no false negatives."""
    return text.contains(f'"{name}"') | text.contains("\\u00")


def cast_json_value(text: Column, dtype: DataType, time_separator: str) -> Column:
    """Cast the text of a JSON value to ``dtype``, returning null on failure.

    Quoted numbers are accepted, and integer types reject a nonzero fractional part. Timestamps
    must have no zone suffix; they are parsed as UTC and truncated to milliseconds.
    """
    if dtype == STRING:
        return text
    if dtype == TIMESTAMP:
        utc_text = F.concat(F.substring(text, 1, _MILLIS_TIMESTAMP_LENGTH), F.lit("Z"))
        return F.when(
            text.rlike(_TIMESTAMP_PATTERN.format(separator=time_separator)),
            utc_text.try_cast(dtype),
        )
    number = text.try_cast(DOUBLE)
    if dtype != DOUBLE:
        number = F.coalesce(
            text.try_cast(dtype), F.when(number % 1 == 0, number.try_cast(dtype))
        )
    return F.when(text.rlike(_NUMBER_PATTERN), number)


def with_json_fields(
    df: DataFrame,
    column: str,
    fields: Mapping[str, DataType],
    time_separator: str = "T",
) -> DataFrame:
    """Add ``is_object`` and the typed top-level ``fields`` of the JSON text in ``column``.

    Each field is parsed as a string and cast independently, so one bad value does not affect
    the rest of the row. No rows are dropped.
    """
    parsed = F.col("_parsed")
    typed_columns = {
        name: cast_json_value(parsed[name], dtype, time_separator)
        for name, dtype in fields.items()
    }
    string_fields = [name for name, dtype in fields.items() if dtype == STRING]
    return (
        df.withColumn("_parsed", parse_object(F.col(column), fields, string_fields))
        .withColumns({"is_object": parsed.isNotNull(), **typed_columns})
        .drop("_parsed")
    )


def explode_field_kinds(df: DataFrame, column: str) -> DataFrame:
    """Explode the JSON object in ``column`` into one ``field_name, json_kind`` row per key.

    Parsing values as strings makes ``"3"`` and ``3`` indistinguishable, so every string token is
    first prefixed with ``s``. The first character of a value then identifies its JSON type. For
    duplicate keys, the last value is used.
    """
    prefixed_json = F.regexp_replace(column, _STRING_TOKEN, '"s$1')
    keys = F.map_keys("_parsed")
    reversed_entries = F.reverse(F.map_entries("_parsed"))
    unique_entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), reversed_entries
    ).otherwise(
        F.filter(
            reversed_entries,
            lambda e, i: F.array_position(F.reverse(keys), e["key"]) == i + 1,
        )
    )
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    passthrough_columns = [name for name in df.columns if name != column]
    return (
        df.select(*passthrough_columns, parse_object(prefixed_json).alias("_parsed"))
        .select(*passthrough_columns, F.inline(unique_entries).alias("_key", "_value"))
        .select(
            *passthrough_columns,
            F.substr("_key", F.lit(2)).alias("field_name"),
            json_type.alias("json_kind"),
        )
    )


def to_json_object(fields: tuple[str, ...], time_format: str) -> Column:
    """Serialize ``fields`` to a JSON object with explicit nulls and UTC timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": time_format,
        "timeZone": "UTC",
    }
    return F.to_json(F.struct(*fields), options)


def _quote_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Quote the numeric values of ``fields`` in the JSON ``text``.

    String contents are unaffected, because a key's closing quote would be escaped inside a string.
    """
    key_pattern = "|".join([*fields, _ESCAPED_KEY_PATTERN])
    return F.regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)({_NUMBER_TOKEN})', '$1"$2"'
    )

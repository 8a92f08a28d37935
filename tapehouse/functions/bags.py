"""Helpers for parsing property bags: schemaless JSON objects stored as strings.

Only top-level keys are read, dots in keys are literal, and duplicate keys resolve to the last
value. A value is numeric if it is a finite JSON number or true/false (1/0); "12.5" is not.
"""

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tapehouse.functions.evaluation import extract_first_match, let

EMPTY_JSON_OBJECT = "{}"

_PLAIN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_. ]*")
_PLAIN_SCALAR = r'(-?\d{1,30}(?:\.\d+)?|"[^"]*")'

# Most input bags hold only decimals and simple strings, so a regex check is faster than parsing.
_SIMPLE_STRING = r'"[ !#-\[\]-~]*+"'
_SIMPLE_MEMBER = (
    rf"{_SIMPLE_STRING}: ?(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?|{_SIMPLE_STRING})"
)
_SIMPLE_JSON_OBJECT = rf"^\{{(?:{_SIMPLE_MEMBER}(?:, ?{_SIMPLE_MEMBER})*+)?\}}\z"

_NON_DECIMAL_VALUE = r":(?! ?-?[\d.]{1,40}+[,}])"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Tokenizes arbitrary text into JSON strings, number-like tokens, and the text between them.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\d-][\d.eE+-]*+|[^"\d-]++'
_MAY_OVERFLOW = r"\d(?:[eE]\+?\d{3,}+\s*+[,}\]]|\d{199})"

# Spark serializes a number that overflows a double as the string "Infinity". This sentinel
# round-trips exactly and replaces such numbers between parsing and serialization.
_OVERFLOW_SENTINEL = "9418273650192837465564738291056473821"
_OVERFLOW_LITERAL = "1e999"

# Above this many fields, parsing the JSON once is faster than one regex search per field.
_MAX_REGEX_FIELDS = 3


def parse_variant_map(bag: Column) -> Column:
    """Parse the top-level fields of a stored bag into a map of variants."""
    return try_variant_get(try_parse_json(bag), "$", "map<string,variant>")


def printed(bag: Column, key: str) -> Column:
    """Extract `key` from a stored bag as JSON text, or null if it is missing."""
    return _extract_field(bag, key, _PLAIN_SCALAR, to_json(parse_variant_map(bag)[key]))


def text(bag: Column, key: str) -> Column:
    """Extract `key` from a stored bag as an unescaped string; null if missing or not a string."""
    return _extract_field(bag, key, r'"([^"]*)"', as_text(parse_variant_map(bag)[key]))


def as_text(value: Column) -> Column:
    """Return a variant's unescaped string value, or null if it is not a string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(json_text: Column) -> Column:
    """Convert serialized JSON values to doubles, returning null for non-numeric values.

    Spark serializes overflowing numbers as quoted strings, so they also become null.
    """
    is_number = F.ascii(json_text).between(ord("-"), ord("9"))
    return (
        when(is_number, json_text.cast("double"))
        .when(json_text == "true", 1.0)
        .when(json_text == "false", 0.0)
    )


def with_number_map(df: DataFrame, bag_col: str, into: str) -> DataFrame:
    """Add all fields of a stored bag as a map of doubles, with null for non-numeric values."""
    # Parsing directly to doubles is faster than going through variants, but it can't skip
    # non-numeric values and doesn't deduplicate keys.
    fast_path = when(
        ~col(bag_col).rlike(_NON_DECIMAL_VALUE),
        from_json(bag_col, "map<string,double>"),
    )
    keys = map_keys("_direct")
    has_unique_keys = array_size(array_distinct(keys)) == array_size(keys)
    fallback = transform_values(
        parse_variant_map(col(bag_col)), lambda _, value: let(to_json(value), as_number)
    )
    return (
        df.withColumn("_direct", fast_path)
        .withColumn(into, when(has_unique_keys, col("_direct")).otherwise(fallback))
        .drop("_direct")
    )


def with_numeric_fields(df: DataFrame, bag_col: str, **fields: str) -> DataFrame:
    """For each `column=key`, add that bag field as a double, plus a `has_<column>` flag."""
    if len(fields) > _MAX_REGEX_FIELDS:
        numbers = col("_numbers")
        flags = {
            f"has_{column}": map_contains_key(numbers, fields[column])
            for column in fields
        }
        values = {column: numbers[key] for column, key in fields.items()}
        return (
            with_number_map(df, bag_col, "_numbers")
            .withColumns(flags | values)
            .drop("_numbers")
        )
    json_values = {column: printed(col(bag_col), key) for column, key in fields.items()}
    flags = {f"has_{column}": isnotnull(column) for column in fields}
    values = {column: as_number(col(column)) for column in fields}
    return df.withColumns(json_values).withColumns(flags | values)


def _extract_field(
    bag: Column, key: str, value_pattern: str, fallback: Column
) -> Column:
    """Extract a field by regex where possible, else use the equivalent parser-based `fallback`.

    JSON parsing dominates the cost of every series job, and matching a simple value directly in
    the text is several times faster. This is safe for bags without escapes or nested objects,
    where a quoted string followed by a colon can only be a top-level key.
    """
    if not _PLAIN_NAME.fullmatch(key):
        return fallback
    quoted_key = f'"{key}"'
    has_escapes = bag.contains("\\")
    is_flat = ~substr(bag, lit(2)).contains("{")
    after_last_key = substring_index(bag, quoted_key, -1)
    regex_value = extract_first_match(after_last_key, rf"^: ?{value_pattern}[,}}]")
    can_use_regex = ~has_escapes & is_flat
    return when(
        bag.contains(quoted_key) | has_escapes,
        coalesce(when(can_use_regex, regex_value), fallback),
    )


def shape(bag: Column) -> Column:
    """Replace simple numeric values in a stored bag with 0, preserving keys and types.

    Most points in a series share a shape, so grouping by it leaves few bags to parse.
    """
    # A quote after a letter or digit can only close a string, so this never matches inside one.
    return regexp_replace(bag, r'":(?<=\w":) ?-?[\d.]++', '":0')


def json_type(type_name: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name."""
    return (
        when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def count_numeric_fields(bag: Column) -> Column:
    """Count the fields of a stored bag that are JSON numbers, including non-finite ones."""
    types = transform(
        map_values(parse_variant_map(bag)), lambda value: schema_of_variant(value)
    )
    return size(F.filter(types, lambda type_name: json_type(type_name) == "number"))


def mask_overflowing_numbers(submitted: Column) -> Column:
    """Replace overflowing numbers in untrusted JSON with a sentinel; see `to_unmasked_json`."""

    def mask_overflow(number: Column) -> Column:
        value = number.cast("double")
        sentinel = when(value == math.inf, _OVERFLOW_SENTINEL).when(
            value == -math.inf, f"-{_OVERFLOW_SENTINEL}"
        )
        return sentinel.otherwise(number)

    masked = _map_numbers(submitted, mask_overflow)
    return when(submitted.rlike(_MAY_OVERFLOW), masked).otherwise(submitted)


def to_unmasked_json(value: Column) -> Column:
    """Serialize a variant to JSON, writing `mask_overflowing_numbers` sentinels as 1e999."""
    return replace(to_json(value), lit(_OVERFLOW_SENTINEL), lit(_OVERFLOW_LITERAL))


def canonical_json_key(submitted: Column) -> Column:
    """Build a key that compares valid JSON objects by value and any other input by exact text.

    Whitespace, escaping and key order are ignored at every depth, and numbers compare as doubles.
    """
    sorted_json = to_unmasked_json(try_parse_json(mask_overflowing_numbers(submitted)))
    canonical = _map_numbers(
        sorted_json, lambda number: (number.cast("double") + 0.0).cast("string")
    )
    return when(is_bag(submitted), concat(lit("="), canonical)).otherwise(
        concat(lit("?"), submitted)
    )


def _map_numbers(json_text: Column, func: Callable[[Column], Column]) -> Column:
    def map_token(token: Column) -> Column:
        return when(token.rlike(rf"^{_NUMBER}\z"), func(token)).otherwise(token)

    return array_join(
        transform(regexp_extract_all(json_text, lit(_TOKEN), 0), map_token), ""
    )


FieldGetter = Callable[[str, str], Column]


def parse_untrusted_json(
    submitted: Column, extract: Callable[[FieldGetter], Column]
) -> Column:
    """Return `extract(get)` if the entire input is exactly one JSON object, otherwise null.

    `get(key, type)` returns a field cast to that Spark type, or null. Spark's parser ignores
    anything after the first value, so the input is wrapped in an array ending in its own checksum.
    Finding the checksum at index 1 confirms that there was no trailing content.
    """
    checksum = xxhash64(submitted)
    wrapped = concat(lit("["), submitted, lit(","), checksum.cast("string"), lit("]"))

    def validate_and_extract(items: Column) -> Column:
        checksum_matches = try_variant_get(items, "$[1]", "bigint") == checksum
        is_object = try_variant_get(items, "$[0]", "struct<_:variant>").isNotNull()
        result = extract(
            lambda key, type_name: try_variant_get(items, f"$[0].{key}", type_name)
        )
        return when(checksum_matches & is_object, result)

    return let(try_parse_json(wrapped), validate_and_extract)


def is_bag(submitted: Column) -> Column:
    """Return whether untrusted text is exactly one JSON object. False for null."""
    is_parseable = parse_untrusted_json(submitted, lambda _: lit(True)).isNotNull()
    return when(submitted.rlike(_SIMPLE_JSON_OBJECT), True).otherwise(is_parseable)

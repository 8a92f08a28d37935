"""Test column expressions against Python's standard parsers. Malformed inputs are synthetic."""

import csv
import json
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, parse_json

from tapehouse.functions import bags, times
from tapehouse.functions.identity import record_id
from tapehouse.operators.series import explode_numeric_values
from tapehouse.schemas import OBSERVATIONS
from tests.building import day, frame, records


def evaluate(spark, column_fn, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    results = records(df.select("text", column_fn(F.col("text")).alias("result")))
    return {row["text"]: row["result"] for row in results}


def to_finite_float(value):
    return (
        float(value)
        if isinstance(value, int | float) and math.isfinite(value)
        else None
    )


@pytest.fixture(scope="module")
def tricky_bags() -> list[str]:
    """Generate adversarial JSON objects that break extraction based on text matching."""
    keys = ['"close"'] * 4 + [
        '"Close"',
        '"a.b"',
        '"axb"',
        r'"close"',
        r'"x\"close"',
        '""',
        '":"',
    ]
    values = [
        "1",
        "-2.50",
        "0",
        "3e2",
        "1e999",
        "9" * 40,
        "0.1234567890123456789",
        "true",
        "false",
    ]
    values += [
        "null",
        '"12.5"',
        '"close"',
        '"a,b}"',
        r'"\"close\":7,"',
        '":8,"',
        '["close",4]',
    ]
    values += ['{"close":6}', '{"a":1,"a":2}', '"é{"']
    rng = random.Random(3)

    def pad():
        return rng.choice([""] * 6 + [" ", "\n "])

    def make_member():
        return f"{pad()}{rng.choice(keys)}{pad()}:{pad()}{rng.choice(values)}{pad()}"

    bodies = (
        ",".join(make_member() for _ in range(rng.randrange(5))) for _ in range(4000)
    )
    return sorted({f"{pad()}{{{body}}}" for body in bodies})


@pytest.mark.parametrize("names", [["close"], ["close", "Close", "a.b", "", ":"]])
def test_numeric_fields_match_json_parser(spark, tricky_bags, names):
    df = frame(spark, "bag string", [(json_text,) for json_text in tricky_bags])
    columns = {f"c{i}": name for i, name in enumerate(names)}
    for row in records(bags.with_numeric_fields(df, "bag", **columns)):
        parsed = json.loads(row["bag"])
        for column, name in columns.items():
            assert row[column] == to_finite_float(parsed.get(name)), row["bag"]
            assert row[f"has_{column}"] == (name in parsed), row["bag"]


def test_string_fields_match_json_parser(spark, tricky_bags):
    for json_text, actual in evaluate(
        spark, lambda col: bags.text(col, "close"), tricky_bags
    ).items():
        value = json.loads(json_text).get("close")
        assert actual == (value if isinstance(value, str) else None), json_text


def test_exploded_numeric_values_match_json_parser(spark, tricky_bags):
    df = frame(
        spark,
        "bag string, indicators string",
        [(json_text, json_text) for json_text in tricky_bags],
    )
    expected = [
        (json_text, name, to_finite_float(value))
        for json_text in tricky_bags
        for name, value in json.loads(json_text).items()
        if to_finite_float(value) is not None
    ]
    assert sorted(
        tuple(row.values()) for row in records(explode_numeric_values(df))
    ) == sorted(expected)


def test_json_validation_requires_exactly_one_strict_object(spark):
    valid = ["{}", ' {"a":1}\n', '{"a":1,"a":{"b":1,"b":2}}']
    invalid = [
        None,
        "",
        "[]",
        "null",
        "1",
        '"{}"',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ['{"a":01}', "{} x", "{}{}", "{},{}", "{}]", "{},0]"]
    assert evaluate(spark, bags.is_bag, valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_json_validation_matches_parser_on_mutated_input(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = '{"a":10.5, "b": "x","c":-0}'
    mutations = {
        valid_json[:position] + replacement + valid_json[position + skip :]
        for position in range(len(valid_json) + 1)
        for replacement in ["", *'{}[]",:.-0e \\\n']
        for skip in (0, 1)
    }
    mutations.add(json.dumps({f"name{i}": i for i in range(20_000)}))
    assert evaluate(spark, bags.is_bag, mutations) == {
        text: is_json_object(text) for text in mutations
    }


def test_parses_json_timestamps(spark):
    expected = {
        '"2026-03-08"': datetime(2026, 3, 8),
        '"2026-03-08T02:30:00"': datetime(2026, 3, 8, 2, 30),
        '"2026-03-08 02:30:00.5Z"': datetime(2026, 3, 8, 2, 30, 0, 500_000),
        '"2026-03-08T08:00:00.000001+05:30"': datetime(2026, 3, 8, 2, 30, 0, 1),
        '"2025-12-31T23:30:00-00:30"': datetime(2026, 1, 1),
        "0": datetime(1970, 1, 1),
        "1767225600.0": datetime(2026, 1, 1),
        "20000000000": datetime(2603, 10, 11, 11, 33, 20),
    }
    invalid = [
        '"2026-7"',
        '"2026-02-29"',
        '"0000-01-01"',
        '"2026-01-01Z"',
        '"2026-01-01T10:00"',
    ]
    invalid += [
        '"2026-01-01T24:00:00"',
        '"2026-01-01T00:00:00.1234567"',
        '"2026-01-01\\n"',
    ]
    invalid += [
        '"2026-01-01T00:00:00+0530"',
        '"1767225600"',
        "-1",
        "1.5",
        "20000000001",
        "true",
    ]
    invalid += ["null", "[0]", "1e999"]
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate(spark, lambda col: times.parse_time(parse_json(col)), expected)
        == expected
    )


def test_instant_normalizes_all_input_formats_to_utc(spark):
    utc_plus_2 = timezone(timedelta(hours=2))
    representations = [
        date(2026, 1, 1),
        "2026-01-01T00:00:00Z",
        datetime(2026, 1, 1, 2, tzinfo=utc_plus_2),
    ]
    representations += [datetime(2026, 1, 1), datetime(2026, 1, 1, tzinfo=UTC)]
    [row] = records(
        spark.range(1).select(array(*map(times.instant, representations)).alias("all"))
    )
    assert set(row["all"]) == {day(0)}


def test_counts_weekdays_across_unix_epoch(spark):
    days = [date(1969, 12, 20) + timedelta(days=i) for i in range(30)]
    counts = evaluate(
        spark, lambda col: times.weekdays_before(col.cast("date")), map(str, days)
    )
    for earlier, later in zip(days, days[1:]):
        assert counts[str(later)] - counts[str(earlier)] == (earlier.weekday() < 5)


def test_record_ids_are_distinct_for_similar_natural_keys(spark):
    natural_keys = [
        (*ids, day(0)) for ids in [("a:1", "b"), ("a", "1:b"), ("a", "b"), ("b", "a")]
    ]
    natural_keys.append(("a", "b", day(0) + timedelta(microseconds=1)))
    df = frame(
        spark, "asset_id string, source_id string, ts timestamp_ntz", natural_keys * 2
    )
    assert df.select(record_id(OBSERVATIONS)).distinct().count() == len(natural_keys)

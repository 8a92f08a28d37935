"""Helpers for building small test inputs and collecting results."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapehouse import schemas
from tapehouse.scale.sizing import BLOCK_ROWS_SETTING

# Force large-table plans on tiny inputs: disable broadcasts and treat 13+ rows per group as skew.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BLOCK_ROWS_SETTING: "12",
}

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: float) -> datetime:
    """Return the timestamp `number` days after 2026-01-01."""
    return datetime(2026, 1, 1) + timedelta(days=number)


def make_arrow_table(ddl: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in columns])
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def frame(
    spark: SparkSession, ddl: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def point(asset_id: str, ts: datetime, indicators: Mapping | str, **overrides) -> dict:
    source_id = overrides.get("source_id", "feed")
    return {
        "record_id": f"{asset_id}/{source_id}/{ts}",
        "asset_id": asset_id,
        "source_id": source_id,
        "ts": ts,
        "indicators": (
            indicators if isinstance(indicators, str) else json.dumps(indicators)
        ),
        "quality": "{}",
        "provenance": "{}",
        "ingested_at": ts,
        "record_kind": schemas.OBSERVATION,
    } | overrides


def closes(spark: SparkSession, **series: Sequence) -> DataFrame:
    """Build observations with a daily close series per asset; `...` marks a point with no close."""
    rows = [
        point(asset_id, day(offset), {} if close is ... else {"close": close})
        for asset_id, values in series.items()
        for offset, close in enumerate(values)
    ]
    return frame(spark, schemas.OBSERVATIONS.ddl, rows[::-1])


def version(asset_id: str, valid_from: datetime, **overrides) -> dict:
    return {
        "record_id": f"{asset_id}/version/{valid_from}",
        "asset_id": asset_id,
        "symbol": asset_id.upper(),
        "name": f"{asset_id} Inc",
        "asset_class": "stock",
        "region": "US",
        "attributes": "{}",
        "valid_from": valid_from,
        "ingested_at": valid_from,
        "status": schemas.ACTIVE,
        "record_kind": schemas.VERSION,
    } | overrides


def make_availability_marker(
    asset_id: str, valid_from: datetime, reason: str | None = "delisted"
) -> dict:
    return {
        "record_id": f"{asset_id}/marker/{valid_from}",
        "asset_id": asset_id,
        "reason": reason,
        "valid_from": valid_from,
        "ingested_at": valid_from,
        "status": schemas.INACTIVE,
        "record_kind": schemas.MARKER,
    }


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key: str = "asset_id") -> dict:
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    columns = columns or df.columns
    return [
        tuple(row.values()) for row in records(df.orderBy(*columns).select(*columns))
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)

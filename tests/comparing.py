"""Helpers for comparing Spark results with DuckDB reference results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tapehouse import schemas

TABLES = (
    *schemas.RECORD_TABLES,
    *schemas.CHANNELS,
    *schemas.BACKUPS,
    schemas.PAYLOAD_SPOOLS,
    schemas.CATALOG_LOOKUPS,
    schemas.SERIES_REQUESTS,
)

_JSON_COLUMNS = {"attributes", "indicators", "quality", "provenance", "record"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables of an export."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing JSON by value."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and field.name not in _JSON_COLUMNS
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _values_match(column: str, actual, expected) -> bool:
    if actual == expected or actual is None or expected is None:
        return actual == expected
    if column in _JSON_COLUMNS:
        return _normalize_json(actual) == _normalize_json(expected)
    return isinstance(actual, float) and math.isclose(
        actual, expected, rel_tol=1e-8, abs_tol=1e-10
    )


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

"""Test backup restore and reconciliation. All data corruption is synthetic."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tapehouse.functions import bags
from tapehouse.loading import feed, restore
from tapehouse.plans import audits
from tapehouse.schemas import (
    BACKUPS,
    JSON_OBJECT_COLUMNS,
    OBSERVATIONS,
    POINT_KEY,
    POINT_FEED,
)
from tapehouse.sources.tables import read_table
from tests.building import day, frame, to_sorted_tuples


def normalize_value(column: str, value):
    if column not in JSON_OBJECT_COLUMNS or value is None:
        return value
    try:
        number_parsers = {
            "parse_int": lambda text: float(text) + 0,
            "parse_float": lambda t: float(t) + 0,
        }
        parsed = json.loads(value, parse_constant=int, **number_parsers)
    except ValueError:
        return value
    return (json.dumps(parsed, sort_keys=True),) if isinstance(parsed, dict) else value


def expected_differences(data_dir: str) -> list[tuple]:
    differences = []
    for backup in BACKUPS:
        rows_by_key = defaultdict(lambda: ([], []))
        for side, table in enumerate((backup.original, backup)):
            for row in pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist():
                key = tuple(row[column] for column in backup.identity)
                if None not in key and (side or row["ingested_at"] < day(90)):
                    rows_by_key[key][side].append(row)
        for source_rows, backup_rows in rows_by_key.values():
            changed_columns = {
                column
                for row in source_rows
                for backup_row in backup_rows
                for column in row
                if normalize_value(column, row[column])
                != normalize_value(column, backup_row[column])
            }
            checks = {
                "missing": not backup_rows,
                "extra": not source_rows,
                "changed": changed_columns,
            }
            checks["repeated"] = len(backup_rows) > 1
            if diff_type := next(filter(checks.get, checks), None):
                row = (source_rows or backup_rows)[0]
                ids = row.get("asset_id", ""), row.get("source_id", "")
                natural_key = (
                    *ids,
                    row.get("ts") or row["valid_from"],
                    row["record_kind"],
                )
                columns_csv = ",".join(sorted(changed_columns))
                differences.append(
                    (
                        backup.original.name,
                        *natural_key,
                        diff_type,
                        len(backup_rows),
                        columns_csv,
                    )
                )
    return sorted(differences)


@pytest.mark.parametrize("export", ["sample_dir", "odd_dir"])
def test_reconciliation_matches_row_by_row_comparison(request, spark, export):
    if export == "odd_dir":
        request.getfixturevalue("large_plans")
    data_dir = request.getfixturevalue(export)
    expected = expected_differences(data_dir)
    assert {row[5] for row in expected} == {"missing", "extra", "changed", "repeated"}
    assert to_sorted_tuples(audits.backup_reconciliation(spark, data_dir)) == expected


def test_json_objects_compare_by_value_recursively(spark):
    equal_pairs = [
        (
            '{"a":[1,{"y":-0.0,"x":1e999}]}',
            ' {"a":0,"\\u0061":[1.0e0,{"x":2e999,"y":0}]}\n',
        ),
        ('{"a":9007199254740993}', '{"a":9007199254740992}'),
        ("{'a':1}", "{'a':1}"),
    ]
    unequal_pairs = [
        ('{"a":1}', '{"a":true}'),
        ('{"a":1e999}', '{"a":"Infinity"}'),
        ('{"a":"1"}', '{"a":"1.0"}'),
        ('{"a":null}', "{}"),
        ("[1]", "[1.0]"),
        ("{}", "{} x"),
    ]
    pairs_df = frame(spark, "a string, b string", equal_pairs + unequal_pairs)
    matched_df = pairs_df.filter(
        bags.canonical_json_key(col("a")) == bags.canonical_json_key(col("b"))
    )
    assert to_sorted_tuples(matched_df) == sorted(equal_pairs)


def test_restore_is_resumable_idempotent_and_supports_later_loads(
    spark, odd_dir, warehouse, monkeypatch
):
    def simulate_cluster_failure(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(restore, "quarantine", simulate_cluster_failure)
        with pytest.raises(OSError, match="lost the cluster"):
            restore.restore_warehouse(spark, odd_dir, warehouse.root)
    restore_report = to_sorted_tuples(
        restore.restore_warehouse(spark, odd_dir, warehouse.root)
    )
    written_paths = set(Path(warehouse.root).rglob("*"))
    assert (
        to_sorted_tuples(restore.restore_warehouse(spark, odd_dir, warehouse.root))
        == restore_report
    )
    assert set(Path(warehouse.root).rglob("*")) == written_paths

    for backup in BACKUPS:
        backup_df = read_table(spark, odd_dir, backup)
        quarantined_df = (
            restore.quarantine(warehouse, backup).read().select(*backup_df.columns)
        )
        data_columns = backup_df.drop("row_id", "record_id").columns
        restored_rows = to_sorted_tuples(warehouse.read(backup.original), *data_columns)
        assert restored_rows == to_sorted_tuples(
            backup_df.exceptAll(quarantined_df), *data_columns
        )

    existing_key = to_sorted_tuples(warehouse.read(OBSERVATIONS), *POINT_KEY)[0]
    duplicate_df = frame(spark, POINT_FEED.ddl, [(1, day(200), *existing_key, "{}")])
    assert to_sorted_tuples(feed.append_points(warehouse, duplicate_df), "outcome") == [
        ("existing",)
    ]

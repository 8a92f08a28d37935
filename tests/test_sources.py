"""Test table storage: warehouse layout, revisions and the monthly archive."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, timestamp_seconds

from tapehouse.schemas import OBSERVATIONS, POINT_KEY, POINT_FEED
from tapehouse.sources.archive import MonthlyArchive
from tapehouse.sources.landing import LandingZone
from tapehouse.sources.revisions import (
    CompactedLog,
    SnapshotTable,
    RevisionLog,
    UpsertTable,
)
from tapehouse.sources.tables import read_table
from tests.building import closes, day, frame, to_sorted_tuples

KEY_VALUE_DDL = "key string, value bigint"


def test_landing_zone_round_trips_deliveries(spark, odd_dir, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    deliveries = read_table(spark, odd_dir, POINT_FEED)
    assert landing.read(POINT_FEED).isEmpty()
    landing.deliver(POINT_FEED, deliveries)
    assert to_sorted_tuples(landing.read(POINT_FEED)) == to_sorted_tuples(deliveries)


def test_read_between_prunes_month_partitions(spark, warehouse):
    warehouse.restore(OBSERVATIONS, closes(spark, a=range(90)))
    for january_file in Path(warehouse.path(OBSERVATIONS)).glob(
        "month=2026-01-01/*.parquet"
    ):
        january_file.write_text("Deliberately corrupted for the test.")
    points = warehouse.read_between(OBSERVATIONS, day(58), day(59))
    assert to_sorted_tuples(points, "ts") == [(day(58),), (day(59),)]


def test_timestamps_are_stored_as_utc(spark, warehouse):
    points = closes(spark, a=[1]).withColumn(
        "ts", timestamp_seconds(lit(1_767_225_600))
    )
    warehouse.restore(OBSERVATIONS, points)
    assert to_sorted_tuples(warehouse.read(OBSERVATIONS), "ts", "month") == [
        (day(0), date(2026, 1, 1))
    ]


def test_restore_fails_if_table_exists(spark, warehouse):
    warehouse.restore(OBSERVATIONS, closes(spark, a=[1]))
    with pytest.raises(AnalysisException, match="already exists"):
        warehouse.restore(OBSERVATIONS, closes(spark, b=[2]))


def test_compacted_copy_preserves_rows_in_fewer_files(spark, warehouse, tmp_path):
    warehouse.restore(
        OBSERVATIONS, closes(spark, a=range(40), b=range(40)).repartition(8)
    )
    copy = warehouse.compacted_copy(f"{tmp_path}/copy")
    assert to_sorted_tuples(copy.read(OBSERVATIONS)) == to_sorted_tuples(
        warehouse.read(OBSERVATIONS)
    )
    assert len(copy.read(OBSERVATIONS).inputFiles()) == 2
    with pytest.raises(ValueError, match="already exists"):
        copy.compacted_copy(warehouse.root)


def test_revision_commit_is_idempotent_and_ignores_incomplete_writes(spark, tmp_path):
    log = RevisionLog(spark, str(tmp_path), KEY_VALUE_DDL)
    uncommitted_writer = frame(spark, KEY_VALUE_DDL, [("half", 0)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/revision=0/attempt=lost")
    assert log.read().isEmpty()
    log.commit(0, frame(spark, KEY_VALUE_DDL, [("first", 1)]))
    assert to_sorted_tuples(
        log.commit(0, frame(spark, KEY_VALUE_DDL, [("replay", 2)]))
    ) == [("first", 1)]
    assert to_sorted_tuples(log.read()) == [("first", 1)]


def test_log_compaction_reduces_directories_read(spark, tmp_path):
    def build_expected(count):
        return [("k", revision) for revision in range(1, count + 1)]

    log = CompactedLog(spark, str(tmp_path), KEY_VALUE_DDL, sorted_by="value", fan_in=3)
    for revision in range(1, 14):
        log.commit(revision, frame(spark, KEY_VALUE_DDL, [("k", revision)]))
    assert to_sorted_tuples(log.read()) == build_expected(13)
    assert len({Path(path).parent for path in log.read().inputFiles()}) == 4
    for before in (0, 3, 8, 9):
        assert to_sorted_tuples(log.read(before)) == build_expected(before - 1)

    # Simulate a crash after a revision is written but before compaction, then replay the commit.
    RevisionLog(spark, str(tmp_path), KEY_VALUE_DDL).commit(
        14, frame(spark, KEY_VALUE_DDL, [("k", 14)])
    )
    assert to_sorted_tuples(log.read()) == build_expected(14)
    log.commit(14, frame(spark, KEY_VALUE_DDL, [("replay", 0)]))
    assert to_sorted_tuples(log.read()) == build_expected(14)
    assert all("compacted" in path for path in log.read().inputFiles())


def test_snapshot_replace_overwrites_table(spark, tmp_path):
    for value in (1, 2):
        SnapshotTable(spark, str(tmp_path)).replace(
            frame(spark, KEY_VALUE_DDL, [(f"k{value}", value)])
        )
    assert to_sorted_tuples(SnapshotTable(spark, str(tmp_path)).read()) == [("k2", 2)]


def test_upsert_table_reads_from_latest_snapshot_onward(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_DDL, ["key"], snapshot_every=3)
    for revision, key in enumerate("abca", start=1):
        table.upsert(revision, frame(spark, KEY_VALUE_DDL, [(key, revision)]))
    assert to_sorted_tuples(table.read()) == [("a", 4), ("b", 2), ("c", 3)]
    assert to_sorted_tuples(table.read(before=3)) == [("a", 1), ("b", 2)]
    assert not any("revision=2" in path for path in table.read().inputFiles())


def test_archive_writes_sorted_files_and_supports_partition_overwrite(
    spark, odd_dir, tmp_path
):
    def read_files():
        return {
            path: path.read_bytes()
            for path in tmp_path.glob("observations/*/*.parquet")
        }

    observations = read_table(spark, odd_dir, OBSERVATIONS)
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.write(observations)
    manifest = to_sorted_tuples(archive.manifest())
    before = read_files()
    for path in before:
        keys = [
            tuple(row.values())
            for row in pq.read_table(path, columns=POINT_KEY).to_pylist()
        ]
        assert keys == sorted(keys)

    archive.write(observations, months=[date(2026, 2, 1)])
    assert {path.parts[-2] for path, _ in read_files().items() ^ before.items()} == {
        "month=2026-02-01"
    }
    assert to_sorted_tuples(archive.manifest()) == manifest
    assert to_sorted_tuples(archive.read().drop("month")) == to_sorted_tuples(
        observations
    )
    february = pq.read_table(tmp_path / "observations" / "month=2026-02-01")
    assert len(february) == observations.filter("month(ts) = 2").count()

    archive.write(closes(spark, only=[1]))
    assert to_sorted_tuples(
        archive.read().filter("month = '2026-01-01'"), "asset_id"
    ) == [("only",)]

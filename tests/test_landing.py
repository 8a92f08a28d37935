"""Test exactly-once ingestion of landing files and isolation of bad files, using synthetic data."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapehouse import files
from tapehouse.loading import feed, payload_format, payloads, refresh, spools
from tapehouse.loading.ledger import FileLedger
from tapehouse.plans import loads
from tapehouse.plans.loads_sql import PAYLOAD_RECORDS
from tapehouse.scale import scratch
from tapehouse.schemas import (
    ASSET_RECORDS,
    OBSERVATIONS,
    PAYLOAD_SPOOLS,
    PAYLOADS,
    POINT_FEED,
    REJECTIONS,
)
from tapehouse.sources.landing import LandingZone
from tests import odd_export
from tests.building import closes, day, frame, settings, to_sorted_tuples
from tests.comparing import run_sql


def batch(asset_id: str, num_points: int = 1, indicators: str = '{"close":1}') -> str:
    id_fields = f'"asset_id":"{asset_id}","source_id":"feed"'
    march_timestamps = range(1_772_400_000, 1_772_400_000 + num_points)
    ticks = (
        f'{{{id_fields},"timestamp":{ts},"indicators":{indicators}}}'
        for ts in march_timestamps
    )
    return f'{{"time_series":[{",".join(ticks)}]}}'


def write_landing_files(landing_dir: Path, contents_by_path: dict[str, str]) -> str:
    for path, text in contents_by_path.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(text)
    return str(landing_dir)


@pytest.mark.parametrize("load", [payloads.ingest_payloads, refresh.refresh_warehouse])
def test_load_tolerates_large_empty_and_malformed_deliveries(
    spark, warehouse, tmp_path, load
):
    large_body = batch("huge", 250, json.dumps({"note": "x" * 100_000}))
    lines = [json.dumps({"body": batch("good")}), '{"payload_id":7,"body":"{\\"time_se']
    landing_dir = write_landing_files(
        tmp_path / "the landing",
        {
            "payloads/a [1].json": "\n".join(lines),
            "payloads/huge.json": json.dumps({"body": large_body}),
            "payload_files/empty {é}%20.json": "",
        },
    )
    load(spark, landing_dir, warehouse.root)
    assert to_sorted_tuples(
        warehouse.read(OBSERVATIONS).groupBy("asset_id").count()
    ) == [
        ("good", 1),
        ("huge", 250),
    ]
    assert (
        to_sorted_tuples(warehouse.read(REJECTIONS), "section", "problem")
        == [("body", "invalid")] * 2
    )


def test_load_reads_only_new_files_and_affected_month_partitions(
    spark, warehouse, tmp_path
):
    def list_stage_dirs() -> list[str]:
        return files.glob(spark, f"{scratch.get_checkpoint_dir(spark)}/*/stage-*")

    warehouse.restore(OBSERVATIONS, closes(spark, old=[1, 2]))
    for january_file in Path(warehouse.path(OBSERVATIONS)).glob(
        "month=2026-01-01/*.parquet"
    ):
        january_file.write_text("Deliberately corrupted for the test.")
    initial_stage_dirs = list_stage_dirs()
    for payload_id, expected in enumerate([[(0, 1)], [(0, 0), (1, 1)]]):
        line = json.dumps(
            {"payload_id": payload_id, "body": batch("a", payload_id + 1)}
        )
        landing_dir = write_landing_files(
            tmp_path / "landing", {f"payloads/{payload_id}.json": line}
        )
        receipts_df = payloads.ingest_payloads(spark, landing_dir, warehouse.root)
        assert to_sorted_tuples(receipts_df, "payload_id", "new_points") == expected
    ledger = FileLedger(warehouse)
    assert to_sorted_tuples(ledger.receipts(payloads.LOADER), "run", "payload_id") == [
        (1, 0),
        (2, 1),
    ]
    assert ledger.load_new(landing_dir, payloads.LOADER) is None
    assert list_stage_dirs() == initial_stage_dirs

    feed_df = frame(spark, POINT_FEED.ddl, [(1, day(200), "b", "feed", day(70), "{}")])
    assert to_sorted_tuples(feed.append_points(warehouse, feed_df), "outcome") == [
        ("inserted",)
    ]


def test_values_overflowing_double_are_stored_as_numbers(spark, warehouse):
    indicators_json = f'{{"a":1e999,"b":[-2E+400 ],"c":"Infinity","d":"1e999,","e":{"9" * 400},"f":1e300}}'
    bodies = [
        batch("a", 1, indicators_json),
        batch("b").replace('"b"', "1e999"),
        batch("c", 1, '{"x":01e999}'),
    ]
    payloads_df = frame(
        spark, PAYLOADS.ddl, [(n, day(200), body) for n, body in enumerate(bodies)]
    )
    outcomes = to_sorted_tuples(
        payloads.load_payloads(warehouse, payloads_df), "payload_id", "accepted"
    )
    assert outcomes == [(0, True), (1, False), (2, False)]
    [(stored_json,)] = to_sorted_tuples(warehouse.read(OBSERVATIONS), "indicators")
    assert json.loads(stored_json) == json.loads(indicators_json, parse_int=float)
    [(record_json,)] = to_sorted_tuples(
        payload_format.explode_records(payloads_df).filter("payload_id = 0"), "record"
    )
    assert json.loads(record_json)["indicators"] == json.loads(
        indicators_json, parse_int=float
    )


def test_spool_ingestion_isolates_bad_lines_and_is_idempotent(
    spark, warehouse, tmp_path
):
    lines = f"{batch('a')}\r\n\n \n{batch('b')} x\n{batch('a', 2)}"
    landing_dir = write_landing_files(
        tmp_path / "landing", {"spool_files/id=5/arrival=7/lines.jsonl": lines}
    )
    expected = [(5, 1, 4, 2, 2, 0, 0, 2, 2)]
    assert (
        to_sorted_tuples(spools.ingest_spools(spark, landing_dir, warehouse.root))
        == expected
    )
    assert to_sorted_tuples(warehouse.read(REJECTIONS), "delivery_id", "line") == [
        (5, 2),
        (5, 3),
    ]
    written_paths = set(Path(warehouse.root).rglob("*"))
    assert (
        to_sorted_tuples(spools.ingest_spools(spark, landing_dir, warehouse.root))
        == expected
    )
    assert set(Path(warehouse.root).rglob("*")) == written_paths


def test_small_files_are_listed_and_read_in_fewer_tasks_than_files(spark, tmp_path):
    contents_by_path = {
        f"spool_files/id={n}/arrival=7/lines": batch("a") * (n > 0) for n in range(600)
    }
    landing = LandingZone(spark, write_landing_files(tmp_path, contents_by_path))
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
            listing_df = spark.createDataFrame(
                landing.listing(PAYLOAD_SPOOLS).toArrow()
            )
            actual = to_sorted_tuples(
                landing.read(PAYLOAD_SPOOLS, listing_df), "spool_id", "content"
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == list(enumerate(contents_by_path.values()))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    num_tasks = sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    assert 0 < num_tasks < len(contents_by_path)


@pytest.mark.parametrize("contents", [["", "{}", ""], [""], ["{}"], []])
def test_empty_spools_are_written_as_zero_byte_files(spark, tmp_path, contents):
    rows = [(n, day(200 + n), content) for n, content in enumerate(contents)]
    landing = LandingZone(spark, str(tmp_path))
    landing.deliver_spools(frame(spark, PAYLOAD_SPOOLS.ddl, rows))
    expected_rows = [
        (n, received_at, content and f"{content}\r\n")
        for n, received_at, content in rows
    ]
    expected_lengths = sorted((len(content),) for _, _, content in expected_rows)
    assert (
        to_sorted_tuples(landing.listing(PAYLOAD_SPOOLS), "length") == expected_lengths
    )
    assert to_sorted_tuples(landing.read(PAYLOAD_SPOOLS)) == expected_rows


def test_spool_load_matches_loading_each_line_as_a_batch(
    spark, large_plans, odd_dir, tmp_path
):
    tables = odd_export.generate_tables(seed=7) | {PAYLOADS: []}
    line_keys = []
    for spool_id, received_at, content in sorted(tables[PAYLOAD_SPOOLS]):
        bodies = list(filter(None, content.replace("\r\n", "\n").split("\n"))) or [""]
        for line_number, body in enumerate(bodies, start=1):
            tables[PAYLOADS].append((len(line_keys), received_at, body))
            line_keys.append((spool_id, line_number))
    export_dir = odd_export.write(tmp_path, tables)
    invalid_payloads = run_sql(
        export_dir, f"WITH {PAYLOAD_RECORDS} SELECT DISTINCT payload_id FROM violations"
    )
    rejected_keys = [
        line_keys[payload_id]
        for payload_id in invalid_payloads["payload_id"].to_pylist()
    ]
    counts = Counter()
    for row in run_sql(
        export_dir, f"WITH {PAYLOAD_RECORDS} FROM new_records"
    ).to_pylist():
        spool_id = line_keys[row["payload_id"]][0]
        indicators = json.loads(row["record"]).get("indicators", {})
        counts[spool_id, row["section"]] += 1
        counts[spool_id, "numbers"] += sum(
            type(value) in (int, float) for value in indicators.values()
        )

    expected = []
    for spool in (
        pq.read_table(f"{odd_dir}/payload_spools.parquet")
        .sort_by("spool_id")
        .to_pylist()
    ):
        spool_id, run = spool["spool_id"], 1 + (spool["received_at"] >= day(196))
        rejected_lines = [
            line_number
            for line_spool_id, line_number in rejected_keys
            if line_spool_id == spool_id
        ]
        new_counts = [
            counts[spool_id, name]
            for name in ("sources", "assets", "time_series", "numbers")
        ]
        bodies = sum(line_spool_id == spool_id for line_spool_id, _ in line_keys)
        expected.append(
            (
                spool_id,
                run,
                bodies,
                len(rejected_lines),
                min(rejected_lines, default=None),
                *new_counts,
            )
        )
    assert to_sorted_tuples(loads.load_new_files(spark, odd_dir)) == expected

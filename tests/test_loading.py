"""Test that loads are first-write-wins, atomic per delivery and idempotent.

All deliveries are synthetic.
"""

import json
import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from tapehouse.loading import (
    deactivations,
    feed,
    payload_format,
    payloads,
    refresh,
)
from tapehouse.loading.incremental import SummaryTable
from tapehouse.operators import catalog, signals
from tapehouse.plans import loads
from tapehouse.plans.common_sql import FEED
from tapehouse.plans.loads_sql import BARS, PAYLOAD_RECORDS
from tapehouse.plans.workspace import create_working_copy
from tapehouse.schemas import (
    ASSET_RECORDS,
    BAR_DOWNLOADS,
    CHANNELS,
    DATA_SOURCES,
    DEACTIVATIONS,
    OBSERVATIONS,
    PAYLOADS,
    POINT_KEY,
    POINT_FEED,
    RECORD_TABLES,
    REJECTIONS,
)
from tapehouse.sources.warehouse import Warehouse
from tests.building import closes, day, frame, to_sorted_tuples
from tests.comparing import assert_same_rows, run_sql

SOURCE = {"source_id": "feed", "name": "Feed"}
ASSET = {
    "asset_id": "a",
    "symbol": "A",
    "name": "A Inc",
    "class": "stock",
    "region": "US",
}
PRICE_CSV = """Date,Open,High,Low,Close,Volume
2026-05-01,100.0,103.0,99.5,102.5,15000
2026-05-04,102.5,104.0,101.0,103.25,17500.9
"""


def make_tick(close, timestamp="2026-01-01") -> dict:
    id_fields = {"asset_id": "a", "source_id": "feed"}
    return id_fields | {"timestamp": timestamp, "indicators": {"close": close}}


def make_payloads_df(spark, *bodies):
    json_bodies = [
        body if isinstance(body, str) else json.dumps(body) for body in bodies
    ]
    return frame(
        spark,
        PAYLOADS.ddl,
        [(n, day(200), json_body) for n, json_body in enumerate(json_bodies)],
    )


def submissions(spark, *points):
    """Build a point feed DataFrame from `(day, close)` pairs given in arrival order."""
    rows = [
        (
            submission_id,
            day(200 + submission_id),
            "a",
            "feed",
            day(day_offset),
            json.dumps({"close": close}),
        )
        for submission_id, (day_offset, close) in enumerate(points)
    ]
    return frame(spark, POINT_FEED.ddl, rows)


def content(warehouse: Warehouse) -> list:
    return [
        to_sorted_tuples(warehouse.read(table))
        for table in (*RECORD_TABLES, REJECTIONS)
    ]


def test_batch_load_applies_defaults_and_is_idempotent(spark, warehouse):
    points = [
        make_tick("1.50") | {"provenance": {"row": 7}},
        make_tick(2, "2026-01-01T05:30:00+05:30"),
    ]
    payloads_df = make_payloads_df(
        spark, {"sources": [SOURCE], "assets": [ASSET], "time_series": points}
    )
    assert to_sorted_tuples(payloads.load_payloads(warehouse, payloads_df)) == [
        (0, True, 1, 1, 2, 1, 1, 1)
    ]
    assert to_sorted_tuples(
        warehouse.read(DATA_SOURCES), "vendor_type", "attributes", "valid_from"
    ) == [("sample", "{}", day(200))]
    assert to_sorted_tuples(warehouse.read(ASSET_RECORDS), "asset_class", "status") == [
        ("stock", "active")
    ]
    assert to_sorted_tuples(
        warehouse.read(OBSERVATIONS), "indicators", "quality", "provenance"
    ) == [('{"close":"1.50"}', "{}", '{"row":7}')]
    snapshot = content(warehouse)
    assert to_sorted_tuples(payloads.load_payloads(warehouse, payloads_df)) == [
        (0, True, 1, 1, 2, 0, 0, 0)
    ]
    assert content(warehouse) == snapshot


def test_invalid_record_rejects_only_its_batch(spark, warehouse):
    asset_without_region = {
        name: value for name, value in ASSET.items() if name != "region"
    }
    invalid_batch = {
        "sources": [SOURCE],
        "assets": [ASSET, asset_without_region],
        "time_series": [make_tick(1)],
    }
    receipts_df = payloads.load_payloads(
        warehouse,
        make_payloads_df(spark, invalid_batch, {"time_series": [make_tick(2)]}),
    )
    assert to_sorted_tuples(receipts_df) == [
        (0, False, 0, 0, 0, 0, 0, 0),
        (1, True, 0, 0, 1, 0, 0, 1),
    ]
    assert (
        warehouse.read(DATA_SOURCES).isEmpty()
        and warehouse.read(ASSET_RECORDS).isEmpty()
    )
    rejections = to_sorted_tuples(
        warehouse.read(REJECTIONS), "delivery_id", "section", "position", "field"
    )
    assert rejections == [(0, "assets", 1, "region")]


def test_last_undated_version_in_batch_is_latest(spark, warehouse):
    versions = [ASSET, ASSET | {"valid_from": "2026-01-01"}, ASSET | {"name": "Last"}]
    payloads.load_payloads(warehouse, make_payloads_df(spark, {"assets": versions}))
    assert warehouse.read(ASSET_RECORDS).count() == 3
    latest = to_sorted_tuples(
        catalog.assets_as_of(warehouse.read(ASSET_RECORDS)), "name", "valid_from"
    )
    assert latest == [("Last", day(200) + timedelta(microseconds=1))]


def test_boundary_timestamps_are_not_duplicated_on_reload(
    spark, warehouse, large_plans
):
    boundary_ticks = [
        make_tick(1, "9999-12-31T23:59:59-05:00"),
        make_tick(2, "0001-01-01T00:00:00+05:00"),
    ]
    for new_points in (2, 0):
        receipts_df = payloads.load_payloads(
            warehouse, make_payloads_df(spark, {"time_series": boundary_ticks})
        )
        assert to_sorted_tuples(receipts_df, "new_points") == [(new_points,)]


def test_validation_handles_nulls_aliases_and_duplicate_json_keys(spark):
    validated_df = payload_format.check_payloads(
        make_payloads_df(
            spark,
            {"assets": [ASSET | {"class": None, "asset_class": "etf"}]},
            {
                "sources": [
                    SOURCE | {"vendor_type": None, "license": None, "valid_from": None}
                ]
            },
            {"time_series": [None, make_tick(1) | {"quality": "{}"}]},
            '{"sources": 1, "sources": [{"source_id": 5, "source_id": "", "name": "x"}]}',
            {"Sources": 1, "sources": [{"source_id": "s", "Name": "x"}]},
        )
    )
    assert to_sorted_tuples(
        payload_format.violations(validated_df).drop("received_at")
    ) == [
        (0, "assets", 0, "class", "invalid"),
        (1, "sources", 0, "vendor_type", "invalid"),
        (2, "time_series", 0, "", "invalid"),
        (2, "time_series", 1, "quality", "invalid"),
        (4, "sources", 0, "name", "missing"),
    ]


def test_duplicate_point_keeps_original_record_id_and_value(spark, warehouse):
    feed_df = submissions(spark, (0, 1), (0, 2))
    first_receipts = to_sorted_tuples(
        feed.append_points(warehouse, feed_df), "submission_id", "outcome", "record_id"
    )
    record_id = first_receipts[0][2]
    assert first_receipts == [(0, "inserted", record_id), (1, "duplicate", record_id)]
    retry_receipts = to_sorted_tuples(
        feed.append_points(warehouse, feed_df), "outcome", "record_id"
    )
    assert retry_receipts == [("existing", record_id)] * 2
    assert to_sorted_tuples(warehouse.read(OBSERVATIONS), "indicators") == [
        ('{"close": 1}',)
    ]


def test_uncommitted_files_from_killed_load_are_not_published(
    spark, warehouse, tmp_path
):
    feed_df = submissions(spark, (0, 1))
    scratch_warehouse = Warehouse(spark, f"{tmp_path}/killed")
    feed.append_points(scratch_warehouse, feed_df)
    # A completed task's output is staged in this directory until its job commits.
    task_output_dir = (
        f"{warehouse.path(OBSERVATIONS)}/_temporary/0/task_202601010000_0001_m_000000"
    )
    shutil.copytree(scratch_warehouse.path(OBSERVATIONS), task_output_dir)
    feed.append_points(warehouse, feed_df)
    assert warehouse.read(OBSERVATIONS).count() == 1


def test_deactivating_twice_stores_one_marker(spark, warehouse):
    dated_request = (1, day(200), "unknown", day(3))
    undated_request = (2, day(200), "a")
    requests_df = frame(spark, DEACTIVATIONS.ddl, [dated_request, undated_request])
    for outcome in ("inserted", "existing"):
        receipts_df = deactivations.deactivate_assets(warehouse, requests_df)
        assert to_sorted_tuples(receipts_df, "request_id", "outcome", "reason") == [
            (1, outcome, deactivations.DEFAULT_REASON),
            (2, "rejected", None),
        ]
    stored_rows = to_sorted_tuples(
        warehouse.read(ASSET_RECORDS), "record_kind", "symbol", "attributes"
    )
    assert stored_rows == [("availability_marker", None, None)]


def test_resumed_refresh_matches_uninterrupted_refresh(spark, odd_dir, monkeypatch):
    warehouse, landing = create_working_copy(spark, odd_dir, *RECORD_TABLES, *CHANNELS)
    original_append = Warehouse.append_absent

    def fail_after_partial_append(self, table, candidates, load_id):
        if table != OBSERVATIONS:
            return original_append(self, table, candidates, load_id)
        original_append(self, table, candidates.filter("month(ts) <= 3"), load_id)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append_absent", fail_after_partial_append)
        with pytest.raises(OSError, match="lost the cluster"):
            refresh.refresh_warehouse(spark, landing.root, warehouse.root)
    published_tables = refresh.refresh_warehouse(spark, landing.root, warehouse.root)

    earliest_arrivals_sql = f"""
        WITH {PAYLOAD_RECORDS}, {BARS}, {FEED},
        arrivals(asset_id, source_id, ts, ingested_at, channel, delivery_id) AS (
            SELECT asset_id, source_id, record_time, received_at, 'payloads', payload_id
            FROM new_records WHERE section = 'time_series'
            UNION ALL
            SELECT asset_id, source_id, ts, fetched_at, 'bar_downloads', download_id
            FROM new_bars JOIN succeeded USING (download_id, asset_id)
            UNION ALL
            SELECT asset_id, source_id, ts, received_at, 'point_feed', submission_id FROM new_feed
        )
        SELECT * FROM arrivals
        QUALIFY row_number() OVER (
            PARTITION BY asset_id, source_id, ts ORDER BY ingested_at, channel, delivery_id) = 1
    """
    observations_df = warehouse.read(OBSERVATIONS)
    inserted_df = observations_df.select(
        *POINT_KEY, "ingested_at", "channel", "delivery_id"
    ).dropna()
    assert_same_rows(inserted_df.toArrow(), run_sql(odd_dir, earliest_arrivals_sql))
    resumed_df = published_tables["series_signals"]
    assert_same_rows(
        resumed_df.toArrow(), signals.series_signals(observations_df).toArrow()
    )
    uninterrupted_df = loads.refresh_warehouse(spark, odd_dir).select(
        *resumed_df.columns
    )
    assert_same_rows(resumed_df.toArrow(), uninterrupted_df.toArrow())


def test_summary_merge_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path: Path
):
    def make_valid_feed_df(*points):
        return feed.filter_valid_rows(feed.check_feed(submissions(spark, *points)))

    table = SummaryTable(spark, str(tmp_path), stored=closes(spark, a=[10, 20], b=[1]))
    table.initialize()
    table.ledger.admit(1, make_valid_feed_df((-1, 3), (0, 999)))
    expected = [
        ("a", "feed", "updated", 2, 4, 3, 20, 10, 3, 7),
        ("b", "feed", "unchanged", 0, 1, 1, 1, 1, 1, 1),
    ]
    for _ in range(2):
        table.merge(make_valid_feed_df((5, 7)))
        assert to_sorted_tuples(table.read()) == expected

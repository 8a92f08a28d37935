"""Test that refreshes are incremental and match a full recomputation.

All price files are synthetic.
"""

import json
import os
from datetime import UTC
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofyear

from tapehouse.loading import refresh
from tapehouse.loading.incremental import SignalTable
from tapehouse.loading.load import load
from tapehouse.operators import signals
from tapehouse.schemas import ASSET_RECORDS, DATA_SOURCES, OBSERVATIONS, REJECTIONS
from tapehouse.sources.landing import LandingZone
from tapehouse.sources.tables import read_table
from tests.building import closes, day, to_sorted_tuples
from tests.comparing import assert_same_rows


def write_landing_file(path: Path, text: str, modified: float) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (day(modified).replace(tzinfo=UTC).timestamp(),) * 2)


def make_price_csv(*day_offsets: int) -> str:
    lines = (f"{day(offset).date()},1,1,1,{offset + 1},1" for offset in day_offsets)
    return "\n".join(["Date,Open,High,Low,Close,Volume", *lines])


def test_only_new_and_replaced_files_are_read(spark, warehouse, tmp_path):
    def refresh_and_get_counts() -> list[tuple]:
        published_tables = refresh.refresh_warehouse(
            spark, str(landing_dir), warehouse.root
        )
        return to_sorted_tuples(published_tables["series_signals"], "asset_id", "count")

    landing_dir = tmp_path / "landing"
    undated_request = (
        '{"request_id":1,"received_at":"2026-01-01T00:00:00","asset_id":"a"}'
    )
    write_landing_file(
        landing_dir / "deactivations" / "first.json", undated_request, modified=100
    )
    write_landing_file(
        landing_dir / "price_files" / "x.csv", make_price_csv(0, 1), modified=110
    )
    assert refresh_and_get_counts() == [("asset-x", 2)]

    # Corrupt the file but preserve its size and mtime: rereading it would add a rejection.
    write_landing_file(
        landing_dir / "deactivations" / "first.json",
        "?" * len(undated_request),
        modified=100,
    )
    assert refresh_and_get_counts() == [("asset-x", 2)]
    write_landing_file(
        landing_dir / "price_files" / "x.csv", make_price_csv(1, 40), modified=120
    )
    write_landing_file(
        landing_dir / "price_files" / "backdated.csv", make_price_csv(3), modified=105
    )
    assert refresh_and_get_counts() == [("asset-backdated", 1), ("asset-x", 3)]
    assert to_sorted_tuples(warehouse.read(REJECTIONS), "field") == [("valid_from",)]


def test_default_ids_and_arrival_times_are_stable_across_retries(
    spark, warehouse, tmp_path
):
    undated_source = json.dumps({"sources": [{"source_id": "feed", "name": "Feed"}]})
    write_landing_file(
        tmp_path / "payloads" / "a.json",
        json.dumps({"body": undated_source}),
        modified=100,
    )
    requests = [
        '{"valid_from":"2026-02-01T00:00:00"}',
        '{"asset_id":"a"}',
        '{"asset_id":"b"}',
    ]
    write_landing_file(
        tmp_path / "deactivations" / "a.json", "\n".join(requests), modified=100
    )
    for _ in range(2):
        load(
            warehouse,
            *refresh.build_landing_submissions(LandingZone(spark, str(tmp_path))),
        )
    assert to_sorted_tuples(warehouse.read(DATA_SOURCES), "valid_from") == [(day(100),)]
    assert warehouse.read(ASSET_RECORDS).isEmpty()
    rejection_counts = to_sorted_tuples(
        refresh.summarize_rejections(warehouse), "field", "deliveries"
    )
    assert rejection_counts == [("asset_id", 1), ("valid_from", 2)]


def test_empty_landing_zone_produces_empty_tables(spark, warehouse, tmp_path):
    published_tables = refresh.refresh_warehouse(spark, str(tmp_path), warehouse.root)
    assert all(df.isEmpty() for df in published_tables.values())


def test_only_months_with_new_points_are_recomputed(spark, tmp_path):
    observations_df = closes(spark, a=range(1, 90), b=range(1, 90))
    is_late = (col("asset_id") == "a") & (dayofyear("ts") == 40)
    table = SignalTable(spark, str(tmp_path))
    for snapshot_df in (
        observations_df.where(~is_late),
        observations_df,
        observations_df,
    ):
        table.update(snapshot_df)
    recomputed_df = table.measures.log.revisions().where("revision > 0")
    assert to_sorted_tuples(recomputed_df, "revision", "asset_id", "month") == [
        (1, "a", day(31).date())
    ]
    assert (
        to_sorted_tuples(table.read(), "forecast_next_value")
        == [(pytest.approx(90),)] * 2
    )


def test_incremental_signals_match_full_recompute(
    spark, either_plan, odd_dir, tmp_path
):
    observations_df = read_table(spark, odd_dir, OBSERVATIONS)
    table = SignalTable(spark, str(tmp_path))
    table.update(
        observations_df.where("month(ts) = 2 or month(ts) > 3 and day(ts) % 2 = 0")
    )
    table.update(observations_df)
    assert_same_rows(
        table.read().toArrow(), signals.series_signals(observations_df).toArrow()
    )


def test_returns_and_positions_span_months_without_values(spark, tmp_path):
    observations_df = closes(
        spark,
        sparse=[100, *[...] * 70, 110, *[...] * 30, 99],
        through_zero=[5, *[...] * 35, 0, *[...] * 35, 7, *[...] * 35, 8],
        high_level=[1e9 + n % 7 for n in range(100)],
        single=[*[...] * 40, 1],
        none=[...] * 40,
    )
    table = SignalTable(spark, str(tmp_path))
    table.update(observations_df)
    actual, expected = (
        df.orderBy("asset_id").toArrow().to_pandas()
        for df in (table.read(), signals.series_signals(observations_df))
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-8)

"""Test point-in-time (as-of) reads of the asset and source catalogs."""

import pytest

from tapehouse.operators import catalog, catalog_history
from tapehouse.schemas import ASSET_RECORDS, DATA_SOURCES, MARKER, VERSION
from tests.building import (
    day,
    frame,
    make_availability_marker,
    records,
    to_sorted_tuples,
    version,
)


@pytest.fixture
def asset_records(spark):
    rows = [
        version("renamed", day(0), name="Old"),
        version("renamed", day(31), name="New"),
        version("back", day(0)),
        make_availability_marker("back", day(10)),
        version("back", day(20)),
        version("tied", day(5)),
        make_availability_marker("tied", day(5)),
        version("doomed", day(0)),
        make_availability_marker("doomed", day(27_000)),
    ]
    return frame(spark, ASSET_RECORDS.ddl, rows)


@pytest.mark.parametrize(
    ("as_of", "names"),
    [
        (day(-1), []),
        (day(5), ["Old", "back Inc", "doomed Inc"]),
        (day(10), ["Old", "doomed Inc"]),
        (day(31), ["New", "back Inc", "doomed Inc"]),
        (None, ["New", "back Inc"]),
    ],
)
def test_available_assets(asset_records, as_of, names):
    assert [
        name
        for (name,) in to_sorted_tuples(
            catalog.assets_as_of(asset_records, as_of), "name"
        )
    ] == names


def test_history_orders_marker_after_version_with_same_timestamp(asset_records):
    history_df = catalog_history.asset_history(asset_records).filter(
        "asset_id = 'tied'"
    )
    assert to_sorted_tuples(history_df, "position", "record_kind", "valid_to") == [
        (0, VERSION, day(5)),
        (1, MARKER, None),
    ]


def test_sources_as_of_returns_latest_version_per_source(spark):
    rows = [
        version("", day(day_offset), source_id="s", name=f"v{day_offset}")
        for day_offset in (0, 31)
    ]
    sources_df = frame(spark, DATA_SOURCES.ddl, rows)
    assert to_sorted_tuples(catalog.sources_as_of(sources_df), "name") == [("v31",)]
    assert to_sorted_tuples(
        catalog.sources_as_of(sources_df, "2026-01-15"), "name"
    ) == [("v0",)]


@pytest.mark.parametrize("offset", [0, 1, 10_001, 10_019, 20_000])
def test_pagination_sorts_newest_first_and_breaks_ties_by_id(spark, offset):
    rows = [(f"id-{i}", day(i % 3)) for i in range(10_020)]
    snapshot_df = frame(spark, "asset_id string, valid_from timestamp_ntz", rows)
    sorted_ids = [
        asset_id
        for asset_id, _ in sorted(sorted(rows), key=lambda row: row[1], reverse=True)
    ]
    page = records(catalog.page(snapshot_df, "asset_id", offset, limit=3))
    expected = list(enumerate(sorted_ids))[offset : offset + 3]
    assert [(row["list_offset"], row["asset_id"]) for row in page] == expected


@pytest.mark.parametrize(("offset", "limit"), [(-1, 10), (0, 0), (0, 1_001)])
def test_pagination_rejects_invalid_offset_or_limit(asset_records, offset, limit):
    with pytest.raises(ValueError, match="offset|page"):
        catalog.page(asset_records, "asset_id", offset, limit)


def test_symbol_reuse_conflicts_only_when_intervals_overlap(spark, large_plans):
    rows = [
        version("squatter", day(100.5), symbol=" t "),
        make_availability_marker("squatter", day(102)),
    ]
    for i in range(200):
        rows.append(version(f"a{i}", day(i), symbol="T"))
        rows.append(make_availability_marker(f"a{i}", day(i + 1)))
    conflicts_df = catalog_history.symbol_conflicts(
        frame(spark, ASSET_RECORDS.ddl, rows)
    )
    assert to_sorted_tuples(
        conflicts_df, "asset_a", "asset_b", "overlap_from", "overlap_until"
    ) == [
        ("a100", "squatter", day(100.5), day(101)),
        ("a101", "squatter", day(101), day(102)),
    ]

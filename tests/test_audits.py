"""Test data quality audits on handwritten cases. The invalid rows are synthetic."""

from datetime import date

from tapehouse.loading.backfill import build_backfill_requests
from tapehouse.operators import market, quality
from tapehouse.plans import audits, audits_sql
from tapehouse.schemas import ASSET_RECORDS, OBSERVATIONS
from tests import odd_export
from tests.building import (
    closes,
    day,
    frame,
    make_availability_marker,
    point,
    to_sorted_tuples,
    version,
)
from tests.comparing import assert_same_rows, run_sql


def test_integrity_audit_detects_each_violation_type(spark, tmp_path):
    duplicate_row = point("a", day(0), {})
    tables = {
        OBSERVATIONS: [
            *[duplicate_row] * 3,
            point("a", day(1), '{"close":'),
            point("a", day(2), {}, quality=None, record_kind="version"),
        ],
        ASSET_RECORDS: [
            version("a", day(0)),
            version("b", day(0), status="inactive"),
            make_availability_marker("a", day(0), reason=None),
        ],
    }
    data_dir = odd_export.write(tmp_path, tables)
    report_df = audits.warehouse_integrity(spark, data_dir)
    assert to_sorted_tuples(
        report_df.filter("violations > 0").drop("checked_rows")
    ) == [
        (
            "asset_records",
            "missing_field",
            1,
            "a 2026-01-01 00:00:00 availability_marker",
        ),
        ("asset_records", "wrong_status", 1, "b 2026-01-01 00:00:00 version"),
        ("observations", "malformed_bag", 1, "a feed 2026-01-02 00:00:00"),
        ("observations", "missing_field", 1, "a feed 2026-01-03 00:00:00"),
        ("observations", "repeated_identity", 2, "a feed 2026-01-01 00:00:00"),
        ("observations", "repeated_record_id", 2, duplicate_row["record_id"]),
        ("observations", "wrong_kind", 1, "a feed 2026-01-03 00:00:00"),
    ]
    assert_same_rows(
        report_df.toArrow(), run_sql(data_dir, audits_sql.WAREHOUSE_INTEGRITY)
    )


def test_stale_runs_span_days_with_missing_close(spark):
    points_df = closes(spark, a=[1, 2, 2, ..., 2, 3, 3, 2, 2, 2], b=[2, 2])
    assert to_sorted_tuples(
        quality.stale_runs(points_df), "first_day", "last_day", "days", "is_ongoing"
    ) == [
        (date(2026, 1, 2), date(2026, 1, 5), 3, False),
        (date(2026, 1, 8), date(2026, 1, 10), 3, True),
    ]


def test_scale_errors_flag_decimal_shifts_but_not_splits_or_jumps(spark, either_plan):
    points_df = closes(
        spark,
        slips=[50] * 14 + [5100, 0, 52, 5.5, 54],
        split=[100, 101, 10, 10.2],
        jump=[10, 45, 10],
        at_the_ends=[1000, 10, 10, 1000],
    )
    errors = to_sorted_tuples(
        quality.scale_errors(points_df),
        "asset_id",
        "ts",
        "digits_off",
        "corrected_value",
    )
    assert errors == [("slips", day(14), 2, 51), ("slips", day(17), -1, 55)]


def test_backfills_cover_earliest_missing_weekday(spark):
    def make_bars(asset_id, *day_offsets, **overrides):
        return [
            point(asset_id, day(n), {}, source_id="dailybars-public", **overrides)
            for n in day_offsets
        ]

    # Day 4 is a Monday, and `today` (day 11) is the following Monday.
    rows = make_bars("gap", 4, 5, 7, 8, provenance='{"symbol":"gap.us"}') + make_bars(
        "behind", 4
    )
    rows += (
        make_bars("whole", *range(4, 9))
        + make_bars("delisted", 4)
        + [point("other", day(4), {})]
    )
    asset_versions = [
        version(name, day(0))
        for name in ("gap", "behind", "whole", "delisted", "other")
    ]
    requests_df = build_backfill_requests(
        frame(spark, OBSERVATIONS.ddl, rows),
        frame(
            spark,
            ASSET_RECORDS.ddl,
            [*asset_versions, make_availability_marker("delisted", day(5))],
        ),
        today=day(11).date(),
    )
    assert to_sorted_tuples(requests_df, "symbol", "row_limit", "missing_weekdays") == [
        ("behind", 4, 4),
        ("gap.us", 3, 1),
    ]


def test_backfills_report_gaps_beyond_row_limit_and_include_assets_without_bars(
    spark, tmp_path
):
    provider_attributes = '{"provider":"dailybars"}'
    tables = {
        OBSERVATIONS: [
            point("old", day(n), {}, source_id="dailybars-public") for n in (-9000, 0)
        ],
        ASSET_RECORDS: [
            version("old", day(0)),
            version("bare", day(0), attributes=provider_attributes),
            version("foreign", day(0)),
        ],
    }
    data_dir = odd_export.write(tmp_path, tables)
    requests_df = audits.backfill_requests(spark, data_dir)
    assert to_sorted_tuples(requests_df.drop("asset_id")) == [
        ("bare", 129, None, 129, 0),
        ("old", 5000, day(-9000).date(), 6556, 1557),
    ]
    assert_same_rows(
        requests_df.toArrow(), run_sql(data_dir, audits_sql.BACKFILL_REQUESTS)
    )


def test_panel_prices_are_forward_filled_only_while_fresh_and_listed(spark):
    quotes = {"x": 10, "y": 11, "z": 500}
    rows = [
        point("a", day(1), {"close": quotes[source_id]}, source_id=source_id)
        for source_id in quotes
    ]
    rows += [point("a", day(7), {"close": 12}), point("unlisted", day(1), {"close": 1})]
    panel_df = market.price_panel(
        frame(spark, OBSERVATIONS.ddl, rows),
        frame(
            spark,
            ASSET_RECORDS.ddl,
            [version("a", day(0)), make_availability_marker("a", day(8))],
        ),
        last_day=day(30).date(),
        max_age_days=4,
    )
    assert to_sorted_tuples(panel_df, "day", "price", "sources") == [
        (day(day_offset).date(), *expected_values)
        for day_offset, expected_values in {
            1: (11, 3),
            4: (11, 3),
            5: (11, 3),
            7: (12, 1),
        }.items()
    ]

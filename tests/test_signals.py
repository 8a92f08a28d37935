"""Test summary, trend, forecast and risk signals against hand-calculated results."""

import pytest
from pytest import approx

from tapehouse.operators import series, signals, summaries
from tapehouse.schemas import OBSERVATIONS
from tapehouse.sources.tables import read_table
from tests.building import (
    index_by_key,
    closes,
    day,
    frame,
    point,
    records,
    to_sorted_tuples,
)

SAMPLE_CLOSES = [100, 105, 103, 110]


def assert_fields_match(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == approx(expected, abs=1e-6)


def test_all_signals_for_typical_series(spark):
    prices = closes(
        spark,
        four=SAMPLE_CLOSES,
        stock=[452.3, 457.9, 455.4, 462.8, 461.6],
        coin=[104_900, 103_500, 107_250],
    )
    rows = index_by_key(signals.series_signals(prices))
    assert_fields_match(
        rows["four"], count=4, min=100, max=110, average=104.5, first=100, last=110
    )
    assert_fields_match(
        rows["four"], absolute_change=10, percent_change=10, direction="up"
    )
    assert_fields_match(
        rows["four"], model_slope=2.8, model_intercept=100.3, forecast_next_value=111.5
    )
    assert_fields_match(
        rows["four"], training_rmse=1.857418, volatility=0.037507, last_return=0.067961
    )
    assert_fields_match(
        rows["stock"], forecast_next_value=465.05, volatility=0.009327, risk="low"
    )
    assert_fields_match(
        rows["coin"], training_rmse=1213.866641, volatility=0.024789, risk="medium"
    )


def test_signals_support_any_indicator(spark):
    quotes = [3305.2, 3318.7, 3297.4]
    points = [
        point("metal", day(n), {"quoted_price": quote})
        for n, quote in enumerate(quotes)
    ]
    observations = frame(spark, OBSERVATIONS.ddl, points)
    [quote_row] = records(signals.series_signals(observations, "quoted_price"))
    assert_fields_match(
        quote_row,
        average=3307.1,
        direction="flat",
        forecast_next_value=3299.3,
        risk="low",
    )
    [close_row] = records(signals.series_signals(observations))
    assert_fields_match(
        close_row,
        count=0,
        direction="unknown",
        forecast_next_value=None,
        risk="unknown",
    )


def test_indicator_values_keeps_only_numbers_and_booleans_with_original_indices(spark):
    values = series.indicator_values(closes(spark, mixed=[3, "12.5", True, None, [1]]))
    assert to_sorted_tuples(values, "idx", "value") == [(0, 3.0), (2, 1.0)]


def test_trend_edge_cases(spark):
    prices = closes(
        spark, rise=[100, 101], dip=[100, 99], zero=[0, 5], debt=[-10, -5], one=[1]
    )
    rows = index_by_key(signals.series_trend(prices))
    assert rows["rise"]["direction"] == rows["dip"]["direction"] == "flat"
    assert_fields_match(
        rows["zero"], absolute_change=5, percent_change=0, direction="flat"
    )
    assert_fields_match(
        rows["debt"], percent_change=-50, direction="down", message=None
    )
    assert_fields_match(
        rows["one"],
        direction="unknown",
        first=None,
        message=signals.TWO_VALUES_REQUIRED_MESSAGE,
    )


def test_forecast_edge_cases(spark):
    prices = closes(
        spark, gaps=[10, ..., 14, 16, ...], flat=[5, 5, 5], two=[1, 3], one=[1, ...]
    )
    rows = index_by_key(signals.series_forecast(prices))
    assert_fields_match(
        rows["gaps"], model_slope=2, model_intercept=10, forecast_next_value=18
    )
    assert rows["gaps"]["training_rmse"] == rows["flat"]["training_rmse"] == 0
    assert_fields_match(rows["flat"], model_slope=0, forecast_next_value=5)
    assert_fields_match(rows["two"], forecast_next_value=5)
    assert_fields_match(
        rows["one"], training_rows=None, message=signals.TWO_VALUES_REQUIRED_MESSAGE
    )


def test_risk_edge_cases(spark):
    prices = closes(
        spark,
        wiped=[10, 0, 5],
        zeros=[0, 0, 0],
        at_high=[100, 100, 95],
        at_medium=[100, 100, ..., 97.5],
        two=[1, 3],
    )
    rows = index_by_key(signals.risk_signal(prices))
    assert_fields_match(
        rows["wiped"], return_observations=1, volatility=0, last_return=-1, risk="high"
    )
    assert_fields_match(
        rows["zeros"], return_observations=0, volatility=0, last_return=0, risk="low"
    )
    assert (rows["at_high"]["risk"], rows["at_medium"]["risk"]) == ("high", "medium")
    assert_fields_match(
        rows["two"],
        risk="unknown",
        observations=None,
        message=signals.THREE_VALUES_REQUIRED_MESSAGE,
    )


def test_time_bounds_are_inclusive_and_apply_before_max_points(spark):
    prices = closes(spark, a=[1, 2, ..., 4, 5, 6])
    [bounded] = records(signals.series_summary(prices, start=day(1), end=day(4)))
    assert_fields_match(bounded, count=3, first=2, last=5)
    [limited] = records(signals.series_summary(prices, start=day(1), max_points=3))
    assert_fields_match(limited, count=2, first=2, last=4)


def test_max_points_keeps_oldest_points(spark, either_plan):
    [row] = records(
        signals.series_forecast(closes(spark, a=SAMPLE_CLOSES + [0] * 40), max_points=4)
    )
    assert_fields_match(row, training_rows=4, forecast_next_value=111.5)


def test_requested_series_are_returned_even_if_unknown(spark):
    requested = frame(
        spark, "asset_id string, source_id string", [("a", "feed"), ("?", "feed")] * 2
    )
    prices = closes(spark, a=SAMPLE_CLOSES, other=SAMPLE_CLOSES)
    assert to_sorted_tuples(
        signals.risk_signal(prices, series=requested), "asset_id", "risk"
    ) == [
        ("?", "unknown"),
        ("a", "medium"),
    ]
    unknown = index_by_key(signals.series_summary(prices, series=requested))["?"]
    assert_fields_match(
        unknown, count=0, average=None, message=summaries.NO_VALUES_MESSAGE
    )


def test_series_range_returns_oldest_points_first(spark):
    prices = closes(spark, a=range(9), b=range(9))
    points = records(series.series_range(prices, "a", "feed", day(2), day(7), limit=3))
    assert [(row["asset_id"], row["ts"]) for row in points] == [
        ("a", day(n)) for n in (2, 3, 4)
    ]
    with pytest.raises(ValueError, match="limit"):
        series.series_range(prices, "a", "feed", limit=0)


def test_summary_pushes_down_filter_and_prunes_columns_without_sorting(
    spark, sample_dir, capsys
):
    observations = read_table(spark, sample_dir, OBSERVATIONS)
    signals.series_summary(observations, start=day(30)).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan
    assert (
        "struct<asset_id:string,source_id:string,ts:timestamp_ntz,indicators:string>"
        in plan
    )
    assert "Sort" not in plan


@pytest.mark.parametrize("operator", [signals.series_signals, series.simple_returns])
def test_ordered_signals_shuffle_and_parse_once(spark, sample_dir, capsys, operator):
    operator(read_table(spark, sample_dir, OBSERVATIONS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("parseJson") == 1

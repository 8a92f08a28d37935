"""Compute summary statistics, trends, linear forecasts and risk signals for each series.

A series with insufficient data is returned with a `message` instead of raising an error.
All four analyses take the same options:

    indicator   the top-level indicator name to analyse
    series      a DataFrame of the exact `(asset_id, source_id)` keys to return, even if unknown
    max_points  limit each series to its earliest `max_points` points
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from tapehouse.functions import ratings, times
from tapehouse.functions.ratings import (
    DEFAULT_RISK_THRESHOLDS,
    MIN_RISK_VALUES,
    MIN_TREND_VALUES,
    RiskThresholds,
)
from tapehouse.operators import summaries
from tapehouse.operators.series import (
    CLOSE,
    explode_numeric_values,
    order_by_time,
    with_value,
)
from tapehouse.scale.joins import prefilter_by_keys
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate
from tapehouse.schemas import POINT_KEY, SERIES_KEY

TWO_VALUES_REQUIRED_MESSAGE = "At least two values are required."
THREE_VALUES_REQUIRED_MESSAGE = "At least three values are required."

# Errors below this fraction of a series' largest value are rounding noise and are reported as 0.
ROUNDING_TOLERANCE = 1e-6


def series_summary(
    observations: DataFrame,
    indicator: str = CLOSE,
    start: times.Instant | None = None,
    end: times.Instant | None = None,
    *,
    series: DataFrame | None = None,
    max_points: int | None = None,
) -> DataFrame:
    """Return count, min, max, average, first and last value in an optional inclusive time range."""
    in_range_df = observations.filter(times.between(col("ts"), start, end))
    partials_df = partial_summaries(in_range_df, indicator, series, max_points)
    return partials_df.select(*SERIES_KEY, *summaries.statistics(), summaries.message())


def series_trend(
    observations: DataFrame,
    indicator: str = CLOSE,
    *,
    series: DataFrame | None = None,
    max_points: int | None = None,
    flat_percent: float = ratings.FLAT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute the change from the first to the last value and classify it as up, down or flat."""
    return partial_summaries(observations, indicator, series, max_points).select(
        *SERIES_KEY,
        *trend_columns(flat_percent),
        *_null_unless_two_values(first=col("first"), last=col("last")),
        _insufficient_values_message(MIN_TREND_VALUES, TWO_VALUES_REQUIRED_MESSAGE),
    )


def series_forecast(
    observations: DataFrame,
    indicator: str = CLOSE,
    *,
    series: DataFrame | None = None,
    max_points: int | None = None,
) -> DataFrame:
    """Forecast one step past the last value by least-squares regression of value on row index."""
    return _compute_series_stats(observations, indicator, series, max_points).select(
        *SERIES_KEY,
        *_null_unless_two_values(training_rows=col("count"), last_value=col("last")),
        *forecast_columns(),
        _insufficient_values_message(MIN_TREND_VALUES, TWO_VALUES_REQUIRED_MESSAGE),
    )


def risk_signal(
    observations: DataFrame,
    indicator: str = CLOSE,
    *,
    series: DataFrame | None = None,
    max_points: int | None = None,
    limits: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> DataFrame:
    """Classify risk from the population standard deviation of returns and the latest return."""
    has_enough_values = col("count") >= MIN_RISK_VALUES
    return _compute_series_stats(observations, indicator, series, max_points).select(
        *SERIES_KEY,
        *risk_columns(limits),
        when(has_enough_values, col("count")).alias("observations"),
        when(has_enough_values, col("returns")).alias("return_observations"),
        _insufficient_values_message(MIN_RISK_VALUES, THREE_VALUES_REQUIRED_MESSAGE),
    )


def series_signals(observations: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Compute the summary, trend, forecast and risk of one indicator with a single sort."""
    return select_signals(
        _compute_series_stats(observations, indicator, None, None), SERIES_KEY
    )


def scorecard(observations: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Compute the main signals for every numeric indicator of every series.

    `wanted` is an optional DataFrame of `(asset_id, source_id, indicator)` keys used as a
    best-effort prefilter, so rows for other keys may be omitted.
    """

    def extract_requested_values(points_df: DataFrame) -> DataFrame:
        values_df = explode_numeric_values(points_df)
        return (
            values_df
            if wanted is None
            else prefilter_by_keys(values_df, wanted, [*SERIES_KEY, "indicator"])
        )

    groups = (
        order_by_time(_select_points(observations, wanted))
        .annotate(idx=RunningAggregate.position())
        .transform(extract_requested_values)
        .within("indicator")
        .annotate(previous=RunningAggregate.previous(col("value")))
    )
    return select_signals(_aggregate(groups), groups.keys).select(
        *groups.keys,
        "count",
        "average",
        "percent_change",
        "direction",
        col("forecast_next_value").alias("forecast"),
        "volatility",
        "last_return",
        "risk",
    )


def partial_summaries(
    observations: DataFrame,
    indicator: str = CLOSE,
    series: DataFrame | None = None,
    max_points: int | None = None,
) -> DataFrame:
    """Compute a mergeable summary per series. No sort is needed unless `max_points` is set."""
    points_df = _select_points(observations, series)
    if max_points is not None:
        points_df = _earliest_points(order_by_time(points_df), max_points).rows
    return _join_requested_series(
        summaries.summarize(with_value(points_df, indicator), SERIES_KEY), series
    )


def compute_stats(groups: OrderedGroups) -> DataFrame:
    """Aggregate each group of `(ts, value)` rows into the inputs of the `*_columns` functions.

    Spark prunes the scans and aggregates that a caller doesn't select.
    """
    return _aggregate(
        groups.annotate(
            idx=RunningAggregate.position(),
            previous=RunningAggregate.previous(col("value")),
        )
    )


def _aggregate(groups: OrderedGroups) -> DataFrame:
    value = col("value")
    idx = when(value.isNotNull(), col("idx"))
    simple_return = ratings.simple_return(col("previous"), value)
    return groups.rows.groupBy(*groups.keys).agg(
        *summaries.partial_aggregates(),
        F.max(idx).alias("last_idx"),
        avg(idx).alias("idx_mean"),
        var_pop(idx).alias("idx_variance"),
        *(
            aggregate.alias(name)
            for name, aggregate in regression_aggregates(value, idx).items()
        ),
        count(simple_return).alias("returns"),
        avg(simple_return).alias("return_mean"),
        var_pop(simple_return).alias("return_variance"),
        max_by(simple_return, when(simple_return.isNotNull(), col("ts"))).alias(
            "latest_return"
        ),
    )


def regression_aggregates(y: Column, x: Column) -> dict[str, Column]:
    """Build aggregates for the least-squares fit and `regression_rmse`, ignoring null `y` rows."""
    return {
        "slope": regr_slope(y, x),
        "intercept": regr_intercept(y, x),
        "variance": var_pop(y),
        "covariance": covar_pop(y, x),
    }


def regression_rmse() -> Column:
    """Compute the RMSE from the regression aggregates, avoiding a second pass over the data."""
    residual_variance = col("variance") - col("slope") * col("covariance")
    return sqrt(greatest(residual_variance, lit(0.0)))


def zero_if_negligible(error: Column, max_abs_value: Column) -> Column:
    """Return 0 if `error` is below the relative rounding tolerance, otherwise `error`."""
    return when(error < max_abs_value * ROUNDING_TOLERANCE, 0.0).otherwise(error)


def trend_columns(flat_percent: float = ratings.FLAT_THRESHOLD_PERCENT) -> list[Column]:
    """Build the trend columns from a partial summary."""
    first, last = col("first"), col("last")
    percent_change = when(
        col("count") >= MIN_TREND_VALUES, ratings.percent_change(first, last)
    )
    return [
        ratings.direction(percent_change, flat_percent).alias("direction"),
        *_null_unless_two_values(
            absolute_change=last - first, percent_change=percent_change
        ),
    ]


def forecast_columns() -> list[Column]:
    """Build the forecast columns from the output of `compute_stats`."""
    return _null_unless_two_values(
        forecast_next_value=col("intercept") + col("slope") * (col("last_idx") + 1),
        model_slope=col("slope"),
        model_intercept=col("intercept"),
        training_rmse=zero_if_negligible(
            regression_rmse(), greatest(F.abs("min"), F.abs("max"))
        ),
    )


def risk_columns(limits: RiskThresholds = DEFAULT_RISK_THRESHOLDS) -> list[Column]:
    """Build `risk`, `volatility` and `last_return` from the output of `compute_stats`."""
    volatility = ratings.metric_if_enough_values(col("count"), sqrt("return_variance"))
    last_return = ratings.metric_if_enough_values(col("count"), col("latest_return"))
    return [
        ratings.risk_level(volatility, last_return, limits).alias("risk"),
        volatility.alias("volatility"),
        last_return.alias("last_return"),
    ]


def select_signals(stats_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the summary, trend, forecast and risk columns from the output of `compute_stats`."""
    return stats_df.select(
        *keys,
        *summaries.statistics(),
        *trend_columns(),
        *forecast_columns(),
        *risk_columns(),
    )


def _null_unless_two_values(**columns: Column) -> list[Column]:
    has_enough_values = col("count") >= MIN_TREND_VALUES
    return [
        when(has_enough_values, column).alias(name) for name, column in columns.items()
    ]


def _insufficient_values_message(min_count: int, message: str) -> Column:
    return when(coalesce("count", lit(0)) < min_count, message).alias("message")


def _select_points(observations: DataFrame, series: DataFrame | None) -> DataFrame:
    points_df = observations.select(*POINT_KEY, "indicators")
    return (
        points_df
        if series is None
        else prefilter_by_keys(points_df, series, SERIES_KEY)
    )


def _earliest_points(groups: OrderedGroups, max_points: int | None) -> OrderedGroups:
    if max_points is None:
        return groups
    indexed_groups = groups.annotate(idx=RunningAggregate.position())
    return indexed_groups.transform(
        lambda df: df.filter(col("idx") < max_points).drop("idx")
    )


def _join_requested_series(stats_df: DataFrame, series: DataFrame | None) -> DataFrame:
    if series is None:
        return stats_df
    return series.select(*SERIES_KEY).distinct().join(stats_df, SERIES_KEY, "left")


def _compute_series_stats(
    observations: DataFrame,
    indicator: str,
    series: DataFrame | None,
    max_points: int | None,
) -> DataFrame:
    groups = _earliest_points(
        order_by_time(_select_points(observations, series)), max_points
    )
    return _join_requested_series(
        compute_stats(groups.transform(lambda df: with_value(df, indicator))), series
    )

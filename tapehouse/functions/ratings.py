"""Column expressions for percent changes, returns, trend directions and risk levels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

UNKNOWN = "unknown"
RISK_LEVELS = ("high", "medium", "low")

MIN_TREND_VALUES = 2
MIN_RISK_VALUES = 3
FLAT_THRESHOLD_PERCENT = 1.0


@dataclass(frozen=True)
class RiskThresholds:
    """Thresholds per risk level, met if volatility >= `*_volatility` or last return <= `*_fall`."""

    high_volatility: float = 0.04
    high_fall: float = -0.05
    medium_volatility: float = 0.02
    medium_fall: float = -0.025


DEFAULT_RISK_THRESHOLDS = RiskThresholds()


def simple_return(previous: Column, current: Column) -> Column:
    """Compute the relative change, or null if `previous` is null or 0."""
    return try_divide(current - previous, previous)


def percent_change(first: Column, last: Column) -> Column:
    """Compute percent change from `first`, or 0 if it is 0. A negative `first` flips the sign."""
    return when(first == 0, 0.0).otherwise(simple_return(first, last) * 100)


def direction(
    pct_change: Column, flat_threshold: float = FLAT_THRESHOLD_PERCENT
) -> Column:
    """Classify a change as 'up', 'down' or 'flat' (within `flat_threshold`); 'unknown' if null."""
    return (
        when(pct_change.isNull(), UNKNOWN)
        .when(pct_change > flat_threshold, "up")
        .when(pct_change < -flat_threshold, "down")
        .otherwise("flat")
    )


def risk_level(
    volatility: Column,
    last_return: Column,
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> Column:
    """Classify risk as 'high', 'medium' or 'low', or 'unknown' if volatility is null."""
    is_high = (volatility >= thresholds.high_volatility) | (
        last_return <= thresholds.high_fall
    )
    is_medium = (volatility >= thresholds.medium_volatility) | (
        last_return <= thresholds.medium_fall
    )
    return (
        when(volatility.isNull(), UNKNOWN)
        .when(is_high, "high")
        .when(is_medium, "medium")
        .otherwise("low")
    )


def metric_if_enough_values(value_count: Column, metric: Column) -> Column:
    """Return `metric` (0 if the series has no returns), or null if there are too few values."""
    return when(value_count >= MIN_RISK_VALUES, coalesce(metric, lit(0.0)))

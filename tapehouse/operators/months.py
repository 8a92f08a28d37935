"""Signal statistics, computed as partial aggregates per series and UTC month and then merged.

A new point affects only the statistics of its own month, even if it arrives late. Signals can
therefore be updated incrementally without re-sorting the history of any series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from tapehouse.functions import ratings, times
from tapehouse.operators import signals, summaries
from tapehouse.operators.series import with_value
from tapehouse.scale.ordered import OrderedGroups, WindowFrame
from tapehouse.schemas import SERIES_KEY, SERIES_DDL

SERIES_MONTH = [*SERIES_KEY, "month"]
STATS_DDL = f"""{SERIES_DDL}, month date, {summaries.PARTIAL_DDL}, last_idx bigint,
    idx_mean double, idx_variance double, variance double, covariance double, returns bigint,
    return_mean double, return_variance double, latest_return double"""


def with_month(points: DataFrame) -> DataFrame:
    """Add `month` unless it already exists, as it does in a table partitioned by month."""
    if "month" in points.columns:
        return points
    return points.withColumn("month", times.month_of(col("ts")))


def compute_monthly_stats(points: DataFrame, indicator: str | None = None) -> DataFrame:
    """Run `signals.compute_stats` per series and month on `indicator`, or on `value` if None."""
    value_col = "value" if indicator is None else "indicators"
    monthly_points = with_month(points).select(*SERIES_MONTH, "ts", value_col)
    monthly_groups = OrderedGroups.of(monthly_points, SERIES_MONTH, ["ts"])
    if indicator is not None:
        monthly_groups = monthly_groups.transform(lambda df: with_value(df, indicator))
    return signals.compute_stats(monthly_groups)


def merge_monthly_stats(monthly_stats: DataFrame) -> DataFrame:
    """Merge monthly statistics into the `signals.compute_stats` result for each full series.

    Variances are pooled around the overall means (Chan et al., 1979) to avoid catastrophic
    cancellation.
    """
    prior_months = WindowFrame.BEFORE.window(SERIES_KEY, ["month"])
    offset = zeroifnull(F.sum("points").over(prior_months))
    reindexed = monthly_stats.withColumns(
        {
            "last_idx": col("last_idx") + offset,
            "idx_mean": col("idx_mean") + offset,
            "bridge": ratings.simple_return(
                last("last", True).over(prior_months), col("first")
            ),
        }
    )
    centered = _with_boundary_return(reindexed).withColumns(
        {
            "idx_gap": _deviation_from_pooled_mean(col("idx_mean"), "count"),
            "value_gap": _deviation_from_pooled_mean(
                try_divide("total", "count"), "count"
            ),
            "return_gap": _deviation_from_pooled_mean(col("return_mean"), "returns"),
        }
    )
    month_with_return = when(isnotnull("latest_return"), col("month"))
    merged = summaries.merge(
        centered,
        SERIES_KEY,
        F.max("last_idx").alias("last_idx"),
        _weighted_mean(col("idx_mean"), "count").alias("idx_mean"),
        _pooled_moment("idx_variance", "idx_gap", "idx_gap", "count"),
        _pooled_moment("variance", "value_gap", "value_gap", "count"),
        _pooled_moment("covariance", "idx_gap", "value_gap", "count"),
        F.sum("returns").alias("returns"),
        _pooled_moment("return_variance", "return_gap", "return_gap", "returns"),
        max_by("latest_return", month_with_return).alias("latest_return"),
    )
    slope = try_divide("covariance", "idx_variance")
    intercept = try_divide("total", "count") - slope * col("idx_mean")
    return merged.withColumns({"slope": slope, "intercept": intercept})


def _with_boundary_return(monthly_stats: DataFrame) -> DataFrame:
    """Include the return across each month boundary, if any, as the later month's first return."""
    boundary_return = col("bridge")
    n = col("returns")
    mean = coalesce("return_mean", boundary_return)
    mean_delta = (boundary_return - mean) / (n + 1)
    updates = {
        "returns": n + 1,
        "return_mean": mean + mean_delta,
        "return_variance": n
        * (zeroifnull("return_variance") / (n + 1) + mean_delta**2),
        "latest_return": coalesce("latest_return", boundary_return),
    }
    return monthly_stats.withColumns(
        {
            name: when(boundary_return.isNull(), col(name)).otherwise(expr)
            for name, expr in updates.items()
        }
    )


def _weighted_mean(value: Column, weight_col: str) -> Column:
    return try_divide(F.sum(value * col(weight_col)), F.sum(weight_col))


def _deviation_from_pooled_mean(mean: Column, weight_col: str) -> Column:
    window = Window.partitionBy(*SERIES_KEY)
    return mean - try_divide(
        F.sum(mean * col(weight_col)).over(window), F.sum(weight_col).over(window)
    )


def _pooled_moment(
    moment_col: str, dx_col: str, dy_col: str, weight_col: str
) -> Column:
    return _weighted_mean(
        col(moment_col) + col(dx_col) * col(dy_col), weight_col
    ).alias(moment_col)

"""Data quality checks for errors in stored values that schema validation doesn't catch on load."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    log10,
    struct,
    try_divide,
    when,
)

from tapehouse.functions import bags, times
from tapehouse.operators.market import daily_closes
from tapehouse.operators.series import CLOSE, ordered_values, with_returns
from tapehouse.scale.group_stats import GroupStats, apply_per_group
from tapehouse.schemas import POINT_KEY, SERIES_KEY

PRICE_INDICATORS = ("open", "high", "low", "close", "quoted_price", "bid", "ask")

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_MAD = 1e-12


def price_violations(observations: DataFrame) -> DataFrame:
    """Return one row per point and violated price rule. Missing indicators are not violations."""
    fields = {name: name for name in (*PRICE_INDICATORS, "volume")}
    points = bags.with_numeric_fields(observations, "indicators", **fields)
    low, high = col("low"), col("high")
    rules = {
        "non_numeric_price": reduce(
            or_, (col(f"has_{p}") & isnull(p) for p in PRICE_INDICATORS)
        ),
        "non_positive_price": least(*PRICE_INDICATORS) <= 0,
        "low_above_high": low > high,
        "outside_range": (low <= high)
        & ((least("open", "close") < low) | (greatest("open", "close") > high)),
        "crossed_quote": col("bid") > col("ask"),
        "negative_volume": col("volume") < 0,
    }
    violation = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return points.select("record_id", violation.alias("rule"), *POINT_KEY).dropna(
        subset=["rule"]
    )


def series_gaps(observations: DataFrame) -> DataFrame:
    """Find runs of weekdays with no points between each series' first and last day."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("day_after")
    missing_weekdays = times.weekdays_between(col("day_before"), col("day_after"))
    return (
        observations.select(*SERIES_KEY, times.utc_day(col("ts")).alias("day_after"))
        .distinct()
        .withColumn("day_before", lag("day_after").over(window))
        .select(
            *SERIES_KEY,
            "day_before",
            "day_after",
            missing_weekdays.alias("missing_weekdays"),
        )
        .filter(col("missing_weekdays") > 0)
    )


def stale_runs(
    observations: DataFrame, indicator: str = CLOSE, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` equal daily closes. Days without a close don't end a run.

    A stale feed repeats its last price, which understates the series' volatility and risk.
    `is_ongoing` is true if the run includes the series' latest close.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    return (
        daily_closes(observations, indicator)
        .withColumns(
            {
                "moved": col("close") != lag("close").over(window),
                "is_last": lead("day").over(window).isNull(),
            }
        )
        .withColumn("run", count_if("moved").over(window))
        .groupBy(*SERIES_KEY, "run", "close")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days"),
            F.max("is_last").alias("is_ongoing"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def scale_errors(
    observations: DataFrame, indicator: str = CLOSE, tolerance: float = 0.25
) -> DataFrame:
    """Find isolated values with a misplaced decimal point, such as cents sent instead of dollars.

    A value is flagged if rescaling it by a power of ten brings it within `tolerance` of both
    neighbours. Persistent scale changes, such as splits, aren't reported. Only positive values
    are considered.
    """

    def with_lagged_values(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "suspect": lag(struct("ts", "value")).over(window),
                "before": lag("value", 2).over(window),
            }
        )

    positive_values = ordered_values(observations, indicator).transform(
        lambda df: df.filter(col("value") > 0)
    )
    candidate = col("suspect.value")
    previous_value = col("before")
    next_value = col("value")
    exponent = floor(log10(candidate) - log10(previous_value) + 0.5).cast("int")
    corrected = try_divide(candidate, F.pow(lit(10.0), exponent))
    rel_error = greatest(
        F.abs(corrected / previous_value - 1), F.abs(corrected / next_value - 1)
    )
    return (
        positive_values.trailing(2, with_lagged_values)
        .rows.filter((exponent != 0) & (rel_error <= tolerance))
        .select(
            *SERIES_KEY,
            "suspect.*",
            exponent.alias("digits_off"),
            corrected.alias("corrected_value"),
        )
    )


def return_outliers(
    observations: DataFrame,
    indicator: str = CLOSE,
    min_score: float = 6.0,
    min_returns: int = 20,
) -> DataFrame:
    """Find outlier returns per series by robust z-score (median and median absolute deviation).

    Both medians are exact. Unlike a standard deviation, they aren't inflated by the outliers.
    """

    def find_outliers(returns: DataFrame, stats: GroupStats) -> DataFrame:
        deviation = col("simple_return") - col("median")
        returns = stats.attach_median(returns, "simple_return", "median")
        returns = stats.attach_median(
            returns.withColumn("gap", F.abs(deviation)), "gap", "mad"
        )
        return (
            stats.attach(returns, n=count("*"))
            .withColumn("score", try_divide(deviation, _MAD_TO_SIGMA * col("mad")))
            .filter((col("n") >= min_returns) & (col("mad") >= _MIN_MAD))
            .filter(F.abs("score") > min_score)
            .select(*POINT_KEY, "value", "simple_return", "score")
        )

    return apply_per_group(
        with_returns(ordered_values(observations, indicator)), find_outliers
    )

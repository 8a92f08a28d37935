"""Rolling metrics without look-ahead: no row depends on a later point of its series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    last,
    lit,
    row_number,
    stddev_pop,
    when,
)

from tapehouse.functions import ratings
from tapehouse.functions.ratings import (
    DEFAULT_RISK_THRESHOLDS,
    MIN_RISK_VALUES,
    RiskThresholds,
)
from tapehouse.operators.series import (
    CLOSE,
    order_by_time,
    select_numeric_values,
    ordered_values,
)
from tapehouse.scale.ordered import RunningAggregate
from tapehouse.scale.recurrence import with_decayed_sums
from tapehouse.scale.scratch import materialize_for_reuse
from tapehouse.schemas import POINT_KEY, SERIES_KEY


def moving_averages(
    observations: DataFrame,
    indicator: str = CLOSE,
    sma_lengths: Sequence[int] = (5, 20),
    ema_span: int = 20,
) -> DataFrame:
    """Compute simple (`sma_<n>`) and exponential (`ema_<span>`) moving averages at each value.

    Windows are row-based, not time-based. An SMA is null until its window is full. The EMA is
    seeded with the first value and uses a smoothing factor of 2 / (span + 1).
    """

    def with_smas(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                f"sma_{n}": when(
                    row_number().over(window) >= n,
                    avg("value").over(window.rowsBetween(1 - n, 0)),
                )
                for n in sma_lengths
            }
        )

    alpha = 2 / (ema_span + 1)
    ema_col = f"ema_{ema_span}"
    values = materialize_for_reuse(
        select_numeric_values(observations.select(*POINT_KEY, "indicators"), indicator)
    )
    weighted = (
        order_by_time(values)
        .trailing(max(sma_lengths), with_smas)
        .annotate(place=RunningAggregate.position())
        .rows.withColumn(
            "term", col("value") * when(col("place") > 0, alpha).otherwise(1)
        )
    )
    averages = with_decayed_sums(
        weighted, SERIES_KEY, "place", "term", {ema_col: 1 - alpha}
    )
    return averages.select(
        *POINT_KEY, "value", *(f"sma_{n}" for n in sma_lengths), ema_col
    )


def rolling_risk(
    observations: DataFrame,
    indicator: str = CLOSE,
    lookback: int = 20,
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> DataFrame:
    """Compute the risk signal over each value and the `lookback` preceding values.

    Output starts at the third value of each series.
    """
    rated = ordered_values(observations, indicator).trailing(
        max(lookback, MIN_RISK_VALUES),
        lambda df, window: _with_rolling_risk(df, window, lookback, thresholds),
    )
    return rated.rows.filter(isnotnull("risk")).select(
        *POINT_KEY, "return_observations", "volatility", "last_return", "risk"
    )


def risk_backtest(
    observations: DataFrame,
    indicator: str = CLOSE,
    lookback: int = 20,
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> DataFrame:
    """Measure how often the next return was a sharp fall, per provider and rolling risk level.

    `falls` and `deep_falls` count returns at or below the medium-risk and high-risk thresholds,
    respectively. With well-calibrated thresholds, `fall_share` increases with the risk level.
    """

    def with_lagged_risk(df: DataFrame, window: WindowSpec) -> DataFrame:
        rated = _with_rolling_risk(df, window, lookback, thresholds)
        return rated.withColumn("risk", lag("risk").over(window))

    preceding_rows = max(lookback, MIN_RISK_VALUES) + 1
    return (
        ordered_values(observations, indicator)
        .trailing(preceding_rows, with_lagged_risk)
        .rows.dropna(subset=["risk", "change"])
        .groupBy("source_id", "risk")
        .agg(
            count("*").alias("ratings"),
            count_if(col("change") <= thresholds.medium_fall).alias("falls"),
            count_if(col("change") <= thresholds.high_fall).alias("deep_falls"),
        )
        .withColumn("fall_share", col("falls") / col("ratings"))
    )


def _with_rolling_risk(
    df: DataFrame, window: WindowSpec, lookback: int, thresholds: RiskThresholds
) -> DataFrame:
    """Add returns as `change`, plus risk metrics. `risk` is null until `MIN_RISK_VALUES` values."""
    lookback_window = window.rowsBetween(1 - lookback, 0)
    simple_return = ratings.simple_return(lag("value").over(window), col("value"))
    returns = df.withColumns(
        {"change": simple_return, "seen": row_number().over(window)}
    )
    metrics = returns.withColumns(
        {
            "return_observations": count("change").over(lookback_window),
            "volatility": coalesce(
                stddev_pop("change").over(lookback_window), lit(0.0)
            ),
            "last_return": coalesce(
                last("change", True).over(lookback_window), lit(0.0)
            ),
        }
    )
    risk = ratings.risk_level(col("volatility"), col("last_return"), thresholds)
    return metrics.withColumn("risk", when(col("seen") >= MIN_RISK_VALUES, risk))

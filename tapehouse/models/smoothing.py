"""Simple exponential smoothing with the smoothing factor tuned per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    lit,
    max_by,
    sqrt,
    struct,
    zeroifnull,
)

from tapehouse.operators.series import CLOSE, ordered_values
from tapehouse.scale.ordered import RunningAggregate
from tapehouse.scale.recurrence import with_decayed_sums
from tapehouse.schemas import SERIES_KEY

ALPHAS = tuple(step / 10 for step in range(1, 11))
MIN_VALUES = 3
_TIE_TOLERANCE = 1e-9


def smoothing_forecast(
    observations: DataFrame, indicator: str = CLOSE, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Return, per series, the `alpha` that minimizes squared one-step error and its final level.

    The level starts at the first value and moves by `alpha` times each error. The error recurrence
    `error[i] = value[i] - value[i-1] + (1 - alpha) * error[i-1]` is evaluated in parallel, even
    within a single series. Ties are broken by the smallest `alpha`.
    """
    values = ordered_values(observations, indicator).annotate(
        place=RunningAggregate.position(),
        previous=RunningAggregate.previous(col("value")),
    )
    deltas = values.rows.select(
        *SERIES_KEY,
        "place",
        "value",
        zeroifnull(col("value") - col("previous")).alias("step"),
    )
    alpha_by_column = {f"error{i}": alpha for i, alpha in enumerate(sorted(alphas))}
    decays = {name: 1 - alpha for name, alpha in alpha_by_column.items()}
    errors = with_decayed_sums(deltas, SERIES_KEY, "place", "step", decays)
    fits = [
        struct(
            F.sum(col(name) * col(name)).alias("squares"),
            lit(alpha).alias("alpha"),
            max_by(col("value") - (1 - alpha) * col(name), "place").alias("level"),
        )
        for name, alpha in alpha_by_column.items()
    ]
    min_sse = array_min("fits.squares")
    best_fit = F.filter(
        "fits", lambda fit: fit["squares"] <= min_sse * (1 + _TIE_TOLERANCE)
    )[0]
    return (
        errors.groupBy(*SERIES_KEY)
        .agg(count("*").alias("training_rows"), array(*fits).alias("fits"))
        .filter(col("training_rows") >= MIN_VALUES)
        .withColumn("best", best_fit)
        .select(
            *SERIES_KEY,
            "training_rows",
            "best.alpha",
            col("best.level").alias("forecast_next_value"),
            sqrt(col("best.squares") / (col("training_rows") - 1)).alias(
                "training_rmse"
            ),
        )
    )

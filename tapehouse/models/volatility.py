"""A forward-looking risk signal from a GARCH(1,1) model of each series (Bollerslev, 1986)."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    date_from_unix_date,
    lit,
    pandas_udf,
    size,
)

from tapehouse.functions import ratings
from tapehouse.models import kernels
from tapehouse.operators.market import MIN_RETURN_DAYS, return_vectors
from tapehouse.schemas import SERIES_KEY

_FIT_DDL = """omega double, alpha double, beta double, long_run_volatility double,
    forecast_volatility double"""


def conditional_volatility(
    observations: DataFrame,
    min_days: int = MIN_RETURN_DAYS,
    max_persistence: float = 0.999,
    refinements: int = 10,
) -> DataFrame:
    """Fit GARCH(1,1) to each series' daily returns and forecast volatility one day ahead.

    The model is `variance[t+1] = omega + alpha * demeaned_return[t]^2 + beta * variance[t]`.
    `risk` applies the standard volatility thresholds to the forecast. Each series is reduced to one
    value per day before fitting, so its size is bounded by the number of calendar days.
    """

    @pandas_udf(_FIT_DDL)
    def fit_garch_udf(returns: pd.Series) -> pd.DataFrame:
        return kernels.fit_garch(returns, max_persistence, refinements)

    fitted = return_vectors(observations, min_days).withColumn(
        "fit", fit_garch_udf("returns")
    )
    return fitted.select(
        *SERIES_KEY,
        size("days").cast("long").alias("days"),
        date_from_unix_date(array_max("days")).alias("last_day"),
        "fit.*",
        ratings.risk_level(col("fit.forecast_volatility"), lit(0.0)).alias("risk"),
    )

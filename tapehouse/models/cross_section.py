"""Cross-sectional models of daily returns across all series."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    pandas_udf,
    size,
    sqrt,
    stddev_pop,
    when,
)

from tapehouse.models import kernels
from tapehouse.operators.market import (
    MIN_RETURN_DAYS,
    daily_returns,
    return_calendar,
    return_vectors,
)
from tapehouse.scale.scratch import materialize
from tapehouse.schemas import SERIES_KEY


def market_factor(
    observations: DataFrame, min_days: int = MIN_RETURN_DAYS
) -> DataFrame:
    """Return each series' loading on the leading factor of daily returns.

    The factor is the first right singular vector of the uncentered series-by-day matrix, with 0
    for missing returns. Only a day-by-day Gram matrix is collected to the driver.
    """
    vectors = materialize(return_vectors(observations, min_days))
    calendar = np.array(return_calendar(vectors))
    factor, explained_share = (
        _leading_factor(vectors, calendar) if len(calendar) else (calendar, 0.0)
    )

    @pandas_udf("double")
    def loading_udf(days: pd.Series, returns: pd.Series) -> pd.Series:
        return pd.Series(
            np.nan_to_num(kernels.align_to_calendar(days, returns, calendar)) @ factor
        )

    return vectors.select(
        *SERIES_KEY,
        size("days").cast("long").alias("days"),
        loading_udf("days", "returns").alias("loading"),
        lit(explained_share).alias("explained_share"),
    )


def _leading_factor(
    vectors: DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the leading factor and its explained variance ratio.

    The sign is chosen so that the loadings have a non-negative sum.
    """
    ddl = "line bigint, sums array<double>"

    def merge_sums(partial_sums: pd.DataFrame) -> pd.DataFrame:
        return partial_sums.head(1).assign(
            sums=[np.stack(partial_sums["sums"]).sum(axis=0)]
        )

    matrix_rows = (
        vectors.select("days", "returns")
        .mapInPandas(
            lambda batches: kernels.partial_gram_matrix(batches, calendar), ddl
        )
        .groupBy("line")
        .applyInPandas(merge_sums, ddl)
        .toArrow()
        .sort_by("line")
    )
    *gram_rows, daily_totals = matrix_rows["sums"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(np.stack(gram_rows))
    factor = (
        eigenvectors[:, -1]
        if daily_totals @ eigenvectors[:, -1] >= 0
        else -eigenvectors[:, -1]
    )
    return factor, (
        float(eigenvalues[-1] / eigenvalues.sum()) if eigenvalues[-1] > 0 else 0.0
    )


def cluster_series(
    observations: DataFrame,
    clusters: int = 5,
    min_days: int = MIN_RETURN_DAYS,
    seed: int = 1,
) -> DataFrame:
    """Cluster series by k-means on the standardized mean and volatility of their daily returns."""
    features = ["mean_return", "volatility"]
    series_stats = materialize(
        daily_returns(observations)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("days"),
            avg("daily_return").alias("mean_return"),
            stddev_pop("daily_return").alias("volatility"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )
    moments = series_stats.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    if not any(stddev for _, stddev in moments):
        return series_stats.withColumn("cluster", lit(0))
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, moments, strict=True)
    ]
    features_df = series_stats.withColumn("features", array_to_vector(array(*z_scores)))
    k_means = KMeans(
        k=clusters, predictionCol="cluster", maxIter=100, tol=5e-3, seed=seed
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


@dataclass(frozen=True)
class PooledModel:
    """An autoregression pooled over all series. `scored` is empty if the fit is not unique."""

    intercept: float
    coefficients: tuple[float, ...]
    scored: DataFrame

    def held_out(self) -> DataFrame:
        """Return the `actual` and `predicted` returns for the test period."""
        return self.scored.where(col("period") == "test").drop("period")

    def errors(self) -> DataFrame:
        """Return the example count and RMSE for the train and test periods."""
        squared_error = (col("actual") - col("predicted")) ** 2
        return self.scored.groupBy("period").agg(
            count("*").alias("examples"), sqrt(avg(squared_error)).alias("rmse")
        )


def train_pooled_model(
    observations: DataFrame, first_test_day: date, lags: int = 5
) -> PooledModel:
    """Fit OLS of each daily return on the previous `lags` returns, on days before `first_test_day`.

    One aggregation computes the covariances; the normal equations have only `lags` unknowns.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    features = [f"lag{lag}" for lag in range(1, lags + 1)]
    examples = materialize(
        daily_returns(observations)
        .select(
            *SERIES_KEY,
            "day",
            col("daily_return").alias("actual"),
            when(col("day") < first_test_day, "train")
            .otherwise("test")
            .alias("period"),
            *(
                F.lag("daily_return", i + 1).over(window).alias(f)
                for i, f in enumerate(features)
            ),
        )
        .dropna(subset=features)
    )
    columns = [*features, "actual"]
    means, covariances = (
        examples.where(col("period") == "train")
        .agg(
            array(*map(avg, columns)),
            array(*(array(*(covar_pop(a, b) for b in columns)) for a in features)),
        )
        .first()
    )
    means = np.array(means, dtype=float)
    covariances = np.array(covariances, dtype=float)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    tolerance = 1e-12 * (np.diag(cov_xx) + means[:-1] ** 2).max()
    if np.isnan(tolerance) or np.linalg.eigvalsh(cov_xx).min() <= tolerance:
        intercept, coefficients, examples = 0.0, (), examples.limit(0)
    else:
        solution = np.linalg.solve(cov_xx, cov_xy)
        intercept, coefficients = float(means[-1] - solution @ means[:-1]), tuple(
            solution.tolist()
        )
    terms = (
        weight * col(name) for weight, name in zip(coefficients, features, strict=False)
    )
    scored = examples.withColumn("predicted", sum(terms, lit(intercept))).drop(
        *features
    )
    return PooledModel(intercept, coefficients, scored)

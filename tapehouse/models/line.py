"""Linear trend forecasts that extend the single-pass regression in `operators.signals`."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tapehouse.functions.ratings import MIN_TREND_VALUES
from tapehouse.operators import signals
from tapehouse.operators.series import (
    CLOSE,
    order_by_time,
    filter_series,
    select_numeric_values,
)
from tapehouse.scale.group_stats import GroupStats, apply_per_group
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.scratch import materialize
from tapehouse.schemas import POINT_KEY, SERIES_KEY

REPORT_DDL = """asset_id string, source_id string, training_rows bigint, last_value double,
    forecast_next_value double, model_slope double, model_intercept double, training_rmse double"""


def _indexed_values(observations: DataFrame, indicator: str) -> OrderedGroups:
    points = order_by_time(observations.select(*POINT_KEY, "indicators"))
    return points.annotate(idx=RunningAggregate.position()).transform(
        lambda df: select_numeric_values(df, indicator)
    )


@dataclass(frozen=True)
class LinearTrendModel:
    """MLlib regression of value on position for one series. `pipeline` can be saved and loaded."""

    pipeline: PipelineModel
    training: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` for each row's position `idx`."""
        return self.pipeline.transform(df).drop("features")

    def report(self) -> DataFrame:
        """Return one row with the model coefficients, training RMSE and next-value forecast."""
        model = self.pipeline.stages[-1]
        rmse = sqrt(avg((col("value") - col("prediction")) ** 2))
        metrics = (
            self.score(self.training)
            .groupBy(*SERIES_KEY)
            .agg(
                count("*").alias("training_rows"),
                max_by("value", "idx").alias("last_value"),
                signals.zero_if_negligible(rmse, F.max(F.abs("value"))).alias(
                    "training_rmse"
                ),
                (F.max("idx") + 1).alias("idx"),
            )
        )
        return self.score(metrics).select(
            *SERIES_KEY,
            "training_rows",
            "last_value",
            col("prediction").alias("forecast_next_value"),
            lit(float(model.coefficients[0])).alias("model_slope"),
            lit(model.intercept).alias("model_intercept"),
            "training_rmse",
        )


def train_linear_model(
    observations: DataFrame, asset_id: str, source_id: str, indicator: str = CLOSE
) -> LinearTrendModel | None:
    """Run a distributed fit on one series of any length. Return None for fewer than two values."""
    points = filter_series(observations, asset_id, source_id)
    training = materialize(_indexed_values(points, indicator).rows)
    if len(training.take(MIN_TREND_VALUES)) < MIN_TREND_VALUES:
        return None
    stages = [
        VectorAssembler(inputCols=["idx"], outputCol="features"),
        LinearRegression(labelCol="value", solver="normal"),
    ]
    return LinearTrendModel(Pipeline(stages=stages).fit(training), training)


def find_longest_series(
    observations: DataFrame, indicator: str = CLOSE
) -> tuple[str, str] | None:
    """Return the key of the series with the most numeric values, breaking ties by smallest key."""
    values = select_numeric_values(
        observations.select(*SERIES_KEY, "indicators"), indicator
    )
    longest = (
        values.groupBy(*SERIES_KEY).count().orderBy(desc("count"), *SERIES_KEY).first()
    )
    return None if longest is None else (longest.asset_id, longest.source_id)


def backtest(observations: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Backtest the linear forecast over an expanding window and return error metrics per series.

    Each value from the third onward is predicted from all earlier values. The naive baseline
    repeats the previous value. Running sums compute all regressions of a series in one pass.
    """
    x, y = col("idx").cast("double"), col("value")
    sum_terms = {"n": lit(1), "sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_xy": x * y}
    values = _indexed_values(observations, indicator).annotate(
        previous=RunningAggregate.previous(y),
        **{
            name: RunningAggregate.total(term, WindowFrame.BEFORE)
            for name, term in sum_terms.items()
        },
    )
    n, sum_x, sum_y, sum_xx, sum_xy = map(col, sum_terms)
    slope = try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
    predicted = try_divide(sum_y + slope * (n * x - sum_x), n)
    errors = values.rows.select(
        *SERIES_KEY,
        y,
        when(n >= MIN_TREND_VALUES, y - predicted).alias("line"),
        when(n >= MIN_TREND_VALUES, y - col("previous")).alias("naive"),
    )
    metrics = {
        "mae": avg(F.abs("line")),
        "rmse": sqrt(avg(col("line") ** 2)),
        "naive_mae": avg(F.abs("naive")),
        "naive_rmse": sqrt(avg(col("naive") ** 2)),
    }
    max_abs_value = F.max(F.abs(y))
    results = errors.groupBy(*SERIES_KEY).agg(
        count("naive").alias("forecasts"),
        *(
            signals.zero_if_negligible(metric, max_abs_value).alias(name)
            for name, metric in metrics.items()
        ),
    )
    return results.filter(col("forecasts") > 0)


def robust_forecast(
    observations: DataFrame,
    indicator: str = CLOSE,
    max_residual: float = 3.0,
    max_refits: int = 10,
) -> DataFrame:
    """Forecast each series using linear regression with iterative outlier removal.

    Each iteration permanently drops values whose absolute residual exceeds `max_residual` times
    the RMSE, then refits. The `rounds` column counts the iterations that dropped any values.
    """
    value = col("value")
    idx = col("idx")
    converged = col("settled")
    fit_aggs = signals.regression_aggregates(value, idx) | {
        "kept": count("*"),
        "first_idx": F.min(idx),
    }
    series_aggs = {
        "size": count("*"),
        "largest": F.max(F.abs(value)),
        "last_idx": F.max(idx),
    }
    fit = struct("kept", "slope", "intercept")
    residual = F.abs(value - (col("intercept") + col("slope") * idx))
    tolerance = greatest(
        max_residual * signals.regression_rmse(),
        signals.ROUNDING_TOLERANCE * col("largest"),
    )
    is_first = idx == col("first_idx")
    dropped_outliers = ~converged & (col("kept") < col("fit.kept"))
    state_updates = {
        "fit": when(dropped_outliers, fit).otherwise(col("fit")),
        "rounds": col("rounds") + dropped_outliers.cast("int"),
        "settled": ~dropped_outliers,
    }

    def refit(df: DataFrame, stats: GroupStats) -> DataFrame:
        df = (
            stats.attach(df, **series_aggs, **fit_aggs)
            .filter(col("size") >= MIN_TREND_VALUES)
            .withColumns({"fit": fit, "rounds": lit(0), "settled": lit(False)})
        )
        for _ in range(max_refits):
            if stats.rules_out(df, ~converged & (residual > tolerance)):
                break
            df = stats.attach(
                df.filter(converged | (residual <= tolerance)), **fit_aggs
            )
            # Reduce each converged series to a single row that holds its fit.
            df = df.withColumns(state_updates).filter(~converged | is_first)
        return df.filter(is_first).select(
            *SERIES_KEY, "rounds", "size", "last_idx", "fit.*"
        )

    forecast = col("intercept") + col("slope") * (col("last_idx") + 1)
    return apply_per_group(_indexed_values(observations, indicator), refit).select(
        *SERIES_KEY,
        "rounds",
        col("kept").alias("kept_values"),
        (col("size") - col("kept")).alias("dropped_values"),
        col("slope").alias("model_slope"),
        col("intercept").alias("model_intercept"),
        forecast.alias("forecast_next_value"),
    )

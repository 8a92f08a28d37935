"""Jobs that fit models to the series.

Jobs that produce an evaluation report publish it as a table in `report_dir`, which defaults to a
new directory under the checkpoint directory. Read the latest report with
`SnapshotTable(spark, report_dir).read()`.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse.models import (
    correlation,
    cross_section,
    line,
    risk_outlook,
    smoothing,
    volatility,
)
from tapehouse.operators.series import CLOSE
from tapehouse.scale.scratch import new_scratch_path
from tapehouse.schemas import OBSERVATIONS
from tapehouse.sources.revisions import SnapshotTable
from tapehouse.sources.tables import empty_table, read_table

log = logging.getLogger(__name__)

HELD_OUT_MONTH = date(2026, 6, 1)


def train_forecast_model(
    spark: SparkSession,
    data_dir: str,
    series: tuple[str, str] | None = None,
    indicator: str = CLOSE,
) -> DataFrame:
    """Fit a linear model to one series (default: longest) and return its metrics and forecast."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    series = series or line.find_longest_series(observations, indicator)
    model = series and line.train_linear_model(observations, *series, indicator)
    return model.report() if model else empty_table(spark, line.REPORT_DDL)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's out-of-sample error with a last-value baseline for each series."""
    return line.backtest(read_table(spark, data_dir, OBSERVATIONS))


def robust_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next close with a linear regression that is robust to outliers."""
    return line.robust_forecast(read_table(spark, data_dir, OBSERVATIONS))


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next close with exponential smoothing, tuning alpha per series."""
    return smoothing.smoothing_forecast(read_table(spark, data_dir, OBSERVATIONS))


def conditional_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next-day volatility with a GARCH(1,1) model."""
    return volatility.conditional_volatility(read_table(spark, data_dir, OBSERVATIONS))


def correlated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of series, such as duplicate listings."""
    return correlation.find_correlated_series(read_table(spark, data_dir, OBSERVATIONS))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' exposure to the common market factor in daily returns."""
    return cross_section.market_factor(read_table(spark, data_dir, OBSERVATIONS))


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into five clusters by return and volatility."""
    return cross_section.cluster_series(read_table(spark, data_dir, OBSERVATIONS))


def _publish_report(report: DataFrame, report_dir: str | None) -> None:
    report_dir = report_dir or new_scratch_path(report.sparkSession, "report")
    SnapshotTable(report.sparkSession, report_dir).replace(report)
    log.info("The evaluation is in %s", report_dir)


def pooled_return_model(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = HELD_OUT_MONTH,
    report_dir: str | None = None,
) -> DataFrame:
    """Train a pooled next-day return model on days before `first_test_day` and score the rest.

    The report contains the RMSE for the training and test periods.
    """
    observations = read_table(spark, data_dir, OBSERVATIONS)
    model = cross_section.train_pooled_model(observations, first_test_day)
    _publish_report(model.errors(), report_dir)
    return model.held_out()


def next_month_risk_model(
    spark: SparkSession,
    data_dir: str,
    month: date = HELD_OUT_MONTH,
    report_dir: str | None = None,
) -> DataFrame:
    """Return each series' predicted and actual risk level for a held-out month.

    Predictions use only data from before that month. The report contains the prediction method
    and the correct predictions per risk level.
    """
    predictions = risk_outlook.predict_risk(
        read_table(spark, data_dir, OBSERVATIONS), month
    )
    _publish_report(risk_outlook.accuracy_by_level(predictions, "method"), report_dir)
    return predictions.dropna(subset=["actual_risk"]).drop("method")

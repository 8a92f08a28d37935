"""Jobs that read series, compute their signals and answer logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tapehouse.functions.times import Instant
from tapehouse.loading import feed
from tapehouse.loading.incremental import SignalTable, SummaryTable
from tapehouse.loading.load import load
from tapehouse.operators import catalog, requests, series, signals
from tapehouse.operators.series import CLOSE
from tapehouse.plans.workspace import create_working_copy
from tapehouse.scale.scratch import materialize, new_scratch_path
from tapehouse.schemas import (
    CATALOG_LOOKUPS,
    OBSERVATIONS,
    POINT_FEED,
    SERIES_KEY,
    SERIES_REQUESTS,
)
from tapehouse.sources.revisions import SnapshotTable
from tapehouse.sources.tables import read_deliveries, read_table


def series_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and indicator names of each stored or requested series."""
    requested = read_table(spark, data_dir, SERIES_REQUESTS).filter(
        col("operation") == "details"
    )
    details = series.series_details(
        read_table(spark, data_dir, OBSERVATIONS), also=requested
    )
    return details.withColumn("indicator_fields", array_join("indicator_fields", ","))


def series_head(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2026-02-01",
    end: Instant = "2026-06-01",
) -> DataFrame:
    """Return the earliest 500 points of each series within a time range."""
    head = series.series_head(
        read_table(spark, data_dir, OBSERVATIONS), start=start, end=end
    )
    return head.select(*SERIES_KEY, "position", "ts", "record_id", "indicators")


def series_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's index within its series, used as the regressor in linear forecasts."""
    points = read_table(spark, data_dir, OBSERVATIONS).select(
        "record_id", *SERIES_KEY, "ts"
    )
    return series.series_positions(points).select(*points.columns, "idx")


def indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric indicators of all points in long format."""
    return series.indicator_values(read_table(spark, data_dir, OBSERVATIONS))


def simple_returns(
    spark: SparkSession, data_dir: str, indicator: str = CLOSE
) -> DataFrame:
    """Compute simple returns between consecutive points of each series."""
    return series.simple_returns(read_table(spark, data_dir, OBSERVATIONS), indicator)


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 500 closing prices for charting."""
    return series.downsample(read_table(spark, data_dir, OBSERVATIONS))


def series_summary(
    spark: SparkSession,
    data_dir: str,
    indicator: str = CLOSE,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Compute the count, min, max, mean, first and last value of each series."""
    return signals.series_summary(
        read_table(spark, data_dir, OBSERVATIONS), indicator, start, end
    )


def series_trend(
    spark: SparkSession, data_dir: str, indicator: str = CLOSE
) -> DataFrame:
    """Classify each series' trend as up, down or flat."""
    return signals.series_trend(read_table(spark, data_dir, OBSERVATIONS), indicator)


def series_forecast(
    spark: SparkSession, data_dir: str, indicator: str = CLOSE
) -> DataFrame:
    """Fit a linear regression to each series and forecast its next value."""
    return signals.series_forecast(read_table(spark, data_dir, OBSERVATIONS), indicator)


def risk_signal(
    spark: SparkSession, data_dir: str, indicator: str = CLOSE
) -> DataFrame:
    """Classify each series' risk level from its volatility and latest return."""
    return signals.risk_signal(read_table(spark, data_dir, OBSERVATIONS), indicator)


def series_scorecard(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the signals for each series and indicator, replacing the scorecard at `path`."""
    table = SnapshotTable(spark, path or new_scratch_path(spark, "scorecard"))
    return table.replace(signals.scorecard(read_table(spark, data_dir, OBSERVATIONS)))


def refresh_series_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table from stored points, merge in new feed points and return it."""
    observations = read_table(spark, data_dir, OBSERVATIONS)
    table = SummaryTable(
        spark, new_scratch_path(spark, "summaries"), stored=observations
    )
    table.merge(
        feed.filter_valid_rows(
            feed.check_feed(read_deliveries(spark, data_dir, POINT_FEED))
        )
    )
    return table.read()


def refresh_series_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return each series' signals, recomputing only months with new points."""
    warehouse, _ = create_working_copy(spark, data_dir, OBSERVATIONS)
    table = SignalTable(spark, new_scratch_path(spark, "signals"))
    table.update(warehouse.read(OBSERVATIONS))
    checked_feed = materialize(
        feed.check_feed(read_deliveries(spark, data_dir, POINT_FEED))
    )
    load(warehouse, feed.submission(checked_feed))
    table.update(warehouse.read(OBSERVATIONS))
    return table.read()


def series_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points matching each logged 'points' request."""
    return requests.answer_point_requests(
        *_read_requests_and_observations(spark, data_dir)
    )


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged 'summary' request."""
    return requests.answer_summary_requests(
        *_read_requests_and_observations(spark, data_dir)
    )


def analytics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged 'trend', 'forecast' and 'risk' request."""
    return requests.answer_analytics_requests(
        *_read_requests_and_observations(spark, data_dir)
    )


def latest_price_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each logged asset lookup, as of the requested time."""
    lookups = catalog.get_entity_lookups(
        read_table(spark, data_dir, CATALOG_LOOKUPS), "asset"
    )
    return requests.answer_price_lookups(
        lookups, read_table(spark, data_dir, OBSERVATIONS)
    )


def _read_requests_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SERIES_REQUESTS), read_table(
        spark, data_dir, OBSERVATIONS
    )

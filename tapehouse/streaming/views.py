"""Materialized views maintained by streaming jobs. Each micro-batch upserts only changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tapehouse.functions import times
from tapehouse.loading import deactivations, feed
from tapehouse.loading.incremental import PointLedger, SummaryTable
from tapehouse.operators import catalog, signals
from tapehouse.operators.months import (
    STATS_DDL,
    SERIES_MONTH,
    merge_monthly_stats,
    compute_monthly_stats,
)
from tapehouse.operators.series import with_value
from tapehouse.scale.joins import prefilter_by_keys
from tapehouse.scale.ranks import first_by
from tapehouse.scale.scratch import materialize_for_reuse
from tapehouse.schemas import (
    DEACTIVATIONS,
    POINT_KEY,
    POINT_FEED,
    SERIES_KEY,
    SERIES_DDL,
)
from tapehouse.sources.revisions import UpsertTable
from tapehouse.streaming.runner import StreamJob


class FeedJob(StreamJob):
    """Base class for streaming jobs that consume the valid rows of the point feed."""

    channel = POINT_FEED

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return feed.filter_valid_rows(feed.check_feed(deliveries)).drop(
            "quality", "provenance"
        )


class DailySummaries(FeedJob):
    """Close summaries per series and UTC day. Late data updates its day with no lateness limit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.summaries = SummaryTable(spark, root, per_day=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summaries.apply(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return the summaries for days with at least one value."""
        return (
            self.summaries.read().filter(col("count") > 0).drop("action", "new_points")
        )


class AssetAvailability(StreamJob):
    """The latest version or availability marker per asset, updated from the deactivation stream."""

    channel = DEACTIVATIONS

    def __init__(self, asset_records: DataFrame, root: str):
        super().__init__(root)
        self.asset_records = asset_records
        self.states = UpsertTable(
            asset_records.sparkSession,
            f"{root}/states",
            """asset_id string, status string, valid_from timestamp_ntz, symbol string,
            reason string, record_kind string""",
            ["asset_id"],
        )

    def initialize(self) -> None:
        self.states.upsert(0, catalog.latest_records_as_of(self.asset_records))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        markers = deactivations.markers(batch_df)
        current_states = self.states.read(before=batch_id, only=markers)
        precedence = [
            times.descending_time_key(col("valid_from")),
            ~catalog.is_marker(),
        ]
        # The stored record has a null ingested_at. Nulls sort first, so it outranks a redelivery.
        latest_states = first_by(
            current_states.unionByName(markers, allowMissingColumns=True),
            ["asset_id"],
            [*precedence, "ingested_at", "delivery_id"],
        )
        self.states.upsert(batch_id, latest_states.filter(isnotnull("delivery_id")))

    def read(self) -> DataFrame:
        """Return the current state, one row per asset."""
        return self.states.read().drop("record_kind")


class RiskSignals(FeedJob):
    """Risk signals per series, computed over both stored and streamed points.

    Stored closes are extracted once, and return statistics are maintained per series and month.
    Each micro-batch recomputes only the months it has points in, then merges the monthly
    statistics of each affected series.
    """

    def __init__(self, observations: DataFrame, root: str):
        super().__init__(root)
        spark = observations.sparkSession
        self.stored = observations.select(*POINT_KEY, "indicators")
        self.ledger = PointLedger(spark, f"{root}/points")
        self.months = UpsertTable(spark, f"{root}/months", STATS_DDL, SERIES_MONTH)
        self.signals = UpsertTable(
            spark,
            f"{root}/signals",
            f"{SERIES_DDL}, value_count bigint, volatility double, last_return double, risk string",
            SERIES_KEY,
        )

    def initialize(self) -> None:
        if not self.signals.has(0):
            self._measure(
                0, self.ledger.log.commit(0, with_value(self.stored)), only=None
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        month = times.month_of(col("ts")).alias("month")
        affected_months = (
            self.ledger.admit(batch_id, batch_df).select(*SERIES_KEY, month).distinct()
        )
        values = self.ledger.log.read(before=batch_id + 1).select(
            *POINT_KEY, "value", month
        )
        values = prefilter_by_keys(values, affected_months, SERIES_MONTH).join(
            affected_months, SERIES_MONTH, "left_semi"
        )
        self._measure(batch_id, materialize_for_reuse(values), affected_months)

    def read(self) -> DataFrame:
        """Return the current risk signals, one row per series."""
        return self.signals.read()

    def _measure(
        self, batch_id: int, values: DataFrame, only: DataFrame | None
    ) -> None:
        self.months.upsert(batch_id, compute_monthly_stats(values))
        series_keys = None if only is None else only.select(*SERIES_KEY)
        series_stats = merge_monthly_stats(
            self.months.read(batch_id + 1, only=series_keys)
        )
        value_count = col("count").alias("value_count")
        self.signals.upsert(
            batch_id,
            series_stats.select(*SERIES_KEY, value_count, *signals.risk_columns()),
        )

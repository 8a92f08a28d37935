"""Derived tables that are updated incrementally as new points arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tapehouse.functions import times
from tapehouse.operators import months, signals, summaries
from tapehouse.operators.months import STATS_DDL, SERIES_MONTH
from tapehouse.operators.series import CLOSE, with_value
from tapehouse.scale.joins import (
    select_new_rows,
    prune_month_partitions,
    prefilter_by_keys,
)
from tapehouse.scale.scratch import materialize, materialize_for_reuse
from tapehouse.schemas import POINT_KEY, SERIES_KEY, SERIES_DDL
from tapehouse.sources.revisions import CompactedLog, UpsertTable


class PointLedger:
    """Log of the feed points a derived table has processed, with one row and `value` per key.

    Used to drop duplicates however late they arrive. Keys already in `stored` are never recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored: DataFrame | None = None,
        indicator: str = CLOSE,
    ):
        ddl = f"""{SERIES_DDL}, ts timestamp_ntz, value double, received_at timestamp_ntz,
            submission_id bigint"""
        self.log = CompactedLog(spark, path, ddl, sorted_by="ts")
        self.stored = stored
        self.indicator = indicator

    def admit(self, revision: int, valid_rows: DataFrame) -> DataFrame:
        """Commit the earliest row for each new key as `revision` and return the committed rows."""
        arrival_order = ["received_at", "submission_id"]
        values = with_value(
            valid_rows.select(*POINT_KEY, *arrival_order, "indicators"), self.indicator
        )
        existing_keys = self.log.read(before=revision).select(*POINT_KEY)
        if self.stored is not None:
            existing_keys = existing_keys.unionByName(self.stored.select(*POINT_KEY))
        return self.log.commit(
            revision,
            select_new_rows(
                materialize_for_reuse(values), existing_keys, POINT_KEY, arrival_order
            ),
        )


class SummaryTable:
    """Persisted summaries per series, or per series and UTC day, updated by merging in new points."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stored: DataFrame | None = None,
        per_day: bool = False,
        indicator: str = CLOSE,
    ):
        self.stored = stored
        self.indicator = indicator
        self.keys = [*SERIES_KEY, "day"] if per_day else SERIES_KEY
        key_ddl = f"{SERIES_DDL}, day date" if per_day else SERIES_DDL
        ddl = f"{key_ddl}, {summaries.PARTIAL_DDL}, new_points bigint"
        self.ledger = PointLedger(spark, f"{root}/points", stored, indicator)
        self.table = UpsertTable(spark, f"{root}/summaries", ddl, self.keys)

    def initialize(self) -> None:
        """Summarize the stored points as revision 0, unless it already exists."""
        if self.stored is not None:
            values = with_value(
                self.stored.select(*POINT_KEY, "indicators"), self.indicator
            )
            self.table.upsert(
                0, self._summarize(values).withColumn("new_points", lit(0))
            )

    def apply(self, revision: int, valid_rows: DataFrame) -> None:
        """Merge feed rows as `revision` (1 or higher), upserting only the changed keys."""
        new_summaries = self._summarize(self.ledger.admit(revision, valid_rows))
        existing_summaries = self.table.read(before=revision, only=new_summaries)
        partials = existing_summaries.unionByName(
            new_summaries.withColumn("new_points", col("points"))
        )
        merged = summaries.merge(
            partials, self.keys, F.sum("new_points").alias("new_points")
        )
        self.table.upsert(revision, merged)

    def merge(self, valid_rows: DataFrame) -> None:
        """Merge feed rows as the next revision, first completing any interrupted revision."""
        self.initialize()
        revision = max(self.table.log.next_number(), 1)
        if self.ledger.log.folder(revision):
            self.apply(revision, valid_rows.limit(0))
            revision += 1
        self.apply(revision, valid_rows)

    def read(self) -> DataFrame:
        """Return the summaries, each with its feed point count and the resulting `action`."""
        action = (
            when(col("new_points") == 0, "unchanged")
            .when(col("new_points") == col("points"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *self.keys, action.alias("action"), "new_points", *summaries.statistics()
        )

    def _summarize(self, values: DataFrame) -> DataFrame:
        return summaries.summarize(
            values.withColumn("day", times.utc_day(col("ts"))), self.keys
        )


class SignalTable:
    """Incrementally maintained summary, trend, forecast and risk for each series.

    The store is append-only, so a series' month has changed if and only if its point count has grown
    since its stats were computed. This detects changes from any load, regardless of who ran it or
    how often.
    """

    def __init__(self, spark: SparkSession, root: str, indicator: str = CLOSE):
        self.indicator = indicator
        self.measures = UpsertTable(spark, root, STATS_DDL, SERIES_MONTH)

    def update(self, observations: DataFrame) -> None:
        """Recompute stats for months with new points. Only row counts are read for other months."""
        points = months.with_month(observations)
        revision = self.measures.log.next_number()
        if revision > 0:
            points = prune_month_partitions(points, self._grown(points, ["month"]))
            changed_keys = materialize(self._grown(points, SERIES_MONTH))
            if changed_keys.isEmpty():
                return
            points = prefilter_by_keys(points, changed_keys, SERIES_MONTH)
        self.measures.upsert(
            revision, months.compute_monthly_stats(points, self.indicator)
        )

    def read(self) -> DataFrame:
        """Return the same result as `signals.series_signals` on the last input to `update`."""
        return signals.select_signals(
            months.merge_monthly_stats(self.measures.read()), SERIES_KEY
        )

    def _grown(self, points: DataFrame, keys: list[str]) -> DataFrame:
        current_counts = points.groupBy(*keys).agg(count("*").alias("points"))
        previous_counts = (
            self.measures.read().groupBy(*keys).agg(F.sum("points").alias("points"))
        )
        return current_counts.join(previous_counts, [*keys, "points"], "left_anti")

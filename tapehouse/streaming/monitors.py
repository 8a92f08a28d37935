"""Streaming jobs that monitor the point feed and append their results to tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, lit, when

from tapehouse.functions import times
from tapehouse.operators import catalog
from tapehouse.scale.joins import select_new_rows
from tapehouse.scale.ordered import WindowFrame
from tapehouse.scale.scratch import materialize_for_reuse
from tapehouse.schemas import ACTIVE, INACTIVE, POINT_KEY, POINT_FEED, SERIES_DDL
from tapehouse.sources.revisions import CompactedLog, RevisionLog
from tapehouse.streaming.runner import StreamJob
from tapehouse.streaming.views import FeedJob


class UnlistedPoints(FeedJob):
    """Flags submissions whose asset wasn't active or provider wasn't known at their market time."""

    def __init__(self, asset_records: DataFrame, data_sources: DataFrame, root: str):
        super().__init__(root)
        self.asset_records = asset_records
        self.data_sources = data_sources
        self.findings = CompactedLog(
            asset_records.sparkSession,
            f"{root}/findings",
            f"""submission_id bigint, {SERIES_DDL}, ts timestamp_ntz, asset_state string,
            source_known boolean, reason string""",
            sorted_by="submission_id",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        key_column = "submission_id"
        points = materialize_for_reuse(
            batch_df.select(key_column, *POINT_KEY).distinct()
        )
        points = catalog.with_source_version(
            points, self.data_sources, "ts", [], key_column
        )
        points = catalog.with_asset_record(
            points, self.asset_records, "ts", ["reason"], key_column
        )
        asset_state = catalog.asset_state(col("asset.record_kind"))
        source_known = isnotnull("source")
        batch_findings = points.filter((asset_state != ACTIVE) | ~source_known).select(
            "submission_id",
            *POINT_KEY,
            asset_state.alias("asset_state"),
            source_known.alias("source_known"),
            when(asset_state == INACTIVE, col("asset.reason")).alias("reason"),
        )
        existing_findings = self.findings.read(before=batch_id)
        self.findings.commit(
            batch_id,
            select_new_rows(
                materialize_for_reuse(batch_findings),
                existing_findings,
                [key_column],
                [key_column],
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per flagged submission."""
        return self.findings.read()


class FeedSessions(StreamJob):
    """Sessionizes each provider's submissions. Inactivity longer than `gap` ends a session.

    Each micro-batch writes the sessions it closes, which are final, along with each provider's
    open session, which carries over to the next batch.
    """

    channel = POINT_FEED

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        late_after: timedelta = timedelta(hours=24),
    ):
        super().__init__(root)
        self.gap = gap
        self.late_after = late_after
        self.seen = CompactedLog(
            spark,
            f"{root}/submissions",
            "submission_id bigint, source_id string, received_at timestamp_ntz, is_late boolean",
            sorted_by="received_at",
        )
        self.sessions = RevisionLog(
            spark,
            f"{root}/sessions",
            """source_id string, session_start timestamp_ntz, session_end timestamp_ntz,
            submissions bigint, late_submissions bigint, is_open boolean""",
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        is_late = col("received_at") - col("ts") > lit(self.late_after)
        return deliveries.dropna(subset=["source_id"]).select(
            "submission_id", "source_id", "received_at", is_late.alias("is_late")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["submission_id", "received_at"]
        new_submissions = select_new_rows(
            batch_df, self.seen.read(before=batch_id), dedup_keys, dedup_keys
        )
        # Pre-aggregate into time buckets of width `gap`, since a bucket cannot span two sessions.
        time_bucket = floor(
            times.unix_seconds(col("received_at")) / self.gap.total_seconds()
        )
        partial_sessions = (
            self.seen.commit(batch_id, new_submissions)
            .groupBy("source_id", time_bucket.alias("slot"))
            .agg(
                F.min("received_at").alias("session_start"),
                F.max("received_at").alias("session_end"),
                count("*").alias("submissions"),
                count_if("is_late").alias("late_submissions"),
            )
            .drop("slot")
        )
        open_sessions = self.sessions.revisions(range(batch_id - 1, batch_id)).filter(
            "is_open"
        )
        self.sessions.commit(
            batch_id,
            self._merge(
                partial_sessions.union(open_sessions.select(*partial_sessions.columns))
            ),
        )

    def read(self) -> DataFrame:
        """Return all sessions, including each provider's open session."""
        is_current = ~col("is_open") | (
            col("revision") == self.sessions.next_number() - 1
        )
        return self.sessions.revisions().filter(is_current).drop("is_open", "revision")

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        def build_window(frame: WindowFrame):
            return frame.window(["source_id"], ["session_start", "session_end"])

        idle_time = col("session_start") - F.max("session_end").over(
            build_window(WindowFrame.BEFORE)
        )
        last_session = F.max("session").over(Window.partitionBy("source_id"))
        return (
            partial_sessions.withColumn("starts_anew", idle_time > lit(self.gap))
            .withColumn(
                "session",
                count_if("starts_anew").over(build_window(WindowFrame.THROUGH)),
            )
            .groupBy("source_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("submissions").alias("submissions"),
                F.sum("late_submissions").alias("late_submissions"),
            )
            .withColumn("is_open", col("session") == last_session)
        )

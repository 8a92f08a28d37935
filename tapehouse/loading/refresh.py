"""Refresh the warehouse in one restartable job: load new landing files, then publish.

Runs are incremental: they read only new files and sort only the series-months with new points.
State is kept in the warehouse's `state` directory; if it is missing, a run reprocesses everything.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by, struct

from tapehouse.loading import bars, deactivations, feed, payloads, spools
from tapehouse.loading.incremental import SignalTable
from tapehouse.loading.ledger import FileLedger, ChannelLoader
from tapehouse.loading.load import Submission
from tapehouse.operators import catalog
from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.scratch import materialize, short_lived_stages
from tapehouse.schemas import ASSET_RECORDS, DATA_SOURCES, OBSERVATIONS, REJECTIONS
from tapehouse.sources.landing import LandingZone
from tapehouse.sources.revisions import SnapshotTable
from tapehouse.sources.warehouse import Warehouse


def _build_loaders(provider: bars.Provider) -> list[ChannelLoader]:
    batch_loaders = [payloads.LOADER, spools.LOADER]
    return [*batch_loaders, bars.loader(provider), feed.LOADER, deactivations.LOADER]


def build_landing_submissions(
    landing: LandingZone, provider: bars.Provider = bars.DAILY_BARS
) -> list[Submission]:
    """Validate all data in the landing zone and return one submission per channel."""

    def build_submission(loader: ChannelLoader) -> Submission:
        return loader.submission(
            materialize(loader.check(landing.read(loader.channel)))
        )

    return run_concurrently(
        landing.spark,
        *(partial(build_submission, loader) for loader in _build_loaders(provider)),
    )


def get_published_table(warehouse: Warehouse, name: str) -> SnapshotTable:
    """Return the named derived table in the warehouse's `published` directory."""
    return SnapshotTable(warehouse.spark, f"{warehouse.root}/published/{name}")


def publish(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish new snapshots of the current catalogs and series signals, and return them by name."""

    def update_signals(observations: DataFrame) -> DataFrame:
        table = SignalTable(warehouse.spark, f"{warehouse.root}/state/monthly_measures")
        table.update(observations)
        return table.read()

    views = {
        "current_assets": (catalog.assets_as_of, ASSET_RECORDS),
        "current_sources": (catalog.sources_as_of, DATA_SOURCES),
        "series_signals": (update_signals, OBSERVATIONS),
    }

    def publish_view(name: str) -> DataFrame:
        transform, table = views[name]
        return get_published_table(warehouse, name).replace(
            transform(warehouse.read(table))
        )

    published = run_concurrently(
        warehouse.spark, *(partial(publish_view, name) for name in views)
    )
    return dict(zip(views, published, strict=True))


def refresh_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    provider: bars.Provider = bars.DAILY_BARS,
) -> dict[str, DataFrame]:
    """Load new files from a landing directory and publish. Safe to retry after any failure."""
    warehouse = Warehouse(spark, warehouse_dir)
    FileLedger(warehouse).load_new(landing_dir, *_build_loaders(provider))
    with short_lived_stages(spark):
        return publish(warehouse)


def summarize_assets(warehouse: Warehouse) -> DataFrame:
    """Return each asset's state and its counts of stored versions, markers, points and series."""
    is_marker = catalog.is_marker()
    record_stats = (
        warehouse.read(ASSET_RECORDS)
        .groupBy("asset_id")
        .agg(
            count_if(~is_marker).alias("versions"),
            count_if(is_marker).alias("markers"),
            max_by("record_kind", struct("valid_from", is_marker)).alias("kind"),
        )
    )
    point_stats = (
        warehouse.read(OBSERVATIONS)
        .groupBy("asset_id")
        .agg(count("*").alias("points"), count_distinct("source_id").alias("series"))
    )
    count_columns = ["versions", "markers", "points", "series"]
    return (
        record_stats.join(point_stats, "asset_id", "full")
        .fillna(0, count_columns)
        .select(
            "asset_id", *count_columns, catalog.asset_state(col("kind")).alias("state")
        )
    )


def summarize_rejections(warehouse: Warehouse) -> DataFrame:
    """Count rejected deliveries per cause, with the time each cause was first and last seen."""
    return (
        warehouse.read(REJECTIONS)
        .groupBy("channel", "section", "field", "problem")
        .agg(
            count_distinct("delivery_id").alias("deliveries"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )

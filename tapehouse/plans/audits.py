"""Jobs that validate, profile and archive the warehouse tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.times import Instant
from tapehouse.loading import backfill, feed
from tapehouse.operators import (
    backups,
    integrity,
    market,
    profiles,
    quality,
    restatements,
)
from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.scratch import new_scratch_path
from tapehouse.schemas import (
    ASSET_RECORDS,
    BACKUPS,
    OBSERVATIONS,
    POINT_FEED,
    RECORD_TABLES,
    Backup,
)
from tapehouse.sources.archive import MonthlyArchive
from tapehouse.sources.revisions import SnapshotTable
from tapehouse.sources.tables import read_deliveries, read_table


def indicator_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each provider's indicators, their JSON types and when they first appeared."""
    return profiles.indicator_schema(read_table(spark, data_dir, OBSERVATIONS))


def provenance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize points and their quality flags by originating provider dataset."""
    return profiles.provenance_summary(read_table(spark, data_dir, OBSERVATIONS))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency and out-of-order arrivals for each provider."""
    return profiles.load_lateness(read_table(spark, data_dir, OBSERVATIONS))


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an asset sketch per provider and month, and estimate coverage from the sketches."""
    table = SnapshotTable(spark, new_scratch_path(spark, "coverage"))
    sketches_df = profiles.coverage_sketches(read_table(spark, data_dir, OBSERVATIONS))
    return profiles.coverage_levels(table.replace(sketches_df))


def archive_observations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive observations into sorted monthly partitions and return the manifest."""
    archive = MonthlyArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, OBSERVATIONS))
    return archive.manifest()


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each table constraint, such as natural key uniqueness."""
    source_checks_df, asset_checks_df, point_checks_df = (
        integrity.validate_table(table, read_table(spark, data_dir, table))
        for table in RECORD_TABLES
    )
    return source_checks_df.union(asset_checks_df).union(point_checks_df)


def backup_reconciliation(
    spark: SparkSession,
    data_dir: str,
    taken_at: Instant = "2026-04-01",
    report_dir: str | None = None,
) -> DataFrame:
    """Find records that are missing, added, modified or duplicated in the backups.

    Backup rows with an incomplete key are published under `report_dir`, one table per backup.
    """
    report_dir = report_dir or new_scratch_path(spark, "unidentified")

    def reconcile_backup(backup: Backup) -> DataFrame:
        backup_df, stored_df = (
            read_table(spark, data_dir, table) for table in (backup, backup.original)
        )
        report_table = SnapshotTable(spark, f"{report_dir}/{backup.name}")
        report_table.replace(backups.unidentified(backup, backup_df))
        return backups.diff_backup(backup, backup_df, stored_df, taken_at)

    source_diff_df, asset_diff_df, point_diff_df = run_concurrently(
        spark, *(partial(reconcile_backup, backup) for backup in BACKUPS)
    )
    return source_diff_df.union(asset_diff_df).union(point_diff_df)


def price_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored points that fail price validation, one row per violated rule."""
    return quality.price_violations(read_table(spark, data_dir, OBSERVATIONS))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing weekdays in each series to identify what needs backfilling."""
    return quality.series_gaps(read_table(spark, data_dir, OBSERVATIONS))


def backfill_requests(
    spark: SparkSession, data_dir: str, today: date = date(2026, 7, 1)
) -> DataFrame:
    """List the price files to re-download and the number of bars each needs to fill its gaps."""
    records_df = read_table(spark, data_dir, ASSET_RECORDS)
    return backfill.build_backfill_requests(
        read_table(spark, data_dir, OBSERVATIONS), records_df, today
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical daily closes in each series, which may indicate a stale feed."""
    return quality.stale_runs(read_table(spark, data_dir, OBSERVATIONS))


def price_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices with a misplaced decimal point and compute their corrected values."""
    return quality.scale_errors(read_table(spark, data_dir, OBSERVATIONS))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price returns that are outliers within their series."""
    return quality.return_outliers(read_table(spark, data_dir, OBSERVATIONS))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an asset's daily closes from multiple providers against their consensus."""
    return market.reconcile_sources(read_table(spark, data_dir, OBSERVATIONS))


def restated_summaries(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2026-04-01"
) -> DataFrame:
    """Return the period-end summaries changed by late-arriving points."""
    return restatements.restated_summaries(
        read_table(spark, data_dir, OBSERVATIONS), cutoff
    )


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections in the feed that are dropped by first-write-wins deduplication."""
    submissions_df = feed.filter_valid_rows(
        feed.check_feed(read_deliveries(spark, data_dir, POINT_FEED))
    )
    return restatements.dropped_corrections(
        submissions_df, read_table(spark, data_dir, OBSERVATIONS)
    )

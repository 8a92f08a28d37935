"""Jobs that read the asset and source catalogs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.times import Instant
from tapehouse.operators import catalog, catalog_history, profiles
from tapehouse.schemas import ASSET_RECORDS, CATALOG_LOOKUPS, DATA_SOURCES, OBSERVATIONS
from tapehouse.sources.tables import read_table


def assets_as_of(
    spark: SparkSession, data_dir: str, as_of: Instant = "2026-04-01"
) -> DataFrame:
    """Return a point-in-time snapshot of the assets that were active at `as_of`."""
    assets_df = catalog.assets_as_of(read_table(spark, data_dir, ASSET_RECORDS), as_of)
    return assets_df.select(
        "asset_id",
        "record_id",
        *catalog_history.DESCRIPTIVE_FIELDS,
        "attributes",
        "valid_from"
    )


def asset_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all active assets in a deterministic order, newest first."""
    fields = ["record_id", "symbol", "name", "asset_class", "valid_from"]
    records_df = read_table(spark, data_dir, ASSET_RECORDS).select(
        "asset_id", "record_kind", *fields
    )
    paginated_df = catalog.paginate(catalog.assets_as_of(records_df), "asset_id")
    return paginated_df.select("asset_id", "list_offset", "page", *fields)


def sources_as_of(
    spark: SparkSession, data_dir: str, as_of: Instant = "2026-04-01"
) -> DataFrame:
    """Return the first page of the provider snapshot at `as_of`, newest version first."""
    sources_df = catalog.sources_as_of(read_table(spark, data_dir, DATA_SOURCES), as_of)
    return catalog.page(sources_df, "source_id").select(
        "source_id",
        "list_offset",
        "record_id",
        "name",
        "vendor_type",
        "api_url",
        "license",
        "attributes",
        "valid_from",
    )


def lookup_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged asset lookup against the catalog."""
    lookups_df = catalog.get_entity_lookups(
        read_table(spark, data_dir, CATALOG_LOOKUPS), "asset"
    )
    return catalog.lookup_assets(lookups_df, read_table(spark, data_dir, ASSET_RECORDS))


def lookup_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged provider lookup against the catalog."""
    lookups_df = catalog.get_entity_lookups(
        read_table(spark, data_dir, CATALOG_LOOKUPS), "source"
    )
    return catalog.lookup_sources(lookups_df, read_table(spark, data_dir, DATA_SOURCES))


def asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's versions and deactivation markers in order, with validity intervals."""
    return catalog_history.asset_history(
        read_table(spark, data_dir, ASSET_RECORDS)
    ).select(
        "record_id",
        "asset_id",
        "position",
        "record_kind",
        "status",
        "symbol",
        "name",
        "reason",
        "valid_from",
        "valid_to",
    )


def asset_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log for all assets."""
    return catalog_history.version_changes(read_table(spark, data_dir, ASSET_RECORDS))


def catalog_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: Instant = "2026-01-01",
    new: Instant = "2026-07-01",
) -> DataFrame:
    """Return the assets added, removed or changed between two point-in-time snapshots."""
    return catalog_history.snapshot_diff(
        read_table(spark, data_dir, ASSET_RECORDS), old, new
    )


def restated_assets(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2026-04-01"
) -> DataFrame:
    """Return the assets whose period-end catalog entry was later changed by backdated records."""
    return catalog_history.restated_assets(
        read_table(spark, data_dir, ASSET_RECORDS), cutoff
    )


def active_assets_daily(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Count active assets by class and region for each day of `year`."""
    records_df = read_table(spark, data_dir, ASSET_RECORDS)
    return catalog_history.active_assets_daily(
        records_df, date(year, 1, 1), date(year, 12, 31)
    )


def asset_availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's continuous availability periods and the reason each one ended."""
    return catalog_history.availability_periods(
        read_table(spark, data_dir, ASSET_RECORDS)
    )


def symbol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which two active assets shared a ticker symbol."""
    return catalog_history.symbol_conflicts(read_table(spark, data_dir, ASSET_RECORDS))


def instrument_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same instrument, linked by shared and reissued security codes."""
    return catalog_history.instrument_groups(read_table(spark, data_dir, ASSET_RECORDS))


def observations_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each point with the asset and provider versions valid at its market timestamp."""
    return catalog.enrich_points(
        read_table(spark, data_dir, OBSERVATIONS),
        read_table(spark, data_dir, ASSET_RECORDS),
        read_table(spark, data_dir, DATA_SOURCES),
    )


def asset_coverage(
    spark: SparkSession, data_dir: str, as_of: Instant = "2026-07-01"
) -> DataFrame:
    """Report coverage per asset, flagging missing or stale data and assets not in the catalog."""
    records_df = read_table(spark, data_dir, ASSET_RECORDS)
    return profiles.asset_coverage(
        records_df, read_table(spark, data_dir, OBSERVATIONS), as_of
    )

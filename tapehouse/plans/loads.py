"""Jobs that validate deliveries and load them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    json_object_keys,
    lit,
    size,
    zeroifnull,
)

from tapehouse.functions import bags, times
from tapehouse.functions.identity import record_id
from tapehouse.loading import (
    bar_format,
    bars,
    deactivations,
    feed,
    payload_format,
    payloads,
    refresh,
    restore,
    spools,
)
from tapehouse.loading.load import load
from tapehouse.operators import signals
from tapehouse.operators.series import CLOSE
from tapehouse.plans.workspace import create_working_copy
from tapehouse.scale.scratch import materialize, new_scratch_path
from tapehouse.schemas import (
    ASSET_RECORDS,
    BAR_DOWNLOADS,
    CHANNELS,
    DATA_SOURCES,
    DEACTIVATIONS,
    OBSERVATIONS,
    PAYLOAD_SPOOLS,
    PAYLOADS,
    POINT_KEY,
    POINT_FEED,
    RECORD_TABLES,
    REJECTIONS,
    Channel,
    WarehouseTable,
)
from tapehouse.sources.tables import read_deliveries, read_table
from tapehouse.sources.warehouse import Warehouse


def _read_landing(spark: SparkSession, data_dir: str, channel: Channel) -> DataFrame:
    _, landing = create_working_copy(spark, data_dir, channel)
    return landing.read(channel)


def _load_payload_tables(
    warehouse: Warehouse, payloads_df: DataFrame, *tables: WarehouseTable
) -> None:
    submission = payloads.submission(
        materialize(payload_format.check_payloads(payloads_df))
    )
    load(warehouse, {table: submission[table] for table in tables})


def _load_payloads_and_read_table(
    spark: SparkSession, data_dir: str, table: WarehouseTable
) -> DataFrame:
    warehouse, _ = create_working_copy(spark, data_dir, table)
    _load_payload_tables(warehouse, read_deliveries(spark, data_dir, PAYLOADS), table)
    return warehouse.read(table).withColumnRenamed("delivery_id", "payload_id")


def read_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all landed JSON payloads, valid or not, with their positions."""
    return payload_format.explode_records(_read_landing(spark, data_dir, PAYLOADS))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payload schema violation, so that senders can fix their payloads."""
    validated_df = payload_format.check_payloads(
        read_deliveries(spark, data_dir, PAYLOADS)
    )
    return payload_format.violations(validated_df).drop("received_at")


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON payloads into all three tables and return a receipt per payload."""
    warehouse, landing = create_working_copy(spark, data_dir, *RECORD_TABLES, PAYLOADS)
    return payloads.ingest_payloads(spark, landing.root, warehouse.root)


def load_new_files(
    spark: SparkSession, data_dir: str, first_run_at: times.Instant = "2026-07-16"
) -> DataFrame:
    """Load raw payload files incrementally in two runs and return the file ingestion log.

    The first run loads the files received before `first_run_at`, and the second loads the rest.
    """
    warehouse, landing = create_working_copy(spark, data_dir, *RECORD_TABLES)
    files_df = read_table(spark, data_dir, PAYLOAD_SPOOLS)
    in_first_run = col("received_at") < times.instant(first_run_at)
    landing.deliver_spools(files_df.filter(in_first_run))
    spools.ingest_spools(spark, landing.root, warehouse.root)
    landing.deliver_spools(files_df.filter(~in_first_run))
    return spools.ingest_spools(spark, landing.root, warehouse.root)


def append_source_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source versions from valid payloads and return the updated source catalog."""
    return _load_payloads_and_read_table(spark, data_dir, DATA_SOURCES).select(
        "source_id",
        "valid_from",
        "name",
        "vendor_type",
        "api_url",
        "license",
        "attributes",
        "ingested_at",
        "status",
        "record_kind",
        "record_id",
        "payload_id",
    )


def append_asset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append asset versions from valid payloads and return the updated asset catalog."""
    return _load_payloads_and_read_table(spark, data_dir, ASSET_RECORDS).select(
        "asset_id",
        "valid_from",
        "record_kind",
        "symbol",
        "name",
        "asset_class",
        "region",
        "currency",
        "description",
        "attributes",
        "ingested_at",
        "status",
        "record_id",
        "payload_id",
    )


def append_payload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append observations from valid payloads and read the inserted rows back."""
    observations_df = _load_payloads_and_read_table(spark, data_dir, OBSERVATIONS)
    inserted_df = observations_df.filter(col("channel") == PAYLOADS.name)
    return bags.with_numeric_fields(inserted_df, "indicators", close=CLOSE).select(
        *POINT_KEY,
        "payload_id",
        "position",
        "ingested_at",
        "indicators",
        "quality",
        "provenance",
        size(json_object_keys("indicators")).alias("indicator_count"),
        "close",
    )


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the warehouse and return each submission's outcome and record ID."""
    warehouse, _ = create_working_copy(spark, data_dir, OBSERVATIONS)
    return feed.append_points(warehouse, read_deliveries(spark, data_dir, POINT_FEED))


def deactivate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a marker per dated deactivation request and return each request's outcome."""
    warehouse, _ = create_working_copy(spark, data_dir, ASSET_RECORDS)
    return deactivations.deactivate_assets(
        warehouse, read_table(spark, data_dir, DEACTIVATIONS)
    )


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive normalized symbols, a name and an asset ID from each download's raw symbol."""
    return bar_format.normalize_symbols(read_table(spark, data_dir, BAR_DOWNLOADS))


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed price files into a common schema and flag the lines selected for loading."""
    return bar_format.read_lines(_read_landing(spark, data_dir, BAR_DOWNLOADS))


def daily_bar_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each download and return its status, record counts and first invalid field."""
    downloads_df = read_deliveries(spark, data_dir, BAR_DOWNLOADS)
    return bar_format.receipts(bar_format.check_downloads(downloads_df))


def bars_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the price load and return each candidate bar with its line number and record ID."""
    validated_df = bar_format.check_downloads(
        read_deliveries(spark, data_dir, BAR_DOWNLOADS)
    )
    return bars.as_bars(
        bars.submission(validated_df)[OBSERVATIONS],
        col("position").alias("line_number"),
        record_id(OBSERVATIONS).alias("record_id"),
    )


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed price files into all three tables and read the new bars back."""
    warehouse, landing = create_working_copy(
        spark, data_dir, *RECORD_TABLES, BAR_DOWNLOADS
    )
    bars.ingest_daily_bars(spark, landing.root, warehouse.root)
    return bars.as_bars(warehouse.read(OBSERVATIONS))


def daily_bar_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the provider and each downloaded asset, preserving existing catalog records."""
    catalog_tables = (DATA_SOURCES, ASSET_RECORDS)
    warehouse, _ = create_working_copy(spark, data_dir, *catalog_tables)
    downloads_df = read_deliveries(spark, data_dir, BAR_DOWNLOADS)
    validated_df = materialize(bar_format.check_downloads(downloads_df))
    submission = bars.submission(validated_df)
    load(warehouse, {table: submission[table] for table in catalog_tables})
    return bars.registered_assets(validated_df, warehouse)


def daily_bars_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed price files into a new warehouse and return each asset's trend."""
    warehouse, landing = create_working_copy(spark, data_dir, BAR_DOWNLOADS)
    bars.ingest_daily_bars(spark, landing.root, warehouse.root)
    source_id = lit(bars.DAILY_BARS.source_id).alias("source_id")
    series_df = warehouse.read(ASSET_RECORDS).select("asset_id", source_id)
    summaries_df = signals.partial_summaries(
        warehouse.read(OBSERVATIONS), series=series_df
    )
    bar_count = zeroifnull("points").alias("bars")
    return summaries_df.select("asset_id", bar_count, *signals.trend_columns()).select(
        "asset_id", "bars", "percent_change", "direction"
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all payloads and deactivations into an empty warehouse and count records per asset."""
    warehouse, _ = create_working_copy(spark, data_dir)
    validated_df = materialize(
        payload_format.check_payloads(read_deliveries(spark, data_dir, PAYLOADS))
    )
    requests_df = read_table(spark, data_dir, DEACTIVATIONS)
    load(
        warehouse,
        payloads.submission(validated_df),
        deactivations.submission(requests_df),
    )
    return refresh.summarize_assets(warehouse)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, restart it, and count rows per entity.

    The first load stops before writing observations. The restart is a regular load that relies
    only on the landing directory and the tables already written.
    """
    warehouse, landing = create_working_copy(spark, data_dir, *RECORD_TABLES, PAYLOADS)
    _load_payload_tables(warehouse, landing.read(PAYLOADS), DATA_SOURCES, ASSET_RECORDS)
    payloads.ingest_payloads(spark, landing.root, warehouse.root)

    def count_rows(table: WarehouseTable) -> DataFrame:
        entity_id = col(table.identity[0]).alias("entity_id")
        by_entity = warehouse.read(table).groupBy(
            lit(table.name).alias("table_name"), entity_id
        )
        return by_entity.agg(
            count_if(isnull("load_id")).alias("rows_before"),
            count("*").alias("rows_after"),
        )

    return (
        count_rows(DATA_SOURCES)
        .union(count_rows(ASSET_RECORDS))
        .union(count_rows(OBSERVATIONS))
    )


def restore_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a valid warehouse from corrupted backups and return each backup row's outcome."""
    return restore.restore_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rejected deliveries from all channels and count them by rejection reason."""
    warehouse, landing = create_working_copy(spark, data_dir, *CHANNELS)
    submissions = refresh.build_landing_submissions(landing)
    load(
        warehouse, *({REJECTIONS: submission[REJECTIONS]} for submission in submissions)
    )
    return refresh.summarize_rejections(warehouse)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four channels, publish, and return each series' signals with catalog metadata."""
    warehouse, landing = create_working_copy(spark, data_dir, *RECORD_TABLES, *CHANNELS)
    published = refresh.refresh_warehouse(spark, landing.root, warehouse.root)
    assets_df = published["current_assets"].select("asset_id", "symbol", "asset_class")
    sources_df = published["current_sources"].select(
        "source_id", col("name").alias("source_name")
    )
    signals_df = published["series_signals"]
    enriched_df = signals_df.join(sources_df, "source_id", "left").join(
        assets_df, "asset_id", "left"
    )
    return enriched_df.select(
        *signals_df.columns, "symbol", "asset_class", "source_name"
    )

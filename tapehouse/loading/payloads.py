"""Load JSON batches. An invalid batch is rejected in full without blocking the others."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    size,
    timestamp_add,
)

from tapehouse.loading.ledger import FileLedger, ChannelLoader
from tapehouse.loading.load import (
    Submission,
    lineage_columns,
    load,
    count_stored_records,
)
from tapehouse.loading.payload_format import SECTIONS, check_payloads, violations
from tapehouse.scale.scratch import materialize, materialize_with_cleanup
from tapehouse.schemas import (
    ACTIVE,
    ASSET_RECORDS,
    DATA_SOURCES,
    OBSERVATION,
    OBSERVATIONS,
    PAYLOADS,
    REJECTIONS,
    SERIES_KEY,
    VERSION,
    Channel,
    WarehouseTable,
)
from tapehouse.sources.warehouse import Warehouse


def _extract_section_records(
    checked: DataFrame, channel: Channel, section: str
) -> DataFrame:
    exploded = checked.select("*", posexplode(section).alias("position", "record"))
    return exploded.select("record.*", *lineage_columns(channel, col("position")))


def _build_catalog_versions(
    checked: DataFrame, channel: Channel, section: str, id_column: str
) -> DataFrame:
    """Build candidate catalog versions. `valid_from` defaults to the batch's arrival time.

    Undated records with the same id are spaced one microsecond apart, so the last is the latest.
    """
    id_window = Window.partitionBy("delivery_id", "line", id_column).orderBy("position")
    offset_micros = count_if(isnull("valid_from")).over(id_window) - 1
    default_valid_from = timestamp_add("MICROSECOND", offset_micros, col("ingested_at"))
    return _extract_section_records(checked, channel, section).withColumns(
        {
            "valid_from": coalesce("valid_from", default_valid_from),
            "status": lit(ACTIVE),
            "record_kind": lit(VERSION),
        }
    )


def submission(checked: DataFrame, channel: Channel = PAYLOADS) -> Submission:
    """Build a submission of records from valid batches and violations from rejected ones."""
    points = _extract_section_records(checked, channel, "time_series")
    return {
        DATA_SOURCES: _build_catalog_versions(checked, channel, "sources", "source_id"),
        ASSET_RECORDS: _build_catalog_versions(checked, channel, "assets", "asset_id"),
        OBSERVATIONS: points.withColumn("record_kind", lit(OBSERVATION)),
        REJECTIONS: violations(checked).select(
            "section", "field", "problem", *lineage_columns(channel, col("position"))
        ),
    }


def read_stored_records(warehouse: Warehouse) -> DataFrame:
    """Read every record loaded from a batch, with its `section`, `position` and `load_id`."""

    def read_section(
        section: str, table: WarehouseTable, time_column: str
    ) -> DataFrame:
        stored = warehouse.read(table).filter(col("channel") == PAYLOADS.name)
        null_keys = {
            name: lit(None) for name in SERIES_KEY if name not in table.identity
        }
        return stored.withColumns(null_keys).select(
            col("delivery_id").alias("payload_id"),
            lit(section).alias("section"),
            "position",
            *SERIES_KEY,
            col(time_column).alias("record_time"),
            "load_id",
        )

    return (
        read_section("time_series", OBSERVATIONS, "ts")
        .union(read_section("assets", ASSET_RECORDS, "valid_from"))
        .union(read_section("sources", DATA_SOURCES, "valid_from"))
    )


def new_record_count_specs() -> dict[str, tuple[WarehouseTable, Column]]:
    """Map each inserted-row count column of a receipt to its table and the expression to sum."""
    tables = {
        "new_sources": DATA_SOURCES,
        "new_assets": ASSET_RECORDS,
        "new_points": OBSERVATIONS,
    }
    return {name: (table, lit(1)) for name, table in tables.items()}


def receipts(checked: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return each batch's acceptance status and its submitted and inserted record counts."""
    count_specs = new_record_count_specs()
    stored = count_stored_records(
        warehouse, submission(checked), PAYLOADS, load_id, count_specs
    )
    submitted = checked.select(
        "payload_id",
        (size("violations") == 0).alias("accepted"),
        *(size(section).cast("long").alias(section) for section in SECTIONS),
    )
    return submitted.join(stored, "payload_id", "left").fillna(0, list(count_specs))


LOADER = ChannelLoader(
    PAYLOADS,
    check_payloads,
    submission,
    receipts,
    """payload_id bigint, accepted boolean, sources bigint, assets bigint, time_series bigint,
    new_sources bigint, new_assets bigint, new_points bigint""",
)


def load_payloads(
    warehouse: Warehouse, payloads: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Load a DataFrame of batches and return their receipts."""

    def run_load() -> DataFrame:
        checked = materialize(check_payloads(payloads))
        return receipts(
            checked, warehouse, load(warehouse, submission(checked), load_id=load_id)
        )

    return materialize_with_cleanup(warehouse.spark, run_load)


def ingest_payloads(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load new batch files from a landing directory and return a receipt for every batch."""
    return FileLedger(Warehouse(spark, warehouse_dir)).ingest(landing_dir, LOADER)

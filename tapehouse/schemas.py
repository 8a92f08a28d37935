"""Schemas for the warehouse tables, their input channels and the request logs.

All timestamps are `timestamp_ntz` in UTC, so no result depends on the session time zone.
`attributes`, `indicators`, `quality` and `provenance` hold JSON objects stored as strings.
"""

from dataclasses import dataclass

SERIES_KEY = ["asset_id", "source_id"]
SERIES_DDL = "asset_id string, source_id string"
POINT_KEY = [*SERIES_KEY, "ts"]
JSON_OBJECT_COLUMNS = ("attributes", "indicators", "quality", "provenance")

# Values of the record_kind and status columns.
VERSION = "version"
MARKER = "availability_marker"
OBSERVATION = "observation"
ACTIVE = "active"
INACTIVE = "inactive"


@dataclass(frozen=True)
class Table:
    """A table name and its schema as a DDL string."""

    name: str
    ddl: str


@dataclass(frozen=True)
class WarehouseTable(Table):
    """An insert-only table whose unique key is `identity`.

    If `month_of` is set, the table is partitioned by the UTC month of that column.
    """

    identity: tuple[str, ...]
    month_of: str | None = None


@dataclass(frozen=True)
class Channel(Table):
    """An input with one row per delivery. Arrival order is `time_column`, then `id_column`."""

    id_column: str
    time_column: str


@dataclass(frozen=True)
class Backup(Table):
    """A copy of a warehouse table with a unique `row_id`. Any other column may be corrupt."""

    original: WarehouseTable

    @classmethod
    def of(cls, original: WarehouseTable, name: str) -> "Backup":
        """Create the backup table definition for `original`."""
        return cls(name, f"row_id bigint, {original.ddl}", original)

    @property
    def identity(self) -> tuple[str, ...]:
        """The original table's unique key plus `record_kind`, which can vary in any backup."""
        return tuple(dict.fromkeys([*self.original.identity, "record_kind"]))


DATA_SOURCES = WarehouseTable(
    "data_sources",
    """record_id string, source_id string, name string, vendor_type string, api_url string,
    license string, attributes string, valid_from timestamp_ntz, ingested_at timestamp_ntz,
    status string, record_kind string""",
    identity=("source_id", "valid_from"),
)
ASSET_RECORDS = WarehouseTable(
    "asset_records",
    """record_id string, asset_id string, symbol string, name string, asset_class string,
    region string, currency string, description string, attributes string, reason string,
    valid_from timestamp_ntz, ingested_at timestamp_ntz, status string, record_kind string""",
    identity=("asset_id", "valid_from", "record_kind"),
)
OBSERVATIONS = WarehouseTable(
    "observations",
    """record_id string, asset_id string, source_id string, ts timestamp_ntz, indicators string,
    quality string, provenance string, ingested_at timestamp_ntz, record_kind string""",
    identity=("asset_id", "source_id", "ts"),
    month_of="ts",
)
REJECTIONS = WarehouseTable(
    "rejections",
    "record_id string, section string, field string, problem string, ingested_at timestamp_ntz",
    identity=("channel", "delivery_id", "line", "section", "position", "field"),
)

# Write order for a load: source and asset metadata before the observations that reference it.
RECORD_TABLES = (DATA_SOURCES, ASSET_RECORDS, OBSERVATIONS)
WAREHOUSE_TABLES = (*RECORD_TABLES, REJECTIONS)

BACKUPS = (
    Backup.of(DATA_SOURCES, "backup_sources"),
    Backup.of(ASSET_RECORDS, "backup_assets"),
    Backup.of(OBSERVATIONS, "backup_observations"),
)

# Lineage columns on every warehouse row: its delivery, its position within it, and its load.
# `line` is the batch's line number in a spool file, and 0 for the other channels.
LINEAGE_DDL = (
    "channel string, delivery_id bigint, line int, position int, load_id string"
)

PAYLOADS = Channel(
    "payloads",
    "payload_id bigint, received_at timestamp_ntz, body string",
    id_column="payload_id",
    time_column="received_at",
)
BAR_DOWNLOADS = Channel(
    "bar_downloads",
    """download_id bigint, fetched_at timestamp_ntz, symbol string, asset_id string,
    asset_class string, region string, currency string, row_limit int, csv_text string""",
    id_column="download_id",
    time_column="fetched_at",
)
POINT_FEED = Channel(
    "point_feed",
    """submission_id bigint, received_at timestamp_ntz, asset_id string, source_id string,
    ts timestamp_ntz, indicators string, quality string, provenance string""",
    id_column="submission_id",
    time_column="received_at",
)
DEACTIVATIONS = Channel(
    "deactivations",
    """request_id bigint, received_at timestamp_ntz, asset_id string, valid_from timestamp_ntz,
    reason string""",
    id_column="request_id",
    time_column="received_at",
)
CHANNELS = (PAYLOADS, BAR_DOWNLOADS, POINT_FEED, DEACTIVATIONS)

# An alternative channel for JSON batches: raw files with one batch per line.
PAYLOAD_SPOOLS = Channel(
    "payload_spools",
    "spool_id bigint, received_at timestamp_ntz, content string",
    id_column="spool_id",
    time_column="received_at",
)

CATALOG_LOOKUPS = Table(
    "catalog_lookups",
    """lookup_id bigint, requested_at timestamp_ntz, entity string, entity_id string,
    as_of timestamp_ntz""",
)
SERIES_REQUESTS = Table(
    "series_requests",
    """request_id bigint, requested_at timestamp_ntz, operation string, asset_id string,
    source_id string, indicator string, start_ts timestamp_ntz, end_ts timestamp_ntz,
    row_limit int""",
)

"""As-of reads of the asset and source catalogs.

A record is effective from its `valid_from` until the next record with the same id. Cutoffs are
inclusive, and omitting the cutoff includes future-dated records. An asset's latest record is
selected before filtering on its kind, so an older version never reactivates a deactivated asset.
A marker takes precedence over a version with the same timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tapehouse.functions import times
from tapehouse.scale.joins import as_of_join
from tapehouse.scale.ranks import last_by, with_global_index
from tapehouse.schemas import ACTIVE, INACTIVE, VERSION

PAGE_SIZE = 100
MAX_PAGE_SIZE = 1_000
_MAX_TOP_K_OFFSET = 10_000


def is_marker() -> Column:
    """Return whether an asset record is an availability marker rather than a version."""
    return col("record_kind") != VERSION


def asset_state(record_kind: Column) -> Column:
    """Return 'active' for a version, 'inactive' for a marker and 'unknown' for a null kind."""
    return (
        when(record_kind.isNull(), "unknown")
        .when(record_kind == VERSION, ACTIVE)
        .otherwise(INACTIVE)
    )


def latest_records_as_of(
    asset_records: DataFrame, as_of: times.Instant | None = None
) -> DataFrame:
    """Return each asset's latest version or marker as of the cutoff."""
    candidates = asset_records.filter(times.between(col("valid_from"), None, as_of))
    return last_by(candidates, ["asset_id"], ["valid_from", is_marker()])


def assets_as_of(
    asset_records: DataFrame, as_of: times.Instant | None = None
) -> DataFrame:
    """Return the effective version of each asset that was available at the cutoff."""
    return latest_records_as_of(asset_records, as_of).filter(~is_marker())


def available_assets(
    asset_records: DataFrame, fields: list[str], as_of: times.Instant | None = None
) -> DataFrame:
    """Like `assets_as_of`, but only the id and `fields` are read and shuffled."""
    records = asset_records.select("asset_id", "valid_from", "record_kind", *fields)
    return assets_as_of(records, as_of).select("asset_id", *fields)


def sources_as_of(
    data_sources: DataFrame, as_of: times.Instant | None = None
) -> DataFrame:
    """Return each source's latest version as of the cutoff."""
    candidates = data_sources.filter(times.between(col("valid_from"), None, as_of))
    return last_by(candidates, ["source_id"], ["valid_from"])


def paginate(
    snapshot: DataFrame, id_column: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add zero-based `list_offset` and `page` columns, numbering rows newest first, then by id."""
    _validate_pagination(0, page_size)
    indexed = with_global_index(snapshot, _list_order(id_column), "list_offset")
    return indexed.withColumn("page", expr(f"list_offset div {page_size:d}"))


def page(
    snapshot: DataFrame, id_column: str, offset: int = 0, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of a snapshot, with the same ordering and `list_offset` as `paginate`."""
    _validate_pagination(offset, limit)
    order = _list_order(id_column)
    if offset > _MAX_TOP_K_OFFSET:
        # A top-k would pull all skipped rows through one task.
        on_page = col("list_offset").between(offset, offset + limit - 1)
        return (
            with_global_index(snapshot, order, "list_offset")
            .filter(on_page)
            .orderBy(*order)
        )
    sort_key = times.descending_time_key(col("valid_from"))
    entries = sort_array(
        collect_list(struct(sort_key, id_column, struct("*").alias("row")))
    )
    return (
        snapshot.orderBy(*order)
        .offset(offset)
        .limit(limit)
        .select(posexplode(entries).alias("place", "entry"))
        .select(
            "entry.row.*", (col("place").cast("long") + offset).alias("list_offset")
        )
    )


def _list_order(id_column: str) -> list[Column]:
    return [desc("valid_from"), asc(id_column)]


def _validate_pagination(offset: int, limit: int) -> None:
    if offset < 0:
        raise ValueError("offset must be 0 or more")
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows")


def with_asset_record(
    df: DataFrame,
    asset_records: DataFrame,
    time_col: str,
    fields: list[str],
    spread_by: str,
) -> DataFrame:
    """Add an `asset` struct: kind, start and `fields` of the record effective at `time_col`."""
    return as_of_join(
        df,
        asset_records.select("asset_id", "valid_from", "record_kind", *fields),
        ["asset_id"],
        at=time_col,
        since="valid_from",
        into="asset",
        spread_by=spread_by,
        prefer=[~is_marker()],
    )


def with_source_version(
    df: DataFrame,
    data_sources: DataFrame,
    time_col: str,
    fields: list[str],
    spread_by: str,
) -> DataFrame:
    """Add a `source` struct: start and `fields` of the version effective at `time_col`."""
    return as_of_join(
        df,
        data_sources.select("source_id", "valid_from", *fields),
        ["source_id"],
        at=time_col,
        since="valid_from",
        into="source",
        spread_by=spread_by,
    )


def get_entity_lookups(catalog_lookups: DataFrame, entity: str) -> DataFrame:
    """Return distinct logged 'asset' or 'source' lookups as `(lookup_id, <entity>_id, as_of)`."""
    lookups = catalog_lookups.filter(col("entity") == entity)
    return lookups.select(
        "lookup_id", col("entity_id").alias(f"{entity}_id"), "as_of"
    ).distinct()


def lookup_assets(lookups: DataFrame, asset_records: DataFrame) -> DataFrame:
    """Resolve each `(lookup_id, asset_id, as_of)` lookup to the effective asset version.

    `found` is false for unknown, not yet valid and inactive assets.
    """
    fields = ["record_id", "symbol", "name", "asset_class", "region", "currency"]
    found = col("asset.record_kind").eqNullSafe(VERSION)
    return with_asset_record(
        lookups, asset_records, "as_of", fields, "lookup_id"
    ).select(
        "lookup_id",
        "asset_id",
        found.alias("found"),
        *(
            when(found, col("asset")[name]).alias(name)
            for name in [*fields, "valid_from"]
        ),
    )


def lookup_sources(lookups: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Resolve each `(lookup_id, source_id, as_of)` lookup to the effective version, if `found`."""
    fields = ["record_id", "name", "vendor_type", "api_url", "license"]
    return with_source_version(
        lookups, data_sources, "as_of", fields, "lookup_id"
    ).select(
        "lookup_id",
        "source_id",
        col("source").isNotNull().alias("found"),
        *(f"source.{name}" for name in [*fields, "valid_from"]),
    )


def enrich_points(
    observations: DataFrame, asset_records: DataFrame, data_sources: DataFrame
) -> DataFrame:
    """Enrich each observation with the asset and source attributes effective at its market time.

    `asset_state` is 'not_yet_valid' for an observation that precedes all records of a known asset.
    """
    fields = ["symbol", "asset_class", "region", "currency"]
    not_yet_valid = "not_yet_valid"
    # Add a sentinel record per asset to cover the period before its first real record.
    sentinels = (
        asset_records.groupBy("asset_id")
        .agg(F.min("valid_from").alias("first"))
        .filter(col("first") > times.earliest())
        .withColumns(
            {"valid_from": times.earliest(), "record_kind": lit(not_yet_valid)}
        )
    )
    records = asset_records.unionByName(sentinels, allowMissingColumns=True)

    points = observations.select("record_id", "asset_id", "source_id", "ts")
    enriched = with_source_version(
        points, data_sources, "ts", ["name", "license"], "asset_id"
    )
    enriched = with_asset_record(enriched, records, "ts", fields, "source_id")
    kind = col("asset.record_kind")
    return enriched.select(
        *points.columns,
        when(kind == not_yet_valid, kind)
        .otherwise(asset_state(kind))
        .alias("asset_state"),
        *(when(kind == VERSION, col("asset")[name]).alias(name) for name in fields),
        col("source.name").alias("source_name"),
        col("source.license").alias("source_license"),
    )

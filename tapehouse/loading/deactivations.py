"""Soft deletes: a dated marker makes an asset unavailable until its next version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tapehouse.loading.ledger import ChannelLoader
from tapehouse.loading.load import (
    Submission,
    lineage_columns,
    load,
    get_delivery_outcomes,
    rejection_columns,
)
from tapehouse.schemas import ASSET_RECORDS, DEACTIVATIONS, INACTIVE, MARKER, REJECTIONS
from tapehouse.sources.warehouse import Warehouse

DEFAULT_REASON = "not available anymore"


def _first_missing_field() -> Column:
    return coalesce(*(when(isnull(name), name) for name in ("asset_id", "valid_from")))


def markers(requests: DataFrame) -> DataFrame:
    """Convert valid requests to soft-delete markers. The asset need not exist or be active."""
    return requests.filter(_first_missing_field().isNull()).select(
        "asset_id",
        "valid_from",
        coalesce("reason", lit(DEFAULT_REASON)).alias("reason"),
        lit(INACTIVE).alias("status"),
        lit(MARKER).alias("record_kind"),
        *lineage_columns(DEACTIVATIONS),
    )


def submission(requests: DataFrame) -> Submission:
    """Build a submission of markers, rejecting requests that lack `asset_id` or `valid_from`."""
    incomplete = requests.filter(_first_missing_field().isNotNull())
    return {
        ASSET_RECORDS: markers(requests),
        REJECTIONS: incomplete.select(
            rejection_columns(DEACTIVATIONS, _first_missing_field(), lit("missing"))
        ),
    }


LOADER = ChannelLoader(DEACTIVATIONS, lambda requests: requests, submission)


def deactivate_assets(
    warehouse: Warehouse, requests: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Write new soft-delete markers and return each request's outcome and stored marker."""
    submitted = submission(requests)
    load_id = load(warehouse, submitted, load_id=load_id)
    fields = ["reason", "ingested_at", "status", "record_id"]
    receipts = get_delivery_outcomes(
        warehouse, ASSET_RECORDS, submitted[ASSET_RECORDS], load_id, *fields
    ).select(
        col("delivery_id").alias("request_id"),
        "asset_id",
        "valid_from",
        "outcome",
        *(f"stored.{name}" for name in fields),
    )
    rejected = requests.filter(_first_missing_field().isNotNull()).select(
        "request_id", "asset_id", "valid_from", lit("rejected").alias("outcome")
    )
    return receipts.unionByName(rejected, allowMissingColumns=True)

"""Load individual points from the feed, which has at-least-once delivery."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tapehouse.functions import bags
from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.loading.ledger import ChannelLoader
from tapehouse.loading.load import (
    Submission,
    lineage_columns,
    load,
    get_delivery_outcomes,
    rejection_columns,
)
from tapehouse.scale.scratch import materialize, materialize_with_cleanup
from tapehouse.schemas import (
    OBSERVATION,
    OBSERVATIONS,
    POINT_KEY,
    POINT_FEED,
    REJECTIONS,
)
from tapehouse.sources.warehouse import Warehouse

_JSON_COLUMNS = ["indicators", "quality", "provenance"]


def check_feed(feed: DataFrame) -> DataFrame:
    """Fill in defaults for `quality` and `provenance`, and add each row's first `violation`, if any.

    Key columns must be non-null and the three JSON columns must hold JSON objects. Supports
    streaming DataFrames.
    """
    filled = feed.fillna(bags.EMPTY_JSON_OBJECT, ["quality", "provenance"])
    return filled.withColumn("violation", pushdown_barrier(_first_violation()))


@cache
def _first_violation() -> Column:
    def violation(field: str, problem: str) -> Column:
        return struct(lit(field).alias("field"), lit(problem).alias("problem"))

    checks = [
        when(isnull(name), violation(name, "missing"))
        for name in [*POINT_KEY, "indicators"]
    ]
    checks += [
        when(~bags.is_bag(col(name)), violation(name, "invalid"))
        for name in _JSON_COLUMNS
    ]
    return coalesce(*checks)


def filter_valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter(isnull("violation")).drop("violation")


def submission(checked: DataFrame) -> Submission:
    """Build a submission with valid rows as observations and invalid rows as rejections."""
    return {
        OBSERVATIONS: filter_valid_rows(checked).select(
            *POINT_KEY,
            *_JSON_COLUMNS,
            lit(OBSERVATION).alias("record_kind"),
            *lineage_columns(POINT_FEED)
        ),
        REJECTIONS: checked.filter(isnotnull("violation")).select(
            rejection_columns(
                POINT_FEED, col("violation.field"), col("violation.problem")
            )
        ),
    }


LOADER = ChannelLoader(POINT_FEED, check_feed, submission)


def append_points(
    warehouse: Warehouse, feed: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append the feed's new points and return each submission's outcome and record id.

    `first_submission_id` identifies the submission that this load stored for the point key.
    If the point already existed, `stored_record_id` is set instead.
    """
    return materialize_with_cleanup(
        warehouse.spark, lambda: _build_receipts(warehouse, feed, load_id)
    )


def _build_receipts(
    warehouse: Warehouse, feed: DataFrame, load_id: str | None
) -> DataFrame:
    submitted = submission(materialize(check_feed(feed)))
    load_id = load(warehouse, submitted, load_id=load_id)
    is_existing = col("outcome") == "existing"
    accepted = get_delivery_outcomes(
        warehouse, OBSERVATIONS, submitted[OBSERVATIONS], load_id, "record_id"
    )
    receipts = accepted.select(
        "delivery_id",
        "outcome",
        when(~is_existing, col("stored.delivery_id")).alias("first_submission_id"),
        when(is_existing, col("stored.record_id")).alias("stored_record_id"),
        "stored.record_id",
    )
    rejected = submitted[REJECTIONS].select(
        "delivery_id", lit("rejected").alias("outcome")
    )
    receipts = receipts.unionByName(rejected.distinct(), allowMissingColumns=True)
    return receipts.withColumnRenamed("delivery_id", "submission_id")

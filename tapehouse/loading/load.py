"""Write submissions to the warehouse."""

import hashlib
import logging
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.joins import salted_lookup_join, prefilter_by_keys
from tapehouse.schemas import (
    PAYLOAD_SPOOLS,
    RECORD_TABLES,
    REJECTIONS,
    Channel,
    WarehouseTable,
)
from tapehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Candidate rows per table, including `lineage_columns`. Missing columns are stored as null.
Submission = Mapping[WarehouseTable, DataFrame]

# Sentinel position for a violation that applies to a whole delivery or section.
NO_POSITION = -1


def lineage_columns(channel: Channel, position: Column | None = None) -> list[Column]:
    """Return lineage columns. `ingested_at` is the arrival time, so replays are deterministic."""
    return [
        col(channel.time_column).alias("ingested_at"),
        lit(channel.name).alias("channel"),
        col(channel.id_column).alias("delivery_id"),
        (col("line") if channel == PAYLOAD_SPOOLS else lit(0)).alias("line"),
        (lit(0) if position is None else position).alias("position"),
    ]


def rejection_columns(
    channel: Channel, field: Column, problem: Column, position: Column | None = None
) -> list[Column]:
    """Return the columns of a rejection row for a channel whose deliveries have no sections."""
    return [
        *lineage_columns(channel, lit(NO_POSITION) if position is None else position),
        lit("").alias("section"),
        field.alias("field"),
        problem.alias("problem"),
    ]


def deterministic_load_id(folder: str, load_number: int) -> str:
    """Return a load id that is stable across retries, so receipts cover every attempt."""
    return f"{hashlib.sha256(folder.encode()).hexdigest()[:16]}-{load_number}"


def load(
    warehouse: Warehouse, *submissions: Submission, load_id: str | None = None
) -> str:
    """Append the submitted rows that are not yet stored, and return their load id.

    Sources are written first, then assets, then points. A partially failed load is safe to retry:
    it needs no state besides its input and the tables. Reuse the same `load_id` to get receipts
    that cover both attempts.
    """
    load_id = load_id or uuid.uuid4().hex

    def append(*tables: WarehouseTable) -> None:
        for table in tables:
            dfs = [
                submission[table] for submission in submissions if table in submission
            ]
            if dfs:
                candidates = reduce(
                    lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
                )
                warehouse.append_absent(table, candidates, load_id)
                log.info("Load %s has written %s", load_id, warehouse.path(table))

    warehouse.create()
    run_concurrently(
        warehouse.spark, lambda: append(*RECORD_TABLES), lambda: append(REJECTIONS)
    )
    return load_id


def count_stored_records(
    warehouse: Warehouse,
    submission: Submission,
    channel: Channel,
    load_id: str,
    count_specs: Mapping[str, tuple[WarehouseTable, Column]],
) -> DataFrame:
    """Sum each expression in `count_specs` per delivery, over the rows this load inserted."""
    is_current_load = (col("load_id") == load_id) & (col("channel") == channel.name)
    dfs = []
    for table in dict.fromkeys(table for table, _ in count_specs.values()):
        exprs = [
            expr.alias(name)
            for name, (target, expr) in count_specs.items()
            if target == table
        ]
        stored = warehouse.read_around(table, submission[table]).filter(is_current_load)
        dfs.append(stored.select(col("delivery_id").alias(channel.id_column), *exprs))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return df.groupBy(channel.id_column).agg(
        *(F.sum(name).alias(name) for name in count_specs)
    )


def get_delivery_outcomes(
    warehouse: Warehouse,
    table: WarehouseTable,
    candidates: DataFrame,
    load_id: str,
    *fields: str,
) -> DataFrame:
    """Return the load outcome of each single-record delivery.

    `outcome` is 'inserted', 'duplicate' (of an earlier delivery in this load) or 'existing' (stored
    before this load). The `stored` struct holds the delivery id and `fields` of the stored row.
    """
    join_keys = list(table.identity)
    record = struct("load_id", "channel", "delivery_id", *fields)
    stored = prefilter_by_keys(
        warehouse.read_around(table, candidates), candidates, join_keys
    )
    joined = salted_lookup_join(
        candidates.select("channel", "delivery_id", *join_keys).distinct(),
        stored.select(*join_keys, record.alias("stored")),
        join_keys,
        spread_by="delivery_id",
    )
    is_same_delivery = (col("stored.channel") == col("channel")) & (
        col("stored.delivery_id") == col("delivery_id")
    )
    outcome = (
        when(~col("stored.load_id").eqNullSafe(load_id), "existing")
        .when(is_same_delivery, "inserted")
        .otherwise("duplicate")
    )
    return joined.withColumn("outcome", outcome)

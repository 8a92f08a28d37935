"""Mergeable summary statistics, so partial aggregates can be computed once and reused."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

NO_VALUES_MESSAGE = "No numeric values found for the requested indicator."

PARTIAL_DDL = """points bigint, count bigint, total double, min double, max double,
    first_ts timestamp_ntz, first double, last_ts timestamp_ntz, last double"""


def partial_aggregates() -> list[Column]:
    """Build the `PARTIAL_DDL` aggregates over `(ts, value)` rows. Nulls count only in `points`."""
    ts = when(col("value").isNotNull(), col("ts"))
    return [
        count("*").alias("points"),
        count("value").alias("count"),
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.min(ts).alias("first_ts"),
        min_by("value", ts).alias("first"),
        F.max(ts).alias("last_ts"),
        max_by("value", ts).alias("last"),
    ]


def summarize(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one partial summary per key."""
    return values_df.groupBy(*keys).agg(*partial_aggregates())


def merge(
    partials_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial summaries of disjoint points per key, and compute any extra aggregates."""
    return partials_df.groupBy(*keys).agg(
        F.sum("points").alias("points"),
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.min("first_ts").alias("first_ts"),
        min_by("first", "first_ts").alias("first"),
        F.max("last_ts").alias("last_ts"),
        max_by("last", "last_ts").alias("last"),
        *extra_aggregates,
    )


def statistics() -> list[Column]:
    """Build the final statistics from a partial summary. An all-null summary has count 0."""
    return [
        coalesce("count", lit(0)).alias("count"),
        col("min"),
        col("max"),
        try_divide("total", "count").alias("average"),
        col("first"),
        col("last"),
    ]


def message() -> Column:
    """Build the `message` column, which is set when a summary has no numeric values."""
    return when(col("first").isNull(), NO_VALUES_MESSAGE).alias("message")

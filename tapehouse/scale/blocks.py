"""Split skewed groups into blocks of consecutive rows.

A skewed group is split into equal-width slices on its first non-constant sort column. Slices that
are still oversized, due to bursty data or ties, are split recursively. Each pass adds a column of
slice IDs, and sorting by these columns is consistent with the row order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    signum,
    struct,
    when,
    width_bucket,
)
from pyspark.sql.types import DoubleType, TimestampNTZType

from tapehouse.functions import times
from tapehouse.scale import sizing
from tapehouse.scale.census import Census

# Equal-width slices have uneven row counts, so create several times more than uniform data needs.
_OVERPARTITION_FACTOR = 4
_MIN_SLICES = 64


def with_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, tuple[str, ...], tuple[str, ...], int]:
    """Add block ID columns that split skewed groups. Unsplit groups get block ID 0.

    Returns the DataFrame, the block column names, the distinct string values of the first key
    among split groups, and the estimated row count (0 if the input is too small to need sampling).
    """
    block_cols, split_keys = [], set()
    if sizing.is_small(df):
        return df, (), (), 0
    max_rows = sizing.block_rows(df.sparkSession)
    census = Census.of(df.select(*keys, *order_cols), max_rows).stored()
    estimated_rows = census.size()
    while (
        oversized := _find_oversized_blocks(
            census, [*keys, *block_cols], order_cols, max_rows
        ).toArrow()
    ).num_rows:
        # Scale the block size with the square root of the largest group's row count, so that its
        # per-block summaries also fit in one task.
        max_rows = max(
            max_rows,
            math.isqrt(_OVERPARTITION_FACTOR * max(oversized["_rows"].to_pylist())),
        )
        num_slices = greatest(
            ceil(col("_rows") * _OVERPARTITION_FACTOR / max_rows), lit(_MIN_SLICES)
        )
        ranges = sizing.to_broadcast(df.sparkSession, oversized).withColumn(
            "_slices", num_slices
        )
        partition_cols = [*keys, *block_cols]
        block_col = f"_block{len(block_cols)}"
        df = _split_blocks(df, ranges, partition_cols, order_cols, block_col)
        split_sample = _split_blocks(
            census.rows, ranges, partition_cols, order_cols, block_col
        ).filter(col(block_col) > 0)
        census = Census(split_sample, census.share)
        block_cols.append(block_col)
        split_keys.update(
            key for key in oversized[keys[0]].to_pylist() if isinstance(key, str)
        )
    return df, tuple(block_cols), tuple(sorted(split_keys)), estimated_rows


def _to_sortable_double(df: DataFrame, col_name: str, value: Column) -> Column:
    """Map `value` to a double using a monotonically non-decreasing transform."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampNTZType):
        return times.unix_seconds(value)
    if isinstance(data_type, DoubleType):
        # Use a log scale: returns and delays have extreme outliers, so a linear scale would put
        # all other rows in one slice.
        return signum(value) * log1p(least(F.abs(value), lit(1e290)) * 1e9)
    return value.cast("double")


def _find_oversized_blocks(
    census: Census, partition_cols: list[str], order_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Return splittable blocks over `max_rows`, with the split column index (`_axis`) and range."""
    range_exprs = [
        when(
            F.min(name) < F.max(name),
            struct(
                lit(axis).alias("_axis"),
                _to_sortable_double(census.rows, name, F.min(name)).alias("_low"),
                _to_sortable_double(census.rows, name, F.max(name)).alias("_high"),
            ),
        )
        for axis, name in enumerate(order_cols)
    ]
    min_exprs = [
        F.min(name).alias(f"_least{axis}") for axis, name in enumerate(order_cols[:-1])
    ]
    return (
        census.crowded(
            partition_cols, max_rows, coalesce(*range_exprs).alias("_span"), *min_exprs
        )
        .select("*", "_span.*")
        .drop("_span")
        .filter((col("_low") < col("_high")) & (col("_high") - col("_low") < math.inf))
    )


def _split_blocks(
    df: DataFrame,
    ranges: DataFrame,
    partition_cols: list[str],
    order_cols: Sequence[str],
    block_col: str,
) -> DataFrame:
    sort_value = _to_sortable_double(df, order_cols[-1], col(order_cols[-1]))
    for axis, name in reversed(list(enumerate(order_cols[:-1]))):
        # Columns before the split column are constant in the sample, but unsampled rows may differ.
        sort_value = (
            when(col("_axis") == axis, _to_sortable_double(df, name, col(name)))
            .when(col(name) < col(f"_least{axis}"), -math.inf)
            .when(col(name) > col(f"_least{axis}"), math.inf)
            .otherwise(sort_value)
        )
    slice_id = width_bucket(sort_value, col("_low"), col("_high"), col("_slices")) + 1
    block_id = when(isnull("_axis"), 0).otherwise(slice_id).alias(block_col)
    return df.join(ranges, partition_cols, "left").select(*df.columns, block_id)

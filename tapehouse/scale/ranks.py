"""Row selection and ranking that avoid sorting an entire group in one task."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.scratch import materialize

# Up to this rank, Spark pushes a per-group limit below the shuffle.
_MAX_PUSHDOWN_LIMIT = 1_000


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Map-side aggregation keeps duplicates cheap."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order_by`."""
    return _select_row_per_key(df, keys, order_by, max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_picked")
    )
    return selected_df.select(*keys, "_picked.*")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, with a one-based `rank` column.

    For `k` up to 1,000, Spark keeps only `k` rows per key in each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def head(df: DataFrame, keys: Sequence[str], order_col: str, k: int) -> DataFrame:
    """Return the first `k` rows per key, ordered by a numeric or time column.

    Like `top_k_per_key`, but scales to any `k`. Most rows of a skewed key are never shuffled.
    """
    if (
        k > _MAX_PUSHDOWN_LIMIT
        and (groups := OrderedGroups.of(df, keys, [order_col])).blocks
    ):
        block_id = struct(*groups.blocks)
        blocks_df = groups.carries(_before=RunningAggregate.position()).filter(
            col("_before") < k
        )
        # Safe to broadcast: one row per split group, and the number of split groups is bounded.
        last_block_df = broadcast(
            blocks_df.groupBy(*keys).agg(F.max(block_id).alias("_last"))
        )
        joined_df = groups.frame.join(last_block_df, list(keys), "left")
        df = joined_df.filter(isnull("_last") | (block_id <= col("_last"))).select(
            *df.columns
        )
    return top_k_per_key(df, keys, [order_col], k)


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive zero-based index following a total order, which may include strings.

    A distributed sort assigns monotonically increasing IDs. They are materialized before use,
    since recomputing the sort would produce different IDs, and then renumbered to remove gaps.
    """
    with_ids_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_all": lit(0), "_id": monotonically_increasing_id()}
        )
    )
    groups = OrderedGroups.of(with_ids_df, ["_all"], ["_id"])
    return groups.annotate(**{index_col: RunningAggregate.position()}).rows.drop(
        "_all", "_id"
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **ranks: Callable[[Column], Column],
) -> DataFrame:
    """Return the exact value of `value_col` at each requested rank, per key.

    Each entry in `ranks` maps the group size to a one-based rank. Skewed groups are counted in
    blocks of adjacent values, and only blocks containing a requested rank are shuffled and sorted.
    """
    groups = OrderedGroups.of(df.select(*keys, value_col), keys, [value_col])
    offset = zeroifnull("_before")
    size = col("_size")
    if groups.blocks:
        block_end = lead("_before").over(
            Window.partitionBy(*keys).orderBy(*groups.blocks)
        )
        contains_rank = [
            rank(size).between(offset + 1, col("_end")) for rank in ranks.values()
        ]
        blocks_df = (
            groups.carries(
                _before=RunningAggregate.position(), _size=RunningAggregate.size()
            )
            .withColumn("_end", coalesce(block_end, size))
            .filter(reduce(or_, contains_rank))
        )
        # Safe to broadcast: one block per rank for each of a bounded number of split groups.
        joined_df = groups.frame.join(
            broadcast(materialize(blocks_df)), groups.partition, "left"
        )
        candidates_df = joined_df.filter(~groups.is_split | size.isNotNull())
    else:
        null_long = lit(None).cast("long")
        candidates_df = groups.frame.withColumns(
            {"_before": null_long, "_size": null_long}
        )

    counts_df = candidates_df.groupBy(
        *groups.partition, "_before", "_size", value_col
    ).count()

    def sum_counts(scope: WindowFrame) -> Column:
        return F.sum("count").over(scope.window(groups.partition, [value_col]))

    ranked_df = counts_df.select(
        *keys,
        value_col,
        (offset + sum_counts(WindowFrame.THROUGH)).alias("_last_rank"),
        coalesce(size, sum_counts(WindowFrame.WHOLE)).alias("_size"),
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            F.min(when(col("_last_rank") >= rank(size), col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
    )

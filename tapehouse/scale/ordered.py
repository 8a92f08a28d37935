"""Running aggregates over ordered groups of any size.

A standard window sorts an entire group in one task. `OrderedGroups` first splits each skewed
group into blocks of consecutive rows. Windows then run per block, and one summary row per block
supplies the carry-in from the other blocks. Without skew, the plan is a standard window.
The number of sort tasks scales with the table, which keeps memory per task bounded.

    series = OrderedGroups.of(points, ["asset_id", "source_id"], ["ts"])
    series.annotate(
        idx=RunningAggregate.position(),
        peak=RunningAggregate.greatest(F.col("value"), WindowFrame.THROUGH),
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tapehouse.scale import sizing
from tapehouse.scale.blocks import with_blocks
from tapehouse.scale.scratch import materialize

_MAX_LISTED_KEYS = 100


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        """Build the window spec for this frame.

        AFTER reverses the sort, because Spark takes quadratic time for frames of following rows.
        """
        sort = [
            desc(name) if self is WindowFrame.AFTER else asc(name) for name in order_by
        ]
        end = {
            WindowFrame.THROUGH: 0,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }.get(self, -1)
        spec = Window.partitionBy(*partition_by).orderBy(*sort)
        return spec.rowsBetween(Window.unboundedPreceding, end)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own, lit(0)) + coalesce(carried, lit(0))


_last_non_null = partial(last, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed by merging per-block partial aggregates.

    All aggregates ignore nulls. Over an empty frame, sums return 0 and the others return null.
    """

    value: Column
    scope: WindowFrame
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column, scope: WindowFrame) -> RunningAggregate:
        """The sum of `value`."""
        return cls(value, scope, F.sum, _null_safe_add)

    @classmethod
    def least(cls, value: Column, scope: WindowFrame) -> RunningAggregate:
        """The minimum of `value`."""
        return cls(value, scope, F.min, F.least)

    @classmethod
    def greatest(cls, value: Column, scope: WindowFrame) -> RunningAggregate:
        """The maximum of `value`."""
        return cls(value, scope, F.max, F.greatest)

    @classmethod
    def previous(cls, value: Column) -> RunningAggregate:
        """The nearest preceding non-null `value`."""
        return cls(value, WindowFrame.BEFORE, _last_non_null, coalesce)

    @classmethod
    def next(cls, value: Column) -> RunningAggregate:
        """The nearest following non-null `value`."""
        return cls(value, WindowFrame.AFTER, _last_non_null, coalesce)

    @classmethod
    def position(cls) -> RunningAggregate:
        """The row's zero-based index within its group."""
        return cls.total(lit(1), WindowFrame.BEFORE)

    @classmethod
    def size(cls) -> RunningAggregate:
        """The number of rows in the group."""
        return cls.total(lit(1), WindowFrame.WHOLE)

    def of_block(self, order_by: Sequence[str]) -> Column:
        """Return the per-block aggregate, in a form that supports map-side partial aggregation."""
        if self.fold is not _last_non_null:
            return self.fold(self.value)
        agg_func = min_by if self.scope is WindowFrame.AFTER else max_by
        sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def finish(self, own: Column, carried: Column) -> Column:
        """Merge the block-local aggregate `own` with the carry-in value `carried`."""
        if self.scope is WindowFrame.WHOLE:
            return self.merge(coalesce(carried, own), lit(None))
        return self.merge(own, carried)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, with skewed groups split into blocks.

    `blocks` names the block ID columns. They sort in row order and are 0 for unsplit groups.
    If the first key is a string, `cut_keys` holds its values for the split groups. `added_keys`
    are the keys added after splitting. `tasks` is the minimum number of tasks for a sort.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    blocks: tuple[str, ...] = ()
    cut_keys: tuple[str, ...] = ()
    added_keys: tuple[str, ...] = ()
    tasks: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Detect and split skewed groups. `order_by` columns must be non-null numbers or times.

        This scans the key and sort columns once, so call it on materialized data and apply
        expensive work afterwards with `transform`.
        """
        blocked_df, block_cols, split_keys, row_count = with_blocks(df, keys, order_by)
        tasks = sizing.estimate_sort_partitions(df.sparkSession, row_count)
        return cls(
            blocked_df,
            tuple(keys),
            tuple(order_by),
            block_cols,
            split_keys,
            tasks=tasks,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows without the block ID columns."""
        return self.frame.drop(*self.blocks)

    @property
    def partition(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, *self.blocks]

    @property
    def is_split(self) -> Column:
        """Whether a row's group was split into blocks."""
        return col(self.blocks[0]) > 0 if self.blocks else lit(False)

    @property
    def split_rows(self) -> DataFrame:
        """The rows of the split groups. With few such groups, a key filter allows file skipping."""
        split_df = self.frame.filter(self.is_split)
        if not 0 < len(self.cut_keys) <= _MAX_LISTED_KEYS:
            return split_df
        return split_df.filter(col(self.keys[0]).isin(list(self.cut_keys)))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply `func` to add columns, filter or explode rows. It must preserve unknown columns."""
        return replace(self, frame=func(self.frame))

    def within(self, *keys: str) -> OrderedGroups:
        """Add grouping keys. The existing blocks remain valid, so rows are not recounted."""
        return replace(
            self, keys=(*self.keys, *keys), added_keys=(*self.added_keys, *keys)
        )

    def annotate(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add one column per running aggregate."""
        # Exclude added keys so that rows already partitioned by block are not shuffled again.
        df = self._dealt(
            self.frame, [c for c in self.partition if c not in self.added_keys]
        )
        carried = {name: lit(None) for name in aggs}
        if self.blocks:
            carry_df = self.carries(
                **{f"_carried_{name}": agg for name, agg in aggs.items()}
            )
            if self.added_keys:
                carry_df = materialize(carry_df)
                if sizing.fits_broadcast(carry_df):
                    carry_df = broadcast(carry_df)
                else:
                    df = self._dealt(self.frame, self.partition)
            df = df.join(carry_df, self.partition, "left")
            carried = {name: col(f"_carried_{name}") for name in aggs}
        columns = {}
        for name, agg in aggs.items():
            block_local = agg.fold(agg.value).over(
                agg.scope.window(self.partition, self.order)
            )
            columns[name] = agg.finish(block_local, carried[name])
        df = df.withColumns(columns).drop(*(f"_carried_{name}" for name in aggs))
        return replace(self, frame=df)

    def carries(self, **aggs: RunningAggregate) -> DataFrame:
        """Return one row per block of each split group, with each aggregate's carry-in value."""
        partials_df = self.split_rows.groupBy(*self.partition).agg(
            *(agg.of_block(self.order).alias(name) for name, agg in aggs.items())
        )
        columns = {}
        for name, agg in aggs.items():
            scope = (
                WindowFrame.BEFORE if agg.scope is WindowFrame.THROUGH else agg.scope
            )
            columns[name] = agg.fold(col(name)).over(
                scope.window(self.keys, self.blocks)
            )
        return partials_df.withColumns(columns)

    def trailing(
        self, lookback: int, func: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> OrderedGroups:
        """Apply `func` to add window columns that use at most `lookback` preceding rows.

        Each block is padded with the rows just before it, which are dropped after `func` runs.
        """
        window = Window.partitionBy(*self.partition).orderBy(*self.order)
        if not self.blocks:
            return replace(self, frame=func(self.frame, window))
        padded_df = self.frame.withColumn("_lent", lit(False)).unionByName(
            self._rows_before_blocks(lookback).withColumn("_lent", lit(True))
        )
        result_df = func(self._dealt(padded_df, self.partition), window)
        return replace(self, frame=result_df.filter(~col("_lent")).drop("_lent"))

    def _dealt(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Repartition `df` into `tasks` partitions, unless a default shuffle provides that many."""
        spark = df.sparkSession
        # Adaptive query execution coalesces partitions by compressed size, down to one per core.
        if self.tasks <= min(
            sizing.get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return df
        return df.repartition(self.tasks, *partition_by)

    def _rows_before_blocks(self, lookback: int) -> DataFrame:
        value_cols = [
            c for c in self.frame.columns if c not in (*self.partition, *self.order)
        ]
        descending = Window.partitionBy(*self.partition).orderBy(*map(desc, self.order))
        tails_df = (
            self.split_rows.withColumn("_from_end", row_number().over(descending))
            .filter(col("_from_end") <= lookback)
            .groupBy(*self.partition)
            .agg(collect_list(struct(*self.order, *value_cols)).alias("_tail"))
        )
        # A block can be a single row, so the padding may span up to `lookback` blocks.
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.blocks)
            .rowsBetween(-lookback, -1)
        )
        latest_first = sort_array(
            flatten(collect_list("_tail").over(preceding)), asc=False
        )
        pad_df = tails_df.select(
            *self.partition, F.slice(latest_first, 1, lookback).alias("_rows")
        )
        return pad_df.select(*self.partition, inline("_rows"))

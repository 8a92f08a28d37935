"""Computations that repeatedly compare rows with statistics of their whole group.

The computation is written once, against `GroupStats`. Ordinary groups run it as stacked windows
behind a single shuffle. Crowded groups run it as distributed aggregations whose results, one row
per group, are broadcast back.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tapehouse.scale import sizing
from tapehouse.scale.ordered import OrderedGroups
from tapehouse.scale.ranks import order_statistics
from tapehouse.scale.scratch import materialize


class GroupStats(Protocol):
    """Adds statistics of a group to each of its rows."""

    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add or replace one column per aggregate."""

    def attach_median(self, rows: DataFrame, value: str, into: str) -> DataFrame:
        """Add the exact median of a column that is never null."""

    def rules_out(self, rows: DataFrame, condition: Column) -> bool:
        """True only if no row meets the condition. May be false when checking isn't worth a job."""


class _WindowGroupStats:
    def __init__(self, partition: Sequence[str]):
        self.window = Window.partitionBy(*partition)

    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return rows.withColumns(
            {name: agg.over(self.window) for name, agg in aggregates.items()}
        )

    def attach_median(self, rows: DataFrame, value: str, into: str) -> DataFrame:
        return self.attach(rows, **{into: F.median(value)})

    def rules_out(self, rows: DataFrame, condition: Column) -> bool:
        return False


class _BroadcastGroupStats:
    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def attach(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        stats = rows.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return self._join(rows.drop(*aggregates), stats)

    def attach_median(self, rows: DataFrame, value: str, into: str) -> DataFrame:
        middle = order_statistics(
            rows,
            self.keys,
            value,
            lower=lambda size: shiftright(size + 1, 1),
            upper=lambda size: shiftright(size, 1) + 1,
        )
        median = (col("lower") + col("upper")) / 2
        return self._join(rows, middle.select(*self.keys, median.alias(into)))

    def rules_out(self, rows: DataFrame, condition: Column) -> bool:
        return rows.filter(condition).isEmpty()

    def _join(self, rows: DataFrame, stats: DataFrame) -> DataFrame:
        return rows.join(
            sizing.to_broadcast(rows.sparkSession, stats.toArrow()), self.keys
        )


def apply_per_group(
    ordered: OrderedGroups, compute: Callable[[DataFrame, GroupStats], DataFrame]
) -> DataFrame:
    """Run `compute` on the ordinary groups and on the crowded ones, and unite the results."""
    ordinary = compute(
        ordered.frame.filter(~ordered.is_split), _WindowGroupStats(ordered.partition)
    )
    if not ordered.blocks:
        return ordinary
    crowded = materialize(ordered.split_rows)
    return ordinary.unionByName(
        compute(crowded, _BroadcastGroupStats(ordered.keys))
    ).drop(*ordered.blocks)

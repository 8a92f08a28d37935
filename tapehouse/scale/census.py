"""Detect skewed groups in a table before deciding how to partition it.

Exact group counts would cost nearly as much as the shuffle being planned, so sizes are estimated
from a sample, as in Spark's range partitioner. The estimates only affect partitioning: results
are still computed from all rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, desc

from tapehouse.scale.scratch import materialize
from tapehouse.scale.sizing import MAX_COLLECTED_ROWS

# Expected sample size for a group at the row limit; enough to estimate it within a few percent.
_TARGET_SAMPLE_HITS = 1_000


@dataclass(frozen=True)
class Census:
    """A random sample for estimating the sizes of large groups, with sampling fraction `share`."""

    rows: DataFrame
    share: float

    @classmethod
    def of(cls, df: DataFrame, max_rows: int) -> "Census":
        """Sample enough of `df` to detect groups with more than about `max_rows` rows."""
        fraction = min(_TARGET_SAMPLE_HITS / max_rows, 1.0)
        return cls(df.sample(fraction, seed=0) if fraction < 1 else df, fraction)

    def stored(self) -> "Census":
        """Return a materialized copy of the sample, so later queries don't rescan the table."""
        return Census(materialize(self.rows), self.share)

    def size(self) -> int:
        """Estimate the row count of the source table."""
        return round(self.rows.count() / self.share)

    def crowded(
        self, keys: Sequence[str], max_rows: int, *aggregates: Column
    ) -> DataFrame:
        """Return groups over `max_rows`, with their estimated size `_rows` and any `aggregates`.

        The result is capped at the `MAX_COLLECTED_ROWS` largest groups, so it is safe to collect
        and broadcast. Any omitted group is processed unsplit and holds under 1/50,000 of the rows.
        """
        return (
            self.rows.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(ceil(count("*") / self.share).alias("_rows"), *aggregates)
            .filter(col("_rows") > max_rows)
            .orderBy(desc("_rows"))
            .limit(MAX_COLLECTED_ROWS)
        )

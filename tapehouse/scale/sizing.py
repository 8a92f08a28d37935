"""Size checks for choosing a query plan. They affect speed and load balance, never results."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK_ROWS_SETTING = "spark.tapehouse.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
SORT_ROWS_SETTING = "spark.tapehouse.sortRows"
DEFAULT_SORT_ROWS = 200_000

MAX_SMALL_BYTES = 10 << 20
MAX_COLLECTED_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 << 20
_BROADCAST_BLOCKS = 10
_BYTES_PER_CORE = 32 << 20


def block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to sort `row_count` rows within the per-task limit."""
    return math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` without running a job. Unknown sizes count as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of `df` is within Spark's broadcast threshold, capped at 10 MB.

    Small inputs can skip skew detection. Files are compressed, however, so only `fits_broadcast`
    can confirm that the rows fit in memory.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_input_bytes(df) <= min(threshold, MAX_SMALL_BYTES)


def fits_broadcast(
    df: DataFrame, keys: Sequence[str] = (), max_per_key: float = math.inf
) -> bool:
    """Scan `df` and return whether it has at most ten blocks of rows and 64 MB of data as JSON.

    The same pass can also check that no key has more than `max_per_key` rows.
    """
    json_bytes = F.sum(octet_length(to_json(struct("*")))).alias("bytes")
    key_stats_df = df.groupBy(*keys).agg(count("*").alias("rows"), json_bytes)
    totals = map(zeroifnull, [F.sum("rows"), F.sum("bytes"), F.max("rows")])
    row_count, size, largest_group = key_stats_df.agg(*totals).first()
    max_rows = _BROADCAST_BLOCKS * block_rows(df.sparkSession)
    return (
        row_count <= max_rows
        and size <= MAX_BROADCAST_BYTES
        and largest_group <= max_per_key
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a compute-heavy input across all cores if it has too few file splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) > cores * _BYTES_PER_CORE:
        return df
    return df.repartition(cores)


def to_broadcast(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table of at most `MAX_COLLECTED_ROWS` rows to a broadcast DataFrame."""
    if table.num_rows > MAX_COLLECTED_ROWS:
        raise ValueError(f"{table.num_rows} rows are too many to broadcast")
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return broadcast(spark.createDataFrame(table, schema))

"""Session setup and DataFrame helpers shared by the corpus operators."""

import io
import uuid
import zipfile
from collections.abc import Callable, Mapping, Sequence
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64, zeroifnull

import tapehouse
from tapehouse import files
from tapehouse.scale import scratch

TEXT_KEY = ["doc_id", "text_hash"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep batches small: the NumPy kernels use tens of bytes of memory per input byte.
_BATCH_BYTES = 2 << 20

_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and make this library importable on the executors."""
    spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    app_id = spark.sparkContext.applicationId
    if app_id not in _prepared_app_ids and not _workers_have_library(spark):
        _ship_library(spark)
    _prepared_app_ids.add(app_id)


def _workers_have_library(spark: SparkSession) -> bool:
    package_name = tapehouse.__name__

    @arrow_udf("boolean")
    def is_installed(_: pa.Array) -> pa.Array:
        return pa.array([find_spec(package_name) is not None])

    return spark.range(0, 1, 1, 1).select(is_installed("id")).first()[0]


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(tapehouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch.new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def staged(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a multi-step job's result, cleaning up intermediate tables and shuffle files."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.materialize_with_cleanup(spark, build)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def text_key() -> dict[str, Column]:
    """Return the key expressions that identify a text, even when rows share a `doc_id`."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `text_key` columns and `text`."""
    return docs.select(*(expr.alias(name) for name, expr in text_key().items()), "text")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a column, replacing any with the same name."""
    temp_name = _temp_column_name()
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: col(temp_name)[name] for name in fields}
    ).drop(temp_name)


def join_and_derive(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, Column],
    derive: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join `lookup` to `df` without name collisions and add the struct fields `derive` returns.

    `on` maps each join key of `lookup` to an expression over `df`; the join is null-safe.
    `derive` receives a struct of the non-key columns of `lookup`, which is null for unmatched rows.
    """
    temp_name = _temp_column_name()
    payload = struct(*(name for name in lookup.columns if name not in on))
    aliased = lookup.select(
        *(col(name).alias(temp_name + name) for name in on), payload.alias(temp_name)
    )
    # Project the join keys first, so their source columns need not be shuffled.
    join_keys = {f"{temp_name}_{name}": expr for name, expr in on.items()}
    conditions = [
        col(f"{temp_name}_{name}").eqNullSafe(col(temp_name + name)) for name in on
    ]
    joined = df.withColumns(join_keys).join(aliased, conditions, how)
    return with_struct_fields(joined, derive(col(temp_name))).drop(
        *join_keys, *aliased.columns
    )


def with_cumulative_offset(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    weight_col: str,
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `weight_col` per key.

    Rows are ordered by `block`, then `order_by`. A task sorts either one block or the per-block
    totals, never all the rows of a key.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return zeroifnull(
            F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", block)
    block_totals = df.groupBy(*block_keys).agg(F.sum(weight_col).alias(weight_col))
    block_offsets = block_totals.select(
        *block_keys, sum_preceding(keys, ["_block"]).alias("offset")
    )
    offset = col("offset") + sum_preceding(block_keys, order_by)
    return (
        df.join(block_offsets, block_keys).withColumn("offset", offset).drop("_block")
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex[:12]}"

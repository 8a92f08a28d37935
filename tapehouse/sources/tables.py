"""Readers for a data directory: an export with one `<name>.parquet` per table, or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapehouse import files, session
from tapehouse.functions import times
from tapehouse.scale.sizing import repartition_across_cores
from tapehouse.schemas import Channel, WarehouseTable, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an export or warehouse table, using an explicit schema to avoid an inference job."""
    reader = session.prepare(spark).read.schema(table.ddl)
    path = f"{data_dir}/{table.name}"
    if isinstance(table, WarehouseTable) and files.exists(spark, path):
        return reader.parquet(path).drop("month")
    return reader.parquet(f"{path}.parquet")


def read_deliveries(spark: SparkSession, data_dir: str, channel: Channel) -> DataFrame:
    """Read a channel from an export, repartitioned across cores because validation is expensive."""
    return repartition_across_cores(read_table(spark, data_dir, channel))


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Conform `df` to `ddl`, filling missing columns with null and converting timestamps to UTC."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    if timestamp_columns:
        df = df.withColumns(
            {name: times.to_utc_ntz(df[name]) for name in timestamp_columns}
        )
    return df.to(StructType.fromDDL(ddl))


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .selectExpr(f"inline(cast(null as array<struct<{ddl}>>))")
        .limit(0)
    )

"""Working copies of an export for jobs that write data."""

from functools import partial

from pyspark.sql import SparkSession

from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.scratch import new_scratch_path
from tapehouse.schemas import Channel, WarehouseTable
from tapehouse.sources.landing import LandingZone
from tapehouse.sources.tables import read_table
from tapehouse.sources.warehouse import Warehouse


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: WarehouseTable | Channel
) -> tuple[Warehouse, LandingZone]:
    """Copy the given tables to a new warehouse and the given channels to a new landing zone."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    landing = LandingZone(spark, new_scratch_path(spark, "landing"))

    def copy_table(table: WarehouseTable | Channel) -> None:
        write = landing.deliver if isinstance(table, Channel) else warehouse.restore
        write(table, read_table(spark, data_dir, table))

    run_concurrently(spark, *(partial(copy_table, table) for table in tables))
    return warehouse, landing

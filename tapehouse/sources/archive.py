"""A compacted copy of the observations, partitioned by month and sorted for fast range scans.

Each partition is written to a staging directory and then moved into place, so Parquet readers
never see duplicate points. The replaced partition is moved to `superseded` and left to the
storage retention policy. If a write fails partway through, rerun it.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length

from tapehouse import files
from tapehouse.functions import times
from tapehouse.schemas import OBSERVATIONS, POINT_KEY
from tapehouse.sources.revisions import SnapshotTable
from tapehouse.sources.tables import conform_to_schema

_DDL = f"{OBSERVATIONS.ddl}, month date"


class MonthlyArchive:
    """A month-partitioned archive of observations under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/observations"
        self._manifest = SnapshotTable(spark, f"{self.root}/manifest")

    def write(
        self, observations: DataFrame, months: Sequence[date] | None = None
    ) -> None:
        """Replace the partitions for `months`, each given as the first day of the month.

        Defaults to every month present in `observations`.
        """
        df = conform_to_schema(
            observations.withColumn("month", times.month_of(col("ts"))), _DDL
        )
        if months is not None:
            df = df.filter(col("month").isin(list(months)))
        write_id = uuid.uuid4().hex
        staging_path = f"{self.root}/_incoming/{write_id}"
        sorted_df = df.repartitionByRange("month", *POINT_KEY).sortWithinPartitions(
            "month", *POINT_KEY
        )
        sorted_df.write.partitionBy("month").parquet(staging_path)

        partition_paths = files.glob(self.spark, f"{staging_path}/month=*")
        written_months = [path.rpartition("=")[2] for path in partition_paths]
        replaced_months = written_months if months is None else list(map(str, months))
        files.make_directory(self.spark, self.data_path)
        for month in replaced_months:
            self._move(month, self.data_path, f"{self.root}/superseded/{write_id}")
            self._move(month, staging_path, self.data_path)
        files.remove_directory(self.spark, staging_path)

        is_replaced = col("month").cast("string").isin(replaced_months)
        manifest_df = _summarize_partitions(self.read().filter(is_replaced))
        if self._manifest.exists():
            manifest_df = manifest_df.unionByName(self.manifest().filter(~is_replaced))
        self._manifest.replace(manifest_df)

    def manifest(self) -> DataFrame:
        """Return summary statistics for the archived files, with one row per month and source."""
        return self._manifest.read()

    def read(self) -> DataFrame:
        """Read the archived observations. Filtering on the `month` column prunes partitions."""
        return self.spark.read.schema(_DDL).parquet(self.data_path)

    def _move(self, month: str, source: str, target: str) -> None:
        if files.exists(self.spark, f"{source}/month={month}"):
            files.make_directory(self.spark, target)
            files.move_directory(
                self.spark, f"{source}/month={month}", f"{target}/month={month}"
            )


def _summarize_partitions(df: DataFrame) -> DataFrame:
    sizes = [
        octet_length(name).cast("long")
        for name in ("indicators", "quality", "provenance")
    ]
    return df.groupBy("month", "source_id").agg(
        count("*").alias("points"),
        count_distinct("asset_id").alias("assets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(sizes[0] + sizes[1] + sizes[2]).alias("bag_bytes"),
    )

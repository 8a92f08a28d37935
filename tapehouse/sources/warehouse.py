"""The warehouse: insert-only Parquet tables with first-write-wins semantics per natural key.

Appends skip keys that already exist in the table, so loads are idempotent: rerunning one, after a
failure or by mistake, inserts only the rows that are still missing. There must be only one writer
per table at a time.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapehouse import files, session
from tapehouse.functions import times
from tapehouse.functions.identity import record_id
from tapehouse.scale.joins import select_new_rows, prune_month_partitions
from tapehouse.schemas import LINEAGE_DDL, WAREHOUSE_TABLES, WarehouseTable
from tapehouse.sources.tables import conform_to_schema, empty_table

# Sort columns that order submissions with the same key by arrival.
ARRIVAL_ORDER = ["ingested_at", "channel", "delivery_id", "line", "position"]

# Hadoop's committer publishes everything in the pending directory for this attempt id. If all
# writes shared the default id, a load would also publish files left behind by a killed load.
_PENDING_FOLDER_OPTION = "mapreduce.job.application.attempt.id"


class Warehouse:
    """Reads and writes the warehouse tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")

    def path(self, table: WarehouseTable) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def create(self) -> None:
        """Create the tables that don't exist yet."""
        for table in WAREHOUSE_TABLES:
            files.make_directory(self.spark, self.path(table))

    def read(self, table: WarehouseTable) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the result."""
        if not files.exists(self.spark, self.path(table)):
            return empty_table(self.spark, _storage_ddl(table))
        return self.spark.read.schema(_storage_ddl(table)).parquet(self.path(table))

    def read_between(
        self,
        table: WarehouseTable,
        start: times.Instant | None,
        end: times.Instant | None,
    ) -> DataFrame:
        """Read an inclusive time range of a month-partitioned table, with partition pruning."""
        df = self.read(table).filter(times.between(col(table.month_of), start, end))
        if start is not None:
            df = df.filter(col("month") >= times.month_of(times.instant(start)))
        if end is not None:
            df = df.filter(col("month") <= times.month_of(times.instant(end)))
        return df

    def read_around(self, table: WarehouseTable, candidates: DataFrame) -> DataFrame:
        """Read the rows that may share a key with `candidates`, pruning other month partitions."""
        df = self.read(table)
        return (
            prune_month_partitions(df, _with_month(table, candidates))
            if table.month_of
            else df
        )

    def restore(self, table: WarehouseTable, df: DataFrame) -> None:
        """Create a table from previously stored rows, unchanged. Fails if the table exists."""
        self._write(
            table,
            _with_month(table, conform_to_schema(df, _storage_ddl(table))),
            "errorifexists",
        )

    def compacted_copy(self, root: str) -> "Warehouse":
        """Copy the warehouse to `root`, compacted into a few files range-partitioned by key.

        Every load adds files that span all series. In the compacted copy, reading one series skips
        nearly all files. Stop the loads first, and point them at the copy afterwards.
        """
        if files.exists(self.spark, root):
            raise ValueError(f"{root} already exists")
        target = Warehouse(self.spark, root)
        for table in WAREHOUSE_TABLES:
            repartitioned_df = self.read(table).repartitionByRange(
                *_partition_columns(table), *table.identity
            )
            target.restore(table, repartitioned_df)
        return target

    def append_absent(
        self, table: WarehouseTable, candidates: DataFrame, load_id: str
    ) -> None:
        """Append the earliest candidate, by `ARRIVAL_ORDER`, for each key not yet in the table."""
        key_columns = list(table.identity)
        candidates = _with_month(table, candidates)
        existing_df = self.read_around(table, candidates)
        order_columns = [name for name in ARRIVAL_ORDER if name not in key_columns]
        new_df = select_new_rows(
            candidates, existing_df, key_columns, order_columns
        ).withColumns({"record_id": record_id(table), "load_id": lit(load_id)})
        self._append(table, new_df)

    def append_as_they_are(self, table: WarehouseTable, df: DataFrame) -> None:
        """Append previously stored rows unchanged, skipping existing keys. Keys must be unique."""
        existing_keys = self.read(table).select(*table.identity)
        self._append(
            table,
            _with_month(
                table, df.join(existing_keys, existing_keys.columns, "left_anti")
            ),
        )

    def _append(self, table: WarehouseTable, df: DataFrame) -> None:
        if table.month_of:
            # Rebalance to get evenly sized files even when the new rows are skewed across months.
            df = df.hint("rebalance", "month")
        self._write(table, df, "append")

    def _write(self, table: WarehouseTable, df: DataFrame, mode: str) -> None:
        (
            conform_to_schema(df, _storage_ddl(table))
            .sortWithinPartitions(*_partition_columns(table), *table.identity)
            .write.mode(mode)
            .option(_PENDING_FOLDER_OPTION, secrets.randbits(31))
            .partitionBy(_partition_columns(table))
            .parquet(self.path(table))
        )


def _partition_columns(table: WarehouseTable) -> list[str]:
    return ["month"] if table.month_of else []


def _storage_ddl(table: WarehouseTable) -> str:
    return f"{table.ddl}, {LINEAGE_DDL}" + (", month date" if table.month_of else "")


def _with_month(table: WarehouseTable, df: DataFrame) -> DataFrame:
    if not table.month_of:
        return df
    return df.withColumn("month", times.month_of(col(table.month_of)))

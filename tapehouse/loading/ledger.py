"""Incremental file ingestion, tracked by a ledger of processed files.

Each run lists the landing directory, reads and loads the files missing from the ledger, and then
commits them and their receipts to the ledger in a single write. A run that fails before the commit
can be safely retried.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from tapehouse.loading.load import Submission, load, deterministic_load_id
from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.scratch import materialize, short_lived_stages
from tapehouse.schemas import Channel
from tapehouse.sources.landing import FILE_COLUMNS, FILE_DDL, LandingZone
from tapehouse.sources.revisions import CompactedLog
from tapehouse.sources.tables import empty_table
from tapehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChannelLoader:
    """Load steps for a channel. `receipts` takes the validated deliveries, warehouse and load id.

    Receipt columns that count stored records are identified by the `new_` prefix.
    """

    channel: Channel
    check: Callable[[DataFrame], DataFrame]
    submission: Callable[[DataFrame], Submission]
    receipts: Callable[[DataFrame, Warehouse, str], DataFrame] | None = None
    receipt_ddl: str = ""


class FileLedger:
    """Tracks files loaded into a warehouse. A file counts as new if its size or timestamp changes."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._log = CompactedLog(
            warehouse.spark,
            f"{warehouse.root}/state/file_ledger",
            f"run int, channel string, {FILE_DDL}, receipt string",
            sorted_by="path",
        )

    def files(self, channel: Channel) -> DataFrame:
        """Return a channel's loaded files, each with the `run` that read it. Runs start at 1."""
        return self._entries(channel, "path").select("run", *FILE_COLUMNS)

    def receipts(self, loader: ChannelLoader) -> DataFrame:
        """Return a channel's receipts, each with the `run` that produced it."""
        receipt = from_json("receipt", loader.receipt_ddl)
        return self._entries(loader.channel, "receipt").select(
            "run", inline(array(receipt))
        )

    def load_new(self, landing_dir: str, *loaders: ChannelLoader) -> int | None:
        """Load the channels' new files together, deduplicating across channels by earliest arrival.

        Returns the run number, or None if there are no new files. An empty run is a no-op and isn't
        counted, unless it is the first run, which initializes the ledger.
        """
        warehouse = self.warehouse
        spark = self.warehouse.spark
        landing = LandingZone(spark, landing_dir)
        run = max(self._log.next_number(), 1)

        def read_new_files(
            loader: ChannelLoader,
        ) -> tuple[ChannelLoader, DataFrame, DataFrame] | None:
            listing = landing.listing(loader.channel)
            loaded_files = self.files(loader.channel)
            # Safe to collect: this is only file metadata, which the driver holds for any scan.
            new_files_arrow = listing.join(
                loaded_files, FILE_COLUMNS, "left_anti"
            ).toArrow()
            log.info(
                "%d new files of %s in %s",
                len(new_files_arrow),
                loader.channel.name,
                landing_dir,
            )
            if not len(new_files_arrow):
                return None
            new_files = spark.createDataFrame(new_files_arrow)
            return (
                loader,
                new_files,
                materialize(loader.check(landing.read(loader.channel, new_files))),
            )

        warehouse.create()
        with short_lived_stages(spark):
            batches = list(
                filter(
                    None,
                    run_concurrently(
                        spark, *(partial(read_new_files, x) for x in loaders)
                    ),
                )
            )
            if not batches:
                self._log.commit(1, empty_table(spark, self._log.ddl))
                return None
            submissions = [loader.submission(checked) for loader, _, checked in batches]
            load_id = load(
                warehouse,
                *submissions,
                load_id=deterministic_load_id(self._log.path, run),
            )
            entries = [self._new_entries(*batch, load_id) for batch in batches]
            all_entries = reduce(lambda a, b: a.union(b), entries)
            self._log.commit(
                run, all_entries.withColumn("run", lit(run)).hint("rebalance")
            )
        return run

    def ingest(self, landing_dir: str, loader: ChannelLoader) -> DataFrame:
        """Load a channel's new files and return a receipt for every delivery across all runs.

        Receipts from earlier runs come from the ledger with `new_*` counts of zero, as in a replay.
        """
        is_current_run = col("run").eqNullSafe(self.load_new(landing_dir, loader))
        receipts = self.receipts(loader)
        count_cols = [name for name in receipts.columns if name.startswith("new_")]
        current_counts = {
            name: when(is_current_run, col(name)).otherwise(0) for name in count_cols
        }
        return receipts.withColumns(current_counts).drop("run")

    def _entries(self, channel: Channel, non_null_col: str) -> DataFrame:
        return self._log.read().filter(
            (col("channel") == channel.name) & isnotnull(non_null_col)
        )

    def _new_entries(
        self,
        loader: ChannelLoader,
        new_files: DataFrame,
        checked: DataFrame,
        load_id: str,
    ) -> DataFrame:
        entries = new_files.withColumn("receipt", lit(None).cast("string"))
        if loader.receipts:
            receipts = loader.receipts(checked, self.warehouse, load_id)
            serialized = receipts.select(to_json(struct("*")).alias("receipt"))
            entries = entries.unionByName(serialized, allowMissingColumns=True)
        return entries.withColumn("channel", lit(loader.channel.name))

"""Derived tables that are versioned by numbered revisions instead of being overwritten.

A revision is a Parquet directory, and is committed once Spark writes its `_SUCCESS` marker. Readers
never see a partial write, and committing the same revision again is a no-op, which makes
micro-batch replays idempotent. Superseded directories are left to the storage's retention policy.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse import files
from tapehouse.scale.ranks import last_by
from tapehouse.sources.tables import conform_to_schema, empty_table

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/revision=(?P<number>\d+)/attempt=[^/]+)/_SUCCESS"
)


class RevisionLog:
    """An append-only table made up of the union of all its revisions."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ddl = ddl

    def folders(self, revision_range: range | None = None) -> dict[int, str]:
        """Map each committed revision, optionally within `revision_range`, to its directory."""
        revision_glob = (
            "*"
            if revision_range is None
            else f"{{{','.join(map(str, revision_range))}}}"
        )
        markers = files.glob(
            self.spark, f"{self.path}/revision={revision_glob}/attempt=*/_SUCCESS"
        )
        matches = map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
        return {int(match["number"]): match["folder"] for match in matches}

    def folder(self, revision: int) -> str | None:
        """Return a revision's directory, or None if it is not committed."""
        return self.folders(range(revision, revision + 1)).get(revision)

    def next_number(self) -> int:
        """Return the latest committed revision number plus one, or 0 if there is none."""
        return max(self.folders(), default=-1) + 1

    def commit(self, revision: int, df: DataFrame) -> DataFrame:
        """Write `df` as a revision unless it already exists, and return the stored rows."""
        revision_dir = self.folder(revision)
        if revision_dir is None:
            revision_dir = (
                f"{self.path}/revision={revision}/attempt=a{uuid.uuid4().hex}"
            )
            conform_to_schema(df, self.ddl).write.parquet(revision_dir)
            if not files.exists(self.spark, f"{revision_dir}/_SUCCESS"):
                raise RuntimeError(
                    "Revisions need the _SUCCESS markers of the output committer"
                )
        return self.spark.read.schema(self.ddl).parquet(revision_dir)

    def revisions(self, revision_range: range | None = None) -> DataFrame:
        """Read all revisions, or those in `revision_range`, including the `revision` column."""
        ddl = f"{self.ddl}, revision bigint"
        revision_dirs = self.folders(revision_range).values()
        if not revision_dirs:
            return empty_table(self.spark, ddl)
        reader = self.spark.read.schema(ddl).option("basePath", self.path)
        return reader.parquet(*revision_dirs).drop("attempt")

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.revisions().drop("revision")


class CompactedLog(RevisionLog):
    """A log that uses compaction to avoid the small files problem in long-running streams.

    Every `fan_in` revisions are compacted into one revision of the next level, range-partitioned by
    `sorted_by` so that filters on it skip files. Revision numbers must be consecutive, from 0 or 1.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, sorted_by: str, fan_in: int = 32
    ):
        super().__init__(spark, path, ddl)
        self.sorted_by = sorted_by
        self.fan_in = fan_in

    def commit(self, revision: int, df: DataFrame) -> DataFrame:
        committed_df = super().commit(revision, df)
        compacted_revision, offset = divmod(revision, self.fan_in)
        if offset == self.fan_in - 1:
            combined_df = self.revisions(range(revision - offset, revision + 1))
            self._coarser().commit(
                compacted_revision, combined_df.orderBy(self.sorted_by)
            )
        return committed_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its contents prior to revision `before`."""
        before = self.next_number() if before is None else before
        num_compacted = before // self.fan_in
        if num_compacted and not self._coarser().folder(num_compacted - 1):
            num_compacted -= 1
        uncompacted_df = self.revisions(
            range(num_compacted * self.fan_in, before)
        ).drop("revision")
        return (
            uncompacted_df.union(self._coarser().read(before=num_compacted))
            if num_compacted
            else uncompacted_df
        )

    def _coarser(self) -> "CompactedLog":
        path = f"{self.path}/compacted"
        return CompactedLog(self.spark, path, self.ddl, self.sorted_by, self.fan_in)


class SnapshotTable:
    """A table that is fully replaced on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish `df` as the new snapshot and return the stored rows."""
        ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        log = RevisionLog(self.spark, self.path, ddl)
        return log.commit(log.next_number(), df)

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        revision_dirs = self._folders()
        if not revision_dirs:
            raise FileNotFoundError(f"Nothing has been published to {self.path}")
        return self.spark.read.parquet(revision_dirs[max(revision_dirs)])

    def _folders(self) -> dict[int, str]:
        return RevisionLog(self.spark, self.path, "").folders()


class UpsertTable:
    """A table with one row per key, whose revisions store only the changed rows.

    Every `snapshot_every`-th revision is a full snapshot, which bounds the cost of a read.
    Keep that interval the same for the life of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.log = RevisionLog(spark, path, ddl)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def has(self, revision: int) -> bool:
        """Return whether a revision is committed."""
        return self.log.folder(revision) is not None

    def upsert(self, revision: int, updates_df: DataFrame) -> None:
        """Commit the changed rows as a revision, unless it already exists."""
        if self.has(revision):
            return
        if revision % self.snapshot_every == 0:
            unchanged_df = self.read(before=revision).join(
                updates_df, self.keys, "left_anti"
            )
            updates_df = unchanged_df.unionByName(
                updates_df.select(*unchanged_df.columns)
            )
        self.log.commit(revision, updates_df)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its contents prior to revision `before`.

        If given, `only` provides the keys to filter by. It may have a subset of the key columns.
        """
        before = self.log.next_number() if before is None else before
        snapshot_revisions = reversed(
            range(self.snapshot_every, before, self.snapshot_every)
        )
        revision_range = range(next(filter(self.has, snapshot_revisions), 0), before)
        df = self.log.revisions(revision_range)
        if only is not None:
            join_keys = [key for key in self.keys if key in only.columns]
            df = df.join(only.select(*join_keys).distinct(), join_keys, "left_semi")
        latest_df = (
            last_by(df, self.keys, ["revision"]) if len(revision_range) > 1 else df
        )
        return latest_df.drop("revision")

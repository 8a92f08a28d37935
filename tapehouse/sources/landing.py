"""The landing zone, where raw inputs are stored before ingestion.

    payloads/, payload_spools/, bar_downloads/, point_feed/, deactivations/
        JSON Lines files, one delivery per line, with the columns defined in `schemas`. A missing
        id or arrival time is derived from the file. A corrupt record becomes a delivery without
        content, which the loader rejects like any other incomplete delivery.
    payload_files/
        One JSON batch per file, with any formatting.
    spool_files/
        One JSON batch per line.
    price_files/
        One `<symbol>.csv` per file, loaded with the default limit and catalog values.

Directories are read recursively. The last three are whole-file sources, with one delivery per file.
Its arrival time is the file's modification time, and its id is a hash of that time and the path,
unless the file is in a partition directory `id=<number>/arrival=<epoch microseconds>`. A zero-byte
file in these sources is a delivery with empty text. At high volume prefer JSON Lines: millions of
small files are slow to list. Names that start with `.` or `_` are ignored. Write a file under such
a name and rename it when it is complete.
"""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    replace,
    substring_index,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tapehouse import files, session
from tapehouse.functions import times
from tapehouse.functions.evaluation import extract_first_match
from tapehouse.scale.sizing import repartition_across_cores
from tapehouse.schemas import BAR_DOWNLOADS, PAYLOAD_SPOOLS, PAYLOADS, Channel
from tapehouse.sources.tables import conform_to_schema, empty_table

# File listing schema: percent-encoded path, size in bytes, modification time in epoch microseconds.
FILE_DDL = "path string, length bigint, modified bigint"
FILE_COLUMNS = ["path", "length", "modified"]

_HELD = "_held"
_CORRUPT_RECORD_COLUMN = "_broken_line"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# By default the JSON reader fails on a string of over 20 million characters.
_JSONL_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxStringLen": str(2**31 - 1),
}

# By default a stream ignores files that are a week older than the newest, as in a backfill.
_MAX_FILE_AGE = "36500d"

# By default Spark runs one listing task per subdirectory or explicit path, up to 10,000 tasks, and
# scans only a few dozen small files per task. Scheduling overhead dominates such small tasks.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_FILE_TASKS = 32
_FILE_TASKS_PER_CORE = 2
_BYTES_PER_TASK = 32 << 20

# Channels that also accept whole-file deliveries, mapped to (directory, content column).
_WHOLE_FILE_SOURCES = {
    PAYLOADS: ("payload_files", "body"),
    PAYLOAD_SPOOLS: ("spool_files", "content"),
    BAR_DOWNLOADS: ("price_files", "csv_text"),
}

_ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]


class LandingZone:
    """Reads and writes the deliveries under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")
        if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
            spark.conf.set(_LISTING_TASKS_SETTING, self._file_tasks())

    def deliver(self, channel: Channel, deliveries: DataFrame) -> None:
        """Write deliveries to the landing zone as new JSON Lines files.

        On file systems with atomic directory renames, a running stream sees all of them or none,
        so precedence depends on their arrival order, not on the order in which the files appear.
        """
        self.release(channel, self.hold(channel, deliveries))

    def hold(self, channel: Channel, deliveries: DataFrame) -> str:
        """Stage deliveries, hidden from loaders, and return the staging id to pass to `release`."""
        staging_id = uuid.uuid4().hex
        writer = repartition_across_cores(
            conform_to_schema(deliveries, channel.ddl)
        ).write
        writer.option("timestampNTZFormat", _TIME_FORMAT).json(self._held(staging_id))
        return staging_id

    def release(self, channel: Channel, staging_id: str) -> None:
        """Publish the deliveries staged by `hold`."""
        self._release(staging_id, self._folders(channel)[0])

    def deliver_spools(self, spools: DataFrame) -> None:
        """Write each spool as a raw file. Non-empty spools get a trailing line separator."""
        staging_id = uuid.uuid4().hex
        arrival_micros = timestamp_diff(
            "MICROSECOND", times.instant("1970-01-01"), "received_at"
        )
        content_df = spools.select(
            col("spool_id").alias("id"), arrival_micros.alias("arrival"), "content"
        )
        writer = repartition_across_cores(
            content_df.filter(col("content") != "")
        ).write.partitionBy("id", "arrival")
        writer.text(self._held(staging_id), lineSep="\r\n")
        # The CSV writer skips a row that is a single null, which produces a zero-byte file.
        empty_spools = content_df.filter(col("content") == "").replace(
            "", None, "content"
        )
        repartition_across_cores(empty_spools).write.partitionBy("id", "arrival").csv(
            self._held(staging_id), mode="append"
        )
        self._release(staging_id, self._folders(PAYLOAD_SPOOLS)[1])

    def listing(self, channel: Channel) -> DataFrame:
        """List all of the channel's delivery files, using the `FILE_DDL` schema."""
        jsonl_dir, *whole_file_dirs = self._folders(channel)
        whole_files = self._listing(whole_file_dirs)
        return (
            self._listing([jsonl_dir])
            .union(whole_files)
            .union(self._skipped_by(whole_files))
        )

    def empty_files(self, channel: Channel) -> DataFrame:
        """List the whole-file source's zero-byte files, which Spark lists but skips in scans."""
        return self._skipped_by(self._listing(self._folders(channel)[1:]))

    def read(self, channel: Channel, only: DataFrame | None = None) -> DataFrame:
        """Read a channel's deliveries, optionally limited to `only`, a subset of its `listing`."""
        directories = self._folders(channel)
        if only is None:
            sources = [
                [directory] if files.exists(self.spark, directory) else []
                for directory in directories
            ]
            source_dfs = _read_channel_sources(
                channel, lambda: self.spark.read, sources
            )
            empty_files = self.empty_files(channel)
        else:
            file_metadata = (
                only.filter(col("length") > 0)
                .select("path", "length")
                .toArrow()
                .to_pydict()
            )
            sources = [
                self._paths_under(directory, file_metadata["path"])
                for directory in directories
            ]
            max_tasks = self._file_tasks(sum(file_metadata["length"]))
            scans = _read_channel_sources(channel, lambda: self.spark.read, sources)
            source_dfs = [scan.coalesce(max_tasks) for scan in scans]
            empty_files = only.filter(col("length") == 0)
        return reduce(
            lambda a, b: a.union(b),
            [*source_dfs, build_empty_file_deliveries(channel, empty_files)],
        )

    def stream(
        self, channel: Channel, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a channel's deliveries as a stream, excluding its `empty_files`."""
        # A stream can only be resumed with the same sources, so all its directories must exist.
        directories = self._folders(channel)
        for directory in directories:
            files.make_directory(self.spark, directory)
        options = {"maxFileAge": _MAX_FILE_AGE}
        if max_files_per_batch:
            options["maxFilesPerTrigger"] = str(max_files_per_batch)
        source_dfs = _read_channel_sources(
            channel, lambda: self.spark.readStream.options(**options), directories
        )
        return reduce(lambda a, b: a.union(b), source_dfs)

    def _held(self, staging_id: str) -> str:
        return f"{self.root}/{_HELD}/{staging_id}"

    def _release(self, staging_id: str, target_dir: str) -> None:
        files.make_directory(self.spark, target_dir)
        files.move_directory(
            self.spark, self._held(staging_id), f"{target_dir}/{staging_id}"
        )

    def _folders(self, channel: Channel) -> list[str]:
        """Return the channel's JSON Lines directory, then its whole-file directory, if any."""
        whole_file_dirs = (
            [_WHOLE_FILE_SOURCES[channel][0]] if channel in _WHOLE_FILE_SOURCES else []
        )
        return [f"{self.root}/{name}" for name in (channel.name, *whole_file_dirs)]

    def _listing(self, directories: Sequence[str]) -> DataFrame:
        """List the non-empty files in the given directories without opening them."""
        existing_dirs = [
            directory
            for directory in directories
            if files.exists(self.spark, directory)
        ]
        if not existing_dirs:
            return empty_table(self.spark, FILE_DDL)
        files_df = self.spark.read.load(
            existing_dirs, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.select(*_file_metadata_columns()).coalesce(self._file_tasks())

    def _skipped_by(self, listing_df: DataFrame) -> DataFrame:
        """Return the zero-byte files that `_listing` discovered but omitted from its rows."""
        skipped_paths = set(map(_normalize_path, listing_df.inputFiles()))
        if skipped_paths:
            skipped_paths -= set(
                map(
                    _normalize_path,
                    listing_df.select("path").toArrow()["path"].to_pylist(),
                )
            )
        if not skipped_paths:
            return empty_table(self.spark, FILE_DDL)
        mtimes = [
            files.get_mtime_micros(self.spark, unquote(path)) for path in skipped_paths
        ]
        table = pa.table(
            [list(skipped_paths), [0] * len(skipped_paths), mtimes], FILE_COLUMNS
        )
        return self.spark.createDataFrame(table)

    def _file_tasks(self, total_bytes: int = 0) -> int:
        """Return the maximum task count for reading `total_bytes`, regardless of file count."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return max(
            _MIN_FILE_TASKS,
            _FILE_TASKS_PER_CORE * num_cores,
            math.ceil(total_bytes / _BYTES_PER_TASK),
        )

    def _paths_under(self, directory: str, encoded_paths: list[str]) -> list[str]:
        """Return the paths under `directory`, URL-decoded and glob-escaped for Spark readers."""
        prefix = f"{files.qualify_path(self.spark, directory)}/"
        paths = (
            path
            for path in map(unquote, encoded_paths)
            if _normalize_path(path).startswith(prefix)
        )
        return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def build_empty_file_deliveries(channel: Channel, empty_files: DataFrame) -> DataFrame:
    """Build a delivery with empty content for each zero-byte file."""
    if channel not in _WHOLE_FILE_SOURCES:
        return empty_table(empty_files.sparkSession, channel.ddl)
    return _build_whole_file_deliveries(
        channel, empty_files.withColumn("value", lit(""))
    )


def _normalize_path(path: str) -> str:
    """Normalize a hostless URI to Hadoop's `scheme:/` form; Spark also uses `scheme:///`."""
    return path.replace(":///", ":/", 1)


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("length"),
        unix_micros("_metadata.file_modification_time").alias("modified"),
    ]


def _file_id() -> Column:
    return xxhash64("path", "modified")


def _file_time(micros: Column) -> Column:
    return times.to_utc_ntz(timestamp_micros(micros))


def _read_channel_sources(
    channel: Channel, reader_factory: _ReaderFactory, sources: Sequence[str | list[str]]
) -> list[DataFrame]:
    """Read a channel's JSON Lines and whole-file sources, skipping any that have no paths."""
    jsonl_source, *whole_file_sources = sources
    source_dfs = []
    if jsonl_source:
        json_reader = (
            reader_factory()
            .schema(f"{channel.ddl}, {_CORRUPT_RECORD_COLUMN} string")
            .options(**_JSONL_OPTIONS)
        )
        source_dfs.append(
            _build_jsonl_deliveries(
                channel, json_reader.json(jsonl_source, recursiveFileLookup=True)
            )
        )
    if whole_file_sources and whole_file_sources[0]:
        text_df = reader_factory().text(
            whole_file_sources[0], wholetext=True, recursiveFileLookup=True
        )
        source_dfs.append(
            _build_whole_file_deliveries(
                channel, text_df.select(*_file_metadata_columns(), "value")
            )
        )
    return source_dfs


def _build_jsonl_deliveries(channel: Channel, json_df: DataFrame) -> DataFrame:
    """Derive missing ids and times from file metadata and content, so they are stable on retry."""
    columns = {
        name: when(isnull(_CORRUPT_RECORD_COLUMN), col(name))
        for name in json_df.columns
    } | {
        channel.id_column: coalesce(
            channel.id_column, xxhash64(_file_id(), *json_df.columns)
        ),
        channel.time_column: coalesce(channel.time_column, _file_time(col("modified"))),
    }
    return conform_to_schema(
        json_df.select("*", *_file_metadata_columns()).withColumns(columns), channel.ddl
    )


def _build_whole_file_deliveries(channel: Channel, text_df: DataFrame) -> DataFrame:
    def extract_partition_value(pattern: str) -> Column:
        return extract_first_match(col("path"), pattern).try_cast("long")

    arrival_micros = coalesce(
        extract_partition_value(r"/id=-?\d+/arrival=(-?\d+)/"), "modified"
    )
    columns = {
        channel.id_column: coalesce(
            extract_partition_value(r"/id=(-?\d+)/arrival="), _file_id()
        ),
        channel.time_column: _file_time(arrival_micros),
        _WHOLE_FILE_SOURCES[channel][1]: col("value"),
    }
    if channel == BAR_DOWNLOADS:
        # File names are percent-encoded, but a plus sign is literal, so escape it before decoding.
        file_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
        columns["symbol"] = regexp_replace(url_decode(file_name), r"(?i)\.csv\z", "")
    return conform_to_schema(text_df.withColumns(columns), channel.ddl)

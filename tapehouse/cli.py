"""The command line: load a warehouse, and ask it about assets, providers and series."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tapehouse import files, session
from tapehouse.functions import times
from tapehouse.loading import (
    bars,
    deactivations,
    feed,
    payloads,
    refresh,
    restore,
    spools,
)
from tapehouse.loading.bar_format import ROW_LIMIT
from tapehouse.operators import catalog, catalog_history, series, signals
from tapehouse.plans import audits, index
from tapehouse.scale.scratch import short_lived_stages
from tapehouse.schemas import (
    ASSET_RECORDS,
    DATA_SOURCES,
    DEACTIVATIONS,
    OBSERVATIONS,
    POINT_FEED,
)
from tapehouse.sources.landing import LandingZone
from tapehouse.sources.warehouse import Warehouse
from tapehouse.streaming import runner
from tapehouse.streaming.alerts import RiskAlerts
from tapehouse.streaming.ingest import BarIngest, PayloadIngest, PointIngest
from tapehouse.streaming.monitors import FeedSessions, UnlistedPoints
from tapehouse.streaming.views import AssetAvailability, DailySummaries, RiskSignals

Arguments = argparse.Namespace
CommandHandler = Callable[[Warehouse, Arguments], DataFrame]

_FILE_LOADERS = {"payloads": payloads.ingest_payloads, "spools": spools.ingest_spools}
_LOADERS = {
    "points": (POINT_FEED, feed.append_points),
    "deactivations": (DEACTIVATIONS, deactivations.deactivate_assets),
}
_STREAMS = {"payloads": PayloadIngest, "bars": BarIngest, "points": PointIngest}
_LIVE_TABLES = {
    "daily-summaries": lambda warehouse, root: DailySummaries(warehouse.spark, root),
    "risk": lambda warehouse, root: RiskSignals(warehouse.read(OBSERVATIONS), root),
    "alerts": lambda warehouse, root: RiskAlerts(warehouse.spark, root),
    "availability": lambda warehouse, root: AssetAvailability(
        warehouse.read(ASSET_RECORDS), root
    ),
    "unlisted-points": lambda warehouse, root: UnlistedPoints(
        warehouse.read(ASSET_RECORDS), warehouse.read(DATA_SOURCES), root
    ),
    "sessions": lambda warehouse, root: FeedSessions(warehouse.spark, root),
}
_SIGNALS = {
    "summary": signals.series_summary,
    "trend": signals.series_trend,
    "forecast": signals.series_forecast,
    "risk": signals.risk_signal,
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def _handle_load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    channel, loader = _LOADERS[args.name.removeprefix("load-")]
    return loader(warehouse, LandingZone(warehouse.spark, args.landing).read(channel))


def _handle_load_files(warehouse: Warehouse, args: Arguments) -> DataFrame:
    ingest = _FILE_LOADERS[args.name.removeprefix("load-")]
    return ingest(warehouse.spark, args.landing, warehouse.root)


def _handle_load_bars(warehouse: Warehouse, args: Arguments) -> DataFrame:
    defaults = {
        name: getattr(args, name) for name in ("asset_class", "region", "currency")
    }
    paths = args.landing, warehouse.root
    return bars.ingest_daily_bars(
        warehouse.spark, *paths, bars.Provider(**defaults), args.limit
    )


def _handle_restore(warehouse: Warehouse, args: Arguments) -> DataFrame:
    report_df = restore.restore_warehouse(warehouse.spark, args.landing, warehouse.root)
    return report_df.groupBy("table_name", "outcome", "cause").count()


def _handle_stream(warehouse: Warehouse, args: Arguments) -> DataFrame:
    job = _STREAMS[args.channel](warehouse, f"{warehouse.root}/streams/{args.channel}")
    runner.start(
        job, LandingZone(warehouse.spark, args.landing), args.every
    ).awaitTermination()
    return refresh.summarize_rejections(warehouse)


def _handle_watch(warehouse: Warehouse, args: Arguments) -> DataFrame:
    job = _LIVE_TABLES[args.table](warehouse, f"{warehouse.root}/streams/{args.table}")
    runner.start(
        job, LandingZone(warehouse.spark, args.landing), args.every
    ).awaitTermination()
    return job.read()


def _handle_compact(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return audits.warehouse_integrity(
        warehouse.spark, warehouse.compacted_copy(args.copy).root
    )


def _handle_run(warehouse: Warehouse, args: Arguments) -> DataFrame:
    job = index.configure_job(
        args.job, dict(option.partition("=")[::2] for option in args.set)
    )
    try:
        return job(warehouse.spark, warehouse.root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(
            f"{args.job} needs {error.getMessageParameters()['path']}"
        ) from error


def _handle_refresh(warehouse: Warehouse, args: Arguments) -> DataFrame:
    refresh.refresh_warehouse(warehouse.spark, args.landing, warehouse.root)
    return refresh.summarize_rejections(warehouse)


def _handle_deactivate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    request_df = warehouse.spark.range(1).select(
        col("id").alias("request_id"),
        times.instant(datetime.now().astimezone()).alias("received_at"),
        lit(args.asset_id).alias("asset_id"),
        times.instant(args.valid_from).alias("valid_from"),
        lit(args.reason).alias("reason"),
    )
    return deactivations.deactivate_assets(warehouse, request_df).drop("request_id")


def _handle_assets(warehouse: Warehouse, args: Arguments) -> DataFrame:
    assets_df = catalog.assets_as_of(warehouse.read(ASSET_RECORDS), args.as_of)
    return catalog.page(assets_df, "asset_id", args.offset, args.limit)


def _handle_sources(warehouse: Warehouse, args: Arguments) -> DataFrame:
    sources_df = catalog.sources_as_of(warehouse.read(DATA_SOURCES), args.as_of)
    return catalog.page(sources_df, "source_id", args.offset, args.limit)


def _handle_asset(warehouse: Warehouse, args: Arguments) -> DataFrame:
    records_df = warehouse.read(ASSET_RECORDS).filter(col("asset_id") == args.id)
    return catalog.assets_as_of(records_df, args.as_of)


def _handle_source(warehouse: Warehouse, args: Arguments) -> DataFrame:
    versions_df = warehouse.read(DATA_SOURCES).filter(col("source_id") == args.id)
    return catalog.sources_as_of(versions_df, args.as_of)


def _handle_history(warehouse: Warehouse, args: Arguments) -> DataFrame:
    records_df = warehouse.read(ASSET_RECORDS).filter(col("asset_id") == args.asset_id)
    return catalog_history.asset_history(records_df).orderBy("position")


def _handle_points(warehouse: Warehouse, args: Arguments) -> DataFrame:
    observations_df = warehouse.read_between(OBSERVATIONS, args.start, args.end)
    return series.series_range(
        observations_df, args.asset_id, args.source_id, limit=args.limit
    )


def _select_series(
    warehouse: Warehouse, args: Arguments
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matching observations and the series key (None unless `--series` is given)."""
    observations_df = warehouse.read_between(OBSERVATIONS, args.start, args.end)
    if args.series is None:
        return observations_df, None
    key_df = (
        warehouse.spark.range(1)
        .select(*map(lit, args.series))
        .toDF("asset_id", "source_id")
    )
    return series.filter_series(observations_df, *args.series), key_df


def _handle_details(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return series.series_details(*_select_series(warehouse, args))


def _handle_signal(warehouse: Warehouse, args: Arguments) -> DataFrame:
    points_df, key_df = _select_series(warehouse, args)
    return _SIGNALS[args.name](
        points_df, args.indicator, series=key_df, max_points=args.max_points
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    parser.add_argument("warehouse", help="the warehouse folder")
    parser.add_argument("-v", "--verbose", action="store_true", help="log progress")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}

    def add_command(
        name: str, handler: CommandHandler, summary: str, **flags: bool
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=summary, description=summary)
        cmd.add_argument(
            "--output", help="write Parquet to this new folder instead of printing"
        )
        cmd.set_defaults(run=handler, **({"writes": False, "must_find": False} | flags))
        return cmd

    def add_time_range_args(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        cmd.add_argument("--start", help="inclusive", **time_kwargs)
        cmd.add_argument("--end", help="inclusive", **time_kwargs)
        return cmd

    def add_series_args(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        cmd.add_argument(
            "--series", nargs=2, metavar=("ASSET", "SOURCE"), help="default: all"
        )
        return add_time_range_args(cmd)

    def add_ingest_command(
        name: str, handler: CommandHandler, summary: str
    ) -> argparse.ArgumentParser:
        cmd = add_command(name, handler, summary, writes=True)
        cmd.add_argument("landing", help="the landing folder")
        return cmd

    add_ingest_command(
        "refresh",
        _handle_refresh,
        "load all new files and publish; lists causes of rejection",
    )
    for name in _FILE_LOADERS:
        add_ingest_command(
            f"load-{name}",
            _handle_load_files,
            f"load new files of {name}; gives all receipts",
        )
    for name in _LOADERS:
        add_ingest_command(
            f"load-{name}", _handle_load, f"load and answer all landed {name}"
        )
    cmd = add_ingest_command(
        "load-bars", _handle_load_bars, "load new price files, with these defaults"
    )
    cmd.add_argument(
        "--limit", type=int, default=ROW_LIMIT, help="how many last bars to load"
    )
    cmd.add_argument("--asset-class", default=bars.DAILY_BARS.asset_class)
    cmd.add_argument("--region", default=bars.DAILY_BARS.region)
    cmd.add_argument("--currency", default=bars.DAILY_BARS.currency)
    stream_cmd = add_ingest_command(
        "stream", _handle_stream, "load one input as a stream"
    )
    stream_cmd.add_argument("channel", choices=_STREAMS)
    watch_cmd = add_ingest_command(
        "watch", _handle_watch, "bring a live table up to date as a stream, and show it"
    )
    watch_cmd.add_argument("table", choices=_LIVE_TABLES)
    for cmd in (stream_cmd, watch_cmd):
        cmd.add_argument(
            "--every", help="keep polling at this interval, such as '1 minute'"
        )
    cmd = add_command(
        "compact",
        _handle_compact,
        "copy the tables into few sorted files, and check them",
    )
    cmd.add_argument("copy", help="the new warehouse folder")
    cmd = add_command(
        "restore", _handle_restore, "fill a new warehouse from backups", writes=True
    )
    cmd.add_argument(
        "landing", metavar="backups", help="the folder with the backup tables"
    )
    cmd = add_command(
        "deactivate", _handle_deactivate, "mark an asset unavailable", writes=True
    )
    cmd.add_argument("asset_id")
    cmd.add_argument("valid_from", **time_kwargs)
    cmd.add_argument("--reason", default=deactivations.DEFAULT_REASON)

    for entity, list_handler, get_handler in (
        ("asset", _handle_assets, _handle_asset),
        ("source", _handle_sources, _handle_source),
    ):
        cmd = add_command(
            f"{entity}s", list_handler, f"a page of the available {entity}s"
        )
        cmd.add_argument("--as-of", **time_kwargs)
        cmd.add_argument("--offset", type=int, default=0)
        cmd.add_argument("--limit", type=int, default=catalog.PAGE_SIZE)
        cmd = add_command(
            entity, get_handler, f"one {entity}'s description", must_find=True
        )
        cmd.add_argument("id")
        cmd.add_argument("--as-of", **time_kwargs)
    add_command(
        "history", _handle_history, "an asset's versions and markers"
    ).add_argument("asset_id")

    cmd = add_time_range_args(
        add_command("points", _handle_points, "the oldest points of a series")
    )
    cmd.add_argument("asset_id")
    cmd.add_argument("source_id")
    cmd.add_argument("--limit", type=int, default=series.DEFAULT_POINT_LIMIT)
    add_series_args(
        add_command("details", _handle_details, "size, span and indicators of series")
    )
    for name in _SIGNALS:
        cmd = add_series_args(
            add_command(name, _handle_signal, f"the {name} of series")
        )
        cmd.add_argument("--indicator", default=series.CLOSE)
        cmd.add_argument(
            "--max-points", type=int, help="use only this many of the oldest points"
        )

    cmd = add_command(
        "run", _handle_run, "run a ready-made job on the warehouse, or on an export"
    )
    cmd.add_argument("job", choices=index.JOBS, metavar="job")
    cmd.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    cmd.epilog = "\n".join(
        f"{name}: {index.describe_job(job)}" for name, job in index.JOBS.items()
    )
    return parser


def _print_json_lines(df: DataFrame) -> None:
    """Print the rows as JSON Lines, fetching one partition at a time."""
    for (line,) in df.select(to_json(struct("*"), _JSON_OPTIONS)).toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if the requested asset or source is unavailable."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tapehouse").setLevel(logging.INFO)
    spark = session.start()
    required_path = getattr(args, "landing", None) if args.writes else args.warehouse
    if required_path and not files.exists(spark, required_path):
        parser.error(f"{required_path} doesn't exist")
    with short_lived_stages(spark):
        try:
            result_df = args.run(Warehouse(spark, args.warehouse), args)
        except ValueError as error:
            parser.error(str(error))
        if args.must_find and result_df.isEmpty():
            print(
                f"No {args.name} {args.id} is available at that time", file=sys.stderr
            )
            return 1
        if args.output:
            result_df.write.parquet(args.output)
        else:
            _print_json_lines(result_df)
    return 0

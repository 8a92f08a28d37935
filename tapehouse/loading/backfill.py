"""Plan price file backfills from gaps in the stored data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tapehouse.functions import bags, symbols, times
from tapehouse.loading.bar_format import MAX_ROW_LIMIT
from tapehouse.loading.bars import DAILY_BARS, Provider
from tapehouse.operators import catalog, quality
from tapehouse.scale.scratch import materialize_for_reuse
from tapehouse.schemas import POINT_KEY, SERIES_KEY


def build_backfill_requests(
    observations: DataFrame,
    asset_records: DataFrame,
    today: date,
    provider: Provider = DAILY_BARS,
) -> DataFrame:
    """Build a request for each available asset missing a weekday between its first bar and `today`.

    `symbol`, `asset_id` and `row_limit` are the download parameters. The limit extends back to the
    first missing day, capped at the maximum for one load; `unreachable_weekdays` counts the missing
    days beyond that cap. If one of the provider's assets has no bars, every weekday since the
    provider's catalog date is missing and `complete_until` is null. The symbol comes from the
    asset's latest bar, falling back to the catalog. There is no holiday calendar, so market
    holidays count as missing.
    """
    today_ts = times.instant(today)
    bars = observations.filter(
        (col("source_id") == provider.source_id) & (col("ts") < today_ts)
    )
    latest_bars = bars.groupBy("asset_id").agg(
        max_by(struct("provenance"), "ts").alias("latest")
    )
    has_bars = isnotnull("latest")
    assets = materialize_for_reuse(
        catalog.available_assets(asset_records, ["symbol", "attributes"], today)
        .join(latest_bars, "asset_id", "left")
        .filter(
            has_bars | (bags.text(col("attributes"), "provider") == provider.short_name)
        )
        .withColumn("source_id", lit(provider.source_id))
    )
    # Add sentinel points for today and the day before the start to detect gaps at either end.
    before_start_ts = times.instant(
        min(provider.valid_from.date() - timedelta(days=1), today)
    )
    sentinels = assets.select(*SERIES_KEY, today_ts).union(
        assets.filter(~has_bars).select(*SERIES_KEY, before_start_ts)
    )
    lookback_weekdays = times.weekdays_between(col("day_before"), lit(today))
    unreachable_weekdays = least(
        greatest(lookback_weekdays - MAX_ROW_LIMIT, lit(0)), "missing_weekdays"
    )
    gaps_by_asset = (
        quality.series_gaps(bars.select(*POINT_KEY).union(sentinels))
        .groupBy("asset_id")
        .agg(
            least(F.max(lookback_weekdays), lit(MAX_ROW_LIMIT)).alias("row_limit"),
            F.min("day_before").alias("complete_until"),
            F.sum("missing_weekdays").alias("missing_weekdays"),
            F.sum(unreachable_weekdays).alias("unreachable_weekdays"),
        )
    )
    symbol = coalesce(bags.text(col("latest.provenance"), "symbol"), col("symbol"))
    return gaps_by_asset.join(assets, "asset_id").select(
        "asset_id",
        symbols.provider_symbol(symbol).alias("symbol"),
        "row_limit",
        when(has_bars, col("complete_until")).alias("complete_until"),
        "missing_weekdays",
        "unreachable_weekdays",
    )

"""Calendar rollups of series and market-wide analytics.

Points are aggregated to one row per series and period before any window function runs, so window
size is bounded by the number of periods regardless of how dense the series is.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    product,
    regr_intercept,
    regr_slope,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tapehouse.functions import bags, ratings, times
from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.operators import catalog
from tapehouse.operators.series import CLOSE, select_numeric_values
from tapehouse.scale.ranks import top_k_per_key
from tapehouse.scale.scratch import materialize_for_reuse
from tapehouse.schemas import POINT_KEY, SERIES_KEY, VERSION

# Daily returns of at least this magnitude are treated as price errors.
MAX_DAILY_RETURN = 0.5
MIN_RETURN_DAYS = 20


def daily_closes(observations: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Return the last numeric value per series and UTC `day` as `close`."""
    values = select_numeric_values(
        observations.select(*POINT_KEY, "indicators"), indicator
    )
    return values.groupBy(*SERIES_KEY, times.utc_day(col("ts")).alias("day")).agg(
        max_by("value", "ts").alias("close")
    )


def daily_returns(observations: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Compute `daily_return` from the previous close of any age, dropping implausible returns."""
    previous_close = lag("close").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    return (
        daily_closes(observations, indicator)
        .withColumn("daily_return", ratings.simple_return(previous_close, col("close")))
        .filter(F.abs("daily_return") < MAX_DAILY_RETURN)
    )


def return_vectors(
    observations: DataFrame, min_days: int = MIN_RETURN_DAYS
) -> DataFrame:
    """Build `days` (epoch days) and `returns` arrays for series with `min_days` or more returns."""
    entry = struct(unix_date("day").alias("days"), col("daily_return").alias("returns"))
    return (
        daily_returns(observations)
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter(size("entries") >= min_days)
        .select(*SERIES_KEY, "entries.days", "entries.returns")
    )


def return_calendar(vectors: DataFrame) -> list[int]:
    """Collect the sorted distinct days from the output of `return_vectors`."""
    return sorted(
        day for (day,) in vectors.select(explode("days")).distinct().collect()
    )


def weekly_bars(observations: DataFrame) -> DataFrame:
    """Compute weekly OHLCV bars and the volume-weighted close, dropping weeks without a close."""
    fields = {name: name for name in ("open", "high", "low", "close", "volume")}
    points = bags.with_numeric_fields(observations, "indicators", **fields)

    def ts_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("ts"))

    weight = when(col("close").isNotNull() & (col("volume") > 0), col("volume"))
    bars = points.groupBy(
        *SERIES_KEY, times.utc_week_start(col("ts")).alias("week_start")
    ).agg(
        count("*").alias("points"),
        min_by("open", ts_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", ts_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
        try_divide(F.sum(col("close") * weight), F.sum(weight)).alias("vwap"),
    )
    return bars.dropna(subset=["close"])


def quote_spreads(observations: DataFrame) -> DataFrame:
    """Compute monthly mid price and bid-ask spread per series. Crossed quotes are only counted."""
    bid, ask = col("bid"), col("ask")
    mid = when(bid <= ask, (bid + ask) / 2)
    spread_bps = (ask - bid) / mid * 10_000
    return (
        bags.with_numeric_fields(observations, "indicators", bid="bid", ask="ask")
        .withColumn("is_quote", pushdown_barrier((bid > 0) & (ask > 0)))
        .filter("is_quote")
        .groupBy(*SERIES_KEY, times.month_of(col("ts")).alias("month"))
        .agg(
            count("*").alias("quotes"),
            count_if(bid > ask).alias("crossed_quotes"),
            avg(mid).alias("average_mid"),
            avg(spread_bps).alias("average_spread_bps"),
            F.max(spread_bps).alias("max_spread_bps"),
        )
    )


def reconcile_sources(observations: DataFrame) -> DataFrame:
    """Compare each provider's daily close of an asset with that day's median across providers."""
    asset_day_window = Window.partitionBy("asset_id", "day")
    deviation = try_divide(col("close") - col("consensus"), F.abs("consensus"))
    return (
        daily_closes(observations)
        .select(
            "asset_id",
            "day",
            "source_id",
            "close",
            count("*").over(asset_day_window).alias("sources"),
            median("close").over(asset_day_window).alias("consensus"),
        )
        .filter(col("sources") >= 2)
        .withColumn("deviation", deviation)
    )


def price_panel(
    observations: DataFrame,
    asset_records: DataFrame,
    last_day: date,
    max_age_days: int = 7,
) -> DataFrame:
    """Return one price per asset and weekday up to `last_day`, for valuation and cross-asset joins.

    The price is the median of the providers' closes on `price_day`, the latest day with a close.
    It is forward-filled over holidays and outages for at most `max_age_days`. A day is included
    only if the asset was available at the start of that day.
    """
    history = observations.filter(
        col("ts") < times.instant(last_day + timedelta(days=1))
    )
    prices = (
        daily_closes(history)
        .groupBy("asset_id", col("day").alias("price_day"))
        .agg(median("close").alias("price"), count("*").alias("sources"))
    )
    next_day = lead("price_day").over(
        Window.partitionBy("asset_id").orderBy("price_day")
    )
    fill_end = least(
        date_sub(next_day, 1), date_add("price_day", max_age_days), lit(last_day)
    )
    filled_prices = materialize_for_reuse(
        prices.withColumn("max_age", datediff(fill_end, "price_day"))
        .withColumn("age", explode(sequence(lit(0), "max_age")))
        .withColumn("day", date_add("price_day", col("age")))
        .filter(weekday("day") < 5)
        .select(
            *prices.columns, "day", col("day").cast("timestamp_ntz").alias("midnight")
        )
    )
    return (
        catalog.with_asset_record(
            filled_prices, asset_records, "midnight", ["currency"], "day"
        )
        .filter(col("asset.record_kind") == VERSION)
        .select("asset_id", "day", "price", "asset.currency", "price_day", "sources")
    )


def top_movers(observations: DataFrame, per_side: int = 10) -> DataFrame:
    """Return the top gainers and losers per day across all series."""
    daily_return = col("daily_return")
    movers = (
        daily_returns(observations)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
    )
    ranked = top_k_per_key(
        movers, ["day", "side"], [F.abs(daily_return).desc(), *SERIES_KEY], per_side
    )
    return ranked.select("day", "side", "rank", *SERIES_KEY, "close", "daily_return")


def asset_class_index(observations: DataFrame, asset_records: DataFrame) -> DataFrame:
    """Compute a daily equal-weighted index per asset class with a base value of 100.

    Membership is point-in-time, based on each asset's class and availability at the start of the
    day, so the index has no survivorship bias.
    """
    asset_returns = materialize_for_reuse(
        daily_returns(observations)
        .groupBy("asset_id", "day")
        .agg(avg("daily_return").alias("asset_return"))
        .withColumn("midnight", col("day").cast("timestamp_ntz"))
    )
    class_window = Window.partitionBy("asset_class").orderBy("day")
    return (
        catalog.with_asset_record(
            asset_returns, asset_records, "midnight", ["asset_class"], "day"
        )
        .filter(col("asset.record_kind") == VERSION)
        .groupBy(col("asset.asset_class").alias("asset_class"), "day")
        .agg(count("*").alias("assets"), avg("asset_return").alias("index_return"))
        .withColumn(
            "index_level", 100 * product(1 + col("index_return")).over(class_window)
        )
    )


def market_beta(observations: DataFrame, min_days: int = MIN_RETURN_DAYS) -> DataFrame:
    """Regress each series' daily return on the mean daily return of all series."""
    returns = materialize_for_reuse(daily_returns(observations).drop("close"))
    # Safe to broadcast: one row per calendar day, regardless of the number of series.
    market_df = broadcast(
        returns.groupBy("day").agg(avg("daily_return").alias("market"))
    )
    y, x = col("daily_return"), col("market")

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    correlation = try_divide(covar_pop(y, x), stddev_pop(y) * stddev_pop(x))
    return (
        returns.join(market_df, "day")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("days"),
            when(has_variance(x), regr_slope(y, x)).alias("beta"),
            when(has_variance(x), regr_intercept(y, x)).alias("alpha"),
            when(has_variance(x) & has_variance(y), correlation).alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )

"""Core time series operators. A series is the time-ordered points of one asset and source.

The position `idx` is assigned over all points of a series, before points with a non-numeric
indicator are filtered out. Those points leave gaps in `idx`; calendar gaps don't.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    inline,
    isnotnull,
    json_object_keys,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tapehouse.functions import bags, ratings, times
from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate
from tapehouse.scale.ranks import head
from tapehouse.schemas import POINT_KEY, SERIES_KEY

CLOSE = "close"
DEFAULT_POINT_LIMIT = 500
MAX_POINT_LIMIT = 10_000


def order_by_time(points: DataFrame) -> OrderedGroups:
    """Order each series by time, splitting very long series into blocks."""
    return OrderedGroups.of(points, SERIES_KEY, ["ts"])


def with_value(points: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Replace `indicators` with the given indicator's `value`, or null if it isn't numeric."""
    return bags.with_numeric_fields(points, "indicators", value=indicator).drop(
        "indicators", "has_value"
    )


def select_numeric_values(points: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Extract `value` like `with_value`, but drop points whose indicator isn't numeric."""
    return (
        points.withColumn("value", bags.printed(col("indicators"), indicator))
        .drop("indicators")
        .withColumn("value", pushdown_barrier(bags.as_number(col("value"))))
        .filter(isnotnull("value"))
    )


def explode_numeric_values(points: DataFrame) -> DataFrame:
    """Explode `indicators` into one `(indicator, value)` row per numeric field."""
    # With a plain `explode`, Spark would infer a filter on the map and parse the JSON twice.
    return (
        bags.with_number_map(points, "indicators", into="indicators")
        .select("*", explode_outer("indicators").alias("indicator", "value"))
        .drop("indicators")
        .filter(isnotnull("value"))
    )


def ordered_values(observations: DataFrame, indicator: str = CLOSE) -> OrderedGroups:
    """Return the numeric values of one indicator, ordered by time within each series."""
    points = order_by_time(observations.select(*POINT_KEY, "indicators"))
    return points.transform(lambda df: select_numeric_values(df, indicator))


def series_positions(points: DataFrame) -> DataFrame:
    """Add each point's zero-based position `idx` in its series."""
    return order_by_time(points).annotate(idx=RunningAggregate.position()).rows


def indicator_values(observations: DataFrame) -> DataFrame:
    """Return all numeric indicators in long format, with each point's position."""
    values = explode_numeric_values(
        series_positions(observations.select(*POINT_KEY, "indicators"))
    )
    return values.select(*POINT_KEY, "indicator", "idx", "value")


def with_returns(values: OrderedGroups) -> OrderedGroups:
    """Add the previous point and `simple_return`, keeping rows with a nonzero previous value."""
    simple_return = ratings.simple_return(col("previous_value"), col("value"))
    return values.annotate(
        previous_ts=RunningAggregate.previous(col("ts")),
        previous_value=RunningAggregate.previous(col("value")),
    ).transform(
        lambda df: df.filter(col("previous_value") != 0).withColumn(
            "simple_return", simple_return
        )
    )


def simple_returns(observations: DataFrame, indicator: str = CLOSE) -> DataFrame:
    """Compute returns between consecutive values, skipping non-numeric ones. A fall to 0 is -1."""
    returns = with_returns(ordered_values(observations, indicator)).rows
    return returns.select(
        *POINT_KEY, "value", "previous_ts", "previous_value", "simple_return"
    )


def series_head(
    observations: DataFrame,
    limit: int = DEFAULT_POINT_LIMIT,
    start: times.Instant | None = None,
    end: times.Instant | None = None,
) -> DataFrame:
    """Return each series' earliest `limit` points within inclusive bounds, with `position`."""
    if not 1 <= limit <= MAX_POINT_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_POINT_LIMIT}")
    ranked = head(
        observations.filter(times.between(col("ts"), start, end)),
        SERIES_KEY,
        "ts",
        limit,
    )
    return ranked.withColumn("position", col("rank") - 1).drop("rank")


def series_range(
    observations: DataFrame,
    asset_id: str,
    source_id: str,
    start: times.Instant | None = None,
    end: times.Instant | None = None,
    limit: int = DEFAULT_POINT_LIMIT,
) -> DataFrame:
    """Return the earliest `limit` points of one series within inclusive bounds, in time order."""
    if not 1 <= limit <= MAX_POINT_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_POINT_LIMIT}")
    points = filter_series(observations, asset_id, source_id)
    return (
        points.filter(times.between(col("ts"), start, end)).orderBy("ts").limit(limit)
    )


def filter_series(observations: DataFrame, asset_id: str, source_id: str) -> DataFrame:
    """Filter to one series with a predicate that can be pushed down to the scan."""
    return observations.filter(
        (col("asset_id") == asset_id) & (col("source_id") == source_id)
    )


def indicator_shapes(observations: DataFrame) -> DataFrame:
    """Return the point count and time span per series and indicator `shape`."""
    return observations.groupBy(
        *SERIES_KEY, bags.shape(col("indicators")).alias("shape")
    ).agg(
        count("*").alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def series_details(observations: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """Return each series' point count, time span and sorted indicator names, numeric or not.

    Series listed in `also` are included even if they have no points.
    """
    shapes = indicator_shapes(observations)
    if also is not None:
        shapes = shapes.unionByName(also.select(*SERIES_KEY), allowMissingColumns=True)
    deduplicated_count = when(col("place") > 0, 0).otherwise(zeroifnull("points"))
    return (
        shapes.select(
            "*", posexplode_outer(json_object_keys("shape")).alias("place", "name")
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(deduplicated_count).alias("count"),
            F.min("first_ts").alias("first_timestamp"),
            F.max("last_ts").alias("last_timestamp"),
            sort_array(collect_set("name")).alias("indicator_fields"),
        )
    )


def downsample(
    observations: DataFrame, indicator: str = CLOSE, max_values: int = 500
) -> DataFrame:
    """Downsample each series to at most `max_values` values, preserving its span and extremes.

    Longer series are split into equal-count buckets, each of which keeps its first, last,
    minimum and maximum value (the M4 method of Jugel et al., VLDB 2014).
    """
    if max_values < 4:
        raise ValueError("max_values must be at least 4")
    values = ordered_values(observations, indicator).annotate(
        place=RunningAggregate.position(), n=RunningAggregate.size()
    )
    is_short = col("n") <= max_values
    bucket = expr(f"place * {max_values // 4} div n")
    point = struct("ts", "value")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("value", "ts")),
        min_by(point, struct(-col("value"), "ts")),
    )
    buckets = (
        values.rows.filter(~is_short)
        .groupBy(*SERIES_KEY, bucket)
        .agg(m4_points.alias("kept"))
    )
    downsampled = buckets.select(*SERIES_KEY, inline(array_distinct("kept")))
    return downsampled.union(values.rows.filter(is_short).select(*POINT_KEY, "value"))

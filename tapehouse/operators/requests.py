"""Batch operators that answer a log of series requests in a single job.

Requests are skewed toward the hottest series, which also has the most points. These operators
therefore avoid comparing each request with every point of its series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from tapehouse.functions import bags, ratings, times
from tapehouse.functions.evaluation import pushdown_barrier
from tapehouse.operators import signals, summaries
from tapehouse.operators.series import (
    CLOSE,
    MAX_POINT_LIMIT,
    DEFAULT_POINT_LIMIT,
    explode_numeric_values,
)
from tapehouse.scale.joins import (
    as_of_join,
    salted_lookup_join,
    prefilter_by_keys,
    position_range_join,
    filter_to_time_range,
)
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.scratch import materialize, materialize_for_reuse
from tapehouse.scale.sizing import is_small
from tapehouse.schemas import POINT_KEY, SERIES_KEY

_QUESTION = [*SERIES_KEY, "indicator"]

# On equal timestamps, starts sort before points and ends after them, so both bounds are inclusive.
_START, _POINT, _END = range(3)


def _filter_by_operation(requests: DataFrame, *operations: str) -> DataFrame:
    filtered = requests.filter(col("operation").isin(*operations))
    return filtered.withColumn("indicator", coalesce("indicator", lit(CLOSE)))


def _bounds() -> tuple[Column, Column]:
    return coalesce("start_ts", times.earliest()), coalesce("end_ts", times.latest())


def _union_request_bounds(
    points: DataFrame, requests: DataFrame, keys: list[str]
) -> OrderedGroups:
    """Union the points with a start and an end row per request, ordered by time within each key."""
    start, end = _bounds()
    bounds = array(
        struct(start.alias("ts"), lit(_START).alias("kind")),
        struct(end.alias("ts"), lit(_END).alias("kind")),
    )
    events = points.withColumns(
        {"kind": lit(_POINT), "request_id": lit(0)}
    ).unionByName(
        requests.select(*keys, "request_id", "row_limit", inline(bounds)),
        allowMissingColumns=True,
    )
    return OrderedGroups.of(events, keys, ["ts", "kind", "request_id"])


def _value_for_kind(kind: int, column: str) -> Column:
    return F.max(when(col("kind") == kind, col(column)))


def answer_point_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the earliest `row_limit` points within the inclusive bounds of each 'points' request.

    Requests with an out-of-range limit are dropped. Bounds and limit are first resolved to a
    position range using only the key columns, so payloads are shuffled only for returned points.
    """
    valid_requests = (
        _filter_by_operation(requests, "points")
        .withColumn("row_limit", coalesce("row_limit", lit(DEFAULT_POINT_LIMIT)))
        .filter(col("row_limit").between(1, MAX_POINT_LIMIT))
    )
    output_cols = ["record_id", "ts", "indicators", "quality", "provenance"]
    start, end = _bounds()
    stored = observations.select(*SERIES_KEY, *output_cols)
    if not is_small(stored):
        stored = filter_to_time_range(
            stored, "ts", valid_requests.select(explode(array(start, end)).alias("ts"))
        )
    points = prefilter_by_keys(stored.select(*POINT_KEY), valid_requests, SERIES_KEY)
    is_point = col("kind") == _POINT
    points_before = RunningAggregate.total(is_point.cast("int"), WindowFrame.BEFORE)
    events = (
        _union_request_bounds(points, valid_requests, SERIES_KEY)
        .annotate(idx=points_before)
        .rows
    )

    first_idx = _value_for_kind(_START, "idx")
    last_idx = least(_value_for_kind(_END, "idx"), first_idx + F.max("row_limit")) - 1
    ranges = materialize_for_reuse(
        events.filter(~is_point)
        .groupBy(*SERIES_KEY, "request_id")
        .agg(first_idx.alias("first_idx"), last_idx.alias("last_idx"))
    )
    indexed_points = events.filter(is_point).select(*POINT_KEY, "idx")
    position = (col("idx") - col("first_idx")).cast("int").alias("position")
    matches = position_range_join(
        ranges, indexed_points, SERIES_KEY, spread_by="request_id"
    )
    matches = matches.select("request_id", position, *POINT_KEY)
    if is_small(stored):
        responses = matches.join(stored, POINT_KEY)
    else:
        matches = materialize(matches)
        responses = salted_lookup_join(
            matches,
            prefilter_by_keys(stored, matches, POINT_KEY),
            POINT_KEY,
            "request_id",
            "inner",
        )
    return responses.select("request_id", "position", *output_cols)


def answer_summary_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarize the requested indicator within the inclusive bounds of each 'summary' request.

    The bounds of all requests split a series into segments, and each value is aggregated once, in
    its segment. Segments are merged into a segment tree whose nodes (`level`, `run`) span 1, 2,
    4, ... segments, and each request combines at most two nodes per level.
    """
    summary_requests = _filter_by_operation(requests, "summary")
    # Exploding a point's values costs the same regardless of how many indicators are requested.
    points = prefilter_by_keys(
        observations.select(*POINT_KEY, "indicators"), summary_requests, SERIES_KEY
    )
    values = materialize_for_reuse(
        prefilter_by_keys(explode_numeric_values(points), summary_requests, _QUESTION)
    )
    segments = materialize(_summarize_segments(values, summary_requests))
    partial_summaries = salted_lookup_join(
        _request_tree_nodes(segments),
        _build_segment_tree(segments),
        [*_QUESTION, "level", "run"],
        "request_id",
    )
    return summaries.merge(partial_summaries, ["request_id", "indicator"]).select(
        "request_id", "indicator", *summaries.statistics(), summaries.message()
    )


def _summarize_segments(values: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize each segment's values, with a separate row for the bound that starts it."""
    is_bound = (col("kind") != _POINT).cast("int")
    segmented = _union_request_bounds(values, requests, _QUESTION).annotate(
        segment=RunningAggregate.total(is_bound, WindowFrame.THROUGH),
        bounds=RunningAggregate.total(is_bound, WindowFrame.WHOLE),
    )
    return summaries.summarize(
        segmented.rows, [*_QUESTION, "bounds", "segment", "kind", "request_id"]
    )


def _explode_levels() -> Column:
    """Generate one row per tree level whose node size `2^level` fits the series' segment count."""
    return explode(sequence(lit(0), length(F.bin("bounds")) - 1))


def _build_segment_tree(segments: DataFrame) -> DataFrame:
    node_segments = (
        segments.filter(col("kind") == _POINT)
        .withColumn("level", _explode_levels())
        .withColumn("run", expr("shiftright(segment, level)"))
    )
    return summaries.merge(node_segments, [*_QUESTION, "level", "run"])


def _request_tree_nodes(segments: DataFrame) -> DataFrame:
    """Return the nodes covering each request. The empty node -1 preserves requests with none."""
    return (
        segments.filter(col("kind") != _POINT)
        .groupBy(*_QUESTION, "bounds", "request_id")
        .agg(
            _value_for_kind(_START, "segment").alias("start"),
            _value_for_kind(_END, "segment").alias("stop"),
        )
        .withColumn("level", _explode_levels())
        .select(
            *_QUESTION,
            "request_id",
            "level",
            explode_outer(_covering_nodes()).alias("run")
        )
        .filter(col("run").isNotNull() | (col("level") == 0))
        .fillna({"run": -1})
    )


def _covering_nodes() -> Column:
    """Return a level's nodes that lie within segments [start, stop) but whose parents don't."""
    first = expr("shiftright(start - 1, level) + 1")
    stop = expr("shiftright(stop, level)")
    return when(
        first < stop,
        array_compact(
            array(when(first % 2 == 1, first), when(stop % 2 == 1, stop - 1))
        ),
    )


def answer_analytics_requests(
    requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the primary metric and label for each 'trend', 'forecast' or 'risk' request.

    Each series and indicator is analysed once, regardless of how many requests refer to it.
    """
    analytics_requests = _filter_by_operation(
        requests, "trend", "forecast", "risk"
    ).select("request_id", "operation", *_QUESTION)
    scorecard = signals.scorecard(observations, wanted=analytics_requests)
    responses = salted_lookup_join(
        analytics_requests, scorecard, _QUESTION, spread_by="request_id"
    )

    def select_by_operation(trend: str, risk: str, forecast: Column) -> Column:
        operation = col("operation")
        selected = when(operation == "trend", col(trend)).when(
            operation == "risk", col(risk)
        )
        return selected.otherwise(forecast)

    result = select_by_operation("percent_change", "volatility", col("forecast"))
    label = select_by_operation("direction", "risk", lit(""))
    return responses.select(
        "request_id",
        "operation",
        coalesce("count", lit(0)).alias("value_count"),
        result.alias("result"),
        when(result.isNull(), ratings.UNKNOWN).otherwise(label).alias("label"),
    )


def answer_price_lookups(lookups: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the latest price from any provider as of each `(lookup_id, asset_id, as_of)`.

    There is no staleness limit. A point's price is its close, falling back to its quoted price.
    Ties are broken by the lowest `source_id`.
    """
    lookups = materialize_for_reuse(lookups)
    points = prefilter_by_keys(observations, lookups, ["asset_id"])
    prices = materialize_for_reuse(
        bags.with_numeric_fields(
            points, "indicators", close=CLOSE, quote="quoted_price"
        )
        .select(*POINT_KEY, pushdown_barrier(coalesce("close", "quote")).alias("price"))
        .filter(isnotnull("price"))
    )
    responses = as_of_join(
        lookups,
        prices,
        ["asset_id"],
        at="as_of",
        since="ts",
        into="point",
        spread_by="lookup_id",
        prefer=[col("source_id")],
    )
    return responses.select(
        "lookup_id", "point.price", col("point.ts").alias("price_ts"), "point.source_id"
    )

"""Emit an alert for every incoming point that changes its series' risk level.

Recomputing a series' rating for each new point would take quadratic time in a single task. Instead,
each point is applied as a delta to the series' returns: it adds the returns to and from its
neighbours in market time, and retracts the return between those neighbours. Running sums of the
deltas, in arrival order, then give the rating after every point.

The sums are fixed-point decimals, so retracting a return subtracts exactly what it added, however
large it was. To avoid overflow, returns are clipped at `_RETURN_CLIP_LIMIT`. Clipping can only
lower the volatility, which stays high unless all of a series' returns are huge. Such a series is
short, so its rating is recomputed directly from its points.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    length,
    lit,
    max_by,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapehouse.functions import ratings, times
from tapehouse.loading.incremental import PointLedger
from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.joins import prefilter_by_keys
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.scratch import materialize, materialize_for_reuse
from tapehouse.schemas import SERIES_KEY, SERIES_DDL
from tapehouse.sources.revisions import CompactedLog, UpsertTable
from tapehouse.streaming.views import FeedJob

_ARRIVAL_ORDER = ["received_at", "submission_id"]
_RUNNING_SUM_COLUMNS = [
    "value_count",
    "return_count",
    "clipped_count",
    "return_sum",
    "return_squares",
]
_RETURN_CLIP_LIMIT = 1e4
_FIXED_POINT = "decimal(38, 18)"


class RiskAlerts(FeedJob):
    """Appends each micro-batch's alerts to a table. Alerts are never retracted."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self.spark = spark
        self.ledger = PointLedger(spark, f"{root}/points")
        self.alerts = CompactedLog(
            spark,
            f"{root}/alerts",
            f"""submission_id bigint, {SERIES_DDL}, ts timestamp_ntz, previous_risk string,
            risk string""",
            sorted_by="ts",
        )
        self.states = UpsertTable(
            spark,
            f"{root}/states",
            f"""{SERIES_DDL}, value_count bigint, return_count bigint, clipped_count bigint,
            return_sum {_FIXED_POINT}, return_squares {_FIXED_POINT},
            newest struct<ts timestamp_ntz, value double>,
            last_link struct<start timestamp_ntz, closeness double, change double>""",
            SERIES_KEY,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_points = _as_points(self.ledger.admit(batch_id, batch_df))
        history = _as_points(self.ledger.log.read(before=batch_id))
        # Each series' saved state becomes a seed row that sorts first and has no point.
        earliest_arrival = {"received_at": times.earliest(), "submission_id": lit(0)}
        states = self.states.read(before=batch_id, only=new_points).withColumns(
            earliest_arrival
        )
        risk_df = materialize(
            _compute_risk(_with_neighbours(new_points, states, history))
        )
        if not risk_df.filter("is_doubtful").isEmpty():
            risk_df = materialize(
                _recompute_unclipped_risk(
                    risk_df, history.withColumns(earliest_arrival), new_points
                )
            )
        risk_changes = risk_df.filter(
            isnotnull("ts") & (col("risk") != col("previous_risk"))
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.commit(batch_id, risk_changes),
            lambda: self.states.upsert(batch_id, risk_df.filter("is_last")),
        )

    def read(self) -> DataFrame:
        """Return one row per submission that changed a risk level."""
        return self.alerts.read()


def _as_points(ledger_df: DataFrame) -> DataFrame:
    point = struct("ts", "value").alias("point")
    return ledger_df.filter(isnotnull("value")).select(
        *SERIES_KEY, *_ARRIVAL_ORDER, point
    )


def _with_neighbours(
    new_points: DataFrame, states: DataFrame, history: DataFrame
) -> DataFrame:
    """Union states and new points, adding their `before` and `after` neighbours as of arrival."""
    new_points = new_points.withColumn("newest", col("point"))
    combined_df = new_points.unionByName(states, allowMissingColumns=True)
    is_late = coalesce(col("point.ts") < col("before.ts"), lit(False)).cast("int")
    flagged_df = materialize(
        OrderedGroups.of(combined_df, SERIES_KEY, _ARRIVAL_ORDER)
        .annotate(before=RunningAggregate.greatest(col("newest"), WindowFrame.BEFORE))
        .annotate(
            turn=RunningAggregate.total(is_late, WindowFrame.BEFORE),
            turns=RunningAggregate.total(is_late, WindowFrame.WHOLE),
        )
        .rows.withColumn("is_late", is_late == 1)
    )
    on_time_df = flagged_df.filter(~col("is_late"))
    late_df = flagged_df.filter("is_late")
    baseline_df = prefilter_by_keys(history, late_df, SERIES_KEY).union(
        on_time_df.select(*history.columns).dropna()
    )
    return on_time_df.unionByName(
        _find_late_point_neighbours(late_df, baseline_df), allowMissingColumns=True
    )


def _find_late_point_neighbours(
    late_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Find each late point's nearest neighbours among the points that arrived before it.

    Its nearest baseline (historical or on-time) points always arrived before it. A series' late
    points are indexed by `turn` and split into aligned blocks of 1, 2, 4, ... points. Blocks are
    paired into buckets, where the first supplies candidate neighbours for the second, so each point
    is compared with all earlier late points in a logarithmic number of sorted buckets.
    """
    levels = sequence(lit(-1), length(F.bin(col("turns") - 1)) - 1)
    is_baseline_level = col("level") < 0
    bucketed_df = (
        late_df.select(
            *SERIES_KEY,
            *_ARRIVAL_ORDER,
            "point",
            "turn",
            explode(levels).alias("level"),
        )
        .withColumns(
            {
                "cell": when(is_baseline_level, 0).otherwise(
                    expr("shiftright(turn, level + 1)")
                ),
                "seeks": is_baseline_level | (expr("shiftright(turn, level)") % 2 == 1),
            }
        )
        .unionByName(
            baseline_df.withColumns(
                {"level": lit(-1), "cell": lit(0), "seeks": lit(False)}
            ),
            allowMissingColumns=True,
        )
        .withColumn("ts", col("point.ts"))
    )
    candidate_point = when(~col("seeks"), col("point"))
    return (
        OrderedGroups.of(bucketed_df, [*SERIES_KEY, "level", "cell"], ["ts"])
        .annotate(
            before=RunningAggregate.previous(candidate_point),
            after=RunningAggregate.next(candidate_point),
        )
        .rows.filter("seeks")
        .groupBy(*SERIES_KEY, *_ARRIVAL_ORDER, "point")
        .agg(F.max("before").alias("before"), F.min("after").alias("after"))
    )


def _return_between(start_column: str, end_column: str) -> Column:
    """Build a struct for the return between two points, or null. The latest return sorts last."""
    simple_return = ratings.simple_return(
        col(start_column)["value"], col(end_column)["value"]
    )
    closeness = times.seconds_between(col(end_column)["ts"], col(start_column)["ts"])
    return_struct = struct(
        col(start_column)["ts"].alias("start"),
        closeness.alias("closeness"),
        simple_return.alias("change"),
    )
    return when(simple_return.isNotNull(), return_struct)


def _clip_return(return_column: str) -> Column:
    return greatest(
        least(col(return_column)["change"], lit(_RETURN_CLIP_LIMIT)),
        lit(-_RETURN_CLIP_LIMIT),
    )


def _compute_risk(df: DataFrame) -> DataFrame:
    """Compute the series' running state and `risk` after each row, along with `previous_risk`."""
    return_columns = {
        "leading": _return_between("before", "point"),
        "following": _return_between("point", "after"),
        "removed": _return_between("before", "after"),
    }

    def compute_delta(term_fn: Callable[[Column], Column], dtype: str) -> Column:
        leading, following, removed = (
            zeroifnull(when(isnotnull(name), term_fn(_clip_return(name))).cast(dtype))
            for name in return_columns
        )
        return leading + following - removed

    deltas = {
        "value_count": lit(1),
        "return_count": compute_delta(lambda _: lit(1), "long"),
        "clipped_count": compute_delta(
            lambda ret: F.abs(ret) == _RETURN_CLIP_LIMIT, "long"
        ),
        "return_sum": compute_delta(lambda ret: ret, _FIXED_POINT),
        "return_squares": compute_delta(lambda ret: ret * ret, _FIXED_POINT),
    }
    latest_return = coalesce("last_link", greatest("leading", "following"))
    states = OrderedGroups.of(
        materialize_for_reuse(df.withColumns(return_columns)),
        SERIES_KEY,
        _ARRIVAL_ORDER,
    ).annotate(
        **{
            name: RunningAggregate.total(
                coalesce(name, deltas[name]), WindowFrame.THROUGH
            )
            for name in _RUNNING_SUM_COLUMNS
        },
        newest=RunningAggregate.greatest(
            coalesce("newest", "point"), WindowFrame.THROUGH
        ),
        last_link=RunningAggregate.greatest(latest_return, WindowFrame.THROUGH),
        place=RunningAggregate.position(),
        size=RunningAggregate.size(),
    )

    mean, mean_square = (
        try_divide(col(name).cast("double"), "return_count")
        for name in ("return_sum", "return_squares")
    )
    variance = greatest(mean_square - mean**2, lit(0.0))
    risk = ratings.risk_level(
        ratings.metric_if_enough_values(col("value_count"), sqrt(variance)),
        ratings.metric_if_enough_values(col("value_count"), col("last_link.change")),
    )
    states_with_risk = states.transform(
        lambda state_df: state_df.withColumn("risk", risk)
    )
    return states_with_risk.annotate(
        previous_risk=RunningAggregate.previous(col("risk"))
    ).rows.select(
        *SERIES_KEY,
        *_RUNNING_SUM_COLUMNS,
        "newest",
        "last_link",
        *_ARRIVAL_ORDER,
        "point.ts",
        coalesce("previous_risk", lit(ratings.UNKNOWN)).alias("previous_risk"),
        "risk",
        (col("place") == col("size") - 1).alias("is_last"),
        ((col("clipped_count") > 0) & col("risk").isin("low", "medium")).alias(
            "is_doubtful"
        ),
    )


def _recompute_unclipped_risk(
    risk_df: DataFrame, history: DataFrame, new_points: DataFrame
) -> DataFrame:
    """Recompute risk from unclipped returns for the rows flagged `is_doubtful`.

    For such a row, every return so far multiplies the value by thousands. Zeros can therefore only
    occur at the start of the series, and fewer than 200 non-zero values fit in a double's range.
    """
    arrival_key = struct(*_ARRIVAL_ORDER)
    step_keys = [*SERIES_KEY, "step"]
    risk_df = risk_df.withColumn("step", arrival_key)
    steps_to_recompute = risk_df.filter("is_doubtful").select(*step_keys)
    step_window = Window.partitionBy(*step_keys).orderBy("ts")
    unclipped_risk_df = (
        history.unionByName(new_points)
        .select(*SERIES_KEY, arrival_key.alias("arrival"), "point.*")
        .join(
            steps_to_recompute.groupBy(*SERIES_KEY).agg(
                F.max("step").alias("last_step")
            ),
            SERIES_KEY,
        )
        .filter("value != 0 and arrival <= last_step")
        .join(steps_to_recompute, SERIES_KEY)
        .filter("arrival <= step")
        .withColumn(
            "change",
            ratings.simple_return(lag("value").over(step_window), col("value")),
        )
        .groupBy(*step_keys)
        .agg(
            ratings.risk_level(stddev_pop("change"), max_by("change", "ts")).alias(
                "exact"
            )
        )
    )
    corrected_df = risk_df.join(unclipped_risk_df, step_keys, "left").withColumn(
        "risk", coalesce("exact", "risk")
    )
    ordered_groups = OrderedGroups.of(
        materialize(corrected_df), SERIES_KEY, _ARRIVAL_ORDER
    )
    result_df = ordered_groups.annotate(
        previous_risk=RunningAggregate.previous(col("risk"))
    ).rows
    return result_df.fillna({"previous_risk": ratings.UNKNOWN})

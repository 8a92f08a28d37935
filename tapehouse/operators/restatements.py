"""Reports on restatements from late-arriving data and corrections dropped by deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    map_zip_with,
    max_by,
    to_json,
    when,
)

from tapehouse.functions import bags, times
from tapehouse.operators.series import CLOSE, select_numeric_values
from tapehouse.scale.joins import salted_lookup_join, prefilter_by_keys
from tapehouse.scale.ranks import first_by
from tapehouse.scale.scratch import materialize
from tapehouse.schemas import POINT_KEY, SERIES_KEY


def restated_summaries(
    observations: DataFrame, cutoff: times.Instant, indicator: str = CLOSE
) -> DataFrame:
    """Find series whose summary up to `cutoff` was changed by points ingested after it."""
    cutoff_ts = times.instant(cutoff)
    points = observations.filter(col("ts") <= cutoff_ts).select(
        *POINT_KEY, "indicators", "ingested_at"
    )

    def as_of_cutoff(column: str) -> Column:
        return when(col("ingested_at") <= cutoff_ts, col(column))

    return (
        select_numeric_values(points, indicator)
        .groupBy(*SERIES_KEY)
        .agg(
            count(as_of_cutoff("value")).alias("count_then"),
            count("value").alias("count_now"),
            avg(as_of_cutoff("value")).alias("average_then"),
            avg("value").alias("average_now"),
            max_by("value", as_of_cutoff("ts")).alias("last_then"),
            max_by("value", "ts").alias("last_now"),
        )
        .filter(col("count_now") > col("count_then"))
    )


def dropped_corrections(submissions: DataFrame, observations: DataFrame) -> DataFrame:
    """Find numeric values in valid submissions that differ from those of the retained point.

    Deduplication is first-write-wins per point key, so these corrections are never stored.
    Missing and non-numeric values are treated as null.
    """
    columns = ["submission_id", "received_at", *POINT_KEY, "indicators"]
    submitted = materialize(submissions.select(*columns).distinct())
    stored = prefilter_by_keys(
        observations.select(*POINT_KEY, "indicators"), submitted, POINT_KEY
    )
    # Stored points take precedence because their `received_at` is null and nulls sort first.
    candidates = submitted.unionByName(stored, allowMissingColumns=True)
    retained = first_by(candidates, POINT_KEY, ["received_at", "submission_id"]).select(
        *POINT_KEY,
        col("submission_id").alias("kept_id"),
        col("indicators").alias("kept"),
    )
    joined = salted_lookup_join(
        submitted, retained, POINT_KEY, spread_by="submission_id", how="inner"
    )
    conflicts = joined.filter(col("indicators") != col("kept"))
    value_pairs = map_zip_with(
        bags.parse_variant_map(col("kept")),
        bags.parse_variant_map(col("indicators")),
        lambda _, old, new: array(to_json(old), to_json(new)),
    )
    return (
        conflicts.select("*", explode(value_pairs).alias("indicator", "printed"))
        .select(
            "submission_id",
            "indicator",
            *POINT_KEY,
            bags.as_number(col("printed")[0]).alias("kept_value"),
            bags.as_number(col("printed")[1]).alias("dropped_value"),
            col("kept_id").isNull().alias("kept_is_stored"),
        )
        .filter(~col("kept_value").eqNullSafe(col("dropped_value")))
    )

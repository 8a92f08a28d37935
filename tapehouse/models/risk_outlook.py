"""Predict each series' monthly risk level from the preceding months."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lead,
    lit,
    log,
    percentile,
    when,
)

from tapehouse.functions.ratings import RISK_LEVELS
from tapehouse.operators.risk import monthly_risk
from tapehouse.scale.scratch import materialize
from tapehouse.schemas import SERIES_KEY

_MIN_INSTANCES_PER_NODE = 5


def _build_features() -> Column:
    """Build a series' features as of month end. Log scaling limits the impact of bad prices."""
    expanding_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    log_volatility = log(col("volatility") + 1e-6)
    return array(
        log_volatility,
        avg(log_volatility).over(expanding_window),
        F.min(log_volatility).over(expanding_window),
        percentile(log_volatility, 0.5).over(expanding_window),
        avg((col("risk") == "high").cast("double")).over(expanding_window),
        avg((col("risk") == "low").cast("double")).over(expanding_window),
        log("count"),
    )


def predict_risk(observations: DataFrame, month: date, seed: int = 1) -> DataFrame:
    """Return the `predicted_risk` in `month` for every series rated in the previous month.

    `actual_risk` is the target month's rating, or null if not yet available. Features and training
    labels only use observations before `month`. Class weights are balanced so that rare levels
    aren't ignored. If the training data has fewer than two classes, no model is fitted and the
    last rating is carried forward. `method` records which approach was used.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    target_month = add_months("month", 1)
    next_risk = when(
        lead("month").over(window) == target_month, lead("risk").over(window)
    )
    history = materialize(
        monthly_risk(observations).select(
            *SERIES_KEY,
            "risk",
            target_month.alias("target_month"),
            next_risk.alias("actual_risk"),
            _build_features().alias("features"),
        )
    ).withColumn("features", array_to_vector(col("features")))
    month_start = month.replace(day=1)
    training_df = history.filter(
        (col("target_month") < month_start) & isnotnull("actual_risk")
    )
    scoring_df = history.filter(col("target_month") == month_start)

    class_counts = dict(training_df.groupBy("actual_risk").count().collect())
    if len(class_counts) < 2:
        fallback_cols = [
            col("risk").alias("predicted_risk"),
            lit("last_rating").alias("method"),
        ]
        return scoring_df.select(*SERIES_KEY, "actual_risk", *fallback_cols)

    num_samples = sum(class_counts.values())
    levels = lit(list(RISK_LEVELS))
    label = (array_position(levels, col("actual_risk")) - 1).cast("int")
    class_weights = lit(
        [num_samples / class_counts.get(level, 1) for level in RISK_LEVELS]
    )
    # Lower the minimum leaf size for small training sets so that the trees can still split.
    min_leaf_size = max(min(_MIN_INSTANCES_PER_NODE, num_samples // 10), 1)
    model = RandomForestClassifier(
        numTrees=40,
        maxDepth=4,
        minInstancesPerNode=min_leaf_size,
        weightCol="weight",
        seed=seed,
    ).fit(
        training_df.withColumns({"label": label, "weight": get(class_weights, label)})
    )
    predicted = get(levels, col("prediction").cast("int")).alias("predicted_risk")
    method = lit("random_forest").alias("method")
    return model.transform(scoring_df).select(
        *SERIES_KEY, "actual_risk", predicted, method
    )


def accuracy_by_level(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count series and correct predictions by `group_cols` and actual risk level."""
    return (
        predictions.dropna(subset=["actual_risk"])
        .groupBy(*group_cols, "actual_risk")
        .agg(
            count("*").alias("series"),
            count_if(col("predicted_risk") == col("actual_risk")).alias("right"),
        )
    )

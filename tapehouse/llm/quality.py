"""An interpretable text quality classifier built from a small set of weighted rules.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path from the root
of a shallow tree in a random forest is a rule: a conjunction of threshold conditions on text
statistics. Lasso logistic regression selects a few rules, which compile to one column expression.
"""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, lit, xxhash64

from tapehouse.llm import staging
from tapehouse.llm.text_statistics import STATISTICS, text_statistics
from tapehouse.scale.scratch import materialize, short_lived_stages

# Matches a branch in an MLlib tree's debug string, where indentation indicates depth.
_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class ThresholdCondition(NamedTuple):
    """A comparison (`>` or `<=`) of a text statistic against a threshold."""

    statistic: str
    is_above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.limit!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate over the statistics."""

    bounds: tuple[ThresholdCondition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.bounds))

    def holds(self, statistics: Column) -> Column:
        """Return the rule as a predicate over a struct of statistics."""
        predicate = lit(True)
        for name, is_above, threshold in self.bounds:
            predicate &= (
                statistics[name] > threshold
                if is_above
                else statistics[name] <= threshold
            )
        return predicate


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble: the log odds of good quality are `intercept` plus the matching rule weights."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of statistics."""
        terms = [
            self.weights[rule] * rule.holds(statistics).cast("int")
            for rule in self.weights
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` to `docs`: the probability of label 1, based only on the full text.

        Null text is scored like empty text, whose statistics are all 0.
        """
        return docs.withColumn("score", self._of_text(docs))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter `docs` to rows that score at least `threshold`, leaving the columns unchanged."""
        return docs.filter(self._of_text(docs) >= threshold)

    def _of_text(self, docs: DataFrame) -> Column:
        staging.prepare_workers(docs.sparkSession)
        return self.probability(text_statistics(col("text")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 24,
    depth: int = 4,
    penalty: float = 5e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `labels (doc_id, quality)` using the text of at most `max_examples` documents.

    Examples are sampled by lowest hash, so the sample doesn't depend on row order. Labels other
    than 0 and 1, and labels without a document, are ignored. Duplicate ids count once, with their
    minimum label. Unless both classes are present, the model predicts the smoothed class prior.
    """
    spark = docs.sparkSession
    staging.prepare_workers(spark)
    with short_lived_stages(spark):
        examples = materialize(_build_training_set(docs, labels, max_examples, seed))
        num_positive, num_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        rules = (
            _extract_forest_rules(examples, trees, depth, seed)
            if num_positive and num_negative
            else []
        )
        if not rules:
            return QualityModel(math.log((num_positive + 1) / (num_negative + 1)), {})
        lasso = LogisticRegression(
            regParam=penalty,
            elasticNetParam=1.0,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        model = lasso.fit(
            _with_features(examples, [f"double({rule})" for rule in rules])
        )
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return QualityModel(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _build_training_set(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return each example's statistics and `label` in one deterministically sorted partition."""
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics(col("text")).alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .select("label", "statistics.*")
    )


def _with_features(examples: DataFrame, expressions: list[str]) -> DataFrame:
    features = array_to_vector(expr(f"array({', '.join(expressions)})"))
    return examples.select("label", features.alias("features")).coalesce(1)


def _extract_forest_rules(
    examples: DataFrame, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Fit a random forest and return the distinct paths from a root to any other node as rules."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=128,
        minInstancesPerNode=2,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    rules = set()
    for tree in forest.fit(_with_features(examples, STATISTICS)).trees:
        path: dict[int, ThresholdCondition] = {}
        for indent, feature, operator, threshold in _BRANCH.findall(tree.toDebugString):
            path = {
                level: condition
                for level, condition in path.items()
                if level < len(indent)
            }
            path[len(indent)] = ThresholdCondition(
                STATISTICS[int(feature)], operator == ">", float(threshold)
            )
            # If two conditions share a statistic and direction, the deeper one implies the other.
            tightest = {
                (condition.statistic, condition.is_above): condition
                for condition in path.values()
            }
            rules.add(Rule(tuple(sorted(tightest.values()))))
    return sorted(rules)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum `terms` as a balanced tree to keep the expression shallow enough for Spark to analyse."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]

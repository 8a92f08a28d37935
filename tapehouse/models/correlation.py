"""Find highly correlated series using locality-sensitive hashing (LSH) instead of a cross join.

1. Series with identical returns are deduplicated into one return vector, called a shape.
2. Cross-polytope LSH (Andoni et al., NeurIPS 2015) assigns each shape to one bucket per band.
   The number of buckets grows with the number of shapes, so buckets stay small. The common market
   component is subtracted first, as it would skew the bucket sizes.
3. Shapes that share a bucket are prefiltered by a short sign sketch, then compared exactly.
4. Matching shapes are expanded back to their series.

Every reported pair is exact. Only step 2 and the prefilter can cause false negatives.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    col,
    greatest,
    least,
    lit,
    pandas_udf,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tapehouse.models import kernels
from tapehouse.operators.market import return_calendar, return_vectors
from tapehouse.scale.joins import salted_lookup_join, position_range_join
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate
from tapehouse.scale.scratch import materialize, materialize_for_reuse
from tapehouse.schemas import SERIES_KEY

_SHAPES_PER_BUCKET = 16
_MAX_BITS_PER_HASH = 11
_TRIALS = 4_000

# Subtracting the market component never lowers a qualifying pair's cosine similarity below this.
_MIN_LSH_SIMILARITY = 0.45


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters.

    A bucket key combines `hashes` hashes, each picking one of `directions` random directions or
    its opposite.
    """

    bands: int
    hashes: int
    directions: int

    @classmethod
    def for_recall(cls, num_shapes: int, similarity: float, recall: float) -> "Banding":
        """Choose enough bands for vectors with cosine `similarity` to collide at rate `recall`."""
        bits = max(math.log2(max(num_shapes, 1) / _SHAPES_PER_BUCKET), 1)
        hashes = math.ceil(bits / _MAX_BITS_PER_HASH)
        directions = math.ceil(2 ** (bits / hashes - 1))
        samples, noise = np.random.default_rng(0).standard_normal(
            (2, _TRIALS, directions)
        )
        neighbors = similarity * samples + math.sqrt(1 - similarity**2) * noise
        collision_rate = np.mean(
            kernels.cross_polytope_hash(samples)
            == kernels.cross_polytope_hash(neighbors)
        )
        return cls(
            math.ceil(-math.log(1 - recall) / collision_rate**hashes),
            hashes,
            directions,
        )


def compute_mean_shift(
    mean_vector: np.ndarray, similarity: float
) -> tuple[np.ndarray, float]:
    """Return the scaled mean unit vector to subtract, and `similarity` adjusted for that shift.

    The shift preserves pairwise distances and shortens the vectors by their common component.
    """
    squared_norm = float(mean_vector @ mean_vector)
    removed = min(
        squared_norm, max(1 - (1 - similarity) / (1 - _MIN_LSH_SIMILARITY), 0)
    )
    scale = 1 - math.sqrt(1 - removed / squared_norm) if squared_norm else 0.0
    return scale * mean_vector, (
        1 - (1 - similarity) / (1 - removed) if removed < 1 else similarity
    )


def find_correlated_series(
    observations: DataFrame,
    min_correlation: float = 0.9,
    min_days: int = 60,
    min_overlap: float = 0.8,
    recall: float = 0.97,
    seed: int = 1,
) -> DataFrame:
    """Find series pairs whose daily returns correlate by at least `min_correlation` on common days.

    The common days must number at least `min_days` and cover `min_overlap` of each series' days.
    `recall` is the probability of finding a pair at the threshold; more strongly correlated pairs
    are almost always found.
    """
    serialized = struct("days", "returns").cast("string")
    # Constant returns have undefined correlation and would all hash to one bucket.
    non_constant = return_vectors(observations, min_days).where(
        array_min("returns") < array_max("returns")
    )
    vectors = materialize_for_reuse(
        non_constant.select(
            struct(*SERIES_KEY).alias("series"),
            xxhash64(*SERIES_KEY).alias("tie"),
            unhex(substring(sha2(serialized, 256), 1, 32)).alias("shape"),
            "days",
            "returns",
        )
    )
    by_shape = OrderedGroups.of(vectors, ["shape"], ["tie"])
    members = materialize(
        by_shape.annotate(
            idx=RunningAggregate.position(), copies=RunningAggregate.size()
        ).rows
    )
    shapes = members.where(col("idx") == 0).select("shape", "copies", "days", "returns")
    calendar = np.array(return_calendar(shapes))

    # Non-overlapping days lower the cosine similarity of the full vectors.
    similarity = min_correlation * min_overlap
    num_shapes = shapes.count()
    shift, lsh_similarity = compute_mean_shift(
        _sum_unit_vectors(shapes, calendar) / max(num_shapes, 1), similarity
    )
    banding = Banding.for_recall(num_shapes, lsh_similarity, recall)
    self_pairs = shapes.where(col("copies") > 1).selectExpr("shape as a", "shape as b")
    candidates = _find_candidate_pairs(
        shapes, calendar, shift, banding, similarity, seed
    ).union(self_pairs)
    matches = _compute_correlations(
        materialize_for_reuse(candidates), shapes, calendar
    ).where(
        (col("common_days") >= min_days)
        & (col("common_days") / col("most_days") >= min_overlap)
        & (col("correlation") >= min_correlation)
    )
    return _expand_to_series_pairs(materialize_for_reuse(matches), members)


def _sum_unit_vectors(shapes: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Sum the centered unit vectors of all shapes, giving one total per calendar day."""
    partial_sums = shapes.select("days", "returns").mapInPandas(
        partial(kernels.unit_sums, calendar=calendar), "place bigint, total double"
    )
    sums = sorted(partial_sums.groupBy("place").sum("total").collect())
    return np.array([total for _, total in sums])


def _find_candidate_pairs(
    shapes: DataFrame,
    calendar: np.ndarray,
    shift: np.ndarray,
    banding: Banding,
    similarity: float,
    seed: int,
) -> DataFrame:
    """Return the distinct shape pairs `(a, b)` that share a bucket and have similar sketches."""
    lsh_params = (banding.bands, banding.hashes, banding.directions)

    @pandas_udf("buckets array<bigint>, sketch array<bigint>")
    def signature_udf(days: pd.Series, returns: pd.Series) -> pd.DataFrame:
        vectors = kernels.to_unit_vectors(
            kernels.align_to_calendar(days, returns, calendar)
        )
        return kernels.compute_lsh_signatures(vectors, shift, *lsh_params, seed)

    signatures = materialize(
        shapes.select("shape", signature_udf("days", "returns").alias("signature"))
    )
    entries = signatures.select(
        "shape",
        "signature.sketch",
        xxhash64("shape").alias("tie"),
        posexplode("signature.buckets").alias("band", "bucket"),
    )
    bucket_keys = ["band", "bucket"]
    indexed_entries = materialize_for_reuse(
        OrderedGroups.of(entries, bucket_keys, ["tie"])
        .annotate(idx=RunningAggregate.position(), size=RunningAggregate.size())
        .rows
    )
    pair_ranges = indexed_entries.select(
        *bucket_keys,
        col("shape").alias("other"),
        col("sketch").alias("other_sketch"),
        (col("idx") + 1).alias("first_idx"),
        (col("size") - 1).alias("last_idx"),
    )

    hamming_distance = sum(
        bit_count(col("sketch")[word].bitwiseXOR(col("other_sketch")[word]))
        for word in range(kernels.SKETCH_WORDS)
    )
    flip_prob = math.acos(similarity) / math.pi
    max_distance = kernels.SKETCH_BITS * flip_prob + 3 * math.sqrt(
        kernels.SKETCH_BITS * flip_prob * (1 - flip_prob)
    )
    return (
        position_range_join(
            pair_ranges, indexed_entries, bucket_keys, spread_by="other"
        )
        .where(hamming_distance <= max_distance)
        .select(
            least("shape", "other").alias("a"), greatest("shape", "other").alias("b")
        )
        .distinct()
    )


def _compute_correlations(
    candidates: DataFrame, shapes: DataFrame, calendar: np.ndarray
) -> DataFrame:
    @pandas_udf("common_days bigint, correlation double")
    def correlation_udf(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return kernels.pairwise_correlations(
            *(
                kernels.align_to_calendar(side["days"], side["returns"], calendar)
                for side in (a, b)
            )
        )

    pairs = candidates
    for side, other_side in (("a", "b"), ("b", "a")):
        vector = struct("copies", "days", "returns").alias(f"vector_{side}")
        vectors = shapes.select(col("shape").alias(side), vector)
        pairs = salted_lookup_join(
            pairs, vectors, [side], spread_by=other_side, how="inner"
        )
    return pairs.withColumn("measures", correlation_udf("vector_a", "vector_b")).select(
        "a",
        "b",
        col("vector_a.copies").alias("copies_a"),
        col("vector_b.copies").alias("copies_b"),
        greatest(size("vector_a.days"), size("vector_b.days")).alias("most_days"),
        "measures.*",
    )


def _expand_to_series_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    pairs = matches
    # Within one shape, pair each series only with later ones to avoid self-pairs and duplicates.
    first_idx_b = when(col("a") == col("b"), col("idx") + 1).otherwise(0)
    for side, first_idx in (("a", lit(0).cast("long")), ("b", first_idx_b)):
        ranges = pairs.withColumns(
            {"first_idx": first_idx, "last_idx": col(f"copies_{side}") - 1}
        )
        series = members.selectExpr(
            f"shape as {side}", "idx", f"series as series_{side}"
        )
        salt_column = "b" if side == "a" else "series_a"
        pairs = position_range_join(ranges.drop("idx"), series, [side], salt_column)
    a = least("series_a", "series_b")
    b = greatest("series_a", "series_b")
    return pairs.select(
        a["asset_id"].alias("asset_a"),
        a["source_id"].alias("source_a"),
        b["asset_id"].alias("asset_b"),
        b["source_id"].alias("source_b"),
        "common_days",
        "correlation",
    )

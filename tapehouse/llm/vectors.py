"""Embedding validation and matrix helpers for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, exists, forall, lit, when

from tapehouse.llm import arrays


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null `vec_id`, renamed to `id`, with its `vector` of doubles.

    The vector is null if the embedding is null, empty or all zeros, or contains a null or
    non-finite value. If an id has several valid embeddings, the lexicographically smallest is kept.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < np.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    return (
        embeddings.dropna(subset="vec_id")
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(when(is_valid, vector)).alias("vector"))
    )


def max_dimension(vectors: DataFrame) -> int:
    """Return the maximum `vector` length, or 1 if there are no vectors."""
    return vectors.agg(F.max(array_size("vector"))).first()[0] or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as matrix rows. Shorter ones are zero-padded, which preserves dot products."""
    lengths = arrays.list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def row_dot_products(
    a: np.ndarray, b: np.ndarray, a_indices: np.ndarray, b_indices: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the selected row pairs, summing components in order.

    Unlike matrix multiplication, this gives bit-identical results for the same two vectors
    regardless of their positions in the matrices.
    """
    products = np.zeros(len(a_indices))
    for a_column, b_column in zip(a.T, b.T, strict=True):
        products += a_column[a_indices] * b_column[b_indices]
    return products

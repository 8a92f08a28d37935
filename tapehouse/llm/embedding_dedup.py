"""Exact near-duplicate detection for embeddings, using tiled comparison in PCA order.

Unit vectors are rotated onto their principal axes, so the leading dimensions contribute most of the
cosine similarity. Two tiles are multiplied a few dimensions at a time. The contribution of the
remaining dimensions is bounded by the product of the two residual norms, and a pair is pruned as
soon as its upper bound falls below the threshold. Surviving pairs within rounding error of the
threshold are verified against the original vectors.

Vectors are range-partitioned into tiles by their angle to the first axis, and tiles whose ranges
are too far apart are never compared. No other pairs are skipped, so the cost is quadratic for
uniformly distributed vectors. A tile is shuffled once per tile it is compared with, so the tile
count is the minimum needed to keep all tasks busy.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tapehouse.llm import arrays, staging
from tapehouse.llm.tiles import Tile, with_connected_components
from tapehouse.llm.vectors import (
    to_matrix,
    validate_vectors,
    row_dot_products,
    max_dimension,
)
from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.ranks import with_global_index
from tapehouse.scale.scratch import materialize
from tapehouse.scale.sizing import get_shuffle_partitions

_MIN_TILE_VALUES = 1 << 18
_MAX_TILE_VALUES = 1 << 21
_MAX_TILE_ROWS = 1 << 15
_PAIRS_PER_TASK = 2
_BLOCK_ROWS = 64
_BOUND_CHECKS = 4

# Bounds are computed in single precision. This tolerance far exceeds their rounding error.
_COSINE_TOLERANCE = 1e-3

# Switch to per-pair evaluation once at most this fraction of a block's pairs are still candidates.
_SPARSE_FRACTION = 1 / 128


def find_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, *, tile_rows: int | None = None
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links`, `component_id` (minimum connected id) and `kept`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    Identical vectors are always linked and are deduplicated before comparison. A vector is invalid
    and has no links if it is null, empty or zero, or has a null or non-finite element. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and rows with the same id are
    deduplicated to the minimum valid vector.

    `tile_rows` does not affect the result. By default it is chosen by `rows_per_tile`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    spark = embeddings.sparkSession
    staging.prepare_workers(spark)
    [(_, input_type)] = embeddings.select("embedding").dtypes
    element_type = "float" if input_type == "array<float>" else "double"

    def build_result() -> DataFrame:
        digest = when(isnotnull("vector"), array(xxhash64("vector"), F.hash("vector")))
        vectors = materialize(validate_vectors(embeddings).withColumn("digest", digest))
        unique_vectors = materialize(
            vectors.dropna()
            .groupBy("digest", "vector")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        dim = max_dimension(unique_vectors)
        axes = spark.sparkContext.broadcast(principal_axes(unique_vectors, dim))
        tile_size = tile_rows or rows_per_tile(
            unique_vectors.count(), dim, get_shuffle_partitions(spark)
        )
        tiled = materialize(_assign_tiles(unique_vectors, axes, tile_size))
        components = with_connected_components(
            unique_vectors.drop("vector"),
            _pack_tiles(tiled, dim, element_type),
            _candidate_tile_pairs(tiled, math.acos(threshold) + _COSINE_TOLERANCE),
            partial(_compare_tiles, axes=axes, threshold=threshold),
        )
        components = materialize(components.select("digest", "n_links", "component_id"))
        component_id = coalesce("component_id", "id")
        valid = salted_lookup_join(
            vectors.dropna().drop("vector"), components, ["digest"], spread_by="id"
        )
        invalid = vectors.filter(isnull("vector")).select("id")
        return valid.unionByName(invalid, allowMissingColumns=True).select(
            col("id").alias("vec_id"),
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (col("id") == component_id).alias("kept"),
        )

    return staging.staged(spark, build_result)


def rows_per_tile(num_vectors: int, dim: int, tasks: int) -> int:
    """Return the tile size that gives each task two tile pairs, capped at 16 MB of doubles."""
    num_tiles = math.ceil(math.sqrt(2 * _PAIRS_PER_TASK * tasks))
    tile_size = max(math.ceil(num_vectors / num_tiles), _MIN_TILE_VALUES // dim)
    return max(min(tile_size, _MAX_TILE_VALUES // dim, _MAX_TILE_ROWS), 1)


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending eigenvalue.

    The moments are not mean-centred, because only a pure rotation preserves cosine similarity.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_rows(to_matrix(batch["vector"], dim))
            total += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": cells, "moment": total.flat[cells]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    matrix = np.zeros((dim, dim))
    matrix.flat[cells.to_numpy()] = sums.to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(matrix)[1][:, ::-1])


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_tiles(
    unique_vectors: DataFrame, axes: Broadcast, tile_rows: int
) -> DataFrame:
    @arrow_udf("double")
    def compute_angle(vectors: pa.Array) -> pa.Array:
        projections = (
            _normalize_rows(to_matrix(vectors, len(axes.value))) @ axes.value[:, 0]
        )
        return pa.array(np.arccos(np.clip(projections, -1, 1)))

    angles = materialize(
        unique_vectors.select("id", compute_angle("vector").alias("angle"))
    )
    indexed = with_global_index(angles, ["angle", "id"], "place")
    tiles = indexed.selectExpr("id", "angle", f"place div {tile_rows} as tile")
    return unique_vectors.drop("digest").join(tiles, "id")


def _candidate_tile_pairs(tiled: DataFrame, max_angle: float) -> DataFrame:
    """Pair each tile with itself and with later tiles that start within `max_angle` of its end."""
    ranges = tiled.groupBy("tile").agg(
        F.min("angle").alias("low"), F.max("angle").alias("high")
    )
    range_starts = ranges.selectExpr("low as angle", "tile as opened", "null as left")
    upper_bounds = ranges.select(col("high") + max_angle, lit(None), "tile")
    last_tile = F.max("opened").over(Window.orderBy("angle"))
    tile_spans = (
        range_starts.union(upper_bounds)
        .withColumn("last", last_tile)
        .dropna(subset="left")
    )
    return tile_spans.select("left", explode(sequence("left", "last")).alias("right"))


def _pack_tiles(tiled: DataFrame, dim: int, element_type: str) -> DataFrame:
    """Pack each tile into one row, flattening its vectors in their original `element_type`."""

    def pack_tile(members: pa.Table) -> pa.Table:
        fields = {
            "ids": members["id"].to_numpy(),
            "copies": members["copies"].to_numpy(),
            "values": pa.array(to_matrix(members["vector"], dim).reshape(-1)).cast(
                element_type
            ),
        }
        list_columns = {
            name: arrays.to_list_array(values, [len(values)])
            for name, values in fields.items()
        }
        return pa.table({"tile": members["tile"][:1], **list_columns})

    schema = (
        f"tile long, ids array<long>, copies array<long>, values array<{element_type}>"
    )
    return tiled.groupBy("tile").applyInArrow(pack_tile, schema)


def _compare_tiles(
    a: Tile, b: Tile, axes: Broadcast, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    left, right = (
        _rescale_rows(tile["values"].reshape(len(tile["ids"]), -1).astype(float))
        for tile in (a, b)
    )
    left_chunks, right_chunks = (
        _split_with_residual_norms(_normalize_rows(m) @ axes.value)
        for m in (left, right)
    )
    left_norms, right_norms = (
        np.sqrt(np.cumsum(m * m, axis=1)[:, -1]) for m in (left, right)
    )
    for start in range(0, len(left), _BLOCK_ROWS):
        column_offset = start if a is b else 0
        rows, columns, approx_cosines = find_candidate_pairs(
            [chunk[start : start + _BLOCK_ROWS] for chunk in left_chunks],
            [chunk[column_offset:] for chunk in right_chunks],
            threshold - _COSINE_TOLERANCE,
        )
        rows = rows + start
        columns = columns + column_offset
        is_match = approx_cosines >= threshold + _COSINE_TOLERANCE
        if len(borderline := np.flatnonzero(~is_match)):
            products = row_dot_products(
                left, right, rows[borderline], columns[borderline]
            )
            norms = left_norms[rows[borderline]] * right_norms[columns[borderline]]
            is_match[borderline] = products / norms >= threshold
        yield rows[is_match], columns[is_match]


def _split_with_residual_norms(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the dimensions into chunks, appending the norm of all later dimensions to each."""
    step = -(-rotated.shape[1] // _BOUND_CHECKS)
    return [
        np.column_stack(
            [
                rotated[:, start : start + step],
                np.linalg.norm(rotated[:, start + step :], axis=1),
            ]
        ).astype(np.float32)
        for start in range(0, rotated.shape[1], step)
    ]


def find_candidate_pairs(
    left_chunks: list[np.ndarray], right_chunks: list[np.ndarray], min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the row pairs whose cosine upper bound is at least `min_cosine` after every chunk.

    Returns their left and right row indices and their single-precision cosine similarities.
    """
    chunk_pairs = zip(left_chunks, right_chunks, strict=True)
    sums = np.float32(0)
    for a, b in chunk_pairs:
        sums = sums + a[:, :-1] @ b[:, :-1].T
        is_candidate = sums + np.outer(a[:, -1], b[:, -1]) >= min_cosine
        if np.count_nonzero(is_candidate) <= _SPARSE_FRACTION * is_candidate.size:
            break
    rows, columns = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
    sums = sums[rows, columns]
    for a, b in chunk_pairs:
        if not len(rows):
            break
        sums = sums + np.einsum("ij,ij->i", a[rows, :-1], b[columns, :-1])
        is_candidate = sums + a[rows, -1] * b[columns, -1] >= min_cosine
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        sums = sums[is_candidate]
    return rows, columns, sums

"""Node degrees and connected components from pairwise tile comparisons.

A tile is a bounded set of nodes packed into a single row of arrays. It holds their `ids` and, in
`copies`, the number of identical rows each represents. Each tile pair is compared in one task,
which returns a row per connected node rather than per edge, so a large cluster of similar rows
never explodes into pairs.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    zeroifnull,
)

from tapehouse.scale.components import connected_components
from tapehouse.scale.scratch import materialize

Tile = dict[str, np.ndarray]

# Returns the edges between two tiles as batches of (left tile indices, right tile indices).
TileComparator = Callable[[Tile, Tile], Iterable[tuple[np.ndarray, np.ndarray]]]


def with_connected_components(
    nodes: DataFrame,
    tiles: DataFrame,
    candidate_pairs: DataFrame,
    compare: TileComparator,
) -> DataFrame:
    """Add `n_links` (the degree, including duplicates) and `component_id` to `nodes (id, copies)`.

    Each node belongs to at most one row of `tiles`, which is keyed by the `tile` column.
    `candidate_pairs (left, right)` has one row per tile pair that may contain an edge, including
    self-pairs.
    """

    def compare_pair(pair: pa.Table) -> pa.Table:
        packed = pair.drop_columns(["left", "right", "tile"])
        unpacked = [
            {name: packed[name][row].values.to_numpy() for name in packed.column_names}
            for row in range(len(packed))
        ]
        return _summarise_links(unpacked, compare)

    exploded_pairs = candidate_pairs.withColumn(
        "tile", explode(array_distinct(array("left", "right")))
    )
    tiles_by_pair = exploded_pairs.join(tiles.hint("merge"), "tile").groupBy(
        "left", "right"
    )
    pair_results = materialize(
        tiles_by_pair.applyInArrow(compare_pair, "id long, links long, root long")
    )
    degrees = pair_results.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(pair_results.selectExpr("id as a", "root as b")).toDF(
        "id", "root"
    )
    return (
        nodes.join(degrees, "id", "left")
        .join(roots, "id", "left")
        .select(
            *nodes.columns,
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("root", "id").alias("component_id"),
        )
    )


def _summarise_links(tiles: list[Tile], compare: TileComparator) -> pa.Table:
    """Return the degree and smallest reachable id of each connected node in one or two tiles."""
    ids, copies = (
        np.concatenate([tile[name] for tile in tiles]) for name in ("ids", "copies")
    )
    right_offset = len(ids) - len(tiles[-1]["ids"])
    degrees = np.zeros(len(ids), np.int64)
    parents = np.arange(len(ids))
    for src, dst in compare(tiles[0], tiles[-1]):
        dst = dst + right_offset
        # Comparing a tile with itself may produce self-loops and edges in both directions.
        is_canonical = src < dst
        src, dst = src[is_canonical], dst[is_canonical]
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        parents = _union_edges(parents, src, dst)
    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    has_edges = degrees > 0
    return pa.table(
        {
            "id": ids[has_edges],
            "links": degrees[has_edges],
            "root": min_ids[parents][has_edges],
        }
    )


def _union_edges(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest, keeping its paths fully compressed."""
    while len(src):
        src, dst = parents[src], parents[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents

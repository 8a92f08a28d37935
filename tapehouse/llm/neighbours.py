"""Approximate maximum inner product search using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Adjacent leaves
share a shard of bounded size, and an oversized leaf is split across several. Each query traverses
the tree to select the leaves to probe; each task scores one block of queries against one shard.
A query is shuffled once per shard and a shard once per block, so both shuffles grow with the table.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tapehouse.llm import arrays, staging
from tapehouse.llm.kmeans_tree import Node
from tapehouse.llm.vectors import (
    to_matrix,
    validate_vectors,
    row_dot_products,
    max_dimension,
)
from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.ranks import top_k_per_key
from tapehouse.scale.scratch import materialize, short_lived_stages
from tapehouse.scale.sizing import get_shuffle_partitions, repartition_across_cores

_PAGE_ROWS = 1 << 13
_MAX_SHARD_ROWS = 1 << 16
_MAX_SHARD_VALUES = 1 << 22
_SHARD_ROWS_PER_QUERY = 4
_MAX_MATRIX_CELLS = 1 << 20
_PROBE_GROWTH_FACTOR = 1.1

# Matrix products only select candidates. Their error, relative to the vector norms, is far smaller.
_ROUNDING_TOLERANCE = 1e-12

_SHARD_PROBES_TYPE = pa.list_(
    pa.struct([("shard", pa.int64()), ("leaves", pa.list_(pa.int32()))])
)


class IndexLayout(NamedTuple):
    """The k-means tree, with each leaf's row count, first shard and shard count."""

    tree: Node
    rows: list[int]
    first_shards: list[int]
    shards: list[int]

    def stops(
        self, query: np.ndarray, visits: int, least_rows: int
    ) -> list[tuple[int, list[int]]]:
        """Group the top `visits` leaves by shard, adding more until they cover `least_rows` rows."""
        leaves_by_shard = defaultdict(list)
        for rank, leaf in enumerate(self.tree.best_bins(query)):
            if rank >= visits and least_rows <= 0:
                break
            least_rows -= self.rows[leaf]
            for shard_offset in range(self.shards[leaf]):
                leaves_by_shard[self.first_shards[leaf] + shard_offset].append(leaf)
        return list(leaves_by_shard.items())


class ProbeCalibration(NamedTuple):
    """The number of leaves to probe and the recall it achieved against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors as `entries (id, vector, leaf, shard)`, with the layout to route queries."""

    entries: DataFrame
    layout: Broadcast
    width: int
    block_queries: int

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Find the top `k` neighbours of `queries (vec_id, embedding)`, probing `visits` leaves.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product. Ties go
        to the smaller id. A row with the query's own id is excluded. A query returns `k` rows if
        that many candidates exist, and none if its vector is invalid.
        """
        return self._search(validate_vectors(queries).dropna(), k, visits).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, max_queries: int = 256
    ) -> ProbeCalibration:
        """Increase the probe count until it reaches `recall` on `max_queries` hash-sampled queries."""
        layout = self.layout.value
        num_leaves = len(layout.rows)
        with short_lived_stages(queries.sparkSession):
            sample = materialize(
                _sample_by_hash(validate_vectors(queries).dropna(), max_queries)
            )
            # Probing every leaf is equivalent to brute-force search.
            ground_truth = (
                self._search(sample, k, num_leaves).select("query_id", "leaf").collect()
            )
            ids, vectors = sample.toArrow().columns
        leaf_ranks = {
            query_id: np.argsort(list(layout.tree.best_bins(query)))
            for query_id, query in zip(
                ids.to_pylist(), to_matrix(vectors, self.width), strict=True
            )
        }
        if not ground_truth:
            return ProbeCalibration(num_leaves, 1.0)
        true_leaf_ranks = np.array(
            [leaf_ranks[query_id][leaf] for query_id, leaf in ground_truth]
        )
        visits = 1
        while (
            measured_recall := float(np.mean(true_leaf_ranks < visits))
        ) < recall and visits < num_leaves:
            visits = min(math.ceil(visits * _PROBE_GROWTH_FACTOR), num_leaves)
        return ProbeCalibration(visits, measured_recall)

    def _search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        layout, dim = self.layout, self.width

        @arrow_udf("array<struct<shard: long, leaves: array<int>>>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            get_probes = partial(layout.value.stops, visits=visits, least_rows=k + 1)
            return pa.array(
                map(get_probes, to_matrix(vectors, dim)), _SHARD_PROBES_TYPE
            )

        def score_shard(query_block: pa.Table, entries: pa.Table) -> pa.Table:
            return _top_k_in_shard(query_block, entries, k, dim)

        probes = materialize(
            repartition_across_cores(queries).select(
                "id", "vector", inline(route_queries("vector"))
            )
        )
        num_blocks = ceil(count("*") / self.block_queries).alias("blocks")
        blocks_per_shard = materialize(probes.groupBy("shard").agg(num_blocks))
        query_blocks = salted_lookup_join(
            probes, blocks_per_shard, ["shard"], spread_by="id", how="inner"
        )
        query_blocks = query_blocks.withColumn("block", pmod(xxhash64("id"), "blocks"))
        shard_entries = self.entries.join(blocks_per_shard, "shard")
        shard_entries = shard_entries.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        grouped = (
            df.drop("blocks").groupBy("shard", "block")
            for df in (query_blocks, shard_entries)
        )
        candidates = next(grouped).cogroup(next(grouped))
        candidates = candidates.applyInArrow(
            score_shard, "query_id long, vec_id long, score double, leaf int"
        )
        top_k = top_k_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score", "leaf")


def build_index(
    embeddings: DataFrame,
    *,
    max_sample_values: int = 1 << 22,
    branching: int = 16,
    leaf_rows: int = 32,
    shard_rows: int | None = None,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of `embeddings (vec_id, embedding)`.

    The tree is fitted on the rows with the lowest hashes, up to `max_sample_values` values (65,536
    rows of dimension 64), with at most `leaf_rows` sampled rows per leaf. Vectors that are null,
    empty or zero, or have a null or non-finite component, are excluded. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and duplicate ids keep their smallest valid vector.

    `shard_rows` doesn't affect the results. By default it is chosen by `rows_per_shard`.
    """
    spark = embeddings.sparkSession
    staging.prepare_workers(spark)
    vectors = materialize(validate_vectors(embeddings).dropna())
    dim = max_dimension(vectors)
    sample = _sample_by_hash(vectors, max(max_sample_values // dim, 1)).toArrow()[
        "vector"
    ]
    sample_matrix = to_matrix(sample, dim) if len(sample) else np.zeros((1, dim))
    tree = spark.sparkContext.broadcast(
        Node.fit(sample_matrix, branching, leaf_rows, seed)
    )

    @arrow_udf("int")
    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree.value.leaves_of(to_matrix(batch, dim)))

    assigned = materialize(vectors.withColumn("leaf", assign_leaves("vector")))
    leaf_sizes = np.zeros(tree.value.leaf_count(), np.int64)
    leaves, counts = assigned.groupBy("leaf").count().toArrow().columns
    leaf_sizes[leaves.to_numpy()] = counts.to_numpy()
    shard_rows = shard_rows or rows_per_shard(
        int(leaf_sizes.sum()), dim, get_shuffle_partitions(spark)
    )
    first_shards = arrays.offsets(leaf_sizes)[:-1] // shard_rows
    shard_counts = np.maximum(leaf_sizes // shard_rows, 1)
    shard_lookup = pa.table(
        {
            "leaf": np.arange(len(leaf_sizes), dtype=np.int32),
            "first": first_shards,
            "n": shard_counts,
        }
    )
    shard = col("first") + pmod(xxhash64("id"), "n")
    # The lookup is small enough to broadcast: there is at most one leaf per sampled row.
    entries = assigned.join(broadcast(spark.createDataFrame(shard_lookup)), "leaf")
    layout = IndexLayout(
        tree.value, leaf_sizes.tolist(), first_shards.tolist(), shard_counts.tolist()
    )
    return VectorIndex(
        entries.select("id", "vector", "leaf", shard.alias("shard")),
        spark.sparkContext.broadcast(layout),
        dim,
        math.ceil(shard_rows / _SHARD_ROWS_PER_QUERY),
    )


def rows_per_shard(num_rows: int, dim: int, tasks: int) -> int:
    """Return a shard size that targets one shard per task, capped at 32 MB of doubles."""
    target_rows = max(num_rows // tasks, _PAGE_ROWS)
    return max(min(target_rows, _MAX_SHARD_VALUES // dim, _MAX_SHARD_ROWS), 1)


def _sample_by_hash(vectors: DataFrame, max_rows: int) -> DataFrame:
    return vectors.orderBy(xxhash64("id"), "id").limit(max_rows)


def _top_k_in_shard(queries: pa.Table, entries: pa.Table, k: int, dim: int) -> pa.Table:
    """Return each query's top `k` rows from every page of the shard in which it probes a leaf."""
    entries = entries.sort_by("leaf")
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), arrays.list_lengths(queries["leaves"])
    )
    results = []
    for start in range(0, max(len(entries), 1), _PAGE_ROWS):
        page = entries.slice(start, _PAGE_ROWS)
        in_page = np.isin(probed_leaves, page["leaf"].to_numpy())
        page_query_indices, counts = np.unique(
            query_indices[in_page], return_counts=True
        )
        leaves = arrays.to_list_array(probed_leaves[in_page], counts)
        page_queries = (
            queries.select(["id", "vector"])
            .take(page_query_indices)
            .append_column("leaves", leaves)
        )
        results.append(_top_k_in_page(page_queries, page, k, dim))
    return pa.concat_tables(results)


def _top_k_in_page(queries: pa.Table, entries: pa.Table, k: int, dim: int) -> pa.Table:
    """Return each query's top `k` rows from its probed leaves. `entries` must be sorted by leaf."""
    ids = entries["id"].to_numpy()
    leaves = entries["leaf"].to_numpy()
    vectors = to_matrix(entries["vector"], dim)
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    batch_size = max(_MAX_MATRIX_CELLS // max(len(vectors), 1), 1)
    results = []
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["id"].to_numpy()
        query_vectors = to_matrix(batch["vector"], dim)
        approx_scores = _score_probed_leaves(
            query_vectors, batch["leaves"], vectors, leaves
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        kth_score = (
            np.partition(approx_scores, -k, axis=1)[:, -k] if len(ids) >= k else -np.inf
        )
        cutoff = kth_score - _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(
            query_vectors, axis=1
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = row_dot_products(query_vectors, vectors, query_idx, row_idx)
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
            leaves[row_idx[top_k]],
        ]
        results.append(pa.table(columns, ["query_id", "vec_id", "score", "leaf"]))
    return pa.concat_tables(results)


def _score_probed_leaves(
    queries: np.ndarray,
    leaves_per_query: pa.ChunkedArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return inner products for probed leaves, -inf elsewhere. `vectors` must be sorted by leaf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    probed_leaves = pc.list_flatten(leaves_per_query).to_numpy()
    order = np.argsort(probed_leaves, kind="stable")
    query_indices = np.repeat(
        np.arange(len(queries)), arrays.list_lengths(leaves_per_query)
    )[order]
    run_starts = np.flatnonzero(arrays.run_start_mask(probed_leaves[order]))
    row_starts, row_ends = (
        np.searchsorted(leaves, probed_leaves[order][run_starts], side)
        for side in ("left", "right")
    )
    for query_idx, start, end in zip(
        np.split(query_indices, run_starts)[1:], row_starts, row_ends, strict=True
    ):
        scores[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
    return scores

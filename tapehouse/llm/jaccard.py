"""Exact Jaccard self-join of documents on word shingles, using a size-aware heavy-light join.

See Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018).
With shingles ordered by ascending frequency, two similar sets share at least one prefix shingle,
or two if the prefixes are extended by one. Light (small) sets generate candidates from the
two-element subsets of their prefixes, and heavy (large) sets from the posting lists of theirs. The
size boundary between light and heavy is chosen to minimize the estimated cost.

Identical sets are deduplicated before the join. Candidate sets are packed into size-bounded tiles,
so a long posting list produces a few tile pairs instead of every pair of its documents. Shingles
are compared by 64-bit hashes.
"""

import logging
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log2,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tapehouse.llm import arrays, staging
from tapehouse.llm.tiles import Tile, with_connected_components
from tapehouse.scale.joins import salted_lookup_join, prefilter_by_keys
from tapehouse.scale.scratch import materialize
from tapehouse.scale.sizing import fits_broadcast

log = logging.getLogger(__name__)

TILE_SETS = 1024
_TILE_SHINGLES = 1 << 20

# Shuffling one signature costs about as much as scanning this many postings within a task.
_SIGNATURE_COST = 256

# The prefilter samples enough of the hash range to see this many times the mismatches a link allows.
_PREFILTER_MARGIN = 2

_MAX_MATRIX_CELLS = 1 << 21

# Use a matrix product for posting lists covering more than this fraction of two tiles' set pairs.
_DENSE_FRACTION = 1 / 128


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    boundary: int | None = None,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `n_links` and `component_id` (minimum connected id) per document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than `shingle_words`
    has one shingle; a null or blank text has no shingles and no links. Rows with a null id are
    dropped. Rows with the same id are deduplicated to the text with the smallest hash.

    Sets smaller than `boundary` are light; by default it is chosen by estimated cost. Neither
    `boundary` nor `tile_sets`, the number of sets per tile, affects the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must be in (0, 1]")
    spark = docs.sparkSession
    staging.prepare_workers(spark)
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = staging.select_keyed_texts(docs).dropna(subset="doc_id")
    texts = texts.select(col("doc_id").cast("long").alias("id"), "text_hash", "text")

    def build_result() -> DataFrame:
        sample_fraction = min(float(_PREFILTER_MARGIN * (1 - similarity)), 1.0)
        sketches = materialize(_with_shingles(texts, shingle_words, sample_fraction))
        documents = materialize(_deduplicate_by_id(sketches))
        unique_sets = materialize(_group_identical_sets(documents))
        candidates = materialize(
            _prune_unmatchable_sets(unique_sets, sketches, similarity)
        )
        candidate_texts = prefilter_by_keys(texts, candidates, ["id"]).join(
            candidates, ["id", "text_hash"]
        )
        candidate_texts = candidate_texts.dropDuplicates(["id", "text_hash"])
        sets = materialize(
            _with_shingles(candidate_texts, shingle_words).drop("text_hash", "digest")
        )

        prefixes = materialize(_build_prefixes(sets, similarity))
        min_heavy_size = (
            choose_size_boundary(prefixes, threshold) if boundary is None else boundary
        )
        log.info("Sets of fewer than %d shingles enumerate subsets", min_heavy_size)
        postings = materialize(
            _assign_tiles(
                _build_signatures(prefixes, min_heavy_size, similarity), tile_sets
            )
        )
        components = with_connected_components(
            unique_sets,
            _pack_tiles(sets.join(postings.select("id", "tile").distinct(), "id")),
            _candidate_tile_pairs(postings, similarity),
            partial(_compare_tiles, similarity=similarity),
        )
        components = materialize(components.select("digest", "n_links", "component_id"))
        return salted_lookup_join(
            documents, components, ["digest"], spread_by="id"
        ).select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            zeroifnull("n_links").alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )

    return staging.staged(spark, build_result)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` that `find_similar_documents` connects to a smaller id."""
    components = find_similar_documents(docs, shingle_words, threshold)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    if fits_broadcast(duplicate_ids):
        duplicate_ids = broadcast(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _with_shingles(
    texts: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with the `size`, `digest` and hashed `shingles` of its shingle set.

    `shingles` only contains the hashes in the lowest `sample_fraction` of the hash range.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    @arrow_udf("size long, digest binary, shingles array<long>")
    def build_shingle_sets(batch: pa.Array) -> pa.Array:
        hashes, rows = arrays.Tokens.of(*arrays.words(batch)).shingles(shingle_words)
        for doc_hashes in np.split(
            hashes, np.searchsorted(rows, np.arange(1, len(batch)))
        ):
            doc_hashes.sort()
        is_distinct = arrays.run_start_mask(hashes) | arrays.run_start_mask(rows)
        hashes = hashes[is_distinct]
        rows = rows[is_distinct]
        sizes = np.bincount(rows, minlength=len(batch))
        digests = map(xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(sizes))[:-1])
        is_sampled = hashes <= max_hash
        return arrays.to_struct_array(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            shingles=arrays.to_list_array(
                hashes[is_sampled].view(np.int64),
                np.bincount(rows[is_sampled], minlength=len(batch)),
            ),
        )

    return staging.with_struct_fields(texts, build_shingle_sets("text")).drop("text")


def _deduplicate_by_id(sketches: DataFrame) -> DataFrame:
    """Keep the text with the smallest hash for each id, along with the id's row count as `rows`."""
    min_hash_row = F.min(struct("text_hash", "size", "digest")).alias("chosen")
    per_id = sketches.groupBy("id").agg(min_hash_row, F.count("*").alias("rows"))
    return per_id.select("id", "rows", "chosen.*")


def _group_identical_sets(documents: DataFrame) -> DataFrame:
    """Return the lowest-id document and document count (`copies`) per distinct non-empty set."""
    return (
        documents.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"),
            min_by("text_hash", "id").alias("text_hash"),
            F.count("*").alias("copies"),
            F.sum("rows").alias("rows"),
        )
    )


def _min_overlap(similarity: Fraction, size_col: str = "size") -> Column:
    """Return the minimum number of shingles a set must share with another to reach `similarity`."""
    numerator, denominator = similarity.as_integer_ratio()
    return expr(f"({size_col} * {numerator} + {denominator - 1}) div {denominator}")


def _prune_unmatchable_sets(
    unique_sets: DataFrame, sketches: DataFrame, similarity: Fraction
) -> DataFrame:
    """Drop the sets that provably have too many unshared shingles to match any other set.

    The unshared count in the sampled hash range is a lower bound on the total. That is enough to
    prune most documents, so their remaining shingles are never shuffled. Sets that come from
    multiple rows are always kept: one id may have several texts, which invalidates the bound.
    """
    unshared_counts = (
        sketches.select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("frequency"))
        .filter(col("frequency") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )
    may_overlap = col("size") - zeroifnull("unshared") >= _min_overlap(similarity)
    return (
        unique_sets.join(unshared_counts, "id", "left")
        .filter(may_overlap | (col("rows") > 1))
        .select("id", "text_hash", "copies")
    )


def _build_prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each set's rarest shared shingles in order, enough to share two with any match."""
    postings = sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), desc("shingle"))
    return (
        salted_lookup_join(
            postings, shared_shingles, ["shingle"], spread_by="id", how="inner"
        )
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") > _min_overlap(similarity) - 2)
        .groupBy("id", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("prefix"))
    )


def choose_size_boundary(prefixes: DataFrame, threshold: float) -> int:
    """Choose the size below which sets enumerate subsets, minimizing the estimated join cost.

    A light set's cost is its subsets. A heavy set's cost is its postings plus the candidates in its
    posting lists, capped at the number of similarly sized sets. Costs are aggregated into log-scale
    size buckets, four per doubling, so at most 128 rows are collected.
    """
    length = F.size("prefix").cast("double")
    scan_cost = aggregate("prefix.count", lit(0.0), lambda total, count: total + count)
    buckets = sorted(
        prefixes.groupBy(floor(4 * log2("size")))
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.count("*").alias("sets"),
            F.sum(scan_cost).alias("scanned"),
            F.sum(length * (length - 1) / 2 - length).alias("more_signatures"),
        )
        .collect()
    )
    boundary, savings, max_savings = 0, 0.0, 0.0
    for bucket in buckets:
        num_candidates = sum(
            other.sets
            for other in buckets
            if min(bucket.largest, other.largest)
            >= threshold * max(bucket.smallest, other.smallest)
        )
        savings += (
            min(bucket.scanned, bucket.sets * num_candidates)
            - _SIGNATURE_COST * bucket.more_signatures
        )
        if savings > max_savings:
            boundary = bucket.largest + 1
            max_savings = savings
    return boundary


def _build_signatures(
    prefixes: DataFrame, boundary: int, similarity: Fraction
) -> DataFrame:
    """Return a row per set and signature. Two sets sharing one are candidates if either `scans`."""
    shingles = col("shingles")
    size = col("size")
    length = F.size("shingles")
    # Two-element subsets miss sets that can match on a single shingle, so those use posting lists.
    max_tiny_size = math.floor(1 / similarity)
    is_light = (size > max_tiny_size) & (size < boundary)
    may_match_heavy = (size >= math.ceil(boundary * similarity)) | (
        size <= int(max_tiny_size / similarity)
    )

    def build_subsets(first: Column, index: Column) -> Column:
        remaining = F.slice(shingles, index + 2, length)
        return transform(
            remaining, lambda second: make_entry(xxhash64(first, second), lit(True))
        )

    def make_entry(signature: Column, scans: Column) -> Column:
        return struct(signature.alias("signature"), scans.alias("scans"))

    indexed_shingles = F.slice(shingles, 1, length - (size > max_tiny_size).cast("int"))
    subsets = when(is_light, flatten(transform(shingles, build_subsets)))
    postings = when(
        may_match_heavy, transform(indexed_shingles, lambda x: make_entry(x, ~is_light))
    )
    entries = concat(subsets.otherwise(array()), postings.otherwise(array()))
    prefix_shingles = prefixes.withColumn("shingles", col("prefix.shingle"))
    return prefix_shingles.select("id", size, inline(entries))


def _assign_tiles(signatures: DataFrame, tile_sets: int) -> DataFrame:
    """Return the postings that produce candidate pairs, each with the `tile` assigned to its set.

    A set's tile is a hash partition of its longest posting list, so near-duplicates mostly share tiles.
    """
    tile_fraction = greatest(col("size") / _TILE_SHINGLES, lit(1 / tile_sets))
    signature_stats = materialize(
        signatures.groupBy("signature")
        .agg(
            F.count("*").alias("length"),
            ceil(F.sum(tile_fraction)).alias("parts"),
            F.max("scans").alias("scanned"),
        )
        .filter((col("length") > 1) & col("scanned"))
    )
    longest_list = F.max(struct("length", "signature", "parts")).over(
        Window.partitionBy("id")
    )
    tile = xxhash64("home.signature", pmod(xxhash64("id"), "home.parts"))
    postings = salted_lookup_join(
        signatures, signature_stats, ["signature"], spread_by="id", how="inner"
    )
    return postings.withColumn("home", longest_list).select(
        *signatures.columns, tile.alias("tile")
    )


def _candidate_tile_pairs(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the tile pairs that share a signature and have set sizes close enough to match."""
    tile_stats = postings.groupBy("signature", "tile").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("scans").alias("scans"),
    )
    return (
        tile_stats.alias("a")
        .join(tile_stats.alias("b"), "signature")
        .filter(
            "(a.tile < b.tile or a.tile = b.tile and a.sets > 1) and (a.scans or b.scans)"
        )
        .filter(col("a.largest") >= _min_overlap(similarity, "b.smallest"))
        .filter(col("b.largest") >= _min_overlap(similarity, "a.smallest"))
        .select(col("a.tile").alias("left"), col("b.tile").alias("right"))
        .distinct()
    )


def _pack_tiles(sets: DataFrame) -> DataFrame:
    """Pack each tile as an inverted index from sorted `shingles` to set indices (`holders`)."""

    def build_inverted_index(members: pa.Table) -> pa.Table:
        sizes = members["size"].to_numpy()
        shingles = pc.list_flatten(members["shingles"]).to_numpy()
        order = np.argsort(shingles, kind="stable")
        starts = np.flatnonzero(arrays.run_start_mask(shingles[order]))
        fields = {
            "ids": members["id"].to_numpy(),
            "copies": members["copies"].to_numpy(),
            "sizes": sizes,
            "shingles": shingles[order[starts]],
            "lengths": np.diff(starts, append=len(order)).astype(np.int32),
            "holders": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order],
        }
        list_columns = {
            name: arrays.to_list_array(values, [len(values)])
            for name, values in fields.items()
        }
        return pa.table({"tile": members["tile"][:1], **list_columns})

    return sets.groupBy("tile").applyInArrow(
        build_inverted_index,
        """tile long, ids array<long>, copies array<long>, sizes array<long>,
        shingles array<long>, lengths array<int>, holders array<int>""",
    )


def _compare_tiles(
    a: Tile, b: Tile, similarity: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    overlaps = _count_overlaps(a, b)
    unions = a["sizes"][:, None] + b["sizes"] - overlaps
    yield np.nonzero(overlaps * similarity.denominator >= unions * similarity.numerator)


def _count_overlaps(a: Tile, b: Tile) -> np.ndarray:
    """Count shared shingles for every pair of sets across two tiles, using their posting lists."""
    height, width = len(a["ids"]), len(b["ids"])
    b_indices = np.minimum(
        np.searchsorted(b["shingles"], a["shingles"]), len(b["shingles"]) - 1
    )
    common = np.flatnonzero(b["shingles"][b_indices] == a["shingles"])
    pair_counts = (
        a["lengths"][common].astype(np.int64) * b["lengths"][b_indices[common]]
    )
    is_dense = pair_counts > _DENSE_FRACTION * height * width
    overlaps = np.zeros((height, width), np.int64)

    for batch in _batch_posting_lists(
        common[is_dense], np.full(is_dense.sum(), height + width)
    ):
        overlaps += (
            _incidence_matrix(a, batch).T @ _incidence_matrix(b, b_indices[batch])
        ).astype(np.int64)
    for batch in _batch_posting_lists(common[~is_dense], pair_counts[~is_dense]):
        list_positions, rows = _get_postings(a, batch)
        row_positions, columns = _get_postings(b, b_indices[batch][list_positions])
        np.add.at(
            overlaps.reshape(-1),
            rows[row_positions].astype(np.int64) * width + columns,
            1,
        )
    return overlaps


def _batch_posting_lists(
    list_indices: np.ndarray, cell_counts: np.ndarray
) -> list[np.ndarray]:
    """Split `list_indices` into batches whose combined `cell_counts` fit in memory."""
    starts = np.flatnonzero(
        arrays.run_start_mask(np.cumsum(cell_counts) // _MAX_MATRIX_CELLS)
    )
    return np.split(list_indices, starts)[1:]


def _get_postings(
    tile: Tile, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected lists' postings as (positions in `list_indices`, set indices)."""
    lengths = tile["lengths"][list_indices]
    posting_indices = arrays.concat_ranges(
        arrays.offsets(tile["lengths"])[list_indices], lengths
    )
    return (
        np.repeat(np.arange(len(list_indices)), lengths),
        tile["holders"][posting_indices],
    )


def _incidence_matrix(tile: Tile, list_indices: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(list_indices), len(tile["ids"])), np.float32)
    matrix[_get_postings(tile, list_indices)] = 1
    return matrix

"""Distributed suffix array construction by prefix doubling, with LCP array and repeat detection.

The input is a table of symbols `(sequence, pos, symbol)`. `pos` is unique across the table and
consecutive within a sequence, and `symbol` is a uniformly distributed 64-bit id. A symbol that
occurs only once cannot be part of a repeat, so it acts as a segment delimiter; suffixes run from
`pos` to their segment's `end`.

See Manber and Myers, "Suffix Arrays" (1993); Dementiev et al., "Better External Memory Suffix
Array Construction" (2008), for discarding fully ranked suffixes; and Crochemore and Ilie,
"Computing Longest Previous Factor in Linear Time" (2008).
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    shiftright,
    when,
)

from tapehouse.llm.staging import prepare_workers, with_cumulative_offset
from tapehouse.scale import sizing
from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.scratch import materialize

_SUFFIX_COLUMNS = ["pos", "end", "head", "rank", "size", "parted_at"]
_END_SENTINEL = -1

# Skew handling only pays off for groups larger than both this and the average rows per task.
_SMALL_GROUP_THRESHOLD = 256


def sort_suffixes(symbols: DataFrame) -> DataFrame:
    """Build the suffix array, with one row per suffix.

    `rank` is the number of smaller suffixes and `size` the number of equal ones. `head` is the rank
    by first symbol only. `parted_at` is the prefix length, a power of two, at which the suffix was
    first distinguished from its predecessor in sort order.
    """
    suffixes = _rank_by_first_symbol(symbols)
    prefix_length = 1
    finished = []
    while True:
        ranked = materialize(_with_next_rank(suffixes, prefix_length))
        finished.append(ranked.filter(~col("is_needed")).select(*_SUFFIX_COLUMNS))
        tied = ranked.filter(isnotnull("next"))
        tied_count, max_size, max_next_rank = tied.agg(
            count("*"), F.max("size"), F.max("next")
        ).first()
        if not tied_count:
            return reduce(lambda a, b: a.union(b), finished)
        skew_threshold = max(
            _SMALL_GROUP_THRESHOLD,
            tied_count // sizing.get_shuffle_partitions(symbols.sparkSession),
        )
        refined = _split_tied_groups(tied.filter(col("size") <= skew_threshold))
        if max_size > skew_threshold:
            skewed = tied.filter(col("size") > skew_threshold)
            refined = refined.unionByName(
                _split_skewed_groups(skewed, math.isqrt(max_next_rank + 2))
            )
        prefix_length *= 2
        updates = {
            "rank": col("rank") + col("offset"),
            "parted_at": when(col("offset") > 0, prefix_length).otherwise(
                col("parted_at")
            ),
        }
        unchanged = ranked.filter(col("is_needed") & isnull("next"))
        suffixes = (
            refined.withColumns(updates)
            .select(*_SUFFIX_COLUMNS)
            .union(unchanged.select(*_SUFFIX_COLUMNS))
        )


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    repeated = (
        symbols.groupBy("symbol").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    symbol_ranks = materialize(
        with_cumulative_offset(
            repeated, [], shiftright("symbol", 52), ["symbol"], "size"
        )
    )
    reverse_window = Window.partitionBy("sequence").orderBy(desc("pos"))
    next_pos = col("pos") + 1
    return (
        salted_lookup_join(
            symbols, symbol_ranks, ["symbol"], spread_by="pos", how="inner"
        )
        .withColumn(
            "end", when(~lag("pos").over(reverse_window).eqNullSafe(next_pos), next_pos)
        )
        .withColumn("end", F.min("end").over(reverse_window))
        .withColumns(
            {"head": col("offset"), "rank": col("offset"), "parted_at": lit(1)}
        )
        .select(*_SUFFIX_COLUMNS)
    )


def _with_next_rank(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Add `next` to each tied suffix: the rank of the suffix `prefix_length` symbols ahead."""
    segment_window = Window.partitionBy("end").orderBy("pos")
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_tied = (col("size") > 1) & (col("end") - col("pos") >= prefix_length)
    return suffixes.withColumns(
        {
            "next": when(
                is_tied, lead("rank", prefix_length, _END_SENTINEL).over(segment_window)
            ),
            "is_needed": F.max(is_tied).over(unbounded_window),
        }
    )


def _split_tied_groups(tied: DataFrame) -> DataFrame:
    """Within each rank, count the suffixes with a smaller (`offset`) and equal (`size`) `next`."""
    rank_window = Window.partitionBy("rank").orderBy("next")
    offset = rank().over(rank_window) - 1
    return tied.withColumns(
        {"offset": offset, "size": count("*").over(rank_window) - offset}
    )


def _split_skewed_groups(tied: DataFrame, ranks_per_block: int) -> DataFrame:
    """Split groups like `_split_tied_groups`, using blockwise counts so no task gets a whole group."""
    counts = tied.groupBy("rank", "next").agg(count("*").alias("size"))
    counts = with_cumulative_offset(
        counts, ["rank"], expr(f"next div {ranks_per_block}"), ["next"], "size"
    )
    return salted_lookup_join(
        tied.drop("size"), materialize(counts), ["rank", "next"], "pos", "inner"
    )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Build the LCP array: the `rank`, `head`, first `pos` and `lcp` of each distinct suffix.

    `lcp` is the length of the longest common prefix with the preceding suffix in sort order. Prefix
    doubling has already bounded it within a factor of two, and a chain of pairs that are shifts of
    each other ends at the same mismatch, so symbols are compared only within those bounds and for
    one pair per chain.
    """
    distinct = materialize(
        suffixes.groupBy("rank", "size", "head", "parted_at").agg(
            F.min("pos").alias("pos"), F.min("end").alias("end")
        )
    )
    predecessors = distinct.selectExpr(
        "rank + size as rank", "pos as other", "end as other_end"
    )
    shift_window = Window.partitionBy("end", "shift")
    pairs = materialize(
        distinct.filter(col("parted_at") > 2)
        .join(predecessors, "rank")
        .withColumn("shift", col("other") - col("pos"))
        .withColumn(
            "chain", col("pos") - row_number().over(shift_window.orderBy("pos"))
        )
        .select(
            "pos",
            "shift",
            F.max("pos")
            .over(Window.partitionBy("end", "shift", "chain"))
            .alias("last"),
            expr("pos + parted_at div 2").alias("earliest"),
            expr("least(pos + parted_at - 1, end, other_end - shift)").alias("latest"),
        )
    )
    mismatches = (
        pairs.filter(col("pos") == col("last"))
        .withColumn("here", explode(sequence("earliest", "latest")))
        .withColumn("there", col("here") + col("shift"))
        .join(suffixes.selectExpr("pos as here", "head as own"), "here", "left")
        .join(suffixes.selectExpr("pos as there", "head as theirs"), "there", "left")
        .filter("here = latest or own != theirs")
        .groupBy("last")
        .agg(F.min("here").alias("mismatch"))
    )
    pair_mismatches = pairs.join(mismatches, "last").select("pos", "mismatch")
    lcp = expr("coalesce(mismatch - pos, parted_at div 2)")
    return distinct.join(pair_mismatches, "pos", "left").select(
        "rank", "head", "pos", lcp.alias("lcp")
    )


def find_longest_previous_matches(symbols: DataFrame) -> DataFrame:
    """Return the `length` of the longest previous match for each `pos` that starts a repeat.

    This is the depth of the deepest LCP interval containing both the suffix and an earlier one.
    The array is scanned in blocks. The few suffixes whose search reaches a block boundary are then
    rescanned together with those from other blocks that share their first symbol.
    """
    prepare_workers(symbols.sparkSession)
    suffixes = sort_suffixes(symbols)
    ranks_per_block = math.isqrt(suffixes.count()) + 1

    def scan_blocks(df: DataFrame, rank_col: str) -> DataFrame:
        blocks = df.withColumn(
            "block", expr(f"{rank_col} div {ranks_per_block}")
        ).groupBy("block")
        return blocks.applyInArrow(
            _scan_lcp_intervals, "rank long, head long, pos long, lcp long, length long"
        )

    block_matches = materialize(scan_blocks(build_lcp_array(suffixes), "rank"))
    cross_block_matches = scan_blocks(block_matches.filter(isnotnull("lcp")), "head")
    # Only the first occurrence of each suffix was scanned. Its duplicates match it in full.
    suffix_lengths = suffixes.selectExpr("pos", "end - pos as whole")
    return (
        block_matches.union(cross_block_matches)
        .unionByName(suffix_lengths, allowMissingColumns=True)
        .groupBy("pos")
        .agg(coalesce(F.max("length"), F.max("whole")).alias("length"))
        .filter(col("length") > 0)
    )


def _scan_lcp_intervals(block: pa.Table) -> pa.Table:
    """Compute the `length` of each suffix's longest match with an earlier suffix in the block.

    Only suffixes whose search reaches a block boundary keep an `lcp`, recomputed against the
    previous such suffix.
    """
    block = block.sort_by("rank")
    pos = block["pos"].to_numpy()
    lcp = block["lcp"].to_numpy()
    left_lcp, reaches_start = _lcp_with_nearest_earlier(pos, lcp)
    right_lcp, reaches_end = _lcp_with_nearest_earlier(
        pos[::-1], np.append(lcp[1:], 0)[::-1]
    )
    is_unresolved = reaches_start | reaches_end[::-1]
    boundary_lcp = np.zeros_like(lcp)
    boundary_lcp[is_unresolved] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_unresolved)[:-1] + 1)
    )
    result = block.select(["rank", "head", "pos"])
    result = result.append_column("lcp", pa.array(boundary_lcp, mask=~is_unresolved))
    return result.append_column(
        "length", pa.array(np.maximum(left_lcp, right_lcp[::-1]))
    )


def _lcp_with_nearest_earlier(
    pos: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the nearest preceding one of smaller `pos`, and a not-found mask."""
    positions = pos.tolist()
    match_lengths = lcp.tolist()
    prev_smaller = []
    for i, position in enumerate(positions):
        j = i - 1
        while j >= 0 and positions[j] > position:
            match_lengths[i] = min(match_lengths[i], match_lengths[j])
            j = prev_smaller[j]
        prev_smaller.append(j)
    not_found = np.array(prev_smaller) < 0
    return np.where(not_found, 0, match_lengths), not_found

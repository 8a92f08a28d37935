"""Weighted mixing of data sources into shuffled shards.

Each source's documents are concatenated in random order, once per epoch, up to its target size, and
the resulting stream is split into blocks of words. A binary tree over the shards splits the
per-source block quotas: each node assigns its left child a multivariate hypergeometric sample of
its blocks. Quotas are therefore met exactly, shard sizes differ by at most one block, and each
shard is mixed as if all blocks had been globally shuffled. Every shard then takes its own range of
each source's permuted blocks and shuffles the documents in them.

All randomness comes from hashing the data with the seed, so reruns and task retries are
deterministic. Only SQL functions run on the executors. The number of sources should not exceed the
thousands, since each tree node is a single row with one entry per source; sources can be any size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tapehouse.functions.evaluation import let
from tapehouse.llm import staging
from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.scratch import materialize

# Weights by source name, or a list cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 5_700_357_409_661_599_291

_LEVELS_PER_SHUFFLE = 6


@dataclass(frozen=True)
class Mix:
    """The documents sampled for a mix and their shard assignments.

    `documents` has each document's `doc_id`, `source` and `size` in words, and its source's
    `source_size` and `target`. `draws` has one row for each time a document is sampled, with
    `doc_id`, `source`, `size`, and zero-based `epoch`, `shard` and `position`.
    """

    documents: DataFrame
    draws: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with `epoch`, `shard` and `position`, sorted within shards."""
        join_keys = {"doc_id": col("doc_id"), "source": col("source")}
        sampled = staging.join_and_derive(
            docs, self.draws.drop("size"), join_keys, lambda draw: draw, "inner"
        )
        return sampled.repartition("shard").sortWithinPartitions("shard", "position")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> Mix:
    """Plan a mix that allocates `budget` times the word count of `docs` across sources by weight.

    Each target is capped at `max_epochs` times its source's size; the excess is redistributed to
    the other sources by weight. Documents are sampled whole and at most `max_epochs` times, so each
    source's word count is within half a document of its target. Sources missing from a `weights`
    mapping have weight 0.

    A null source is treated like any other. Null or blank text has size 0 and is never sampled.
    Rows with the same id and source (null-safe) are sampled together as one document whose size is
    the sum of their sizes.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(*values, budget) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "Give at least one weight, nothing negative, and sizes of at least 1"
        )
    word_count = zeroifnull(F.sum(regexp_count("text", lit(_WORD))))
    join_key = coalesce(concat(lit("="), "source"), lit(""))
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source")
        .agg(word_count.alias("size"))
        .withColumn("key", join_key)
    )
    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    sources = materialize(
        sources.withColumn("blocks", ceil(col("target") / block_words))
    )
    documents = salted_lookup_join(
        doc_sizes, sources, ["key"], spread_by="doc_id", how="inner"
    )

    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("turn", "shard"), "number", "doc_id", "epoch"
    )
    # Force a sort-merge join: the blocks are exploded from a single row, so Spark would
    # underestimate their size and broadcast them.
    blocks = _assign_blocks_to_shards(sources, shard_blocks, seed).hint("merge")
    draws = (
        _assign_blocks(documents, block_words, seed)
        .join(blocks, ["number", "block"])
        .withColumn("position", row_number().over(shuffle_window) - 1)
    )
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        draws.select("doc_id", "source", "size", "epoch", "shard", "position"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `number` and its water-filling `target`, `min(cap, level * weight)`."""
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), weights[name]) for name in weights
        ]
        weight = coalesce(*cases, lit(0))
    else:
        weight = lit(list(map(float, weights)))[col("number") % len(weights)]
    name_window = Window.orderBy(asc_nulls_last("source"))
    fill_window = Window.orderBy(try_divide("cap", "weight"), "number")
    preceding_caps = F.sum("cap").over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    global_window = Window.partitionBy()
    remaining_budget = budget * F.sum("source_size").over(global_window) - zeroifnull(
        preceding_caps
    )
    return (
        doc_sizes.groupBy("key", "source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("number", row_number().over(name_window) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", col("source_size") * signum("weight") * max_epochs)
        # Candidate level if exactly the preceding sources are capped. The true level is the max.
        .withColumn("level", try_divide(remaining_budget, remaining_weight))
        .withColumn(
            "target", least("cap", F.max("level").over(global_window) * col("weight"))
        )
        .select("key", "number", "documents", "source_size", "target")
    )


def _assign_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document and epoch within the target, with its starting `block`."""
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    doc_epochs = (
        documents.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64(lit(seed), "doc_id", "epoch"))
    )
    bucket = pmod("turn", ceil(sqrt("documents")))
    return (
        staging.with_cumulative_offset(
            doc_epochs, ["number", "epoch"], bucket, ["turn", "doc_id"], "size"
        )
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .filter(col("start") + col("size") / 2 <= col("target"))
        .withColumn("block", expr(f"start div {block_words}"))
    )


def _assign_blocks_to_shards(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each `block` of each source to a `shard`."""
    total_blocks = sources.agg(zeroifnull(F.sum("blocks"))).first()[0]
    quotas = split_quotas(
        sources, total_blocks, max(-(-total_blocks // shard_blocks), 1), seed
    )
    draw_index = explode(sequence("first", col("first") + col("quota") - 1))
    shift = xxhash64(lit(seed), "number")
    block = pmod(col("draw").cast("decimal(18, 0)") * _STRIDE + shift, "blocks").cast(
        "long"
    )
    return quotas.withColumn("draw", draw_index).select(
        "number", block.alias("block"), "shard"
    )


def split_quotas(sources: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """Split the `total` blocks of `sources (number, blocks)` evenly across shards.

    Each output row assigns `quota` consecutive draws from one source, starting at index `first`,
    to a `shard`.
    """

    def count_blocks_before(shard: Column) -> Column:
        return shard.cast("long") * (total // shards) + least(
            shard, lit(total % shards)
        )

    low = col("low")
    high = col("high")
    quotas = col("quotas")
    middle = shiftright(low + high, 1)

    def split_node(left_counts: Column) -> Column:
        left = zip_with(
            quotas, left_counts, lambda held, count: held.withField("quota", count)
        )
        right = zip_with(quotas, left_counts, _remaining_quota)
        return array(
            _build_quota_node(low, middle, left), _build_quota_node(middle, high, right)
        )

    left_sample = _multivariate_hypergeometric(
        quotas,
        pool=count_blocks_before(high) - count_blocks_before(low),
        draws=count_blocks_before(middle) - count_blocks_before(low),
        seed=xxhash64(lit(seed), low, high),
    )
    root_quota = struct(
        "number", "blocks", expr("0L as first"), col("blocks").alias("quota")
    )
    root = _build_quota_node(lit(0), lit(shards), quotas)
    nodes = sources.agg(sort_array(collect_list(root_quota)).alias("quotas"))
    nodes = nodes.select(inline(array(root)))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(let(left_sample, split_node))).filter(low < high)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                sources.sparkSession.sparkContext.defaultParallelism, "low"
            )
    return nodes.select(low.alias("shard"), inline(quotas))


def _build_quota_node(low: Column, high: Column, quotas: Column) -> Column:
    nonzero_quotas = F.filter(quotas, lambda source: source["quota"] > 0)
    return struct(low.alias("low"), high.alias("high"), nonzero_quotas.alias("quotas"))


def _remaining_quota(held: Column, taken: Column) -> Column:
    return held.withField("first", held["first"] + taken).withField(
        "quota", held["quota"] - taken
    )


def _multivariate_hypergeometric(
    quotas: Column, pool: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-source counts for `draws` blocks out of `pool`, one source at a time."""

    def build_state(pool: Column, draws: Column, counts: Column) -> Column:
        return struct(pool.alias("pool"), draws.alias("draws"), counts.alias("counts"))

    def step(acc: Column, source: Column) -> Column:
        def update_state(count: Column) -> Column:
            counts = array_append(acc["counts"], count)
            return build_state(
                acc["pool"] - source["quota"], acc["draws"] - count, counts
            )

        source_seed = xxhash64(seed, source["number"])
        return let(
            hypergeometric(acc["pool"], source["quota"], acc["draws"], source_seed),
            update_state,
        )

    return aggregate(
        quotas, build_state(pool, draws, array().cast("array<long>")), step
    )["counts"]


def hypergeometric(
    pool: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of `successes` among `draws` items drawn from `pool` without replacement.

    Uses the Gumbel-max trick: iterates over outcomes using the ratio of consecutive probabilities
    and selects the one with the highest log probability plus Gumbel noise. Outcomes whose
    probability is negligible at double precision are skipped.
    """
    mean = draws * (successes / pool)
    half_width = 9 * sqrt(mean) + 20
    lower = greatest(lit(0), draws + successes - pool, floor(mean - half_width))
    upper = least(draws, successes, ceil(mean + half_width))

    def build_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def build_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def step(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = build_candidate(acc["log_weight"] - log(-log(uniform)), outcome)
        ratio = (successes - outcome) / (outcome + 1)
        ratio *= (draws - outcome) / (pool - successes - draws + outcome + 1)
        return build_state(
            acc["log_weight"] + log(ratio), greatest(acc["best"], candidate)
        )

    initial_state = build_state(lit(0.0), build_candidate(lit(float("-inf")), lower))
    return aggregate(sequence(lower, upper), initial_state, step)["best"]["outcome"]

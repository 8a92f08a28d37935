"""Test that a data mix meets its source targets and that shard quotas are hypergeometric."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql.functions import col, lit

from tapehouse.llm import mixing
from tests.building import frame, records, to_sorted_tuples
from tests.llm.building import (
    DOCUMENTS_DDL,
    get_executed_plan,
    keeps_clashing_columns,
    with_conflicting_columns,
)


def compute_expected_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        for source in capped or remaining:
            targets[source] = min(scale * weights[source], max_epochs * sizes[source])
        remaining -= set(targets)
    return targets


def test_mix_meets_capped_targets_and_is_deterministic(spark, either_plan):
    rng = random.Random(0)
    sources = rng.choices(["Z", "a", "b", "é", None], [2, 20, 60, 8, 10], k=600)
    rows = [
        (doc_id, "w\t" * rng.randint(0, 30), None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs = frame(spark, DOCUMENTS_DDL, rows)
    options = {"budget": 1.5, "block_words": 40, "shard_blocks": 30}
    mix = mixing.plan_mix(docs, [5, 2, 1], **options)

    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    weights = {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert dict(to_sorted_tuples(mix.documents, "source", "target")) == pytest.approx(
        targets
    )

    draws = to_sorted_tuples(mix.draws)
    sampled_words = Counter()
    positions = defaultdict(list)
    for _, source, size, _, shard, position in draws:
        sampled_words[source] += size
        positions[shard].append(position)
    assert all(
        abs(sampled_words[source] - target) <= 15 for source, target in targets.items()
    )
    assert set(Counter(draw[0] for draw in draws).values()) == {1, 2}
    assert sorted(positions) == list(range(math.ceil(sum(targets.values()) / 1200)))
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert (
        to_sorted_tuples(
            mixing.plan_mix(docs.repartition(3), [5, 2, 1], **options).draws
        )
        == draws
    )
    forbidden_operators = "Python|Arrow|Cartesian|BroadcastHashJoin.* block#"
    assert not re.search(forbidden_operators, get_executed_plan(mix.draws))


def test_split_quotas_assigns_each_block_once_to_balanced_well_mixed_shards(spark):
    block_counts = {0: 20_000, 1: 9_000, 2: 1_001, 3: 0}
    sources = frame(spark, "number int, blocks bigint", list(block_counts.items()))
    quotas = mixing.split_quotas(sources, total=30_001, shards=300, seed=1)
    offsets = Counter()
    shard_sizes = Counter()
    first_source_quotas = []
    for source_id, first_block, quota, shard in to_sorted_tuples(
        quotas, "number", "first", "quota", "shard"
    ):
        assert first_block == offsets[source_id]
        offsets[source_id] += quota
        shard_sizes[shard] += quota
        first_source_quotas += [quota] * (source_id == 0)
    assert offsets == Counter(block_counts)
    assert sorted(shard_sizes.values()) == [100] * 299 + [101]
    assert pvariance(first_source_quotas) == pytest.approx(100 * 2 / 9, rel=0.25)


def test_draws_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(value).cast("long") for value in (12, 8, 6))
    outcomes = spark.range(40_000).select(
        mixing.hypergeometric(population, successes, draws, col("id"))
    )
    frequencies = {
        k: count / 40_000
        for k, count in outcomes.toDF("k").groupBy("k").count().collect()
    }
    expected_pmf = {
        k: math.comb(8, k) * math.comb(4, 6 - k) / math.comb(12, 6) for k in range(2, 7)
    }
    assert frequencies == pytest.approx(expected_pmf, abs=0.008)


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, "twice in the input", None, "a"),
        (1, "twice in the input", None, "a"),
        (None, "no id", None, None),
        (2, None, None, "a"),
        (3, " ", None, "a"),
        (4, "long " * 100_000, None, "a"),
        (5, "a source without weight", None, "b"),
    ]
    docs = with_conflicting_columns(frame(spark, DOCUMENTS_DDL, rows), "shard")
    mixed = records(mixing.plan_mix(docs, {"a": 3, None: 1}, budget=9).apply(docs))
    assert Counter(row["doc_id"] for row in mixed) == {1: 4, None: 2, 4: 2}
    sort_keys = [(row["shard"], row["position"]) for row in mixed]
    assert sort_keys == sorted(sort_keys)
    assert all(map(keeps_clashing_columns, mixed))

"""Test skew-resistant primitives against pure-Python results and check balance on hot keys."""

import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lag, lit, spark_partition_id

from tapehouse import files
from tapehouse.scale import joins, ranks, scratch, sizing
from tapehouse.scale.components import connected_components
from tapehouse.scale.concurrency import run_concurrently
from tapehouse.scale.ordered import OrderedGroups, RunningAggregate, WindowFrame
from tapehouse.scale.recurrence import with_decayed_sums
from tests.building import index_by_key, day, frame, records, settings, to_sorted_tuples

ROWS_DDL = "key string, turn bigint, value bigint"


@pytest.fixture(scope="module")
def clustered_rows() -> list[tuple]:
    """Return skewed groups with clustered sort keys, extreme outliers and runs of nulls."""
    rng = random.Random(1)
    sort_keys = {
        "one": [5],
        "few": range(7),
        "hot": [*range(150), *(2**n for n in range(8, 50))],
    }
    return [
        (
            key,
            sort_key,
            None if 40 < sort_key < 90 else rng.choice([None, *range(-9, 9)]),
        )
        for key in sorted(sort_keys)
        for sort_key in sort_keys[key]
    ]


def iter_rows_with_group(rows):
    for key, group_rows in groupby(rows, lambda row: row[0]):
        sort_keys, values = zip(*(row[1:] for row in group_rows))
        for idx, sort_key in enumerate(sort_keys):
            yield key, sort_key, idx, values


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_running_aggregates_match_python_reference(spark, either_plan, clustered_rows):
    value = col("value")
    aggs = {
        "place": RunningAggregate.position(),
        "size": RunningAggregate.size(),
        "previous": RunningAggregate.previous(value),
        "following": RunningAggregate.next(value),
        "total": RunningAggregate.total(value, WindowFrame.THROUGH),
        "peak": RunningAggregate.greatest(value, WindowFrame.BEFORE),
        "floor": RunningAggregate.least(value, WindowFrame.AFTER),
        "lowest": RunningAggregate.least(value, WindowFrame.WHOLE),
    }
    expected = []
    for key, sort_key, idx, values in iter_rows_with_group(clustered_rows):
        before = drop_nulls(values[:idx])
        after = drop_nulls(values[idx + 1 :])
        nearest = (before or [None])[-1], (after or [None])[0]
        extremes = max(before, default=None), min(after, default=None)
        total = sum(drop_nulls(values[: idx + 1]))
        group_min = min(drop_nulls(values), default=None)
        expected.append(
            (key, sort_key, idx, len(values), *nearest, total, *extremes, group_min)
        )
    ordered = OrderedGroups.of(
        frame(spark, ROWS_DDL, clustered_rows), ["key"], ["turn"]
    )
    assert (
        to_sorted_tuples(ordered.annotate(**aggs).rows, "key", "turn", *aggs)
        == expected
    )


def test_trailing_windows_span_block_boundaries(spark, large_plans, clustered_rows):
    ordered = OrderedGroups.of(
        frame(spark, ROWS_DDL, clustered_rows), ["key"], ["turn"]
    )
    assert len(ordered.blocks) > 1
    lagged = ordered.trailing(
        9, lambda df, w: df.withColumn("old", lag("value", 9).over(w))
    )
    assert to_sorted_tuples(lagged.rows, "key", "turn", "old") == [
        (key, sort_key, values[idx - 9] if idx >= 9 else None)
        for key, sort_key, idx, values in iter_rows_with_group(clustered_rows)
    ]


def test_hot_key_with_tied_timestamps_is_split_and_stays_ordered(spark):
    # A few rows of the hot key have a different timestamp, too few for the size estimate to detect.
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) as key",
        "case id when 150000 then 1 when 3 then 9 else 5 end as instant",
        "id",
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        sizing.BLOCK_ROWS_SETTING: "20000",
    }
    with settings(spark, conf):
        ordered = OrderedGroups.of(df, ["key"], ["instant", "id"])
        max_rows = (
            ordered.frame.groupBy(*ordered.partition)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        hot_key_df = ordered.annotate(place=RunningAggregate.position()).rows.filter(
            "key = -1"
        )
        ordered_ids = [row[1] for row in to_sorted_tuples(hot_key_df, "place", "id")]
    assert max_rows <= 20_000
    assert ordered_ids == [
        150_000,
        *(n for n in range(0, 300_000, 3) if n not in (3, 150_000)),
        3,
    ]


def test_identical_rows_get_consecutive_positions(spark, large_plans):
    ordered = OrderedGroups.of(
        frame(spark, ROWS_DDL, [("a", 1, 1)] * 50), ["key"], ["turn"]
    )
    positions = to_sorted_tuples(
        ordered.annotate(place=RunningAggregate.position()).rows, "place"
    )
    assert positions == [(idx,) for idx in range(50)]


@pytest.mark.parametrize("history", [5, 90])
def test_as_of_join(spark, either_plan, history):
    rng = random.Random(2)
    hot_versions = {
        ("hot", day(rng.randrange(60)), rng.choice("xyz")) for _ in range(history)
    }
    versions = [*sorted(hot_versions), ("cold", day(30), "x")]
    keys = ["hot", "hot", "cold", "?"]
    times = [None, None, day(-1), *map(day, range(0, 60, 7))]
    probes = [
        (probe_id, rng.choice(keys), rng.choice(times)) for probe_id in range(400)
    ]
    joined_df = joins.as_of_join(
        frame(spark, "id bigint, key string, at timestamp_ntz", probes),
        frame(spark, "key string, since timestamp_ntz, label string", versions),
        ["key"],
        at="at",
        since="since",
        into="found",
        spread_by="id",
        prefer=[col("label")],
    )
    by_id = index_by_key(joined_df, "id")
    assert len(by_id) == len(probes)
    for probe_id, key, at in probes:
        candidates = [
            row for row in versions if row[0] == key and (at is None or row[1] <= at)
        ]
        latest = max(candidates, key=lambda row: row[1], default=None)
        assert by_id[probe_id]["found"] == (
            latest and {"since": latest[1], "label": latest[2]}
        )


def test_salted_lookup_join_distributes_hot_key_across_partitions(spark, large_plans):
    df = spark.range(3_000).selectExpr("id", "if(id % 2 = 0, 0, id) as key")
    lookup_df = spark.range(2_000).selectExpr("id as key", "-id as answer")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_lookup_join(df, lookup_df, ["key"], "id")
        rows = records(joined_df.withColumn("task", spark_partition_id()))
    assert sorted(row["id"] for row in rows) == list(range(3_000))
    assert all(
        row["answer"] == (-row["key"] if row["key"] < 2_000 else None) for row in rows
    )
    assert len({row["task"] for row in rows if row["key"] == 0}) == 8


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_prefilter_uses_bloom_filter_for_many_or_long_keys(spark, large_plans):
    bloom_df = joins.prefilter_by_keys(
        spark.range(20_000), spark.range(5, 10_005), ["id"]
    )
    assert (
        bloom_df.filter("id between 5 and 10004").count() == 10_000
        and bloom_df.count() < 10_050
    )
    assert "bit_or" in get_optimized_plan(bloom_df)
    exact_df = joins.prefilter_by_keys(spark.range(10), spark.range(5, 100), ["id"])
    assert exact_df.count() == 5 and "bit_or" not in get_optimized_plan(exact_df)
    long_keys = spark.range(100).selectExpr(
        "repeat(cast(id as string), 1000000) as key"
    )
    assert "bit_or" in get_optimized_plan(
        joins.prefilter_by_keys(long_keys, long_keys, ["key"])
    )


def test_highly_compressed_duplicates_are_not_broadcast(spark):
    dupes_df = scratch.materialize(spark.range(3_000_000).selectExpr("7L as id"))
    df = spark.range(2_000_000)
    assert sizing.is_small(dupes_df) and not sizing.fits_broadcast(dupes_df)
    result_df = joins.prefilter_by_keys(df, dupes_df, ["id"])
    assert to_sorted_tuples(result_df) == [
        (7,)
    ] and "Aggregate [id" in get_optimized_plan(result_df)
    assert "broadcast" not in get_optimized_plan(
        joins.salted_lookup_join(df, dupes_df, ["id"], "id")
    )


def test_head_above_pushdown_limit_prunes_later_blocks_before_shuffle(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 100 = 0, 'few', 'hot') as key", "-id as turn"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        sizing.BLOCK_ROWS_SETTING: "1000",
    }
    with settings(spark, conf):
        head_df = ranks.head(df, ["key"], "turn", 1500)
        assert "_last" in get_optimized_plan(head_df)
        assert to_sorted_tuples(head_df) == to_sorted_tuples(
            ranks.top_k_per_key(df, ["key"], ["turn"], 1500)
        )


def test_position_range_join(spark, either_plan):
    spans = [(0, 0), (5, 4), (0, -1), (127, 128), (100, 900), *[(250, 260)] * 20]
    ddl = "id bigint, key int, first_idx bigint, last_idx bigint"
    ranges_df = frame(
        spark, ddl, [(range_id, 1, *span) for range_id, span in enumerate(spans)]
    )
    df = spark.range(600).selectExpr("cast(id % 2 as int) as key", "id div 2 as idx")
    assert to_sorted_tuples(
        joins.position_range_join(ranges_df, df, ["key"], "id"), "id", "idx"
    ) == [
        (range_id, idx)
        for range_id, (first, last) in enumerate(spans)
        for idx in range(first, min(last, 299) + 1)
    ]


def test_position_range_join_distributes_hot_page_across_partitions(spark):
    ranges_df = spark.range(20_000).selectExpr(
        "id", "0 as key", "0L as first_idx", "99L as last_idx"
    )
    df = spark.range(2_000_000).selectExpr(
        "cast(id % 2 as int) as key", "id div 2 as idx"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = joins.position_range_join(ranges_df, df, ["key"], "id")
        rows_per_task = dict(
            to_sorted_tuples(
                joined_df.groupBy(spark_partition_id().alias("task")).count()
            )
        )
    assert sum(rows_per_task.values()) == 2_000_000
    assert max(rows_per_task.values()) < 2_000_000 / 3


def test_order_statistics_with_ties_and_a_heavy_tail(spark, either_plan):
    rng = random.Random(4)
    samples = {
        "tail": [rng.random() for _ in range(100)] + [1e9],
        "ties": [0.0] * 80 + [rng.gauss(0, 1) for _ in range(41)],
        "same": [2.0] * 30,
        "one": [7.0],
    }
    df = frame(
        spark, "key string, x double", [(k, x) for k, xs in samples.items() for x in xs]
    )
    stats_df = ranks.order_statistics(
        df,
        ["key"],
        "x",
        low=lambda n: lit(1),
        mid=lambda n: ceil(n / 2),
        high=lambda n: n,
    )
    assert to_sorted_tuples(stats_df) == sorted(
        (key, min(xs), sorted(xs)[(len(xs) - 1) // 2], max(xs))
        for key, xs in samples.items()
    )


def test_global_index_orders_by_string_column(spark, either_plan):
    names = sorted(f"name-{number}" for number in range(200))
    df = frame(spark, "name string", [(name,) for name in reversed(names)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = ranks.with_global_index(df, ["name"], "place")
    assert to_sorted_tuples(indexed_df, "place", "name") == list(enumerate(names))


def test_decayed_sums_propagate_large_values_across_chunks(spark):
    rng = random.Random(6)
    values = [1e150] + [rng.uniform(0, 1) for _ in range(4_000)]
    values[3_090] = 1e300
    df = frame(
        spark,
        "key int, place bigint, x double",
        [(0, *row) for row in enumerate(values)],
    )
    decays = {"none": 0.0, "fast": 0.1, "slow": 0.9}
    sums_by_position = index_by_key(
        with_decayed_sums(df, ["key"], "place", "x", decays), "place"
    )
    assert len(sums_by_position) == len(values)
    for name, decay in decays.items():
        expected_sum = 0.0
        for idx, value in enumerate(values):
            expected_sum = value + decay * expected_sum
            assert sums_by_position[idx][name] == pytest.approx(expected_sum, rel=1e-10)


def test_connected_components_of_long_chain_and_star(spark, either_plan):
    chain = random.Random(8).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (900, 900),
    ]
    roots = connected_components(frame(spark, "a bigint, b bigint", edges * 2))
    assert to_sorted_tuples(roots) == [(n, 0) for n in range(1, 100)] + [
        (n, 450) for n in range(451, 550)
    ]


def test_materialize_uses_checkpoint_dir_and_only_short_lived_stages_are_deleted(spark):
    def get_stage_dir(df):
        return os.path.dirname(df.inputFiles()[0])

    retained_dir = get_stage_dir(scratch.materialize(spark.range(3)))
    with scratch.short_lived_stages(spark):
        [temp_dir] = run_concurrently(
            spark, lambda: get_stage_dir(scratch.materialize(spark.range(3)))
        )
        assert files.exists(spark, temp_dir)
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in retained_dir
    assert files.exists(spark, retained_dir)
    assert not files.exists(spark, temp_dir)

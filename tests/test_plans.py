"""Test the scan and shuffle behavior of the query plans used for large tables."""

import re
from collections import Counter

import pytest

from tapehouse.operators import requests, rolling, series, signals
from tapehouse.scale import scratch
from tapehouse.schemas import OBSERVATIONS, POINT_FEED, SERIES_REQUESTS
from tapehouse.sources.tables import read_table
from tapehouse.streaming.views import RiskSignals
from tests.building import closes, day, frame, settings, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("large_plans")


def get_formatted_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


@pytest.fixture
def observations(spark, odd_dir):
    return read_table(spark, odd_dir, OBSERVATIONS)


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the query plans of the DataFrames materialized during the test."""
    plans = []
    original_materialize = scratch.materialize

    def record_plan_and_materialize(df):
        plans.append(get_formatted_plan(df))
        return original_materialize(df)

    for module in (scratch, requests):
        monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    return plans


def test_series_head_applies_limit_before_shuffle(observations):
    plan = get_formatted_plan(series.series_head(observations))
    assert "WindowGroupLimit" in plan and "500, Partial" in plan


def test_range_requests_compute_positions_without_reading_indicators(
    spark, odd_dir, observations, staged_plans
):
    requests_df = read_table(spark, odd_dir, SERIES_REQUESTS).dropna(subset="start_ts")
    responses_df = requests.answer_point_requests(requests_df, observations)
    assert any("Window" in plan for plan in staged_plans)
    assert not any("indicators" in plan for plan in staged_plans)
    assert "Window" not in get_formatted_plan(
        responses_df
    ) and "GreaterThanOrEqual(ts,2026" in get_formatted_plan(responses_df)


def test_moving_averages_scan_observations_once(observations, staged_plans):
    staged_plans.append(get_formatted_plan(rolling.moving_averages(observations)))
    assert len(re.findall("ReadSchema: .*indicators", "".join(staged_plans))) == 1


@pytest.mark.parametrize(("growth", "partitions"), [(2, "8"), (6, "8"), (6, "200")])
def test_rows_per_sort_task_stay_bounded_as_table_grows(
    spark, request, growth, partitions
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    request.addfinalizer(
        lambda: spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    )
    num_assets = growth * spark.sparkContext.defaultParallelism
    observations_df = closes(
        spark, **{f"asset{n}": range(100) for n in range(num_assets)}
    )
    conf = {
        "spark.tapehouse.sortRows": "100",
        "spark.sql.shuffle.partitions": partitions,
    }
    with settings(spark, conf):
        positions_df = series.series_positions(observations_df).selectExpr(
            "spark_partition_id() as task", "idx"
        )
        rows_per_task, rows_per_position = map(
            Counter, zip(*to_sorted_tuples(positions_df))
        )
    assert rows_per_position == dict.fromkeys(range(100), num_assets)
    assert max(rows_per_task.values()) < 200


@pytest.mark.parametrize(("block_rows", "shuffles"), [(1000, 1), (50, 1), (4, 2)])
def test_scorecard_sizes_sort_partitions_by_row_count(spark, block_rows, shuffles):
    observations_df = closes(spark, long=range(1, 201), short=[3, 1, 2, 5])
    expected = to_sorted_tuples(signals.scorecard(observations_df))
    conf = {
        "spark.tapehouse.sortRows": "12",
        "spark.tapehouse.blockRows": str(block_rows),
    }
    with settings(spark, conf):
        scorecard_df = signals.scorecard(observations_df)
        assert (
            get_formatted_plan(scorecard_df).count(", 17), REPARTITION_BY_NUM")
            == shuffles
        )
        assert to_sorted_tuples(scorecard_df) == [
            pytest.approx(row) for row in expected
        ]


def test_tick_batch_recomputes_only_affected_series_and_month(spark, tmp_path):
    job = RiskSignals(closes(spark, a=range(1, 70), b=range(1, 70)), str(tmp_path))
    ticks = [
        (n, day(200), "a", "feed", day(40 + n / 1000), '{"close":5}')
        for n in range(1, 500)
    ]
    job.initialize()
    job.process(job.prepare(frame(spark, POINT_FEED.ddl, ticks)), 1)
    recomputed_df = job.months.log.revisions().filter("revision = 1")
    assert to_sorted_tuples(recomputed_df, "asset_id", "month") == [
        ("a", day(31).date())
    ]

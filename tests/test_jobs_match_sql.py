"""Compare each exact-result job with its reference SQL query on three exports.

The edge-case ("odd") export uses the large-table plans, so its skewed groups are actually split.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tapehouse.plans.index import JOBS
from tests.building import LARGE_INPUT_CONF
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    job: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}


@pytest.fixture(scope="module")
def results(
    request, spark, sample_dir, odd_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected jobs concurrently, ahead of their tests, to keep all cores busy."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (large_input_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def run_job(job, export: str) -> tuple[pa.Table, str]:
        result_df = job(*inputs[export])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (p["job"], p["export"]): pool.submit(run_job, p["job"], p["export"])
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in SQL_BY_JOB if SQL_BY_JOB[job]])
@pytest.mark.parametrize("export", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(request, results, job, export):
    expected = run_sql(request.getfixturevalue(f"{export}_dir"), SQL_BY_JOB[job])
    assert (expected.num_rows == 0) == (export == "empty")
    actual, plan = results[job, export].result()
    assert_same_rows(actual, expected)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("job", [job for job in SQL_BY_JOB if not SQL_BY_JOB[job]])
@pytest.mark.parametrize("export", ["empty"])
def test_job_without_reference_sql_accepts_empty_tables(results, job, export):
    actual, _ = results[job, export].result()
    assert actual.num_rows == 0

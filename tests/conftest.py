"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tapehouse import session
from tapehouse.sources.warehouse import Warehouse
from tests import odd_export
from tests.building import LARGE_INPUT_CONF, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    local_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = session.start(settings=local_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("large_plans")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample export with about 17,000 points."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample exports")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case export with ties, duplicates, zeros, nulls and malformed input."""
    return odd_export.write(
        tmp_path_factory.mktemp("odd"), odd_export.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export whose tables are all empty."""
    return odd_export.write(tmp_path_factory.mktemp("empty"), {})

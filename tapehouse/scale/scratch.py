"""Intermediate tables materialized in the cluster's shared checkpoint directory.

These tables are stored outside the executors, so downstream work tolerates executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tapehouse import files
from tapehouse.scale.sizing import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapehouse-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by Spark application."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/tapehouse-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    _staged_paths.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging directories that `materialize` created in this context.

    Directories created outside such a context are kept, since a lazy result may still read them.
    """
    created_paths: list[str] = []
    token = _staged_paths.set(created_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in created_paths:
            files.remove_directory(spark, path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with short_lived_stages(spark):
        return outer_context.run(materialize, build())


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for multiple consumers, unless recomputing them is cheaper."""
    return rows if is_small(rows) else materialize(rows)

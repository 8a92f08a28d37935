"""Test the corpus jobs against their reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapehouse.llm import jobs, jobs_sql
from tapehouse.llm.__main__ import main
from tapehouse.llm.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("job", [jobs.embedding_duplicates, jobs.near_duplicate_groups])
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected = run_sql(sample_dir, getattr(jobs_sql, job.__name__.upper()))
    assert_same_rows(job(spark, sample_dir).toArrow(), expected)


def test_every_job_accepts_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), tmp_path / name
        )
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda job: job(spark.newSession(), str(tmp_path)), JOBS.values()
        )
        assert list(pool.map(lambda df: df.collect(), results)) == [[]] * 10


def test_cli_writes_license_scan_results_for_sample(spark, sample_dir, tmp_path):
    main(["license_scan", sample_dir, f"{tmp_path}/found"])
    licensed_docs = (
        spark.read.parquet(f"{tmp_path}/found").filter("dice = 1").select("doc_id")
    )
    reference_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licen[cs]e|rights')"
    assert_same_rows(licensed_docs.toArrow(), run_sql(sample_dir, reference_sql))

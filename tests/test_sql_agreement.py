"""Check that every batch job with reference SQL matches that SQL on sample and edge-case data."""

import pytest

from riskweave.cli import get_batch_jobs
from riskweave.sources.sql import load_reference_sql
from tests.comparison import assert_same_rows, run_sql

JOBS = {name: job for name, job in get_batch_jobs().items() if load_reference_sql(job)}


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, odd_dir, start_cases):
    def run_job_and_reference_sql(name, tables):
        data_dir = {"sample": sample_dir, "odd": odd_dir}[tables]
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            load_reference_sql(JOBS[name]), data_dir
        )

    return start_cases(test_job_agrees_with_its_sql, run_job_and_reference_sql)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_agrees_with_its_sql(outcomes, name, tables):
    actual, expected = outcomes[frozenset({name, tables})].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from riskweave.session import build_session
from riskweave.sources.tables import read_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("riskweave tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset of 10,000 transactions and their event feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to small edge-case tables containing ties, duplicates, boundary values and malformed rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def start_cases(request):
    """Provide a helper that submits a function to a thread pool for each selected test case and returns the futures.

    Jobs on small tables spend most of their time in query planning, so running them concurrently makes the suite
    several times faster.
    """

    def submit_cases(test, function):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test
        ]
        return {
            frozenset(case.values()): pool.submit(function, **case) for case in cases
        }

    pool = ThreadPoolExecutor(max_workers=6)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)

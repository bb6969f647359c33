from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import Result, collect_result, write_dirty_tables
from warchest.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "warchest-tests",
        local_cores=min(8, os.cpu_count()),
        settings={
            "spark.driver.memory": "6g",
            # For hundreds of short queries, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_tables(sample_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the sample tables with extra nulls, duplicates, conflicting keys and hot keys."""
    return write_dirty_tables(Path(sample_tables), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def finished_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, rough_tables: str
) -> dict[Callable, Future]:
    """Run the jobs for this module's ``result`` tests concurrently, since a single job leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: collect_result(job(spark, rough_tables)), job)
            for job in jobs
        }


@pytest.fixture
def result(finished_jobs: dict[Callable, Future], job: Callable) -> Result:
    """Return the columns and rows produced by the test's ``job`` on the dirty tables."""
    return finished_jobs[job].result()


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")

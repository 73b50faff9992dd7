"""Shared fixtures that provide one Spark session and one data directory per test run."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sandtable.session import build_session
from sandtable.sources.schemas import SCHEMAS
from tests.support import awkward, tangled
from tests.support.tables import load_tables, write_tables

# Small inputs would otherwise fit in one partition and one Arrow batch, with every join planned
# as a broadcast join, which hides partitioning bugs.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}
# The tests run thousands of short jobs, and Hadoop starts a process for each local file it writes.
FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=vfork",
]


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the folder of TEST_DATA_DIR to test on"
    )


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with a half-hour offset and DST, to expose UTC assumptions."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            **LARGE_DATA_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(samples, pytestconfig) -> dict[str, list[dict]]:
    """Return the sample tables with edge-case and random rows added, in shuffled order."""
    rows_by_table = load_tables(samples / pytestconfig.getoption("--tables"))
    edge_cases = awkward.build_edge_case_tables()
    random_tables = tangled.build_random_tables()
    for name in SCHEMAS:
        rows_by_table[name] += edge_cases[name] + random_tables[name]
        random.Random(1).shuffle(rows_by_table[name])
    return rows_by_table


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    """Write ``tables`` to a temporary directory, two files per table, and return its path."""
    path = tmp_path_factory.mktemp("data")
    for part in (0, 1):
        write_tables(path, **{name: rows[part::2] for name, rows in tables.items()})
    return str(path)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the ``job`` of each selected test in the module concurrently; yield futures by job."""
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    jobs = [item.callspec.params["job"] for item in tests]
    yield {
        job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return a job output directory whose name needs escaping in a URI."""
    return str(tmp_path / "out put")

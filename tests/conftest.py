"""Shared fixtures for the Spark session and input data folders."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from crawlsieve.scaling import limits
from crawlsieve.session import build_session, temporary_settings
from tests.support.awkward import write_edge_case_tables
from tests.support.build import write_tables

# Low thresholds force small tables to use the salted, sliced and shuffled plans of large ones.
LARGE_DATA_PLANS = {
    limits.BROADCAST_BYTES_CONF: "0",
    limits.GROUP_ROWS_CONF: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Lets the many short sessions and streams share Python workers and compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST and a half-hour offset to expose any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables, which contain about 6,000 captures."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to small edge-case tables with many ties, nulls, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def table_dirs(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture
def large_data_plans(spark):
    with temporary_settings(spark, LARGE_DATA_PLANS):
        yield


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request):
    """Run the test once with small-data plans and once with large-data plans."""
    if request.param == "large-data plans":
        request.getfixturevalue("large_data_plans")


@pytest.fixture(scope="module")
def started_queries(request, spark, table_dirs):
    """Run the module's queries concurrently, since one small query leaves most cores idle."""

    def run_query(query, dataset):
        session = spark.newSession()
        with temporary_settings(
            session, LARGE_DATA_PLANS if dataset == "awkward" else {}
        ):
            return query(session, table_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        test.nodeid: pool.submit(
            run_query, test.callspec.params["query"], test.callspec.params["tables"]
        )
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """What the test's ``query`` gave on its ``tables``. Awkward tables get the large-data plans."""
    return started_queries[request.node.nodeid].result()

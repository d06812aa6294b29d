"""Shared fixtures for Spark sessions, datasets and query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from platewise import build_session
from platewise.plans.catalog import discover_queries
from platewise.scaling.ordered import HOT_GROUP_SETTING
from tests.support import awkward, worked
from tests.support.compare import QueryResult


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # No test runs long enough to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    # Retry a failed task once to mimic cluster behavior.
    session = build_session("local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a non-UTC session where five rows make a hot key and price tables exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


class DataDirs(dict):
    """Maps dataset names to directories. Skips tests that need an external dataset if ``TEST_DATA_DIR`` is unset."""

    def __missing__(self, name):
        pytest.skip(f"TEST_DATA_DIR is not set, so there is no {name} data set.")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    root = os.environ.get("TEST_DATA_DIR")
    return DataDirs(
        (
            {"small": str(Path(root, "sf0.001")), "medium": str(Path(root, "sf0.01"))}
            if root
            else {}
        ),
        awkward=awkward.write_tables(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        worked=awkward.write_tables(tmp_path_factory.mktemp("worked"), worked.TABLES),
        untidy=awkward.write_tables(
            tmp_path_factory.mktemp("untidy"), worked.DIRTY_TABLES
        ),
        empty=awkward.write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, spark, strained, data_dirs):
    """Submit the queries the selected tests need. They run concurrently because they are mostly idle on small data."""
    queries = discover_queries()

    def run_query(name, dataset):
        session = strained if dataset == "awkward" else spark
        return QueryResult(
            name,
            queries[name](session, data_dirs[dataset]).toArrow(),
            data_dirs[dataset],
        )

    cases = [
        item.callspec.params["outcome"]
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(cases)
        if case[1] in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_queries, data_dirs):
    """Return the result for the query and dataset specified by ``running``."""
    assert data_dirs[request.param[1]]
    return started_queries[request.param].result()

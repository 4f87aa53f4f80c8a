"""Fixtures for a shared Spark session and cached query results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.support import connect
from tunelake.queries.index import QUERIES
from tunelake.queries.sql import load_statement
from tunelake.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that queries are run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig):
    return os.path.join(data_root, pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def start_query(spark, data_dir):
    """Submit each query once to a thread pool; small jobs leave most cores idle when run sequentially."""
    pool = ThreadPoolExecutor(5)
    yield cache(
        lambda name: pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def result(start_query):
    """Return a function that waits for a named query and returns its rows."""
    return lambda name: start_query(name).result().to_pylist()


@pytest.fixture(scope="session", autouse=True)
def head_start(request):
    """Prefetch the queries named by each selected test's `query` parameter or its module's `QUERIES_USED`."""
    for item in request.session.items:
        query_param = getattr(item, "callspec", None) and item.callspec.params.get(
            "query"
        )
        for name in (
            [query_param] if query_param else getattr(item.module, "QUERIES_USED", ())
        ):
            request.getfixturevalue("start_query")(name)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="session")
def stated(duck):
    """Return a cached function that runs a named SQL statement in DuckDB and returns its rows."""
    return cache(
        lambda name: duck.sql(load_statement(name)).to_arrow_table().to_pylist()
    )

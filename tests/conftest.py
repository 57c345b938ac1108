import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotemill.session import SKEW_THRESHOLD_SETTING
from tests.odd_market import odd_market
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a low skew threshold, so even small groups count as skewed.

    Its time zone is far from UTC, since no result may depend on the session time zone.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config(SKEW_THRESHOLD_SETTING, "500")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to ten days of synthetic market data, including dirty records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_market())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Yield a function that submits ``fn(*params)`` to a pool for each selected case in the module.

    Small Spark jobs mostly wait on query planning, so concurrency speeds up the suite severalfold.
    """
    cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield lambda fn: {case: pool.submit(fn, *case) for case in cases}
    pool.shutdown(cancel_futures=True)

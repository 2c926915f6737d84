import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import graphs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pairscore-tests")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The cost tests read stage metrics, and Spark retains only 1,000 stages by default.
        .config("spark.ui.retainedStages", "100000")
        # On tiny tables, query planning and code generation dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        # Use a large UTC offset to expose results that incorrectly depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Tokyo")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables use the same join strategies as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def run_together(spark):
    """Return a function that runs queries concurrently on a data directory and maps each to its completed future."""

    def run_queries(queries, data_dir):
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(
                    lambda query: query(spark, data_dir).toArrow(), query
                )
                for query in queries
            }

    return run_queries


@pytest.fixture(scope="module")
def results_by_test():
    return {}


@pytest.fixture
def result_on(request, query, run_together, results_by_test):
    """Return a function that gets the result of the test's ``query`` on a data directory.

    The first parametrized case runs the queries for all selected cases and caches the results.
    """

    def get_result(data_dir):
        if request.function not in results_by_test:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            results_by_test[request.function] = run_together(
                [case.callspec.params["query"] for case in cases], data_dir
            )
        return results_by_test[request.function][query].result()

    return get_result


@pytest.fixture(scope="session")
def small_graph():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_graph():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_graph(tmp_path_factory):
    return graphs.write_tables(
        tmp_path_factory.mktemp("awkward"), graphs.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_graph(tmp_path_factory):
    return graphs.write_tables(tmp_path_factory.mktemp("empty"), {})

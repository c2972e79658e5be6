import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from revisit import settings
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse
from tests import tables
from tests.runs import TIGHT_LIMITS, Run

# Tune the JVM for the many small query plans that the tests compile.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["usual", "tight"])
def any_limits(request, spark):
    """Run a test with default limits, and with low limits that force the large-table code paths."""
    with settings.overridden(spark, TIGHT_LIMITS if request.param == "tight" else {}):
        yield


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map each test warehouse name to its directory."""
    generated_dirs = {
        factory.__name__: tables.write_warehouse(
            tmp_path_factory.mktemp(factory.__name__), factory()
        )
        for factory in (
            tables.awkward,
            tables.learnable,
            tables.empty,
            tables.one_label,
        )
    }
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return generated_dirs | {
        "sample": str(data_dir / "sf0.001"),
        "larger": str(data_dir / "sf0.01"),
    }


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, folders):
    """Start the selected tests' query runs concurrently, since each is mostly query planning."""
    param_sets = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    cases = dict.fromkeys(params["run"] for params in param_sets if "run" in params)
    with ThreadPoolExecutor(min(5, os.cpu_count())) as pool:
        yield {
            case: pool.submit(case.run, spark.newSession(), folders[case.warehouse])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    """Wait for and return this test's query run. See ``tests.runs.parametrize_runs``."""
    return started_runs[request.param].result()


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from feature rows, with all users eligible."""

    def make_warehouse(features: list[dict]) -> Warehouse:
        folder = tmp_path_factory.mktemp("warehouse")
        return Warehouse(spark, tables.write_warehouse(folder, tables.plain(features)))

    return make_warehouse


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))

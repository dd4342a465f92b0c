"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cargolink import session_builder
from tests.builders import write_inputs
from tests.observation import instrument_write, get_physical_plan, recorded_writes
from tests.tangled import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone with DST, which must not affect any result."""
    session = (
        session_builder("cargolink-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "8g")
        # The tests run thousands of tiny jobs, so the optimising JIT compiler only adds overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.ui.retainedExecutions", "50")
        # Some tests inspect their own tasks, so background jobs must not evict that history.
        .config("spark.ui.retainedJobs", "4000")
        .config("spark.ui.retainedStages", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled_folder(tmp_path_factory) -> str:
    """Write small input tables with many ties, duplicates and nulls, and return their directory."""
    return write_inputs(
        tmp_path_factory.mktemp("tangled"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def observed_writer():
    """Patch the Parquet writer so ``recorded_writes`` captures all scratch and output writes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", instrument_write(DataFrameWriter.parquet)
        )
        yield


@pytest.fixture(scope="session", autouse=True)
def background_results(request, spark, tangled_folder, observed_writer):
    """Map the ``query`` of each test marked ``background`` to a future of its rows and plans.

    Queries read ``tangled_folder`` unless the marker names a dataset under ``TEST_DATA_DIR``.
    A query on tiny tables leaves most cores idle, so these run concurrently with the other tests.
    """

    def run_query(query, *path_parts):
        input_dir = (
            Path(os.environ["TEST_DATA_DIR"], *path_parts)
            if path_parts
            else tangled_folder
        )
        with recorded_writes() as writes:
            result = query(spark, str(input_dir))
        return result.toArrow(), "".join(
            [*(write.plan for write in writes), get_physical_plan(result)]
        )

    query_paths = {
        item.callspec.params["query"]: item.get_closest_marker("background").args
        for item in filter(_is_background_test, request.session.items)
    }
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        query: pool.submit(run_query, query, *parts)
        for query, parts in query_paths.items()
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    """Move tests that wait for a background result to the end of the run."""
    items.sort(key=_is_background_test)


def _is_background_test(item) -> bool:
    return item.get_closest_marker("background") is not None

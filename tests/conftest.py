import contextlib
import os
from pathlib import Path

import pytest

from factorloom.session import start_session
from factorloom.settings import HOT_KEY_ROWS, SHARD_VECTORS, overridden
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession whose workers start in an empty directory, so they cannot import the library."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny stages, so startup time matters more than throughput.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        return start_session("factorloom-tests", "local[*]", options)


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the given tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Dataset large enough to evaluate model quality. Set TEST_SCALE to change the scale factor."""
    return get_test_data_dir(os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def large_scale(spark):
    """Force large-scale code paths on small tables: shuffle joins, hot keys and multiple shards."""
    with (
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        overridden(spark, HOT_KEY_ROWS.key, "20"),
        overridden(spark, SHARD_VECTORS.key, "8"),
    ):
        yield

import os
from pathlib import Path

import pytest

from tests.support import connect_to_test_data
from tillhouse.jobs.layers_sql import SILVER_UNIFIED
from tillhouse.session import build_session
from tillhouse.settings import BROADCAST_LIMIT_KEY
from tillhouse.sources.topics import FolderTopic
from tillhouse.storage.warehouse import Warehouse

# Tuned for thousands of tiny jobs, where the optimising JIT compiler costs more time than it saves.
_JVM_OPTIONS = (
    "+IgnoreUnrecognizedVMOptions",
    "TieredStopAtLevel=1",
    "ReservedCodeCacheSize=512m",
    "+UseParallelGC",
    "+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(
            f"-XX:{option}" for option in _JVM_OPTIONS
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_to_test_data(data_dir)


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for one test, restoring the original values afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small lookups", "large lookups"])
def either_join(request, configure):
    """Run a test twice: with broadcast joins enabled and with them disabled."""
    if request.param == "large lookups":
        configure(BROADCAST_LIMIT_KEY, "-1")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def recorded_sales(duck):
    """Return the unified sales DuckDB computes from the test data, as a pandas DataFrame with empty strings as null."""
    return duck.sql(SILVER_UNIFIED).df().replace("", None)

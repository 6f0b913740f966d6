import os
import sys
from pathlib import Path

import pytest

from isotherm import settings
from isotherm.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing compiler.
# Without its native library, Hadoop spawns a process for every local file it creates, and vfork
# is the fastest way to do that.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    + " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux")
)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone where DST skipped midnight, to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_values = {}

    def set_value(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_value
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Force large-data query plans by lowering the skew threshold and disabling broadcasts."""
    configure(settings.MAX_ROWS_PER_KEY.key, 8)
    configure(settings.MAX_BROADCAST_BYTES.key, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory with realistic size and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory of small tables that cover edge cases."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

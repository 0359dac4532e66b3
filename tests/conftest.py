import os

import pytest

from lotgauge.session import build_local_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead on small test tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new data directory, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")

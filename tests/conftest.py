import os
from contextlib import contextmanager

import pytest

from placemill.session import build_session
from tests.support.odd_tables import build_edge_case_tables
from tests.support.plans import NO_BROADCAST
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Skip checksum files, which would double the time spent on the many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A time zone with a half-hour offset and DST exposes any logic that doesn't use UTC.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request, configured):
    """Run the test against both the sample and the edge-case tables.

    Broadcast joins are disabled for the edge-case tables, to exercise the shuffled and salted
    plans used for large tables.
    """
    with configured(NO_BROADCAST if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def make_data(spark, tmp_path_factory):
    """Write the given rows as input tables, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings

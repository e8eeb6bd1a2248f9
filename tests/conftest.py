import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from clickledger.session import build_session
from clickledger.streaming.runtime import Deployment
from tests.awkward_data import generate_edge_case_tables
from tests.support import changed_settings, splitting_small_keys, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a large, fractional-hour UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def eager_splitting(spark):
    with splitting_small_keys(spark):
        yield


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, boundary values and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, data_root) -> str:
    """Run a test on the edge-case tables (with hot key splitting) and on the sample tables."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    request.getfixturevalue("eager_splitting")
    return awkward_dir


@pytest.fixture
def deployment(tmp_path) -> Deployment:
    return Deployment(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))

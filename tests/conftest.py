import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from peakpay.limits import BROADCAST_BYTES, MIN_SLICE_ROWS
from peakpay.session import build_session, overridden
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("peakpay-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def tight_limits(configure):
    """Force large-table code paths on small data by disabling lookup broadcasts and splitting hot keys."""
    configure({BROADCAST_BYTES.key: "0", MIN_SLICE_ROWS.key: "1"})


@pytest.fixture(params=["default_limits", "tight_limits"])
def any_limits(request):
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_data(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def large_data(sample_tables):
    return str(sample_tables / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))

"""Shared fixtures. All chat lines, names and phone numbers in these tests are synthetic."""

import os

import pytest

from tallyhall import build_session
from tests import messy_tables
from tests.support import FORCE_SPLIT_SETTINGS, settings, write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # A UTC+5:45 offset exposes date or hour logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy():
    return messy_tables.generate_tables()


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(messy, tmp_path_factory):
    tables = {name: [] for name in messy} | {"puzzles": messy["puzzles"]}
    return write_inputs(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def split_groups(spark):
    """Force the large-input and skewed-group code paths on tiny test data."""
    with settings(spark, FORCE_SPLIT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "split"])
def any_size(request, spark):
    """Run a test on both the small-input and large-input code paths."""
    with settings(spark, FORCE_SPLIT_SETTINGS if request.param == "split" else {}):
        yield

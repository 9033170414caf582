"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from changewright.session import build_session
from tests.support import SPLIT_HOT_KEYS_CONF, configured


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving time exposes code that depends on the session time zone.
    # Failed tasks are retried, as they would be on a cluster.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def split_hot_keys(spark):
    """Force the query plans for large inputs: split hot keys and disable broadcast joins."""
    with configured(spark, SPLIT_HOT_KEYS_CONF):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")

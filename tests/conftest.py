"""Shared fixtures: one local Spark session and the test tables folder.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """Tables at the scale used for reference comparisons."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tablefit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tablefit-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)

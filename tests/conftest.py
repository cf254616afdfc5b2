"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from trendstate.session import builder


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trendstate-tests-")
    session = (
        builder("local[8]", "trendstate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir(spark) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("spark.checkpoint.dir").rsplit("/", 1)[0])

"""Shared fixtures: a local Spark session and the raw test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="airlayer-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("airlayer-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workdir():
    """A fresh scratch folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="airlayer-run-")

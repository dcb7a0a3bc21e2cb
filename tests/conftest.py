"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripforge-tests-")
    builder = (SparkSession.builder.master("local[4]")
               .appName("tripforge-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def tables_tiny() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)

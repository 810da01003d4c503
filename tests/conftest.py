"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("SPARK_LOCAL_IP", "127.0.0.1")
    from dictforge.session import build_session

    conf = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("local[8]", "dictforge-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dictforge-ckpt-"))
    yield session


@pytest.fixture()
def store_root(spark):
    from dictforge.session import new_run_folder

    return new_run_folder(spark, "tests")

"""Shared fixtures: one local Spark session for the whole run, a scratch
checkpoint folder, and the folder holding the test tables (from the
TEST_DATA_DIR environment variable)."""

from __future__ import annotations

import os
import sys
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tagsmith.session import build_session

    session = build_session("local[4]", app_name="tagsmith-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """name -> list of row dicts, per data folder (cached)."""
    cache = {}

    def load(data_dir: str, name: str):
        key = (data_dir, name)
        if key not in cache:
            cache[key] = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        return cache[key]
    return load

"""Shared fixtures: one local Spark session and helpers to build small logs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a streaming job or a larger table")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keyloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


BASE_TIME = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def log_table(rows, binary: bool = False) -> pa.Table:
    """A keyed log from (seq, key, value) tuples; log_time rises with seq."""
    seqs = [r[0] for r in rows]
    return pa.table({
        "seq": pa.array(seqs, pa.int64()),
        "key": pa.array([r[1] for r in rows], pa.string()),
        "value": pa.array([r[2] for r in rows], pa.binary() if binary else pa.string()),
        "log_time": pa.array([BASE_TIME + dt.timedelta(seconds=s) for s in seqs], pa.timestamp("us", tz="UTC")),
    })


def write_logs(folder: str, **tables) -> str:
    """Write each keyword as ``folder/<name>.parquet``; a (rows, binary) pair
    writes a binary-valued log."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        binary = False
        if isinstance(rows, tuple):
            rows, binary = rows
        pq.write_table(log_table(rows, binary), os.path.join(folder, f"{name}.parquet"))
    return folder


def rows_of(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((True, 0) if x is None else (False, x) for x in t))

"""Session helpers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_CONF = "spark.keyloom.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``keyloom`` importable by Python workers, for jobs that run Python
    per partition or per key (pandas state functions, user functions).

    The package is zipped once per session and added with ``addPyFile``;
    where it is already installed on the executors this is harmless. Call it
    before building the plan: a Python function keeps the list of shipped
    files current when it is defined."""
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    fd, archive = tempfile.mkstemp(prefix="keyloom-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")

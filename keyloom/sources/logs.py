"""Keyed logs as DataFrames.

Every log has the columns ``seq`` (arrival order, higher is later), ``key``,
``value`` (text, or bytes for binary logs; null is a tombstone in a changelog)
and ``log_time``. Logs are read with an explicit schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def log_schema(binary_value: bool = False) -> T.StructType:
    return T.StructType([
        T.StructField("seq", T.LongType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType() if binary_value else T.StringType(), True),
        T.StructField("log_time", T.TimestampType(), False),
    ])


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (``name.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_log(spark: SparkSession, path: str, binary_value: bool = False) -> DataFrame:
    """A keyed log stored as Parquet at ``path``, read in batch."""
    return spark.read.schema(log_schema(binary_value)).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str,
               binary_value: bool = False) -> DataFrame:
    return read_log(spark, table_path(source_dir, name), binary_value)

"""Keyed logs from and to Kafka topics, as a thin layer over Spark's Kafka
source and sink (the ``spark-sql-kafka`` package must be on the classpath).

A topic maps onto the log shape used everywhere else: ``key`` and ``value``
from the record (decoded as UTF-8, or kept as bytes), ``log_time`` from the
broker timestamp and ``seq`` from the offset. Offsets only order records
within one partition, so ``seq`` is the offset only for single-partition
topics. For more partitions, land the topic and number its records with
:func:`keyloom.sources.topics.merged_log`, or pass ``seq_expr`` with a shared order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_log(records: DataFrame, binary_value: bool, seq_expr: Column | None) -> DataFrame:
    value = F.col("value") if binary_value else F.col("value").cast("string")
    seq = seq_expr if seq_expr is not None else F.col("offset")
    return records.select(seq.cast("bigint").alias("seq"), F.col("key").cast("string").alias("key"),
                          value.alias("value"), F.col("timestamp").alias("log_time"))


def read_topic_stream(spark: SparkSession, servers: str, topic: str, binary_value: bool = False,
                      seq_expr: Column | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a log stream, from the earliest offset on a first run."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _as_log(reader.load(), binary_value, seq_expr)


def read_topic(spark: SparkSession, servers: str, topic: str, binary_value: bool = False,
               seq_expr: Column | None = None) -> DataFrame:
    """A topic read whole, in batch."""
    records = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", "earliest")
               .option("endingOffsets", "latest").load())
    return _as_log(records, binary_value, seq_expr)


def to_topic_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key`` and ``value`` columns ready for the Kafka sink (text is sent as
    UTF-8; a null value stays null, a tombstone)."""
    return df.select(F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Write a batch DataFrame of key and value columns to a topic."""
    (to_topic_records(df).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def topic_writer(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A function of (rows, batch id) for streaming jobs that sends each batch to a topic.

    A topic can't take a batch back: one that is replayed after a failure is sent again."""
    return lambda batch, _: write_topic(batch, servers, topic)

"""Reports over whole logs: the history of the changelogs' values, and what
arrived in every log and how much of it can be used."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.binary import is_int64_payload
from keyloom.functions.json import with_object
from keyloom.operators.scan import DEFAULT_PIECE_ROWS, last_before
from keyloom.plans import addresses, amounts, bank, colours, markets, purchases, words
from keyloom.plans.colours import ALLOWED_COLOURS, is_valid_choice
from keyloom.sources.logs import read_table
from keyloom.sources.sinks import write_table

CHANGELOGS = (addresses.ADDRESSES, markets.MARKETS, purchases.PROFILES)
JSON_LOGS = (addresses.CUSTOMERS, addresses.ADDRESSES, markets.ORDERS, markets.MARKETS)
TEXT_LOGS = (words.LINES, purchases.PURCHASES, purchases.PROFILES)


def value_versions(changes: DataFrame, keys: list[str], piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """One row for each value a key held, with the records that began and ended it.

    ``changes`` has ``keys`` (not null), ``value``, ``seq`` and ``log_time``. A
    value ends with the key's next record, be it a value or a delete."""
    # In falling order of seq, the last record before a row is the next one in time.
    rows = changes.withColumns({"back": -F.col("seq"), "record": F.struct("seq", "log_time")})
    ended = last_before(rows, keys, ["back"], "record", "end", piece_rows)
    return ended.where(F.col("value").isNotNull()).select(
        *keys, "value", F.col("seq").alias("valid_from"), F.col("end.seq").alias("valid_to"),
        F.col("log_time").alias("from_time"), F.col("end.log_time").alias("to_time"))


def table_history(spark: SparkSession, source_dir: str, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """From when until when each address, market and profile value held."""
    logs = [read_table(spark, source_dir, name).select(F.lit(name).alias("table_name"), "*") for name in CHANGELOGS]
    changes = reduce(DataFrame.unionByName, logs).where(F.col("key").isNotNull())
    return value_versions(changes, ["table_name", "key"], piece_rows)


def log_quality(log: DataFrame, name: str, unusable: Column) -> DataFrame:
    """One row about a log: deliveries, records (a copy has its original's seq), records
    without key or value or with an ``unusable`` value, and the latest time."""
    flags = {"null_keys": F.col("key").isNull(), "null_values": F.col("value").isNull(),
             "unusable": F.col("value").isNotNull() & unusable}
    records = (log.select("seq", "log_time", *[flag.alias(c) for c, flag in flags.items()]).groupBy("seq")
               .agg(F.count(F.lit(1)).alias("copies"), F.max("log_time").alias("log_time"), *[F.max(c).alias(c) for c in flags]))
    return records.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("deliveries"), F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(c)).alias(c) for c in flags], F.max("log_time").alias("latest_time"),
    ).select(F.lit(name).alias("table_name"), "*")


def log_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, copies, gaps, unusable values and freshness of every log."""
    def report(name: str, unusable: Column, binary: bool = False) -> DataFrame:
        return log_quality(read_table(spark, source_dir, name, binary), name, unusable)

    transactions = bank.classify(read_table(spark, source_dir, bank.TRANSACTIONS))
    reports = [log_quality(transactions, bank.TRANSACTIONS, F.col("reason").isNotNull()),
               report(amounts.AMOUNTS, ~is_int64_payload(F.col("value")), binary=True),
               report(colours.LINES, ~is_valid_choice(F.col("value"))),
               *[log_quality(with_object(read_table(spark, source_dir, name)), name, F.col("obj").isNull()) for name in JSON_LOGS],
               *[report(name, F.lit(False)) for name in TEXT_LOGS]]
    return reduce(DataFrame.unionByName, reports)


def run_table_history(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "table_history")
    write_table(table_history(spark, source_dir), path)
    return path


def run_log_quality_report(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "log_quality_report")
    write_table(log_quality_report(spark, source_dir), path)
    return path


# Reference result of table_history in DuckDB.
TABLE_HISTORY_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, key, value, seq AS valid_from, valid_to,
       timezone('UTC', log_time) AS from_time, timezone('UTC', to_time) AS to_time
FROM (SELECT *, lead(seq) OVER w AS valid_to, lead(log_time) OVER w AS to_time FROM {name}
      WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY seq))
WHERE value IS NOT NULL
""" for name in CHANGELOGS)

_COLOURS = ", ".join(f"'{c}'" for c in ALLOWED_COLOURS)
_UNUSABLE_SQL = {
    bank.TRANSACTIONS: f"seq IN (SELECT seq FROM ({bank.TRANSACTION_REASONS_SQL}) WHERE reason IS NOT NULL)",
    amounts.AMOUNTS: "octet_length(value) <> 8",
    colours.LINES: f"NOT (contains(value, ',') AND lower(split_part(value, ',', 2)) IN ({_COLOURS}))",
    **{name: "CASE WHEN json_valid(value) THEN json_type(value) <> 'OBJECT' ELSE true END" for name in JSON_LOGS},
    **{name: "false" for name in TEXT_LOGS},
}

# Reference result of log_quality_report in DuckDB.
LOG_QUALITY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*)::BIGINT AS deliveries, count(DISTINCT seq)::BIGINT AS records,
       (count(DISTINCT seq) FILTER (key IS NULL))::BIGINT AS null_keys,
       (count(DISTINCT seq) FILTER (value IS NULL))::BIGINT AS null_values,
       (count(DISTINCT seq) FILTER (value IS NOT NULL AND {unusable}))::BIGINT AS unusable,
       timezone('UTC', max(log_time)) AS latest_time
FROM {name}
""" for name, unusable in _UNUSABLE_SQL.items())

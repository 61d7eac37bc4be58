"""Running sum of 8-byte big-endian integer amounts per account key.

A payload counts when it is exactly 8 bytes, read as a two's-complement
64-bit integer; other payloads are set apart as rejects. Sums are 64-bit and
overflow raises an error (ANSI arithmetic) rather than wrapping.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.binary import decode_int64, encode_int64, encode_utf8, is_int64_payload
from keyloom.operators.records import drop_copies, keyed
from keyloom.operators.scan import DEFAULT_PIECE_ROWS, running_totals
from keyloom.sources.logs import read_table
from keyloom.sources.sinks import write_table

AMOUNTS = "account_amounts"


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    log = read_table(spark, source_dir, AMOUNTS, binary_value=True)
    return drop_copies(log).where(F.col("value").isNotNull())


def decoded_amounts(records: DataFrame) -> DataFrame:
    return (records.where(is_int64_payload(F.col("value")))
            .select("seq", "key", decode_int64(F.col("value")).alias("amount")))


def amount_rejects(records: DataFrame) -> DataFrame:
    """Payloads that are not 8 bytes, raw bytes kept."""
    return (records.where(~is_int64_payload(F.col("value")))
            .select("seq", "key", "value",
                    F.concat(F.lit("payload is "), F.octet_length("value").cast("string"),
                             F.lit(" bytes, not 8")).alias("reason")))


def sums(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("key").agg(F.sum("amount").alias("balance"))


def sum_changelog(amounts: DataFrame, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    return (running_totals(amounts, "key", ["seq"], sums={"balance": "amount"},
                           piece_rows=piece_rows)
            .select("seq", "key", "balance"))


def decode_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """(seq, key, amount) for every 8-byte payload; key may be null."""
    return decoded_amounts(_records(spark, source_dir))


def decode_amount_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_rejects(_records(spark, source_dir))


def bank_balance_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return sums(decoded_amounts(keyed(_records(spark, source_dir))))


def bank_balance_sum_changelog(spark: SparkSession, source_dir: str,
                               piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    return sum_changelog(decoded_amounts(keyed(_records(spark, source_dir))), piece_rows)


def encode_amount_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """(key, value): UTF-8 account bytes and the sum as 8 big-endian bytes."""
    rows = bank_balance_sum(spark, source_dir)
    return rows.select(encode_utf8(F.col("key")).alias("key"),
                       encode_int64(F.col("balance")).alias("value"))


def run_bank_balance_sum(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Write ``output_dir/bank_balance_sum`` and wrong-size payloads to ``output_dir/amount_rejects``."""
    out = {"bank_balance_sum": os.path.join(output_dir, "bank_balance_sum"),
           "amount_rejects": os.path.join(output_dir, "amount_rejects")}
    write_table(bank_balance_sum(spark, source_dir), out["bank_balance_sum"])
    write_table(amount_rejects(keyed(_records(spark, source_dir))), out["amount_rejects"])
    return out


def run_decode_amounts(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    out = {"amounts": os.path.join(output_dir, "amounts"),
           "amount_rejects": os.path.join(output_dir, "amount_rejects")}
    write_table(decode_amounts(spark, source_dir), out["amounts"])
    write_table(decode_amount_rejects(spark, source_dir), out["amount_rejects"])
    return out


# Reference decoding of account_amounts in DuckDB: the 8 bytes read as an
# unsigned number, then shifted into the signed range.
_AMOUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, key, value FROM account_amounts WHERE value IS NOT NULL),
u AS (SELECT seq, key, CAST(CAST(('0x' || hex(value)) AS UBIGINT) AS HUGEINT) AS n
      FROM r WHERE octet_length(value) = 8)
SELECT seq, key, CAST(CASE WHEN n >= 9223372036854775808 THEN n - 18446744073709551616 ELSE n END AS BIGINT) AS amount
FROM u
"""

# Reference result of decode_amounts in DuckDB.
DECODE_AMOUNTS_SQL = _AMOUNTS_SQL

# Reference result of bank_balance_sum in DuckDB.
BANK_BALANCE_SUM_SQL = f"""
SELECT key, sum(amount)::BIGINT AS balance FROM ({_AMOUNTS_SQL}) WHERE key IS NOT NULL GROUP BY key
"""

# Reference result of bank_balance_sum_changelog in DuckDB.
BANK_BALANCE_SUM_CHANGELOG_SQL = f"""
SELECT seq, key, sum(amount) OVER (PARTITION BY key ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS balance
FROM ({_AMOUNTS_SQL}) WHERE key IS NOT NULL
"""

# Reference result of encode_amount_sums in DuckDB: key bytes and the sum as
# 16 hex digits of its two's complement.
ENCODE_AMOUNT_SUMS_SQL = f"""
SELECT encode(key) AS key,
       unhex(lpad(hex(CAST(CASE WHEN balance < 0 THEN CAST(balance AS HUGEINT) + 18446744073709551616 ELSE balance END AS UBIGINT)), 16, '0')) AS value
FROM ({BANK_BALANCE_SUM_SQL})
"""

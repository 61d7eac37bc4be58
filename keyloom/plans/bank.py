"""Bank balance: per account key, the number of transactions, the balance and
the latest transaction time, from a log of JSON transactions.

A record is accepted when its value is a JSON object with fields ``amount``
and ``time`` and ``time`` is a string holding an ISO-8601 instant with 'Z' or
a numeric offset. ``amount`` is read leniently (see
:func:`keyloom.functions.json.field_int`); ``time`` is cut to milliseconds.
Other records are set apart as rejects with a reason instead of stopping the
job. Rows that share a ``seq`` are copies of one record and are used once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.binary import encode_utf8
from keyloom.functions.json import computed_once, field_int, field_present, field_text, to_json_text, with_object
from keyloom.functions.time import format_instant, parse_instant_millis
from keyloom.operators.records import drop_copies, keyed
from keyloom.operators.scan import DEFAULT_PIECE_ROWS, running_totals
from keyloom.sources.logs import read_table
from keyloom.sources.sinks import write_table

TRANSACTIONS = "bank_transactions"
DAY_MILLIS = 86_400_000


def classify(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted), ``name``, ``amount`` and ``ms``.

    The value is parsed once and the time once; the reason then only compares
    ready columns, so filtering on it re-parses nothing. A time that is not a
    JSON string can never match the instant pattern, so the pattern alone
    decides whether ``time`` is usable."""
    cols = records.columns
    obj = F.col("_obj")
    fields = with_object(records, "value", "_obj").select(
        *cols, obj.isNull().alias("_not_object"),
        field_present(obj, "amount").alias("_has_amount"), field_present(obj, "time").alias("_has_time"),
        field_text(obj, "name").alias("name"), field_int(obj, "amount").alias("amount"),
        field_text(obj, "time").alias("_time"))
    timed = computed_once(fields, parse_instant_millis(F.col("_time")), "ms")
    reason = (F.when(F.col("_not_object"), F.lit("value is not a JSON object"))
              .when(~F.col("_has_amount"), F.lit("no amount field"))
              .when(~F.col("_has_time"), F.lit("no time field"))
              .when(F.col("ms").isNull(), F.lit("time is not a string holding an ISO-8601 instant with a zone")))
    return timed.select(*cols, reason.alias("reason"), "name", "amount", "ms")


def accepted_transactions(log: DataFrame) -> DataFrame:
    """(seq, key, amount, ms) of accepted records with a non-null key."""
    return drop_copies(classify(keyed(log)).where(F.col("reason").isNull()).select("seq", "key", "amount", "ms"))


def _time_text(ms: Column) -> Column:
    """Latest time, never before the epoch, as UTC text."""
    return format_instant(F.greatest(ms, F.lit(0)))


def balances(accepted: DataFrame) -> DataFrame:
    """(key, count, balance, time) per account; arrival order does not matter."""
    return (accepted.groupBy("key")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"),
                 F.max("ms").alias("ms"))
            .select("key", "count", "balance", _time_text(F.col("ms")).alias("time")))


def balance_changelog(accepted: DataFrame, piece_rows: int = DEFAULT_PIECE_ROWS,
                      stats_from: DataFrame | None = None) -> DataFrame:
    """(seq, key, count, balance, time) after every accepted record, per key in
    seq order, starting from 0, 0 and the epoch; a late record changes count
    and balance but cannot move the time back."""
    run = running_totals(accepted, "key", ["seq"], counts=["count"],
                         sums={"balance": "amount"}, maxes={"ms": "ms"},
                         piece_rows=piece_rows, stats_from=stats_from)
    return run.select("seq", "key", "count", "balance", _time_text(F.col("ms")).alias("time"))


def balance_json(rows: DataFrame) -> Column:
    """``{"count":..,"balance":..,"time":".."}`` as compact JSON text."""
    return to_json_text(F.struct("count", "balance", "time"))


def decode_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows (seq, key, name, amount, event_time) of decodable records."""
    records = read_table(spark, source_dir, TRANSACTIONS).where(F.col("value").isNotNull())
    return drop_copies(classify(records).where(F.col("reason").isNull())
                       .select("seq", "key", "name", "amount", F.timestamp_millis("ms").alias("event_time")))


def transaction_rejects(records: DataFrame) -> DataFrame:
    return (classify(records).where(F.col("reason").isNotNull())
            .select("seq", "key", "value", "reason"))


def decode_transaction_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undecodable records with a non-null value (key may be null), raw value kept."""
    return drop_copies(transaction_rejects(read_table(spark, source_dir, TRANSACTIONS).where(F.col("value").isNotNull())))


def bank_balance_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed records the balance job cannot read: (seq, key, value, reason)."""
    return drop_copies(transaction_rejects(keyed(read_table(spark, source_dir, TRANSACTIONS))))


def bank_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances(accepted_transactions(read_table(spark, source_dir, TRANSACTIONS)))


def bank_balance_changelog(spark: SparkSession, source_dir: str,
                           piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    accepted = accepted_transactions(read_table(spark, source_dir, TRANSACTIONS))
    # Split statistics from a scan of just the key and seq columns.
    keys = keyed(read_table(spark, source_dir, TRANSACTIONS)).select("key", "seq")
    return balance_changelog(accepted, piece_rows, stats_from=keys)


def bank_balance_changelog_json(spark: SparkSession, source_dir: str,
                                piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """(seq, key, value): each balance update as the job's keyed JSON output."""
    rows = bank_balance_changelog(spark, source_dir, piece_rows)
    return rows.select("seq", "key", balance_json(rows).alias("value"))


def encode_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """(key, value) as UTF-8 bytes of the account and of its balance JSON."""
    rows = bank_balance(spark, source_dir)
    return rows.select(encode_utf8(F.col("key")).alias("key"),
                       encode_utf8(balance_json(rows)).alias("value"))


def transactions_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per account key, readable or not; copies counted once."""
    log = drop_copies(keyed(read_table(spark, source_dir, TRANSACTIONS)).select("seq", "key"))
    return log.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def late_transactions(spark: SparkSession, source_dir: str,
                      piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Accepted transactions that arrived after a transaction of the same
    account with a later event time: (seq, key, event_time, latest_time).
    They still count toward the balance but do not move its time back."""
    accepted = accepted_transactions(read_table(spark, source_dir, TRANSACTIONS))
    keys = keyed(read_table(spark, source_dir, TRANSACTIONS)).select("key", "seq")
    run = running_totals(accepted, "key", ["seq"], maxes={"latest": "ms"}, piece_rows=piece_rows,
                         stats_from=keys)
    return (run.where(F.col("ms") < F.col("latest"))
            .select("seq", "key", F.timestamp_millis("ms").alias("event_time"),
                    F.timestamp_millis("latest").alias("latest_time")))


def redelivered_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records delivered more than once (rows sharing a seq): (seq, key, copies)."""
    log = read_table(spark, source_dir, TRANSACTIONS)
    return (log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.first("key").alias("key"))
            .where(F.col("copies") > 1).select("seq", "key", "copies"))


def daily_statements(accepted: DataFrame) -> DataFrame:
    """(key, day, opening, paid_in, paid_out, closing, count) per account and UTC
    day of the transactions' own times, so late ones count on the day they happened.

    Days are summed first, so an account brings one row a day to the running
    sum, however busy it is."""
    amount = F.col("amount")
    day = F.date_from_unix_date(F.floor(F.col("ms") / DAY_MILLIS).cast("int"))
    days = accepted.groupBy("key", day.alias("day")).agg(
        F.sum(F.greatest(amount, F.lit(0))).alias("paid_in"), F.sum(F.least(amount, F.lit(0))).alias("paid_out"),
        F.count(F.lit(1)).alias("count"))
    moved = F.col("paid_in") + F.col("paid_out")
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.withColumn("opening", F.coalesce(F.sum(moved).over(earlier), F.lit(0).cast("bigint")))
    return opened.select("key", "day", "opening", "paid_in", "paid_out", (F.col("opening") + moved).alias("closing"), "count")


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily statements of every account."""
    return daily_statements(accepted_transactions(read_table(spark, source_dir, TRANSACTIONS)))


def resent_balance_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose balance counts a transaction again because it was sent again:
    (key, resends, excess, balance, corrected_balance).

    Accepted records of one account with the same value text are one
    transaction. Texts are compared by their SHA-256, so that payloads aren't shuffled."""
    log = classify(keyed(read_table(spark, source_dir, TRANSACTIONS))).where(F.col("reason").isNull())
    records = drop_copies(log.select("seq", "key", "amount", F.sha2("value", 256).alias("text")))
    sent = records.groupBy("key", "text", "amount").agg(F.count(F.lit(1)).alias("times"))
    again = F.col("times") - 1
    return (sent.groupBy("key").agg(F.sum(again).alias("resends"), F.sum(again * F.col("amount")).alias("excess"),
                                    F.sum(F.col("times") * F.col("amount")).alias("balance"))
            .where(F.col("resends") > 0)
            .withColumn("corrected_balance", F.col("balance") - F.col("excess")))


def run_account_statements(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "account_statements")
    write_table(account_statements(spark, source_dir), path)
    return path


def run_bank_balance(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    """Write ``output_dir/bank_balance`` and the rejects to ``output_dir/bank_balance_rejects``."""
    out = {"bank_balance": os.path.join(output_dir, "bank_balance"),
           "bank_balance_rejects": os.path.join(output_dir, "bank_balance_rejects")}
    write_table(bank_balance(spark, source_dir), out["bank_balance"])
    write_table(bank_balance_rejects(spark, source_dir), out["bank_balance_rejects"])
    return out


def run_bank_balance_changelog_json(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Write the keyed JSON balance updates once each, to ``output_dir/bank_balance_updates``."""
    path = os.path.join(output_dir, "bank_balance_updates")
    write_table(bank_balance_changelog_json(spark, source_dir), path)
    return path


def run_decode_transactions(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, str]:
    out = {"transactions": os.path.join(output_dir, "transactions"),
           "transaction_rejects": os.path.join(output_dir, "transaction_rejects")}
    write_table(decode_transactions(spark, source_dir), out["transactions"])
    write_table(decode_transaction_rejects(spark, source_dir), out["transaction_rejects"])
    return out


# Reference decoding of bank_transactions in DuckDB: JSON checks with
# json_type, times parsed from their text parts (offset applied, digits past
# milliseconds cut) and amounts coerced by JSON type.
TRANSACTION_REASONS_SQL = r"""
WITH r AS (
  SELECT seq, any_value(key) AS key, any_value(value) AS raw
  FROM bank_transactions WHERE value IS NOT NULL GROUP BY seq
), j AS (
  SELECT seq, key, raw, CAST(raw AS JSON) AS v FROM r WHERE json_valid(raw)
), f AS (
  SELECT seq, key, raw, json_type(v) = 'OBJECT' AS is_obj,
         json_type(v, '$.amount') AS a_type, json_extract(v, '$.amount') AS a,
         json_type(v, '$.time') AS t_type, json_extract_string(v, '$.time') AS t0,
         json_extract_string(v, '$.name') AS name0
  FROM j
  UNION ALL
  SELECT seq, key, raw, false, NULL, NULL, NULL, NULL, NULL FROM r WHERE NOT json_valid(raw)
), p AS (
  SELECT *, CASE WHEN is_obj AND t_type = 'VARCHAR' THEN t0 END AS t,
    regexp_extract(CASE WHEN is_obj AND t_type = 'VARCHAR' THEN t0 END,
                   '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?(Z|([+-])(\d{2}):?(\d{2})?)$',
                   ['base', 'dot', 'frac', 'zone', 'sign', 'oh', 'om']) AS m
  FROM f
), ms AS (
  SELECT *,
    CASE WHEN t IS NOT NULL AND m.base <> '' AND TRY_CAST(replace(m.base, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN
      epoch_ms(CAST(replace(m.base, 'T', ' ') AS TIMESTAMP))
      + CAST(rpad(CASE WHEN m.frac = '' THEN '0' ELSE left(m.frac, 3) END, 3, '0') AS BIGINT)
      - CASE WHEN m.zone = 'Z' THEN 0 ELSE
          (CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)
          * (CAST(m.oh AS BIGINT) * 60 + CAST(coalesce(nullif(m.om, ''), '0') AS BIGINT)) * 60000 END
    END AS event_ms
  FROM p
)
SELECT seq, key, raw AS value,
  CASE WHEN NOT is_obj THEN 'not an object'
       WHEN a_type IS NULL THEN 'no amount'
       WHEN t_type IS NULL THEN 'no time'
       WHEN t IS NULL THEN 'time not a string'
       WHEN event_ms IS NULL THEN 'bad time' END AS reason,
  CASE WHEN is_obj THEN name0 END AS name,
  CASE WHEN NOT is_obj THEN NULL
    WHEN a_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(a AS VARCHAR) AS BIGINT)
    WHEN a_type = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(CAST(a AS VARCHAR) AS DOUBLE)) AS BIGINT)
    WHEN a_type = 'BOOLEAN' THEN CASE WHEN CAST(a AS VARCHAR) = 'true' THEN 1 ELSE 0 END
    WHEN a_type = 'VARCHAR' THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(a, '$')) AS DECIMAL(38, 9))) AS BIGINT)
  END AS amount0,
  event_ms
FROM ms
"""

# Reference result of decode_transactions in DuckDB.
DECODE_TRANSACTIONS_SQL = f"""
SELECT seq, key, name, coalesce(amount0, 0)::BIGINT AS amount, make_timestamp(event_ms * 1000) AS event_time
FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NULL
"""

# Reference result of bank_balance_rejects in DuckDB (reason wording differs).
BANK_BALANCE_REJECTS_SQL = f"""
SELECT seq, key, value FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NOT NULL AND key IS NOT NULL
"""

_FORMAT_SQL = """strftime(make_timestamp(greatest({ms}, 0) * 1000), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN greatest({ms}, 0) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(greatest({ms}, 0) % 1000 AS VARCHAR), 3, '0') END || 'Z'"""

# Reference result of bank_balance in DuckDB.
BANK_BALANCE_SQL = f"""
SELECT key, count(*)::BIGINT AS count, sum(coalesce(amount0, 0))::BIGINT AS balance,
       {_FORMAT_SQL.format(ms='max(event_ms)')} AS time
FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NULL AND key IS NOT NULL GROUP BY key
"""

# Reference result of bank_balance_changelog in DuckDB, with window aggregates.
BANK_BALANCE_CHANGELOG_SQL = f"""
WITH a AS (SELECT seq, key, coalesce(amount0, 0) AS amount, event_ms
           FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NULL AND key IS NOT NULL),
w AS (SELECT seq, key,
        count(*) OVER (PARTITION BY key ORDER BY seq) AS c,
        sum(amount) OVER (PARTITION BY key ORDER BY seq) AS b,
        max(event_ms) OVER (PARTITION BY key ORDER BY seq) AS m
      FROM a)
SELECT seq, key, c::BIGINT AS count, b::BIGINT AS balance, {_FORMAT_SQL.format(ms='m')} AS time FROM w
"""

# Reference result of transactions_per_account in DuckDB.
TRANSACTIONS_PER_ACCOUNT_SQL = """
SELECT key, count(*)::BIGINT AS count FROM (
  SELECT DISTINCT seq, key FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key
"""

# Reference result of bank_balance_changelog_json in DuckDB.
BANK_BALANCE_CHANGELOG_JSON_SQL = f"""
SELECT seq, key, json_object('count', count, 'balance', balance, 'time', time)::VARCHAR AS value
FROM ({BANK_BALANCE_CHANGELOG_SQL})
"""

# Reference result of encode_balances in DuckDB.
ENCODE_BALANCES_SQL = f"""
SELECT encode(key) AS key, encode(json_object('count', count, 'balance', balance, 'time', time)::VARCHAR) AS value
FROM ({BANK_BALANCE_SQL})
"""

# Reference result of late_transactions in DuckDB: the running latest time
# of earlier records per account, compared with each record's own.
LATE_TRANSACTIONS_SQL = f"""
WITH a AS (SELECT seq, key, event_ms FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NULL AND key IS NOT NULL),
w AS (SELECT *, max(event_ms) OVER (PARTITION BY key ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM a)
SELECT seq, key, make_timestamp(event_ms * 1000) AS event_time, make_timestamp(before * 1000) AS latest_time
FROM w WHERE event_ms < before
"""

# Reference result of redelivered_transactions in DuckDB.
REDELIVERED_TRANSACTIONS_SQL = """
SELECT seq, any_value(key) AS key, count(*)::BIGINT AS copies FROM bank_transactions GROUP BY seq HAVING count(*) > 1
"""

# Reference result of account_statements in DuckDB.
ACCOUNT_STATEMENTS_SQL = f"""
WITH d AS (
  SELECT key, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS n,
         sum(CASE WHEN amount0 > 0 THEN amount0 ELSE 0 END) AS paid_in,
         sum(CASE WHEN amount0 < 0 THEN amount0 ELSE 0 END) AS paid_out
  FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NULL AND key IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(paid_in + paid_out) OVER (PARTITION BY key ORDER BY day) AS closing FROM d)
SELECT key, day, (closing - paid_in - paid_out)::BIGINT AS opening, paid_in::BIGINT AS paid_in,
       paid_out::BIGINT AS paid_out, closing::BIGINT AS closing, n::BIGINT AS count FROM w
"""

# Reference result of resent_balance_correction in DuckDB: all but the first record of a text are resends.
RESENT_BALANCE_CORRECTION_SQL = f"""
WITH a AS (
  SELECT key, coalesce(amount0, 0) AS amount, row_number() OVER (PARTITION BY key, value ORDER BY seq) > 1 AS again
  FROM ({TRANSACTION_REASONS_SQL}) WHERE reason IS NULL AND key IS NOT NULL)
SELECT key, (count(*) FILTER (again))::BIGINT AS resends, (sum(amount) FILTER (again))::BIGINT AS excess,
       sum(amount)::BIGINT AS balance, (sum(amount) FILTER (NOT again))::BIGINT AS corrected_balance
FROM a GROUP BY key HAVING count(*) FILTER (again) > 0
"""

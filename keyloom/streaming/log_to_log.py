"""Jobs from log to log: streams with the logs' columns in, keyed records out.

The inputs are any streaming DataFrames with the columns ``seq``, ``key``, ``value`` and
``log_time``, such as files or a message topic. Outputs go to functions of
(rows, batch id), such as ``runner.batch_folders`` or ``kafka.topic_writer``.
Every run takes what has arrived and stops; the next one with the same
``work`` folder goes on from there. Records are first landed once each under
``work``, so a record delivered again has no effect. Structured values are JSON text, counts and sums 8 big-endian bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.binary import encode_int64
from keyloom.functions.json import to_json_text
from keyloom.plans import addresses, bank, markets
from keyloom.sources.logs import table_path
from keyloom.streaming.jobs import (
    ALL, Writer, count_colours, count_new_words, each_record_once, enrich_new_orders, enrich_new_purchases, enrich_when_known,
    fold_amounts, fold_balances, land_stream,
)
from keyloom.streaming.runner import batch_folders, fresh_dir, read_log_stream


def run_balance_log(transactions: DataFrame, write: Writer, write_rejects: Writer, work: str) -> None:
    """Send every account's new balance after each accepted transaction, as (seq, key, value).

    Running totals are worked out by Spark within a batch, busy accounts in pieces, and carried on
    from the totals that earlier batches saved. Records should come in ``seq``
    order; one that comes late counts from its arrival on. Unreadable records go to ``write_rejects``."""
    def send(rows: DataFrame, batch_id: int) -> None:
        write(rows.select("seq", "key", bank.balance_json(rows).alias("value")), batch_id)

    land_stream(transactions, f"{work}/landed", f"{work}/landing")
    fold_balances(read_log_stream(transactions.sparkSession, f"{work}/landed"), send, write_rejects, f"{work}/totals", f"{work}/folding")


def run_customer_address_log(customers: DataFrame, changes: DataFrame, write: Writer, work: str,
                             complete_to: int | None = None) -> None:
    """Send each customer record with the address its key held just before it, as (seq, key, value).

    Customers wait for the address log where it is behind; see :func:`keyloom.streaming.jobs.enrich_when_known`."""
    enrich_when_known(customers, changes, lambda rows, batch_id: write(addresses.enriched_json(rows), batch_id), work, complete_to)


def run_word_count_log(lines: DataFrame, write: Writer, work: str) -> None:
    """Send every changed word's new count after each batch of text lines, as (key, value)."""
    count_new_words(each_record_once(lines, f"{work}/lines"), _counts_to(write, "word"), f"{work}/counting")


def run_favourite_colour_log(choices: DataFrame, write: Writer, work: str) -> None:
    """Send the number of users per favourite colour for the colours that each batch touches, as (key, value)."""
    count_colours(each_record_once(choices, f"{work}/lines"), _counts_to(write, "colour"), f"{work}/counting")


def _counts_to(write: Writer, key: str) -> Writer:
    return lambda rows, batch_id: write(rows.select(F.col(key).alias("key"), encode_int64(F.col("count")).alias("value")), batch_id)


def run_amount_sum_log(amounts: DataFrame, write: Writer, work: str) -> None:
    """Send every account's new sum after each counted amount, as (seq, key, value)."""
    fold_amounts(amounts, lambda rows, batch_id: write(rows.select("seq", "key", encode_int64(F.col("balance")).alias("value")), batch_id),
                 f"{work}/sums")


def run_order_market_log(orders: DataFrame, changes: DataFrame, write: Writer, work: str) -> None:
    """Send each order whose market is known with the market's details, as (seq, key, value)."""
    enrich_new_orders(orders, changes, lambda rows, batch_id: write(markets.enriched_json(rows), batch_id), f"{work}/orders")


def run_user_purchase_log(purchases: DataFrame, changes: DataFrame, write_left: Writer, write_inner: Writer, work: str) -> None:
    """Send each purchase with its user's profile, as (seq, key, value): all of them to ``write_left``, those with a
    profile to ``write_inner``."""
    def as_json(write: Writer) -> Writer:
        return lambda rows, batch_id: write(rows.select("seq", "key", to_json_text(F.struct("purchase", "profile")).alias("value")), batch_id)

    enrich_new_purchases(each_record_once(purchases, f"{work}/purchases"), changes, as_json(write_left), as_json(write_inner), f"{work}/joining")


def bank_balance_log_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The output log of the balance job over all transactions."""
    work = fresh_dir(spark, "bank_balance_log")
    run_balance_log(read_log_stream(spark, table_path(source_dir, bank.TRANSACTIONS)), batch_folders(f"{work}/out"),
                    batch_folders(f"{work}/rejects"), work)
    return spark.read.parquet(f"{work}/out").select("seq", "key", "value")


def customer_address_log_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The output log of the address enrichment over all customer records."""
    work = fresh_dir(spark, "customer_address_log")
    run_customer_address_log(read_log_stream(spark, table_path(source_dir, addresses.CUSTOMERS)),
                             read_log_stream(spark, table_path(source_dir, addresses.ADDRESSES)), batch_folders(f"{work}/out"), work, ALL)
    return spark.read.parquet(f"{work}/out").select("seq", "key", "value")

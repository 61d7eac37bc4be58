"""Streaming jobs. Each ``run_*`` takes input locations, an output folder and a
checkpoint folder, processes all input available now and stops; running it
again with the same folders resumes after the last committed micro-batch.
Each ``*_stream`` query function runs the job once over ``source_dir`` in a
fresh folder under ``spark.checkpoint.dir`` and returns its output table."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions.time import format_instant
from keyloom.operators.custom import final_states, fold_states, readable_states
from keyloom.operators.records import keyed
from keyloom.operators.scan import DEFAULT_PIECE_ROWS
from keyloom.operators.tables import latest_records
from keyloom.plans import addresses, amounts, bank, colours, markets, purchases, words
from keyloom.plans.amounts import decoded_amounts
from keyloom.sources.logs import log_schema, read_log, table_path
from keyloom.streaming.runner import (
    BATCH_ID, batch_folders, file_system, fresh_dir, is_directory, read_batches, read_log_stream, read_upserts,
    run_until_caught_up,
)
from keyloom.streaming.tables import CurrentTable, TableHistory, continued_totals

Writer = Callable[[DataFrame, int], None]
ALL = 2**63 - 1  # a mark that no arrival number passes
BALANCE_ROWS = "key string, count long, balance long, time string"


def _time_text(df: DataFrame) -> DataFrame:
    return df.withColumn("time", format_instant(F.greatest(F.col("ms"), F.lit(0)))).drop("ms")


# --- word count -----------------------------------------------------------

def run_word_count_stream(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep word counts in checkpointed state; each micro-batch writes the
    changed words' new counts to ``output/batch_id=N``."""
    count_new_words(read_log_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger), batch_folders(output), checkpoint)


def count_new_words(lines: DataFrame, write: Writer, checkpoint: str) -> None:
    """Give ``write`` the changed words' new counts (word, count) after every batch of a stream of lines."""
    counts = words.count_words(lines)
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, "word_count")


def word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final word counts of the streaming job: each word's newest count."""
    work = fresh_dir(spark, "word_count_stream")
    run_word_count_stream(spark, table_path(source_dir, words.LINES), f"{work}/out", f"{work}/checkpoint")
    return read_upserts(spark, f"{work}/out", "word").select("word", "count")


def run_word_count_changelog_stream(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> None:
    """A word's running count after every token, one folder per batch under ``output``."""
    lines = read_log_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    totals, write = CurrentTable(spark, f"{checkpoint}-totals", "word"), batch_folders(output)

    def count(batch: DataFrame, batch_id: int) -> None:
        write(continued_totals(words.tokens_of(batch), "word", ["seq", "position"], totals, batch_id, counts=["count"]), batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(count), checkpoint, "word_count_changelog")


def word_count_changelog_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "word_count_changelog_stream")
    run_word_count_changelog_stream(spark, table_path(source_dir, words.LINES), f"{work}/out",
                                    f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("seq", "position", "word", "count")


def word_count_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coalesced stream output: per micro-batch, each changed word once with
    its newest count (batch_id, word, count)."""
    work = fresh_dir(spark, "word_count_updates")
    run_word_count_stream(spark, table_path(source_dir, words.LINES), f"{work}/out", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out").select(BATCH_ID, "word", "count")


# --- bank balance ---------------------------------------------------------

def each_record_once(log: DataFrame, checkpoint: str) -> DataFrame:
    """A log stream in which no record comes twice.

    New records are landed first, beside ``checkpoint``. Copies are recognised
    there by looking them up, so a record that arrives after later ones still counts."""
    landed = f"{checkpoint}-landed"
    land_stream(log, f"{landed}/log", f"{landed}/progress")
    return read_log_stream(log.sparkSession, f"{landed}/log", isinstance(log.schema["value"].dataType, T.BinaryType))


def run_bank_balance_stream(spark: SparkSession, transactions_path: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """One output row per accepted transaction, exactly once.

    Rows go to ``output/changelog``, unreadable records to ``output/rejects``, one folder per batch. Each
    account's totals so far are kept beside the checkpoint."""
    log = each_record_once(read_log_stream(spark, transactions_path, max_files_per_trigger=max_files_per_trigger), checkpoint)
    fold_balances(log, batch_folders(f"{output}/changelog"), batch_folders(f"{output}/rejects"), f"{checkpoint}/totals",
                  f"{checkpoint}/changelog")


def fold_balances(log: DataFrame, write: Writer, write_rejects: Writer, totals: str, checkpoint: str) -> None:
    """Give ``write`` (seq, key, count, balance, time) after every accepted transaction of a stream
    without copies, and ``write_rejects`` the unreadable ones."""
    table = CurrentTable(log.sparkSession, totals, "key")

    def fold(batch: DataFrame, batch_id: int) -> None:
        records = bank.classify(keyed(batch.select("seq", "key", "value"))).persist()
        after = continued_totals(records.where(F.col("reason").isNull()).select("seq", "key", "amount", "ms"), "key", ["seq"], table,
                                 batch_id, counts=["count"], sums={"balance": "amount"}, maxes={"latest": "ms"})
        write(after.select("seq", "key", "count", "balance", F.col("latest").alias("ms")).transform(_time_text), batch_id)
        write_rejects(records.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason"), batch_id)
        records.unpersist()

    run_until_caught_up(log.writeStream.foreachBatch(fold), checkpoint, "bank_balance_changelog")


def read_stream_rejects(spark: SparkSession, output: str) -> DataFrame:
    """The rejects written by :func:`run_bank_balance_stream`, one row per record."""
    return spark.read.parquet(f"{output}/rejects").select("seq", "key", "value", "reason").distinct()


def bank_balance_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "bank_balance_stream")
    run_bank_balance_stream(spark, table_path(source_dir, bank.TRANSACTIONS), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/changelog").select("seq", "key", "count", "balance", "time")


def run_bank_balance_resume(spark: SparkSession, transactions_path: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """The per-account balance table under the stable query name
    ``bank_balance`` and ``checkpoint``: each run reads only new input, and changed
    accounts' rows replace the earlier ones in the table at ``output``."""
    log = each_record_once(read_log_stream(spark, transactions_path, max_files_per_trigger=max_files_per_trigger), checkpoint)
    accepted = bank.classify(keyed(log)).where(F.col("reason").isNull())
    totals = accepted.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"), F.max("ms").alias("ms"))
    table = CurrentTable(spark, output, "key")
    run_until_caught_up(_time_text(totals).writeStream.outputMode("update").foreachBatch(table.merge), checkpoint, "bank_balance")


def read_balance_table(spark: SparkSession, output: str) -> DataFrame:
    """The balance table kept by :func:`run_bank_balance_resume`."""
    table = CurrentTable(spark, output, "key").read()
    return spark.createDataFrame([], BALANCE_ROWS) if table is None else table


def bank_balance_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "bank_balance_resume")
    run_bank_balance_resume(spark, table_path(source_dir, bank.TRANSACTIONS), f"{work}/out", f"{work}/checkpoint")
    return read_balance_table(spark, f"{work}/out")


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch whose state a stopped job saved."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def scan_balance_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """All per-account rows held in a stopped balance job's state, read from its
    checkpoint without running the job: (key, count, balance, time). ``batch_id`` names an
    earlier batch after which to read it; as many are kept as ``spark.sql.streaming.minBatchesToRetain`` says."""
    reader = spark.read.format("statestore")
    state = (reader if batch_id is None else reader.option("batchId", batch_id)).load(checkpoint)
    return state.select("key.key", F.col("value.count").alias("count"), F.col("value.sum").alias("balance"),
                        F.col("value.max").alias("ms")).transform(_time_text)


def changed_balances(spark: SparkSession, checkpoint: str, before: int, after: int | None = None) -> DataFrame:
    """Accounts with transactions between two batches of the balance job, from its saved state alone:
    (key, old_count, old_balance, old_time, count, balance, time).

    Every accepted transaction raises its account's count, so an account that only came back to its old balance is listed too."""
    old = scan_balance_state(spark, checkpoint, before).select("key", *[F.col(c).alias(f"old_{c}") for c in ("count", "balance", "time")])
    joined = scan_balance_state(spark, checkpoint, after).join(old, "key", "left")
    return (joined.where(~F.col("count").eqNullSafe(F.col("old_count")))
            .select("key", "old_count", "old_balance", "old_time", "count", "balance", "time"))


def balance_state_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "balance_state_scan")
    run_bank_balance_resume(spark, table_path(source_dir, bank.TRANSACTIONS), f"{work}/out", f"{work}/checkpoint")
    return scan_balance_state(spark, f"{work}/checkpoint")


# --- running sums of 8-byte amounts ---------------------------------------

def run_bank_balance_sum_stream(spark: SparkSession, amounts_path: str, output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Running sum per account after every counted amount, exactly once, one folder per batch."""
    fold_amounts(read_log_stream(spark, amounts_path, True, max_files_per_trigger), batch_folders(f"{output}/changelog"), checkpoint)


def fold_amounts(log: DataFrame, write: Writer, checkpoint: str) -> None:
    """Give ``write`` (seq, key, balance) after every counted amount of a stream of 8-byte amounts."""
    totals = CurrentTable(log.sparkSession, f"{checkpoint}-totals", "key")

    def fold(batch: DataFrame, batch_id: int) -> None:
        after = continued_totals(decoded_amounts(keyed(batch)), "key", ["seq"], totals, batch_id, sums={"balance": "amount"})
        write(after.select("seq", "key", "balance"), batch_id)

    run_until_caught_up(each_record_once(log, checkpoint).writeStream.foreachBatch(fold), checkpoint, "bank_balance_sum")


def bank_balance_sum_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "bank_balance_sum_stream")
    run_bank_balance_sum_stream(spark, table_path(source_dir, "account_amounts"), f"{work}/out",
                                f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/changelog").select("seq", "key", "balance")


# --- favourite colour -----------------------------------------------------

def run_favourite_colour_stream(spark: SparkSession, lines_path: str, output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Users per current colour: each micro-batch writes the new counts of its colours to ``output/batch_id=N``."""
    count_colours(read_log_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger), batch_folders(output), checkpoint)


def count_colours(lines: DataFrame, write: Writer, checkpoint: str) -> None:
    """Give ``write`` (colour, count) for every colour that a batch of a stream of choices names or takes users from.

    Each user's current choice and each colour's count are tables kept beside the checkpoint. Within a batch only a
    user's last choice moves them, so a busy user is one row. A choice that arrives after a later one of its user has no effect."""
    chosen = CurrentTable(lines.sparkSession, f"{checkpoint}/choices", "user_name")
    counts = CurrentTable(lines.sparkSession, f"{checkpoint}/counts", "colour")

    def count(batch: DataFrame, batch_id: int) -> None:
        choices, saved, totals = colours.valid_choices(batch), chosen.read(batch_id), counts.read(batch_id)
        moved = colours.choice_table(choices).withColumn("old", F.lit(None).cast("string"))
        if saved is not None:
            last = saved.select("user_name", F.col("colour").alias("old"), F.col("seq").alias("last"))
            moved = moved.drop("old").join(last, "user_name", "left").where(F.col("last").isNull() | (F.col("seq") > F.col("last")))
        # A colour that was chosen only in passing is listed too.
        changes = (moved.select("colour", F.lit(1).alias("users")).union(choices.select("colour", F.lit(0)))
                   .union(moved.where("old is not null").select("old", F.lit(-1))))
        after = changes.groupBy("colour").agg(F.sum("users").alias("count"))
        if totals is not None:
            before = totals.select("colour", F.col("count").alias("before"))
            after = after.join(before, "colour", "left").select("colour", (F.col("count") + F.coalesce("before", F.lit(0))).alias("count"))
        write(after, batch_id)
        counts.merge(after, batch_id)
        chosen.merge(moved.select("user_name", "colour", "seq"), batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(count), f"{checkpoint}/counting", "favourite_colour")


def run_favourite_colour_changelog_stream(spark: SparkSession, lines_path: str, output: str,
                                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """The changed colour's count after every valid choice, one folder per batch under ``output/changelog``.

    Two tables are kept beside the checkpoint: each user's current choice and each colour's count. A choice that
    arrives after a later one of its user has no effect."""
    lines = read_log_stream(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    chosen = CurrentTable(spark, f"{checkpoint}/choices", "user_name")
    counts, write = CurrentTable(spark, f"{checkpoint}/counts", "colour"), batch_folders(f"{output}/changelog")

    def count(batch: DataFrame, batch_id: int) -> None:
        choices, saved = colours.valid_choices(batch), chosen.read(batch_id)
        known = choices
        if saved is not None:
            last = saved.select("user_name", F.col("seq").alias("last"))
            choices = (choices.join(last, "user_name", "left").where(F.col("last").isNull() | (F.col("seq") > F.col("last")))
                       .select(*known.columns))
            # Saved choices come first, under negative numbers, and their own effects are left out.
            known = choices.unionByName(saved.join(choices.select("user_name").distinct(), "user_name", "left_semi")
                                        .withColumn("seq", -1 - F.col("seq")))
        deltas = colours.colour_deltas(known).where(F.col("seq") >= 0)
        write(continued_totals(deltas, "colour", ["seq", "step"], counts, batch_id, sums={"count": "delta"})
              .select("seq", "step", "colour", "count"), batch_id)
        chosen.merge(colours.choice_table(choices), batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(count), f"{checkpoint}/changelog", "favourite_colour_changelog")


def favourite_colour_changelog_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "favourite_colour_changelog_stream")
    run_favourite_colour_changelog_stream(spark, table_path(source_dir, colours.LINES), f"{work}/out",
                                          f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/changelog").select("seq", "step", "colour", "count")


def favourite_colour_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "favourite_colour_stream")
    run_favourite_colour_stream(spark, table_path(source_dir, colours.LINES), f"{work}/out", f"{work}/checkpoint")
    return read_upserts(spark, f"{work}/out", "colour").select("colour", F.col("count").cast("bigint"))


# --- address enrichment ---------------------------------------------------

def run_customer_address_enrich_stream(spark: SparkSession, customers_path: str, addresses_path: str,
                                       output: str, checkpoint: str, max_files_per_trigger: int | None = None,
                                       complete_to: int | None = None) -> None:
    """Customers enriched with the address their key held just before them, one folder per batch under
    ``output``. See :func:`enrich_when_known` for ``complete_to``."""
    write = batch_folders(output)
    enrich_when_known(read_log_stream(spark, customers_path, max_files_per_trigger=max_files_per_trigger),
                      read_log_stream(spark, addresses_path, max_files_per_trigger=max_files_per_trigger),
                      write, checkpoint, complete_to)


def enrich_when_known(customers: DataFrame, changes: DataFrame, write: Writer, work: str, complete_to: int | None = None) -> None:
    """Give ``write`` each customer record with its address, as soon as the address can be known.

    Both streams are landed first. A customer record then waits until the address log has passed it: ``complete_to``
    is the arrival number up to which all address changes have been delivered. Without it the log counts as
    complete as soon as it holds anything. Waiting records are tried again in every run, so whichever log is ahead,
    and however both are cut, each customer gets the address its key held just before it. Pass :data:`ALL` if
    the address log ends here, even an empty one.

    A batch reads the address table as it stood near its first customer, and the changes since."""
    spark = customers.sparkSession
    land_stream(customers, f"{work}/customers", f"{work}/landing-customers")
    land_stream(changes, f"{work}/addresses", f"{work}/landing-addresses")
    for name in ("customers", "addresses"):  # neither exists if nothing has arrived yet
        fs, folder = file_system(spark, f"{work}/{name}")
        fs.mkdirs(folder)
    history = TableHistory(spark, f"{work}/addresses", f"{work}/history")
    if complete_to is None:
        complete_to = ALL if read_log(spark, f"{work}/addresses").limit(1).count() else -1
    # The mark travels with the records, so every run has a batch and a replayed batch has its mark again.
    spark.range(1).select(F.lit(complete_to).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("key"),
                          F.lit(None).cast("string").alias("value"), F.current_timestamp().alias("log_time")
                          ).write.mode("append").parquet(f"{work}/marks")
    customers, marks = (read_log_stream(spark, f"{work}/{name}").select("seq", "key", "value", "log_time", F.lit(is_mark).alias("is_mark"))
                        for name, is_mark in (("customers", False), ("marks", True)))

    def enrich(batch: DataFrame, batch_id: int) -> None:
        mark = batch.where("is_mark").agg(F.max("seq")).first()[0]
        pending = batch.where("not is_mark").drop("is_mark")
        if batch_id:
            pending = pending.union(read_log(spark, f"{work}/waiting/{BATCH_ID}={batch_id - 1}"))
        ready = F.col("seq") <= F.lit(-1 if mark is None else mark)
        first, last = pending.where(ready).agg(F.min("seq"), F.max("seq")).first()
        if first is not None:
            history.keep(first)
        write(addresses.enrich_customers(pending.where(ready), history.between(first or 0, last or 0)), batch_id)
        pending.where(~ready).write.mode("overwrite").parquet(f"{work}/waiting/{BATCH_ID}={batch_id}")

    run_until_caught_up(customers.union(marks).writeStream.foreachBatch(enrich), f"{work}/enriching", "customer_address_enrich")


def customer_address_enrich_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "customer_address_enrich_stream")
    run_customer_address_enrich_stream(spark, table_path(source_dir, "customer_records"),
                                       table_path(source_dir, "address_changes"),
                                       f"{work}/out", f"{work}/checkpoint", complete_to=ALL)
    return spark.read.parquet(f"{work}/out").select(
        "seq", "key", "address_name", "address_id", "customer_name", "customer_id")


# --- market table ---------------------------------------------------------

def keep_current(log: DataFrame, output: str, checkpoint: str) -> CurrentTable:
    """Keep the table of a changelog stream current at ``output``: the last record per key and batch
    replaces the key's row or, without a value, deletes it."""
    table = CurrentTable(log.sparkSession, output, "key")

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_records(batch, "key", "seq", ["value", "seq"])
        table.merge(latest, batch_id, deleted=F.col("value").isNull())

    run_until_caught_up(log.writeStream.foreachBatch(merge), checkpoint, "current_table")
    return table


def run_market_info_snapshot_stream(spark: SparkSession, market_path: str, output: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> None:
    """Merge each micro-batch of the market changelog into the output table by key."""
    keep_current(read_log_stream(spark, market_path, max_files_per_trigger=max_files_per_trigger), output, checkpoint)


def read_market_table(spark: SparkSession, output: str) -> DataFrame:
    """Live (key, value) rows of the table kept by :func:`run_market_info_snapshot_stream`."""
    table = CurrentTable(spark, output, "key").read()
    return (spark.createDataFrame([], log_schema()) if table is None else table).select("key", "value")


def market_info_snapshot_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "market_info_snapshot_stream")
    run_market_info_snapshot_stream(spark, table_path(source_dir, markets.MARKETS), f"{work}/out",
                                    f"{work}/checkpoint")
    return read_market_table(spark, f"{work}/out")


def _current_rows(changes: DataFrame, checkpoint: str) -> DataFrame:
    """The table of a changelog stream with all that has arrived; only new records are read."""
    table = keep_current(changes, f"{checkpoint}-table", f"{checkpoint}-merging").read()
    return changes.sparkSession.createDataFrame([], log_schema()) if table is None else table


def run_order_market_enrich_stream(spark: SparkSession, orders_path: str, market_path: str,
                                   output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Enrich new orders, one folder per batch under ``output``; see :func:`enrich_new_orders`."""
    enrich_new_orders(read_log_stream(spark, orders_path, max_files_per_trigger=max_files_per_trigger),
                      read_log_stream(spark, market_path), batch_folders(output), checkpoint)


def enrich_new_orders(orders: DataFrame, changes: DataFrame, write: Writer, checkpoint: str) -> None:
    """Give ``write`` new orders with the market table as it is when the run starts. The table is kept beside the
    checkpoint. Orders are landed first, so one that is delivered again isn't written again."""
    table = _current_rows(changes, checkpoint)
    orders = each_record_once(orders, checkpoint)
    run_until_caught_up(orders.writeStream.foreachBatch(lambda batch, batch_id: write(markets.enrich_orders(batch, table, "inner"), batch_id)),
                        checkpoint, "order_market_enrich")


def order_market_enrich_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "order_market_enrich_stream")
    run_order_market_enrich_stream(spark, table_path(source_dir, markets.ORDERS),
                                   table_path(source_dir, markets.MARKETS), f"{work}/out", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out").select(BATCH_ID, *markets.ENRICHED_COLUMNS)


# --- purchases --------------------------------------------------------------

def run_user_purchases_enrich_stream(spark: SparkSession, purchases_path: str, profiles_path: str,
                                     output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Join new purchases to their profiles; the left output goes to ``output/left`` and the inner one to ``output/inner``."""
    enrich_new_purchases(read_log_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger),
                         read_log_stream(spark, profiles_path), batch_folders(f"{output}/left"), batch_folders(f"{output}/inner"), checkpoint)


def enrich_new_purchases(stream: DataFrame, changes: DataFrame, write_left: Writer, write_inner: Writer, checkpoint: str) -> None:
    """Join new purchases to the profile table as it is when the run starts. ``write_left`` gets all of them,
    ``write_inner`` those with a profile."""
    table = _current_rows(changes, checkpoint)

    def enrich(batch: DataFrame, batch_id: int) -> None:
        left = purchases.enrich_purchases(batch, table, "left").persist()
        write_left(left, batch_id)
        write_inner(left.where(F.col("profile").isNotNull()), batch_id)
        left.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(enrich), checkpoint, "user_purchases_enrich")


def user_purchases_enrich_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both outputs of the streaming purchase enrichment, tagged ``output`` left or inner."""
    work = fresh_dir(spark, "user_purchases_enrich_stream")
    run_user_purchases_enrich_stream(spark, table_path(source_dir, purchases.PURCHASES),
                                     table_path(source_dir, purchases.PROFILES), f"{work}/out", f"{work}/checkpoint")
    left = read_batches(spark, f"{work}/out/left").withColumn("output", F.lit("left"))
    inner = read_batches(spark, f"{work}/out/inner").withColumn("output", F.lit("inner"))
    return left.unionByName(inner).select("output", BATCH_ID, *purchases.ENRICHED_COLUMNS)


# --- user functions ---------------------------------------------------------

def run_user_fold_stream(log: DataFrame, init: Callable[[], Any], step: Callable[[Any, dict], Any], state_type: T.DataType,
                         write: Writer, work: str, columns: list[str] | None = None,
                         combine: Callable[[Any, Any], Any] | None = None, piece_rows: int = DEFAULT_PIECE_ROWS) -> None:
    """Fold each key's records with user functions, as :func:`keyloom.operators.custom.fold_per_key` does, over any
    number of runs: ``write`` gets (seq, key, state) after every new record.

    Every key's last state is kept under ``work``, pickled, and the next run goes on from it. Records are landed first, so
    none is folded twice. One that comes late is folded when it arrives."""
    spark = log.sparkSession
    land_stream(log, f"{work}/landed", f"{work}/landing")
    kept = CurrentTable(spark, f"{work}/states", "key")

    def fold(batch: DataFrame, batch_id: int) -> None:
        states = fold_states(keyed(batch).select("seq", "key", *(columns or ["value"])), init, step, columns=columns or ["value"],
                             combine=combine, piece_rows=piece_rows, start=kept.read(batch_id)).persist()
        write(readable_states(states, state_type), batch_id)
        kept.merge(final_states(states), batch_id)
        states.unpersist()

    run_until_caught_up(read_log_stream(spark, f"{work}/landed").writeStream.foreachBatch(fold), f"{work}/folding", "user_fold")


# --- landing ----------------------------------------------------------------

def run_land_bank_transactions(spark: SparkSession, transactions_path: str, landed: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Land the raw transaction log once per record; see :func:`land_log`."""
    land_log(spark, transactions_path, landed, checkpoint, False, max_files_per_trigger)


def land_log(spark: SparkSession, path: str, landed: str, checkpoint: str, binary_value: bool = False,
             max_files_per_trigger: int | None = None) -> None:
    """Land the log stored at ``path`` once per record; see :func:`land_stream`."""
    land_stream(read_log_stream(spark, path, binary_value, max_files_per_trigger), landed, checkpoint)


def land_stream(log: DataFrame, landed: str, checkpoint: str) -> None:
    """Land a log stream once per record.

    Each micro-batch drops copies within itself, then drops seqs already
    landed by earlier batches (reading only files whose seq range overlaps the
    batch, by Parquet statistics), and writes ``landed/batch_id=N`` sorted by
    seq. A replayed batch overwrites its own folder."""
    spark = log.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct()
        lo, hi = rows.agg(F.min("seq"), F.max("seq")).first()
        earlier = None if lo is None else _landed_seqs(spark, landed, batch_id, lo, hi)
        if earlier is not None:
            rows = rows.join(earlier, "seq", "left_anti")
        (rows.repartitionByRange("seq").sortWithinPartitions("seq")
         .write.mode("overwrite").parquet(os.path.join(landed, f"{BATCH_ID}={batch_id}")))

    run_until_caught_up(log.writeStream.foreachBatch(land), checkpoint, "land_log")


def _landed_seqs(spark: SparkSession, landed: str, batch_id: int, lo: int, hi: int) -> DataFrame | None:
    if not batch_id or not is_directory(spark, landed):
        return None
    table = spark.read.parquet(landed)
    return (table.where((F.col(BATCH_ID) < batch_id) & F.col("seq").between(lo, hi))
            .select("seq").distinct())


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    return spark.read.parquet(landed).select("seq", "key", "value", "log_time")


def land_bank_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    work = fresh_dir(spark, "land_bank_transactions")
    run_land_bank_transactions(spark, table_path(source_dir, bank.TRANSACTIONS), f"{work}/landed",
                               f"{work}/checkpoint")
    return read_landed(spark, f"{work}/landed")


# Reference SQL of the streaming jobs' final tables: each equals its batch job.
WORD_COUNT_STREAM_SQL = words.WORD_COUNT_SQL
WORD_COUNT_CHANGELOG_STREAM_SQL = words.WORD_COUNT_CHANGELOG_SQL
BANK_BALANCE_STREAM_SQL = bank.BANK_BALANCE_CHANGELOG_SQL
BANK_BALANCE_RESUME_SQL = bank.BANK_BALANCE_SQL
BALANCE_STATE_SCAN_SQL = bank.BANK_BALANCE_SQL
FAVOURITE_COLOUR_STREAM_SQL = colours.FAVOURITE_COLOUR_SQL
FAVOURITE_COLOUR_CHANGELOG_STREAM_SQL = colours.FAVOURITE_COLOUR_CHANGELOG_SQL
MARKET_INFO_SNAPSHOT_STREAM_SQL = markets.MARKET_INFO_SNAPSHOT_SQL

# Reference result of land_bank_transactions in DuckDB: one row per seq.
LAND_BANK_TRANSACTIONS_SQL = """
SELECT DISTINCT seq, key, value, timezone('UTC', log_time) AS log_time FROM bank_transactions
"""
BANK_BALANCE_SUM_STREAM_SQL = amounts.BANK_BALANCE_SUM_CHANGELOG_SQL
CUSTOMER_ADDRESS_ENRICH_STREAM_SQL = addresses.CUSTOMER_ADDRESS_ENRICH_SQL

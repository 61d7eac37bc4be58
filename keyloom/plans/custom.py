"""Jobs that run user-supplied functions over the logs.

The functions below are examples of what a user passes in; the operators in
:mod:`keyloom.operators.custom` accept any such function.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.custom import flat_map_records, fold_per_key, map_records
from keyloom.operators.joins import lookup_join
from keyloom.operators.tables import table_snapshot
from keyloom.operators.scan import DEFAULT_PIECE_ROWS
from keyloom.plans.bank import accepted_transactions
from keyloom.sources.logs import read_table


def _customer(value: str | None) -> dict | None:
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def has_customer_id(value: str | None) -> bool:
    """Filter: the value is a JSON object naming a customer."""
    obj = _customer(value)
    return obj is not None and obj.get("customer_id") is not None


def address_key(key: str | None, value: str | None) -> str | None:
    """Key selector: the customer's address id as text."""
    obj = _customer(value)
    aid = None if obj is None else obj.get("address_id")
    return None if aid is None else str(aid)


def display_name(value: str | None) -> str | None:
    """Value mapper: the customer's name, trimmed and in title case."""
    obj = _customer(value)
    name = None if obj is None else obj.get("customer_name")
    return name.strip().title() if isinstance(name, str) else None


def name_at_address(name: str | None, address: str | None) -> str:
    """Joiner: a label from a customer's name and the JSON of their address
    (the other side of the join; null when the address is unknown)."""
    place = None
    if address is not None:
        try:
            obj = json.loads(address)
        except ValueError:
            obj = None
        place = obj.get("address_name") if isinstance(obj, dict) else None
    return f"{name or '?'} @ {place or '?'}"


def user_mapped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records through a user filter, key selector and value mapper,
    then left-joined to the current address table with a user joiner that
    builds a label from both sides: (seq, key, value, label)."""
    records = read_table(spark, source_dir, "customer_records").select("seq", "key", "value")
    kept = map_records(records, has_customer_id, "filter", ["value"])
    rekeyed = map_records(kept, address_key, "key", ["key", "value"])
    named = map_records(rekeyed, display_name, "value", ["value"])
    addresses = table_snapshot(read_table(spark, source_dir, "address_changes")).select(
        "key", F.col("value").alias("address"))
    joined = lookup_join(named, addresses, "key", "left")
    return map_records(joined, name_at_address, "join", ["value", "address"], out="label").select(
        "seq", "key", "value", "label")


def whitespace_words(line: str) -> list[str]:
    """Flat-mapper: the line's white-space separated words, lowercased."""
    return line.lower().split()


def user_flat_mapped_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text lines flat-mapped by a user function: (seq, key, position, value)."""
    lines = read_table(spark, source_dir, "text_lines").select("seq", "key", "value")
    return flat_map_records(lines, whitespace_words).select("seq", "key", "position", "value")


OVERDRAFT_FEE = 1


def start_balance() -> int:
    return 0


def add_with_overdraft_fee(balance: int, record: dict) -> int:
    """Accumulator: add the amount, and charge a fee whenever the balance is
    below zero afterwards. The order of records changes the result, and the
    fold cannot be split, so each account is folded by one task."""
    balance += int(record["amount"])
    return balance - OVERDRAFT_FEE if balance < 0 else balance


LOWEST_BALANCE = T.StructType([T.StructField("balance", T.LongType()), T.StructField("lowest", T.LongType())])


def no_activity() -> dict:
    return {"balance": 0, "lowest": None}


def add_amount(state: dict, record: dict) -> dict:
    """Accumulator: the running balance and the lowest balance reached so far.
    Order matters (the same amounts in another order reach other lows)."""
    balance = state["balance"] + int(record["amount"])
    lowest = balance if state["lowest"] is None else min(state["lowest"], balance)
    return {"balance": balance, "lowest": lowest}


def chain(first: dict, second: dict) -> dict:
    """Combine the states of two consecutive runs of records: the second run's
    lows are shifted by the first run's balance. Associative, not commutative."""
    if second["lowest"] is None:
        return first
    shifted = first["balance"] + second["lowest"]
    lowest = shifted if first["lowest"] is None else min(first["lowest"], shifted)
    return {"balance": first["balance"] + second["balance"], "lowest": lowest}


def user_fold_per_key(spark: SparkSession, source_dir: str, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Per account, after every accepted transaction in arrival order, the
    balance and the lowest balance reached so far: (seq, key, state). The
    fold comes with a combine, so a very busy account is folded in pieces."""
    accepted = accepted_transactions(read_table(spark, source_dir, "bank_transactions"))
    return fold_per_key(accepted.select("seq", "key", "amount"), no_activity, add_amount, LOWEST_BALANCE,
                        columns=["amount"], combine=chain, piece_rows=piece_rows)


def overdraft_fee_fold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, the balance with overdraft fees after every accepted
    transaction, folded in arrival order without splitting: (seq, key, state)."""
    accepted = accepted_transactions(read_table(spark, source_dir, "bank_transactions"))
    return fold_per_key(accepted.select("seq", "key", "amount"), start_balance,
                        add_with_overdraft_fee, T.LongType(), columns=["amount"])

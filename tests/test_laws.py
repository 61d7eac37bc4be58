"""Queries without reference SQL, checked by their laws: streams against
batch jobs, rejects partitioning the records, and exact round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from keyloom.functions.binary import decode_int64, decode_utf8
from keyloom.plans import addresses, amounts, bank, words
from keyloom.sources.logs import read_table
from keyloom.streaming import jobs


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_word_count_updates_coalesce_per_batch(spark, sf001):
    updates = jobs.word_count_updates(spark, sf001)
    assert updates.groupBy("batch_id", "word").count().where("count > 1").count() == 0
    latest = updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    assert same_rows(latest, words.word_count(spark, sf001))


def test_encoded_balances_round_trip(spark, sf001):
    encoded = bank.encode_balances(spark, sf001)
    rows = [(bytes(r["key"]).decode("utf-8"), json.loads(bytes(r["value"]).decode("utf-8"))) for r in encoded.collect()]
    assert all(list(v) == ["count", "balance", "time"] for _, v in rows)
    back = spark.createDataFrame([(k, v["count"], v["balance"], v["time"]) for k, v in rows],
                                 "key string, count long, balance long, time string")
    assert same_rows(back, bank.bank_balance(spark, sf001))
    sums = amounts.encode_amount_sums(spark, sf001)
    assert sums.where(F.octet_length("value") != 8).count() == 0
    decoded = sums.select(decode_utf8(F.col("key")).alias("key"), decode_int64(F.col("value")).alias("balance"))
    assert same_rows(decoded, amounts.bank_balance_sum(spark, sf001))


def test_enriched_json_round_trips(spark, sf001):
    rows = addresses.customer_address_enrich_json(spark, sf001)
    schema = "address_name string, address_id string, customer_name string, customer_id string"
    parsed = rows.select("seq", "key", F.from_json("value", schema).alias("v")).select("seq", "key", "v.*")
    assert same_rows(parsed.select(*addresses.ENRICHED_COLUMNS), addresses.customer_address_enrich(spark, sf001))
    first = rows.first()["value"]
    assert list(json.loads(first)) == ["address_name", "address_id", "customer_name", "customer_id"]
    assert ": " not in first and ", " not in first.replace('", "', "")

"""Splitting large keys into seq pieces must not change any result.

Each test forces tiny pieces (a few rows) so most keys are split, and compares
with a brute-force pandas computation over the same rows."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pandas as pd
from pyspark.sql import functions as F

from keyloom.operators import scan
from keyloom.operators.joins import asof_join
from keyloom.operators.scan import last_before, running_totals, with_pieces
from keyloom.operators.tables import group_deltas
from keyloom.plans import bank, colours, words
from keyloom.streaming.tables import CurrentTable, continued_totals


def _skewed_rows(n: int, seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(6)}"
        rows.append((seq * 3 + rng.randrange(3), key, rng.randrange(-50, 100), rng.randrange(10**6)))
    return rows


def test_pieces_are_contiguous_seq_ranges(spark):
    df = spark.createDataFrame(_skewed_rows(500), "seq long, key string, amount long, ms long")
    p = with_pieces(df, "key", "seq", piece_rows=20).toPandas()
    assert p.loc[p.key == "hot", "_piece"].nunique() > 5
    for _, g in p.groupby("key"):
        g = g.sort_values("seq")
        assert g["_piece"].is_monotonic_increasing


def test_running_totals_equal_brute_force(spark):
    rows = _skewed_rows(600)
    df = spark.createDataFrame(rows, "seq long, key string, amount long, ms long")
    got = running_totals(df, "key", ["seq"], counts=["n"], sums={"total": "amount"}, maxes={"top": "ms"},
                         piece_rows=7).toPandas().sort_values("seq").reset_index(drop=True)
    ref = pd.DataFrame(rows, columns=["seq", "key", "amount", "ms"]).sort_values("seq")
    g = ref.groupby("key")
    ref = ref.assign(n=g.cumcount() + 1, total=g["amount"].cumsum(), top=g["ms"].cummax()).reset_index(drop=True)
    for c in ["seq", "key", "n", "total", "top"]:
        assert (got[c].to_numpy() == ref[c].to_numpy()).all(), c


def test_last_before_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(400):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(4)}"
        value = rng.choice([None, None, "v%d" % seq])
        rows.append((seq, key, value))
    df = spark.createDataFrame(rows, "seq long, key string, v string").withColumn(
        "s", F.when(F.col("v").isNotNull(), F.struct("v")))
    got = {r["seq"]: (r["b"]["v"] if r["b"] else None)
           for r in last_before(df, "key", ["seq"], "s", "b", piece_rows=5).collect()}
    last = {}
    for seq, key, value in rows:
        assert got[seq] == last.get(key), seq
        if value is not None:
            last[key] = value


def test_asof_join_with_split_keys_equals_unsplit(spark, sf001):
    from keyloom.plans.addresses import enrich_customers
    from keyloom.sources.logs import read_table
    customers = read_table(spark, sf001, "customer_records")
    addr = read_table(spark, sf001, "address_changes")
    a = enrich_customers(customers, addr, piece_rows=10)
    b = enrich_customers(customers, addr)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_asof_join_tombstones_and_missing_keys(spark):
    stream = spark.createDataFrame([(i * 2 + 1, "k" if i % 3 else None, i) for i in range(40)],
                                   "seq long, key string, n long")
    table = spark.createDataFrame([(i * 2, "k", None if i % 4 == 3 else f"v{i}") for i in range(40)],
                                  "seq long, key string, value string")
    got = {r["seq"]: r["table_value"] for r in asof_join(stream, table, piece_rows=3).collect()}
    assert sorted(got) == [i * 2 + 1 for i in range(40) if i % 3]
    for i in range(40):
        if i % 3:
            assert got[i * 2 + 1] == (None if i % 4 == 3 else f"v{i}")


def test_group_deltas_split_equals_unsplit(spark):
    rng = random.Random(11)
    rows = [(s, rng.choice(["u1", "u1", "u1", "u2", "u3"]), rng.choice(["red", "green", "blue"])) for s in range(300)]
    df = spark.createDataFrame(rows, "seq long, user_name string, colour string")
    a = group_deltas(df, "user_name", "colour", piece_rows=4)
    b = group_deltas(df, "user_name", "colour")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    per_colour = {r["colour"]: r["s"] for r in a.groupBy("colour").agg(F.sum("delta").alias("s")).collect()}
    final = {}
    for _, user, colour in rows:
        final[user] = colour
    for colour in ["red", "green", "blue"]:
        assert per_colour.get(colour, 0) == sum(1 for c in final.values() if c == colour)


def test_changelog_jobs_split_equal_unsplit(spark, sf001):
    for query in (bank.bank_balance_changelog, words.word_count_changelog, colours.favourite_colour_changelog):
        a = query(spark, sf001, piece_rows=50)
        b = query(spark, sf001)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, query.__name__


def test_a_burst_is_cut_into_even_pieces(spark):
    """Nine tenths of the key's rows lie in a hundredth of its range."""
    rng = random.Random(11)
    seqs = {rng.randrange(1_800_000) for _ in range(2000)} | set(range(900_000, 918_000))
    df = spark.createDataFrame([(s, "hot") for s in seqs] + [(1, "quiet"), (2, "quiet")], "seq long, key string")
    sizes = with_pieces(df, "key", "seq", piece_rows=1000).groupBy("key", "_piece", "_large").count().toPandas()
    hot = sizes[sizes["key"] == "hot"]
    assert len(hot) >= 15 and hot["_large"].all() and hot["count"].max() < 2 * hot["count"].mean()
    assert sizes.loc[sizes["key"] == "quiet", "_piece"].tolist() == [0]


def test_pieces_of_a_busy_key_are_scanned_by_different_tasks(spark, monkeypatch):
    """The rows go to the windows by key and piece, in more tasks the more rows there are."""
    df = spark.range(9000).selectExpr("IF(id % 3 > 0, 'busy', 'k' || id % 50) AS key", "id AS seq", "struct(id) AS v")
    for task_rows, tasks in ((10_000, 8), (100, 90)):
        monkeypatch.setattr(scan, "TASK_ROWS", task_rows)
        for out in (running_totals(df, "key", ["seq"], counts=["n"], piece_rows=1000), last_before(df, "key", ["seq"], "v", "b", piece_rows=1000)):
            plan = out._jdf.queryExecution().executedPlan().toString()
            assert re.search(rf"Window .*\n.* Sort .*\n.* Exchange hashpartitioning\(key#\d+, _piece#\d+, {tasks}\)", plan), plan
            assert out.count() == 9000
    found = running_totals(df, "key", ["seq"], counts=["n"], piece_rows=1000).where("key = 'busy'").orderBy("seq")
    assert [r["n"] for r in found.collect()] == list(range(1, 6001))


def test_busy_keys_of_a_stream_are_scanned_by_different_tasks(spark, tmp_path):
    df = spark.range(9000).selectExpr("IF(id % 3 > 0, 'busy', 'k' || id % 50) AS key", "id AS seq")
    totals = CurrentTable(spark, str(tmp_path), "key")
    for batch in (0, 1):
        after = continued_totals(df, "key", ["seq"], totals, batch, counts=["n"], piece_rows=1000)
        plan = after._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"Window .*\n.* Sort .*\n.* Exchange hashpartitioning\(key#\d+, _piece#\d+, ", plan), plan
        found = after.where("key = 'busy'").orderBy("seq").collect()
        assert [r["n"] for r in found] == list(range(6000 * batch + 1, 6000 * batch + 6001))


def test_saved_totals_leave_a_busy_key_in_many_tasks(spark, tmp_path):
    """Also if the table of totals is too large to be sent to every task."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {name: spark.conf.get(name) for name in conf}
    df = spark.range(9000).selectExpr("IF(id % 3 > 0, 'busy', 'k' || id % 50) AS key", "id AS seq", "id % 7 - 3 AS v")
    totals = CurrentTable(spark, str(tmp_path), "key")
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        for batch in (0, 1):
            after = continued_totals(df, "key", ["seq"], totals, batch, ["n"], {"total": "v"}, {"top": "v"}, piece_rows=1000)
            rows = after.withColumn("task", F.spark_partition_id()).where("key = 'busy'").orderBy("seq").collect()
            assert len({r["task"] for r in rows}) > 2
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    values = [i % 7 - 3 for i in range(9000) if i % 3] * 2
    expected = [*zip(range(1, 12001), accumulate(values), accumulate(values, max))]
    assert [(r["n"], r["total"], r["top"]) for r in rows] == expected[6000:]

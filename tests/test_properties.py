"""Laws of the jobs, on the sf0.01 tables and on generated logs checked
against plain Python simulations."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.operators.tables import compact_changelog, table_snapshot
from keyloom.plans import addresses, bank, colours, words
from tests.conftest import rows_of, write_logs

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def test_colour_counts_never_negative_and_sum_to_users(spark, sf001):
    counts = colours.favourite_colour(spark, sf001)
    assert counts.where("count < 0").count() == 0
    users = colours.colour_choice_table(spark, sf001).count()
    assert counts.agg(F.sum("count")).first()[0] == users
    changelog = colours.favourite_colour_changelog(spark, sf001)
    assert changelog.where("count < 0").count() == 0


def test_compaction_keeps_the_snapshot(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "address_changes.parquet"))
    once = compact_changelog(log)
    assert once.groupBy("key").count().where("count > 1").count() == 0
    assert rows_of(table_snapshot(once)) == rows_of(table_snapshot(log))
    assert rows_of(compact_changelog(once)) == rows_of(once)


def test_balance_changelog_laws(spark, sf001):
    rows = sorted(tuple(r) for r in bank.bank_balance_changelog(spark, sf001).collect())
    last, count, latest = {}, {}, {}

    def instant(text):
        return text if "." in text else text.replace("Z", ".000Z")

    for seq, key, n, balance, time in rows:
        assert n == count.get(key, 0) + 1
        count[key] = n
        assert instant(time) >= latest.get(key, "")
        latest[key] = instant(time)
        last[key] = (seq, n, balance, time)
    final = {k: (n, b, t) for k, (_, n, b, t) in last.items()}
    assert final == {r["key"]: (r["count"], r["balance"], r["time"]) for r in bank.bank_balance(spark, sf001).collect()}


def test_word_changelog_counts_run_without_gaps(spark, sf001):
    rows = words.word_count_changelog(spark, sf001).orderBy("seq", "position").collect()
    seen = {}
    for r in rows:
        seen[r["word"]] = seen.get(r["word"], 0) + 1
        assert r["count"] == seen[r["word"]]


lines = st.one_of(
    st.none(),
    st.tuples(st.sampled_from(["ann", "Ann", "bo", "", "cy "]), st.sampled_from(["red", "RED", "green", "blue", " blue", "pink", ""]),
              st.sampled_from(["", ",x"])).map(lambda t: f"{t[0]},{t[1]}{t[2]}"),
    st.sampled_from(["no comma", ",", "bo,"]),
)


@SETTINGS
@given(st.lists(lines, min_size=1, max_size=30))
def test_favourite_colour_matches_simulation(spark, tmp_path_factory, values):
    src = write_logs(str(tmp_path_factory.mktemp("colours")),
                     colour_lines=[(i, None, v) for i, v in enumerate(values)])
    current, counts, log = {}, {}, []
    for seq, v in enumerate(values):
        if v is None or "," not in v:
            continue
        user, colour = v.split(",")[0].lower(), v.split(",")[1].lower()
        if colour not in ("red", "green", "blue"):
            continue
        old = current.get(user)
        if old is not None and old != colour:
            counts[old] -= 1
            log.append((seq, 0, old, counts[old]))
        counts[colour] = counts.get(colour, 0) + (0 if old == colour else 1)
        log.append((seq, 1 if old not in (None, colour) else 0, colour, counts[colour]))
        current[user] = colour
    assert dict(rows_of(colours.favourite_colour(spark, src))) == counts
    assert sorted(tuple(r) for r in colours.favourite_colour_changelog(spark, src).collect()) == sorted(log)


changes = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.booleans(),
                             st.sampled_from(["stream", "table"])), min_size=1, max_size=40)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.sampled_from([1, "1", 2, " 2", None])),
                min_size=1, max_size=25))
def test_customers_per_address_matches_simulation(spark, tmp_path_factory, moves):
    import json
    rows = [(i, None, json.dumps({"customer_id": c, "address_id": a})) for i, (c, a) in enumerate(moves)]
    src = write_logs(str(tmp_path_factory.mktemp("moves")), customer_records=rows)
    current, ever = {}, set()
    for c, a in moves:
        text = None if a is None else str(a)
        current[c] = text
        if text is not None:
            ever.add(text)
    expected = {a: sum(1 for v in current.values() if v == a) for a in ever}
    assert dict(rows_of(addresses.customers_per_address(spark, src))) == expected

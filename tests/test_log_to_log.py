"""Jobs from log to log equal their batch jobs, however the input is cut."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keyloom.functions.binary import decode_int64
from keyloom.operators.tables import latest_records
from keyloom.plans import addresses, amounts, bank, colours, words
from keyloom.sources.logs import read_log
from keyloom.streaming import log_to_log
from keyloom.streaming.log_to_log import run_balance_log, run_customer_address_log
from keyloom.streaming.runner import batch_folders, read_log_stream
from keyloom.streaming.tables import TableHistory, complete_names
from tests.conftest import log_table, rows_of


def cut(source: str, folder: str, parts: int) -> list[str]:
    """The log at ``source`` as files of rising seq, with rising times."""
    os.makedirs(folder)
    table = pq.read_table(source).sort_by("seq")
    low, high = pc.min(table["seq"]).as_py(), pc.max(table["seq"]).as_py() + 1
    files = []
    for i in range(parts):
        a, b = (low + (high - low) * k // parts for k in (i, i + 1))
        files.append(os.path.join(folder, f"{i}.parquet"))
        pq.write_table(table.filter((pc.field("seq") >= a) & (pc.field("seq") < b)), files[-1])
        os.utime(files[-1], (1_700_000_000 + i, 1_700_000_000 + i))
    return files


def test_balances_go_on_after_a_stop_and_a_redelivery(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    files = cut(os.path.join(source, "bank_transactions.parquet"), str(tmp_path / "all"), 3)
    os.makedirs(tmp_path / "log")
    for given in (files[:2], files[2:] + files[:1]):
        for i, path in enumerate(given):
            shutil.copy(path, tmp_path / "log" / f"{len(given)}-{i}-{os.path.basename(path)}")
        run_balance_log(read_log_stream(spark, str(tmp_path / "log"), max_files_per_trigger=1),
                        batch_folders(str(tmp_path / "out")), batch_folders(str(tmp_path / "rejects")), str(tmp_path / "work"))
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows_of(got, "seq", "key", "value") == rows_of(bank.bank_balance_changelog_json(spark, source))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rows_of(rejects, "seq", "key", "value") == rows_of(bank.bank_balance_rejects(spark, source), "seq", "key", "value")


@pytest.mark.parametrize("customer_files, address_files", [(4, 1), (1, 3)])
def test_customers_see_their_address_however_the_logs_are_cut(spark, data_root, tmp_path, customer_files, address_files):
    source = os.path.join(data_root, "sf0.001")
    cut(os.path.join(source, "customer_records.parquet"), str(tmp_path / "customers"), customer_files)
    cut(os.path.join(source, "address_changes.parquet"), str(tmp_path / "addresses"), address_files)
    for _ in range(2):  # the second run finds nothing new
        run_customer_address_log(read_log_stream(spark, str(tmp_path / "customers"), max_files_per_trigger=1),
                                 read_log_stream(spark, str(tmp_path / "addresses"), max_files_per_trigger=1),
                                 batch_folders(str(tmp_path / "out")), str(tmp_path / "work"))
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows_of(got, "seq", "key", "value") == rows_of(addresses.customer_address_enrich_json(spark, source))


@pytest.mark.parametrize("late", ["addresses", "customers", "both in turns"])
def test_customers_wait_for_their_address(spark, data_root, tmp_path, late):
    """Whichever log comes a run later, each customer gets the address its key held just before it."""
    source = os.path.join(data_root, "sf0.001")
    parts = {name: cut(os.path.join(source, f"{table}.parquet"), str(tmp_path / f"all-{name}"), 2)
             for name, table in (("customers", "customer_records"), ("addresses", "address_changes"))}
    middle = pq.read_table(parts["customers"][1])["seq"].to_pylist()
    runs = {"addresses": [({"customers": 2}, None), ({"addresses": 2}, None)],
            "customers": [({"addresses": 2}, None), ({"customers": 2}, None)],
            "both in turns": [({"customers": 2, "addresses": 1}, min(middle) - 1), ({"addresses": 1}, 2**63 - 1), ({}, None)]}[late]
    for name in parts:
        os.makedirs(tmp_path / name)
    for arrived, complete_to in runs:
        for name, number in arrived.items():
            for _ in range(number):
                path = parts[name].pop(0)
                shutil.copy(path, tmp_path / name / os.path.basename(path))
        run_customer_address_log(read_log_stream(spark, str(tmp_path / "customers")), read_log_stream(spark, str(tmp_path / "addresses")),
                                 batch_folders(str(tmp_path / "out")), str(tmp_path / "work"), complete_to)
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows_of(got, "seq", "key", "value") == rows_of(addresses.customer_address_enrich_json(spark, source))


def run_in_two(tmp_path, source: str, table: str, run) -> None:
    """``run`` a job over the first half of a log's files, then over the other half and a file that is delivered again."""
    files = cut(os.path.join(source, f"{table}.parquet"), str(tmp_path / "all"), 4)
    os.makedirs(tmp_path / "log")
    for given in (files[:2], files[2:] + files[:1]):
        for i, path in enumerate(given):
            shutil.copy(path, tmp_path / "log" / f"{len(given)}-{i}-{os.path.basename(path)}")
        run(str(tmp_path / "log"), str(tmp_path / "work"))


@pytest.mark.parametrize("table, job, key, batch", [("text_lines", log_to_log.run_word_count_log, "word", words.word_count),
                                                    ("colour_lines", log_to_log.run_favourite_colour_log, "colour", colours.favourite_colour)])
def test_counts_sent_last_are_the_batch_counts(spark, data_root, tmp_path, table, job, key, batch):
    source = os.path.join(data_root, "sf0.001")
    run_in_two(tmp_path, source, table,
               lambda log, work: job(read_log_stream(spark, log), batch_folders(str(tmp_path / "out")), work))
    sent = latest_records(spark.read.parquet(str(tmp_path / "out")), "key", "batch_id", ["value"])
    assert rows_of(sent.select("key", decode_int64(sent["value"]).alias("n"))) == rows_of(batch(spark, source), key, "count")


def test_sums_are_sent_after_every_amount(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    run_in_two(tmp_path, source, "account_amounts", lambda log, work: log_to_log.run_amount_sum_log(
        read_log_stream(spark, log, binary_value=True), batch_folders(str(tmp_path / "out")), work))
    sent = spark.read.parquet(str(tmp_path / "out"))
    assert (rows_of(sent.select("seq", "key", decode_int64(sent["value"]).alias("n")))
            == rows_of(amounts.bank_balance_sum_changelog(spark, source), "seq", "key", "balance"))


def test_history_gives_what_the_whole_log_gives(spark, tmp_path):
    """Joins in time start from a base; changes that arrive late, and customers that do, still count."""
    def land(batch_id, rows):
        os.makedirs(tmp_path / "log" / f"batch_id={batch_id}")
        pq.write_table(log_table(rows), tmp_path / "log" / f"batch_id={batch_id}" / "0.parquet")

    def held(first, last):
        rows = history.between(first, last).collect()
        return {at: {k: max((r.seq, r.value) for r in rows if r.key == k and r.seq < at)[1]
                     for k in {r.key for r in rows if r.seq < at}} for at in range(first, last + 1)}

    history = TableHistory(spark, str(tmp_path / "log"), str(tmp_path / "history"))
    land(0, [(1, "a", "old"), (3, "a", "new"), (5, "b", "kept"), (7, "b", None), (20, "a", "newer")])
    history.keep(10)
    assert len(complete_names(spark, str(tmp_path / "history"))) == 1
    assert sorted(r.seq for r in history.between(10, 15).collect()) == [3, 7]
    assert held(10, 21)[21] == {"a": "newer", "b": None}
    assert held(2, 4) == {2: {"a": "old"}, 3: {"a": "old"}, 4: {"a": "new"}}
    land(1, [(4, "a", "late"), (6, "c", "late too")])
    assert held(10, 10)[10] == {"a": "late", "b": None, "c": "late too"}
    history.keep(11)  # two records since the last base, which has two: not yet worth a new one
    assert len(complete_names(spark, str(tmp_path / "history"))) == 1
    land(2, [(9, "b", "back")])
    history.keep(12)
    assert len(complete_names(spark, str(tmp_path / "history"))) == 2
    assert held(12, 12)[12] == {"a": "late", "b": "back", "c": "late too"}
    assert read_log(spark, str(tmp_path / "log")).count() == 8

"""Streaming jobs equal their batch jobs whatever the micro-batch boundaries,
across restarts, and when the last batch is replayed after a failure."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from keyloom.plans import addresses, amounts, bank, colours, words
from keyloom.streaming import jobs

PARTS = 4


def split_log(src_file: str, folder: str, parts: int = PARTS, bounds: list[int] | None = None) -> list[str]:
    """Write a log as ``parts`` files cut at seq bounds, with rising modification
    times so a file stream reads them in seq order."""
    table = pq.read_table(src_file).sort_by("seq")
    seqs = table.column("seq").to_pylist()
    if bounds is None:
        bounds = [seqs[len(seqs) * i // parts] for i in range(1, parts)]
    os.makedirs(folder, exist_ok=True)
    paths, start = [], 0
    edges = [*bounds, None]
    for i, edge in enumerate(edges):
        stop = len(seqs) if edge is None else next((j for j, s in enumerate(seqs) if s >= edge), len(seqs))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(start, stop - start), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
        start = stop
    return paths


def seq_below(table, bound, invert=False):
    """Row mask of an Arrow table: seq below ``bound`` (or at or above it)."""
    import pyarrow.compute as pc
    mask = pc.less(table.column("seq"), bound)
    return pc.invert(mask) if invert else mask


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def replay_last_batch(checkpoint: str) -> None:
    """Forget that the last micro-batch was committed, as if the job died after
    writing its output but before committing; the next run re-executes it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_word_count_stream_batches_restart_and_replay(spark, sf001, tmp_path):
    logs = str(tmp_path / "lines")
    parts = split_log(os.path.join(sf001, "text_lines.parquet"), str(tmp_path / "all"))
    os.makedirs(logs)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for p in parts[:2]:
        os.link(p, os.path.join(logs, os.path.basename(p)))
    jobs.run_word_count_stream(spark, logs, out, cp, max_files_per_trigger=1)
    replay_last_batch(cp)
    for p in parts[2:]:
        os.link(p, os.path.join(logs, os.path.basename(p)))
    jobs.run_word_count_stream(spark, logs, out, cp, max_files_per_trigger=1)
    got = jobs.read_upserts(spark, out, "word").select("word", "count")
    assert same_rows(got, words.word_count(spark, sf001))
    assert jobs.read_batches(spark, out).select("batch_id").distinct().count() >= PARTS


@pytest.mark.slow
def test_bank_balance_stream_and_state_scan(spark, sf001, tmp_path):
    src = str(tmp_path / "tx")
    parts = split_log(os.path.join(sf001, "bank_transactions.parquet"), src)
    # A copy of an early file delivered again later, under a new name.
    redelivered = os.path.join(src, "part-999.parquet")
    pq.write_table(pq.read_table(parts[0]), redelivered)
    os.utime(redelivered, (1_800_000_000, 1_800_000_000))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    jobs.run_bank_balance_stream(spark, src, out, cp, max_files_per_trigger=1)
    replay_last_batch(os.path.join(cp, "changelog"))
    jobs.run_bank_balance_stream(spark, src, out, cp, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/changelog").select("seq", "key", "count", "balance", "time")
    assert same_rows(got, bank.bank_balance_changelog(spark, sf001))
    rejects = jobs.read_stream_rejects(spark, out)
    assert same_rows(rejects.select("seq"), bank.bank_balance_rejects(spark, sf001).select("seq"))


@pytest.mark.slow
def test_bank_balance_resume_over_runs(spark, sf001, tmp_path):
    logs = str(tmp_path / "tx")
    parts = split_log(os.path.join(sf001, "bank_transactions.parquet"), str(tmp_path / "all"))
    os.makedirs(logs)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for p in parts:
        os.link(p, os.path.join(logs, os.path.basename(p)))
        jobs.run_bank_balance_resume(spark, logs, out, cp)
    expected = bank.bank_balance(spark, sf001)
    assert same_rows(jobs.read_balance_table(spark, out), expected)
    scanned = jobs.scan_balance_state(spark, cp)
    assert same_rows(scanned, expected)
    assert same_rows(jobs.scan_balance_state(spark, cp), scanned)


@pytest.mark.slow
def test_running_sum_stream(spark, sf001, tmp_path):
    src = str(tmp_path / "amounts")
    split_log(os.path.join(sf001, "account_amounts.parquet"), src)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    jobs.run_bank_balance_sum_stream(spark, src, out, cp, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/changelog").select("seq", "key", "balance")
    assert same_rows(got, amounts.bank_balance_sum_changelog(spark, sf001))


@pytest.mark.slow
def test_favourite_colour_stream(spark, sf001, tmp_path):
    src = str(tmp_path / "lines")
    split_log(os.path.join(sf001, "colour_lines.parquet"), src)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    jobs.run_favourite_colour_stream(spark, src, out, cp, max_files_per_trigger=1)
    got = jobs.read_upserts(spark, out, "colour").selectExpr("colour", "CAST(count AS BIGINT) AS count")
    assert same_rows(got, colours.favourite_colour(spark, sf001))


@pytest.mark.slow
def test_customer_address_enrich_stream(spark, sf001, tmp_path):
    cust, addr = str(tmp_path / "customers"), str(tmp_path / "addresses")
    seqs = sorted(pq.read_table(os.path.join(sf001, "customer_records.parquet")).column("seq").to_pylist())
    bounds = [seqs[len(seqs) * i // PARTS] for i in range(1, PARTS)]
    split_log(os.path.join(sf001, "customer_records.parquet"), cust, bounds=bounds)
    split_log(os.path.join(sf001, "address_changes.parquet"), addr, bounds=bounds)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    jobs.run_customer_address_enrich_stream(spark, cust, addr, out, cp, max_files_per_trigger=1)
    got = spark.read.parquet(out).select(*addresses.ENRICHED_COLUMNS)
    assert same_rows(got, addresses.customer_address_enrich(spark, sf001))


@pytest.mark.slow
def test_favourite_colour_changelog_stream_over_runs(spark, sf001, tmp_path):
    logs = str(tmp_path / "lines")
    parts = split_log(os.path.join(sf001, "colour_lines.parquet"), str(tmp_path / "all"))
    os.makedirs(logs)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for p in parts[:2]:
        os.link(p, os.path.join(logs, os.path.basename(p)))
    jobs.run_favourite_colour_changelog_stream(spark, logs, out, cp, max_files_per_trigger=1)
    for p in parts[2:]:
        os.link(p, os.path.join(logs, os.path.basename(p)))
    jobs.run_favourite_colour_changelog_stream(spark, logs, out, cp, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/changelog").select("seq", "step", "colour", "count")
    assert same_rows(got, colours.favourite_colour_changelog(spark, sf001))


@pytest.mark.slow
def test_word_count_changelog_stream(spark, sf001, tmp_path):
    src = str(tmp_path / "lines")
    split_log(os.path.join(sf001, "text_lines.parquet"), src)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    jobs.run_word_count_changelog_stream(spark, src, out, cp, max_files_per_trigger=1)
    got = spark.read.parquet(out).select("seq", "position", "word", "count")
    assert same_rows(got, words.word_count_changelog(spark, sf001))


def test_late_records_count_and_copies_do_not(spark, sf001, tmp_path):
    """The later half of a log first, then the earlier half with a copy of the later one."""
    parts = split_log(os.path.join(sf001, "bank_transactions.parquet"), str(tmp_path / "all"), parts=2)
    logs, out, cp = (str(tmp_path / name) for name in ("logs", "out", "cp"))
    os.makedirs(logs)
    os.link(parts[1], os.path.join(logs, "first.parquet"))
    jobs.run_bank_balance_resume(spark, logs, out, cp)
    os.link(parts[0], os.path.join(logs, "second.parquet"))
    pq.write_table(pq.read_table(parts[1]), os.path.join(logs, "again.parquet"))
    jobs.run_bank_balance_resume(spark, logs, out, cp)
    assert same_rows(jobs.read_balance_table(spark, out), bank.bank_balance(spark, sf001))

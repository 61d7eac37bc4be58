"""The command line runs a batch job and a streaming job end to end."""

from __future__ import annotations

import os

from keyloom import cli
from keyloom.plans import bank


def test_cli_runs_batch_and_stream(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "out")
    cli.main(["run", "bank_balance", "--input", src, "--output", out])
    written = spark.read.parquet(os.path.join(out, "bank_balance"))
    expected = bank.bank_balance(spark, src)
    assert written.count() == expected.count() and written.exceptAll(expected).count() == 0
    assert spark.read.parquet(os.path.join(out, "bank_balance_rejects")).count() > 0
    cli.main(["stream", "bank_balance", "--input", src, "--output", out, "--checkpoint", str(tmp_path / "cp")])
    from keyloom.streaming.jobs import read_balance_table
    streamed = read_balance_table(spark, os.path.join(out, "bank_balance_stream"))
    assert streamed.count() == expected.count() and streamed.exceptAll(expected).count() == 0


def test_topic_records_map_onto_the_log_shape(spark):
    import datetime as dt

    from keyloom.sources.kafka import _as_log, to_topic_records
    # Rows shaped like the Kafka source's output, made up for the test.
    records = spark.createDataFrame(
        [(b"a", b'{"amount":1}', "t", 0, 5, dt.datetime(2026, 2, 1)), (None, None, "t", 0, 6, dt.datetime(2026, 2, 1))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    log = _as_log(records, binary_value=False, seq_expr=None)
    assert log.columns == ["seq", "key", "value", "log_time"]
    assert [tuple(r)[:3] for r in log.orderBy("seq").collect()] == [(5, "a", '{"amount":1}'), (6, None, None)]
    back = to_topic_records(log).orderBy("key").collect()
    assert [(r["key"], r["value"]) for r in back] == [(None, None), (b"a", b'{"amount":1}')]

"""User functions on streams and with very many results."""

from __future__ import annotations

from pyspark.sql import types as T

from keyloom.operators.custom import flat_map_records, fold_per_key
from keyloom.streaming.jobs import run_user_fold_stream
from keyloom.streaming.runner import batch_folders, read_log_stream
from tests.conftest import log_table, rows_of, write_logs


def _append(state: dict, record: dict) -> dict:
    state["text"] = (state["text"] + record["value"])[-12:]  # the order of the records matters
    state["n"] += 1
    return state


def _empty() -> dict:
    return {"text": "", "n": 0}


def _joined(first: dict, second: dict) -> dict:
    return {"text": (first["text"] + second["text"])[-12:], "n": first["n"] + second["n"]}


def test_a_fold_goes_on_over_three_runs(spark, tmp_path):
    import os

    import pyarrow.parquet as pq
    rows = [(i, "hot" if i % 3 else f"k{i % 5}", chr(97 + i % 26)) for i in range(120)]
    kind = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.LongType())])
    whole = write_logs(str(tmp_path / "whole"), log=rows)
    want = rows_of(fold_per_key(spark.read.parquet(f"{whole}/log.parquet"), _empty, _append, kind, columns=["value"]))
    for name, combine in (("plain", None), ("split", _joined)):
        logs = tmp_path / name
        os.makedirs(logs)
        for run, (a, b) in enumerate(((0, 50), (40, 51), (51, 120))):  # the second run brings ten records again
            pq.write_table(log_table(rows[a:b]), str(logs / f"{run}.parquet"))
            run_user_fold_stream(read_log_stream(spark, str(logs)), _empty, _append, kind, batch_folders(str(tmp_path / f"{name}-out")),
                                 str(tmp_path / f"{name}-work"), combine=combine, piece_rows=10)
        assert rows_of(spark.read.parquet(str(tmp_path / f"{name}-out")), "seq", "key", "state") == want


def test_a_record_may_have_very_many_results(spark):
    df = spark.createDataFrame([(1, "a", 300_000), (2, "b", None), (3, "c", 0), (4, "d", 2)], "seq long, key string, n long")
    out = flat_map_records(df, lambda n: (i * i for i in range(n)), "n", T.LongType(), value="n")
    assert out.columns == ["seq", "key", "position", "n"] and out.count() == 300_002
    assert out.where("n <> CAST(position AS BIGINT) * position").count() == 0
    assert rows_of(out.where("seq = 4")) == [(4, "d", 0, 0), (4, "d", 1, 1)]

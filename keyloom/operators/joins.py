"""Enrichment joins of a record stream with a changelog table.

* ``asof_join``: each record sees the table as it stood when it arrived
  (the value its key held just before its ``seq``); later table changes never
  revise earlier rows.
* ``lookup_join``: each record sees the final table (a replicated lookup
  table). Spark broadcasts the table if its size in bytes allows; beyond the
  limit a shuffle join is used, which adaptive execution splits when a key is
  hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.scan import DEFAULT_PIECE_ROWS, last_before


def _union_for_asof(stream: DataFrame, changelog: DataFrame, key: str, seq: str,
                    table_value: str) -> DataFrame:
    value_type = T.StructType([T.StructField("v", changelog.schema[table_value].dataType)])
    s = stream.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(seq).alias("_q"), F.lit(1).alias("_side"),
        F.struct(*stream.columns).alias("_s"),
        F.lit(None).cast(value_type).alias("_t"),
    )
    stream_struct = s.schema["_s"].dataType
    t = changelog.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(seq).alias("_q"), F.lit(0).alias("_side"),
        F.lit(None).cast(stream_struct).alias("_s"),
        F.struct(F.col(table_value).alias("v")).alias("_t"),
    )
    return s.unionByName(t)


def asof_join(stream: DataFrame, changelog: DataFrame, key: str = "key",
              seq: str = "seq", table_value: str = "value", out: str = "table_value",
              piece_rows: int = DEFAULT_PIECE_ROWS, stats_from: DataFrame | None = None) -> DataFrame:
    """Attach to every stream row the table value its key held just before it.

    ``stream`` and ``changelog`` share one ``seq`` order. Changelog rows with a
    null key are skipped and a null value deletes the key. Stream rows with a
    null key have nothing to join and are dropped. The result has the
    stream's columns plus ``out``: the table value (null when the key was
    absent or deleted at that moment).

    Both sides are unioned and scanned once per key in ``seq`` order, with the
    table first on equal ``seq``; a large key is split into ``seq`` pieces.
    ``stats_from`` may give cheaper (key, seq) rows of both sides, such as the
    raw logs, to size the pieces.
    """
    both = _union_for_asof(stream, changelog, key, seq, table_value)
    stats = None if stats_from is None else stats_from.select(F.col(key).alias("_k"), F.col(seq).alias("_q"))
    scanned = last_before(both, "_k", ["_q", "_side"], "_t", "_before", piece_rows, stats_from=stats)
    return scanned.where(F.col("_side") == 1).select("_s.*", F.col("_before")["v"].alias(out))


def lookup_join(stream: DataFrame, table: DataFrame, on: Sequence[str] | str | Column,
                how: str = "inner") -> DataFrame:
    """Join ``stream`` to a lookup ``table`` (``inner`` or ``left``).

    No hint: adaptive execution broadcasts the table if its measured size is below
    ``spark.sql.autoBroadcastJoinThreshold`` bytes."""
    return stream.join(table, on, how)

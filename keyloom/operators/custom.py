"""User-supplied per-record functions, run as Arrow-batched pandas UDFs.

* :func:`map_records` applies a function as a filter, value mapper, key
  selector or joiner of two values.
* :func:`flat_map_records` turns each record into zero or more values with
  the same key.
* :func:`fold_per_key` folds each key's records in ``seq`` order with an
  initializer and an accumulator that need not be commutative.

Built-in column expressions are always faster; these exist for logic that
cannot be written as one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type

from keyloom.operators.scan import DEFAULT_PIECE_ROWS, PIECE, large_keys, with_pieces
from keyloom.session import ship_package

ROLES = ("filter", "value", "key", "join")
ROWS_SENT = 10_000  # results of a flat map that a task holds at a time


def _scalar(fn: Callable[..., Any], return_type: T.DataType):
    def run(*cols: pd.Series) -> pd.Series:
        return pd.Series([fn(*args) for args in zip(*cols)], dtype=object)
    return pandas_udf(run, return_type)


def map_records(df: DataFrame, fn: Callable[..., Any], role: str, inputs: list[str],
                return_type: T.DataType = T.StringType(), key: str = "key",
                value: str = "value", out: str | None = None) -> DataFrame:
    """Apply ``fn`` per record to the ``inputs`` columns.

    ``role`` is ``filter`` (keep rows where ``fn`` is true), ``value``
    (replace ``value``), ``key`` (replace ``key``) or ``join`` (combine two
    values, such as the sides of a join, into column ``out``)."""
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    ship_package(df.sparkSession)
    args = [F.col(c) for c in inputs]
    if role == "filter":
        return df.where(_scalar(lambda *a: bool(fn(*a)), T.BooleanType())(*args))
    target = {"value": value, "key": key, "join": out or "joined"}[role]
    return df.withColumn(target, _scalar(fn, return_type)(*args))


def flat_map_records(df: DataFrame, fn: Callable[[Any], Iterable], input_col: str = "value",
                     element_type: T.DataType = T.StringType(), value: str = "value",
                     position: str = "position") -> DataFrame:
    """One output row per element that ``fn`` gives for the input, keeping the other columns
    and adding the element's 0-based ``position``.

    ``fn`` may be a generator: its elements are passed on as they come, ROWS_SENT at a time, so a record may have any
    number of them. A null input has none."""
    ship_package(df.sparkSession)
    others = [c for c in df.columns if c != value]
    names = [*others, position, value]
    schema = T.StructType([*(df.schema[c] for c in others), T.StructField(position, T.IntegerType()), T.StructField(value, element_type)])
    kind = to_arrow_type(element_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part(batch: pa.RecordBatch, rows: list[int], places: list[int], values: list) -> pa.RecordBatch:
            kept = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(others))]
            return pa.RecordBatch.from_arrays([*kept, pa.array(places, pa.int32()), pa.array(values, kind)], names=names)

        for batch in batches:
            rows, places, values = [], [], []
            for row, given in enumerate(batch.column(len(others))):
                for place, element in enumerate(fn(given.as_py()) if given.is_valid else ()):
                    rows.append(row)
                    places.append(place)
                    values.append(element)
                    if len(rows) == ROWS_SENT:
                        yield part(batch, rows, places, values)
                        rows, places, values = [], [], []
            yield part(batch, rows, places, values)

    return df.select(*others, F.col(input_col).alias("__input")).mapInArrow(run, schema)


def fold_states(df: DataFrame, init: Callable[[], Any], step: Callable[[Any, dict], Any], key: str = "key", seq: str = "seq",
                columns: list[str] | None = None, partitions: int | None = None,
                combine: Callable[[Any, Any], Any] | None = None, piece_rows: int = DEFAULT_PIECE_ROWS,
                start: DataFrame | None = None) -> DataFrame:
    """As :func:`fold_per_key`, with each state pickled: (seq, key, state).

    ``start`` (key, state) gives states from which keys go on instead of ``init()``."""
    ship_package(df.sparkSession)
    columns = list(columns or [c for c in df.columns if c not in (key, seq)])
    rows = df.where(F.col(key).isNotNull()).select(key, seq, *columns)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    large = None if combine is None else large_keys(rows, key, seq, piece_rows)
    begun = rows.withColumn("_start", F.lit(None).cast("binary"))
    if start is not None:
        # Arrival numbers aren't negative, so a row at -1 comes before all records.
        begun = begun.unionByName(start.join(rows.select(key).distinct(), key, "left_semi").select(
            key, F.lit(-1).cast("bigint").alias(seq), F.col("state").alias("_start")), allowMissingColumns=True)
    pieces = (begun.withColumns({PIECE: F.lit(0)}) if large is None
              else with_pieces(begun, key, seq, piece_rows, stats_from=rows, large=large).drop("_large"))
    schema = T.StructType([T.StructField(seq, T.LongType()), T.StructField(key, T.StringType()),
                           T.StructField(PIECE, T.IntegerType()), T.StructField("state", T.BinaryType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        for batch in batches:
            out = {seq: [], key: [], PIECE: [], "state": []}
            for r in batch.to_dict("records"):
                group = (r[key], r[PIECE])
                if group != current:
                    current, state = group, init()
                if r["_start"] is not None:
                    state = pickle.loads(r["_start"])
                    continue
                state = step(state, {c: r[c] for c in columns})
                out[seq].append(r[seq])
                out[key].append(r[key])
                out[PIECE].append(r[PIECE])
                out["state"].append(pickle.dumps(state))
            yield pd.DataFrame(out)

    local = pieces.repartition(n, key, PIECE).sortWithinPartitions(key, PIECE, seq).mapInPandas(fold, schema)
    return local.drop(PIECE) if large is None else _with_carries(local, large, combine, key, seq)


def _with_carries(local: DataFrame, large: DataFrame, combine: Callable[[Any, Any], Any], key: str, seq: str) -> DataFrame:
    """States of large keys' pieces combined with those of the pieces before them."""
    def carry_in(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values(PIECE)
        acc, carries = None, []
        for blob in summaries["summary"]:
            carries.append(None if acc is None else pickle.dumps(acc))
            part = pickle.loads(blob)
            acc = part if acc is None else combine(acc, part)
        return pd.DataFrame({key: summaries[key].to_numpy(), PIECE: summaries[PIECE].to_numpy(), "carry": carries})

    # One summary per piece of a large key: at most rows / piece_rows rows,
    # and one group per large key holds only that key's pieces.
    carries = (local.join(large.select(key), key, "left_semi")
               .groupBy(key, PIECE).agg(F.max_by("state", F.col(seq)).alias("summary"))
               .groupBy(key).applyInPandas(carry_in, f"`{key}` string, {PIECE} int, carry binary"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            states = [state if carry is None else pickle.dumps(combine(pickle.loads(carry), pickle.loads(state)))
                      for state, carry in zip(batch["state"], batch["carry"])]
            yield pd.DataFrame({seq: batch[seq].to_numpy(), key: batch[key].to_numpy(), "state": states})

    return (local.join(carries, [key, PIECE], "left").select(seq, key, "state", "carry")
            .mapInPandas(finish, f"`{seq}` long, `{key}` string, state binary"))


def readable_states(states: DataFrame, state_type: T.DataType, key: str = "key", seq: str = "seq") -> DataFrame:
    """Pickled states as values of ``state_type``."""
    schema = T.StructType([T.StructField(seq, T.LongType()), T.StructField(key, T.StringType()), T.StructField("state", state_type)])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({seq: batch[seq].to_numpy(), key: batch[key].to_numpy(), "state": [pickle.loads(s) for s in batch["state"]]})

    return states.select(seq, key, "state").mapInPandas(read, schema)


def fold_per_key(df: DataFrame, init: Callable[[], Any], step: Callable[[Any, dict], Any],
                 state_type: T.DataType, key: str = "key", seq: str = "seq",
                 columns: list[str] | None = None, partitions: int | None = None,
                 combine: Callable[[Any, Any], Any] | None = None,
                 piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """The state after every record of each key, folding in ``seq`` order.

    ``step(state, record)`` gets the previous state and the record as a dict
    of ``columns`` and returns the new state, which may be the old one changed
    in place; ``init()`` seeds each key.
    Output: (seq, key, state). States must fit ``state_type`` (a dict for a
    struct) and be picklable.

    Records are hash-partitioned and sorted by (key, seq) inside each
    partition; the fold streams through the partition's Arrow batches,
    carrying the state across batch boundaries, so memory stays at one batch
    however many records a key has.

    Without ``combine`` a key's records are folded one after another by one
    task. With ``combine`` (an associative function such that folding ``xs``
    then ``ys`` equals ``combine(fold(xs), fold(ys))``, both folds starting
    from ``init()``), keys with more than ``piece_rows`` records are cut into
    seq pieces folded in parallel, and each row's state is combined with the
    summary of the pieces before it.
    """
    states = fold_states(df, init, step, key, seq, columns, partitions, combine, piece_rows)
    return readable_states(states, state_type, key, seq)


def final_states(folded: DataFrame, key: str = "key", seq: str = "seq") -> DataFrame:
    """Each key's state after its last record."""
    return folded.groupBy(key).agg(F.max_by(F.col("state"), F.col(seq)).alias("state"))

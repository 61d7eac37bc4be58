"""Changelogs as tables: latest value per key, compaction and regrouping.

In a changelog a later record for a key replaces the earlier one, a null value
deletes the key and records with a null key are skipped. "Later" is higher
``seq``. Latest-per-key is an aggregate (``max_by`` on ``seq``) rather than a
window, so a key with many updates is combined map-side and never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.scan import DEFAULT_PIECE_ROWS, last_before, running_totals


def latest_records(df: DataFrame, key: str = "key", seq: str = "seq",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The record with the highest ``seq`` per non-null key, tombstones kept.

    Returns ``key`` plus ``columns`` (default: all others, ``seq`` included)."""
    columns = [c for c in (columns or df.columns) if c != key]
    if seq not in columns:
        columns.append(seq)
    latest = F.max_by(F.struct(*columns), F.col(seq)).alias("_r")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(latest)
            .select(key, *[F.col("_r")[c].alias(c) for c in columns]))


def table_snapshot(df: DataFrame, key: str = "key", value: str = "value",
                   seq: str = "seq", columns: Sequence[str] | None = None) -> DataFrame:
    """Live rows of a changelog: latest record per key, deleted keys dropped."""
    cols = list(columns) if columns else [value, seq]
    if value not in cols:
        cols.insert(0, value)
    return latest_records(df, key, seq, cols).where(F.col(value).isNotNull())


def snapshot_as_of(df: DataFrame, upto_seq: int, key: str = "key",
                   value: str = "value", seq: str = "seq") -> DataFrame:
    """The table as it stood once every record with ``seq <= upto_seq`` was applied."""
    return table_snapshot(df.where(F.col(seq) <= F.lit(upto_seq)), key, value, seq)


def compact_changelog(df: DataFrame, key: str = "key", value: str = "value",
                      seq: str = "seq", keep_tombstones: bool = True) -> DataFrame:
    """Rewrite a changelog keeping only each key's last record, columns unchanged.

    With ``keep_tombstones`` a deleting record stays, so readers downstream also
    delete; without it deleted keys vanish entirely."""
    out = latest_records(df, key, seq).select(*df.columns)
    return out if keep_tombstones else out.where(F.col(value).isNotNull())


def group_counts(df: DataFrame, entity: str, group: str, seq: str = "seq") -> DataFrame:
    """Entities per group where each entity belongs to the group of its latest
    record (``group`` may be null: in no group). Every group that held an entity
    at some point is listed, with 0 once emptied.

    Equivalent to summing the signed deltas of ``group_deltas`` per group, but
    computed as two aggregates without ordering work.
    """
    current = (df.groupBy(entity)
               .agg(F.max_by(F.col(group), F.col(seq)).alias(group))
               .where(F.col(group).isNotNull())
               .groupBy(group).agg(F.count(F.lit(1)).alias("count")))
    ever = df.where(F.col(group).isNotNull()).select(group).distinct()
    return (ever.join(current, group, "left")
            .select(group, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def group_deltas(df: DataFrame, entity: str, group: str, seq: str = "seq",
                 piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Signed count changes per group as entities move between groups.

    Input rows are (entity, group, seq), one per change, group non-null.
    Per row, in ``seq`` order per entity: a new entity gives (group, +1, step 0);
    a move gives (old, -1, step 0) and (new, +1, step 1); a repeat of the
    current group gives (group, 0, step 0). Output: seq, step, group, delta.
    """
    prev = last_before(df.withColumn("_g", F.struct(F.col(group).alias("g"))),
                       entity, [seq], "_g", "_prev", piece_rows)
    old = F.col("_prev")["g"]
    new = F.col(group)

    def row(g: Column, d: int, s: int) -> Column:
        return F.struct(F.lit(s).cast("int").alias("step"), g.alias(group),
                        F.lit(d).cast("bigint").alias("delta"))

    deltas = (F.when(old.isNull(), F.array(row(new, 1, 0)))
              .when(old == new, F.array(row(new, 0, 0)))
              .otherwise(F.array(row(old, -1, 0), row(new, 1, 1))))
    return prev.select(F.col(seq), F.inline(deltas))


def running_group_counts(deltas: DataFrame, group: str, seq: str = "seq",
                         step: str = "step", delta: str = "delta",
                         piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Each group's count after every delta, in (seq, step) order."""
    return (running_totals(deltas, group, [seq, step], sums={"count": delta},
                           piece_rows=piece_rows)
            .select(seq, step, group, F.col("count").cast("bigint").alias("count")))

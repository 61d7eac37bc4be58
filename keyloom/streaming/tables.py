"""Tables that streaming jobs keep current, and running totals that go on from one batch to the next."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.scan import DEFAULT_PIECE_ROWS, running_totals
from keyloom.operators.tables import latest_records
from keyloom.sources.logs import log_schema
from keyloom.streaming.runner import BATCH_ID, file_system


def complete_names(spark: SparkSession, path: str) -> list[str]:
    """Names under ``path`` that :func:`mark_complete` was given, in order."""
    fs, folder = file_system(spark, f"{path}/complete")
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def mark_complete(spark: SparkSession, path: str, name: str) -> None:
    """Note that folder ``name`` is written in full, whatever committer wrote it."""
    fs, mark = file_system(spark, f"{path}/complete/{name}")
    fs.create(mark).close()


class CurrentTable:
    """A table with one row per key, rewritten batch by batch.

    Every merge writes a whole new version in a folder of its own and then marks it complete, so readers never
    see half a merge. :meth:`location` is the newest complete version: a plain Parquet folder. A batch that is
    merged again after a failure starts from the version before it. A merge costs what the table holds,
    however many batches came before. Versions made in this run are removed once two newer ones are complete."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key
        self.made: list[str] = []

    def location(self, before: int | None = None) -> str | None:
        """Folder of the newest complete version (of those of batches ``before`` the given one), if there is any."""
        names = [name for name in complete_names(self.spark, self.path) if before is None or int(name.split("-")[0]) < before]
        return f"{self.path}/versions/{names[-1]}" if names else None

    def read(self, before: int | None = None) -> DataFrame | None:
        found = self.location(before)
        return self.spark.read.parquet(found) if found else None

    def merge(self, rows: DataFrame, batch_id: int, deleted: Column | None = None) -> None:
        """Put ``rows``, one for each changed key, in place of the rows with their keys; ``deleted`` ones only remove."""
        name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        changes, version = f"{self.path}/changes/{name}", f"{self.path}/versions/{name}"
        gone = F.lit(False) if deleted is None else deleted
        rows.withColumn("_deleted", gone).write.parquet(changes)
        changed = self.spark.read.parquet(changes)
        table, old = changed.where("not _deleted").drop("_deleted"), self.read(batch_id)
        if old is not None:
            table = old.join(changed.select(self.key), self.key, "left_anti").unionByName(table)
        # Even files, or each version would have more of them than the one before.
        table.hint("rebalance").write.parquet(version)
        mark_complete(self.spark, self.path, name)
        self.made.append(name)
        fs, _ = file_system(self.spark, self.path)
        for old_name in self.made[:-2]:
            for part in ("complete", "versions", "changes"):
                fs.delete(file_system(self.spark, f"{self.path}/{part}/{old_name}")[1], True)
        self.made = self.made[-2:]


class TableHistory:
    """The table of a landed changelog as it stood at some arrival numbers, so that a join in time can start
    from one of them and not from the log's beginning.

    ``log`` is a folder filled by :func:`keyloom.streaming.jobs.land_stream`. A base holds the last record of every
    key, deletions too, up to an arrival number. Records landed after a base was made are read beside it, even old
    ones that come late, so results are those of the whole log. Bases stay, for stream records that come late; all
    together they hold at most about twice the rows of the log."""

    def __init__(self, spark: SparkSession, log: str, path: str):
        self.spark, self.log, self.path = spark, log, path

    def _parts(self, first: int) -> tuple[DataFrame | None, DataFrame, int]:
        """The newest base before arrival number ``first``, the records it doesn't cover and the last landed batch."""
        log = self.spark.read.schema(log_schema().add(BATCH_ID, "long")).parquet(self.log)
        fs, folder = file_system(self.spark, self.log)
        landed = max((int(name.split("=")[1]) for f in fs.listStatus(folder)
                      if (name := f.getPath().getName()).startswith(f"{BATCH_ID}=")), default=-1)
        names = [name for name in complete_names(self.spark, self.path) if int(name.split("-")[0]) < first]
        if not names:
            return None, log.drop(BATCH_ID), landed
        upto, through = map(int, names[-1].split("-")[:2])
        # Apart, so that folders are skipped by their number and files by their range of seq.
        rest = log.where(F.col(BATCH_ID) > through).union(log.where((F.col(BATCH_ID) <= through) & (F.col("seq") > upto)))
        return self.spark.read.schema(log_schema()).parquet(f"{self.path}/bases/{names[-1]}"), rest.drop(BATCH_ID), landed

    def between(self, first: int, last: int) -> DataFrame:
        """Records that settle what every key held at the arrival numbers from ``first`` to ``last``."""
        base, rest, _ = self._parts(first)
        rest = rest.where(F.col("seq") <= last)
        return rest if base is None else base.union(rest)

    def keep(self, first: int) -> None:
        """Make a base for arrival numbers from ``first`` on, once the records since the last one outnumber it."""
        base, rest, landed = self._parts(first)
        rest = rest.where(F.col("seq") < first)
        if rest.count() <= (0 if base is None else base.count()):
            return
        name = f"{first - 1:020d}-{landed:012d}-{uuid.uuid4().hex}"
        rows = latest_records(rest if base is None else base.union(rest)).select(*log_schema().names)
        rows.write.parquet(f"{self.path}/bases/{name}")
        mark_complete(self.spark, self.path, name)


def continued_totals(rows: DataFrame, key: str, order: Sequence[str], totals: CurrentTable, batch_id: int,
                     counts: Sequence[str] = (), sums: dict[str, str] | None = None, maxes: dict[str, str] | None = None,
                     piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """:func:`keyloom.operators.scan.running_totals` over a batch's ``rows``, going on from the ``totals`` of
    earlier batches. The totals after this batch are merged into ``totals``.

    Busy keys are split into pieces as in batch, so no task gets all rows of one, however large the table of totals is."""
    sums, maxes = dict(sums or {}), dict(maxes or {})
    names = [*counts, *sums, *maxes]
    saved = totals.read(batch_id)
    after = running_totals(rows, key, order, counts, sums, maxes, piece_rows, start=saved)
    added = rows.groupBy(key).agg(*[F.count(F.lit(1)).alias(c) for c in counts], *[F.sum(c).alias(n) for n, c in sums.items()],
                                  *[F.max(c).alias(n) for n, c in maxes.items()])
    if saved is not None:
        saved = saved.select(key, *[F.col(n).alias(f"_saved_{n}") for n in names])
        carried = {n: F.greatest(n, f"_saved_{n}") if n in maxes else F.col(n) + F.coalesce(F.col(f"_saved_{n}"), F.lit(0)) for n in names}
        added = added.join(saved, key, "left").withColumns(carried).select(*added.columns)
    totals.merge(added, batch_id)
    return after

"""Helpers shared by the operators: tables, intermediate tables and links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.session import ship_package
from keyloom.sources.logs import table_path
from keyloom.streaming.runner import fresh_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``source_dir`` with the columns it has."""
    return spark.read.parquet(table_path(source_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and a table
    used several times is computed once."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_file_order(docs: DataFrame, into: str) -> DataFrame:
    """``docs``, read from files that Spark wrote in order, with each row's place (from 0) as column ``into``, or in place of it.

    Spark reads large files first and packs small ones together, so the order
    of the rows is lost on reading. File names keep it: they start with the number
    of the task that wrote them. Only one row for each file is sent to all tasks."""
    placed = docs.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    task = F.regexp_extract("__file", r"^part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(task, "__file").rowsBetween(Window.unboundedPreceding, -1)
    files = (placed.groupBy("__file").agg(F.count("*").alias("__rows"))
             .select("__file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before")))
    return (placed.join(F.broadcast(files), "__file")
            .select(*[c for c in docs.columns if c != into], (F.col("__before") + F.col("__row")).alias(into)))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df`` passed through ``run`` in Arrow batches, with this package on the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def part_of(column: str, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``: fixed folds of the rows.

    A null id has no fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of each text of a batch, null as empty, one at a time."""
    for value in batch.column(batch.schema.get_field_index(column)):
        yield value.as_py() or b""


def byte_of_letter() -> dict[str, int]:
    """The byte for which each letter of a byte-level vocabulary stands: printable Latin-1
    characters for themselves, those from U+0100 on for the other bytes in order."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


def labelled_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of about ``max_rows`` rows at most,
    chosen by a hash of the id. That bound makes it safe to broadcast, so a join
    with the documents doesn't shuffle their texts."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", label)
    share = min(1.0, max_rows / max(1, known.count()))
    return F.broadcast(known.where(F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each linked node.

    ``links`` has the columns ``a`` and ``b`` (any order, repeats allowed);
    the result has ``node`` and ``component``. Nodes without links are left
    out. Links are rewired by turns to the smallest neighbour of their larger
    and of their smaller end, which flattens chains and trees to stars in a
    logarithmic number of turns. Every turn is a joined aggregate over the
    links, so no component is gathered in one place, and its result is
    stored, so a lost executor costs at most one turn."""
    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a")
                 .select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("root").alias("b")).distinct())
        pairs = stored(small, "links")
        before, now = now, state(pairs)
    members = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(roots)

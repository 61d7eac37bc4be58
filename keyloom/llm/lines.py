"""Removal of boilerplate lines that spread over many sites.

A line's spread is the number of distinct sites it occurs on. HyperLogLog
sketches of the sites are built per line hash and merged by aggregation, so a
line that occurs on millions of pages costs one small sketch per task. Only
lines whose estimate lies near the threshold have their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.json import computed_once
from keyloom.llm.common import read_table, stored

LINE = ["line_hash", "line_check"]


def line_sites(docs: DataFrame, site: str, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters (outer spaces
    aside): document, position, site and 96 bits of hashes of the line."""
    return (docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.col(site).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .withColumn("line", F.trim("line")).where(F.char_length("line") >= min_chars)
            .select("id", "version", "site", "position",
                    F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check")))


def spread_lines(lines: DataFrame, min_sites: int, margin: float = 0.25) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` or more distinct sites, with
    their first occurrence (smallest document id, then position).

    Estimates within ``margin`` of the threshold are replaced by exact counts;
    the sketches' standard error is about 3 %. A null site isn't counted."""
    low, high = int(min_sites * (1 - margin)), int(min_sites * (1 + margin)) + 1
    sketched = stored(
        lines.groupBy(*LINE).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.hash("site").cast("long"), F.lit(10))).alias("sites"),
            F.min(F.struct("id", "version", "position")).alias("first"))
        .where(F.col("sites") >= low), "line-spread")
    exact = (lines.where("site is not null").join(sketched.where(F.col("sites") <= high).select(*LINE), LINE, "left_semi")
             .select(*LINE, "site").distinct().groupBy(*LINE).count().where(F.col("count") >= min_sites).select(*LINE))
    near = sketched.where(F.col("sites") <= high).join(exact, LINE, "left_semi")
    return sketched.where(F.col("sites") > high).union(near).select(*LINE, "first")


def remove_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 3, min_chars: int = 12) -> DataFrame:
    """``docs`` with boilerplate lines cut out of ``text``.

    A line that occurs on ``min_sites`` or more sites stays only where it
    occurs first (smallest document id, then position); the remaining lines keep their
    order. Every row is kept, with the column ``removed_lines``. A text may end
    up empty, if all of its lines are copies; null texts stay null. Shorter
    lines than ``min_chars`` are never removed. Rows that repeat in full are
    treated alike. Other columns pass through; names that start with two
    underscores are reserved."""
    docs = docs.drop("removed_lines")
    lines = stored(line_sites(docs, site, min_chars), "lines")
    here = F.struct("id", "version", "position")
    cut = (lines.join(spread_lines(lines, min_sites), LINE).where(here != F.col("first"))
           .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
           .agg(F.collect_set("position").alias("__cut")))
    marked = docs.join(cut, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__version")), "left")
    # Positions that stay, found by hashing, so time grows in proportion to the lines.
    marked = computed_once(marked, F.when(F.col("__cut").isNotNull(), F.split("text", "\n")), "__lines")
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__cut")
    kept = F.transform(left, lambda i: F.get("__lines", i))
    return (marked.withColumn("text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.when(F.col("__cut").isNull(), 0).otherwise(F.size("__cut")))
            .select(*docs.columns, "removed_lines"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without lines that spread over its sources."""
    docs = remove_spread_lines(read_table(spark, source_dir, "documents"))
    return docs.select("doc_id", "source", "text", "removed_lines")

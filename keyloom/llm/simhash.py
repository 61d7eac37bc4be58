"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of
its word shingles. Two fingerprints at most ``max_bits`` apart both lie
within half that distance of some value between them. So every distinct
fingerprint emits all values within half the distance, and fingerprints that
emit the same value are linked. By the triangle inequality such links are
never too long, and no pair within the distance is missed. A value is shared
by at most as many fingerprints as a ball holds (65 for two bits), so no
group grows with the data, however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyloom.llm.common import connected_components, map_batches, read_table, stored, texts

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text as an unsigned integer.

    A-Z are lower-cased, words end at ASCII white space, shingles are
    ``words`` words joined by a space, repeats included. A text with fewer
    words is one shingle; one without words has the fingerprint zero."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    count = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        part = hashes[start:start + CHUNK]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row of
    ``docs``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, words) for t in texts(batch)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")),
                       run, f"doc_id {kind}, fp bigint")


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed longs."""
    masks = [sum(1 << bit for bit in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fp``,
    distinct) within ``max_bits`` bits of each other, directly or through
    others in the same ball."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the ball's radius")
    masks = F.array(*[F.lit(m).cast("long") for m in ball_masks(max_bits // 2)])
    balls = classes.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("centre"))
    first = balls.groupBy("centre").agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n"))
    shared = stored(first.where("n > 1"), "balls")
    pairs = shared.select("a", "b")
    # Balls with three or more fingerprints: look the others up by flipping the centre's bits again.
    more = (shared.where("n > 2").select("a", "centre", F.explode(masks).alias("mask"))
            .select("a", F.col("centre").bitwiseXOR(F.col("mask")).alias("fp"))
            .join(classes.select("fp"), "fp").select("a", F.col("fp").alias("b")))
    return (pairs.union(more).where("a <> b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def simhash_components(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate groups of ``docs`` (columns ``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``fp`` (signed long) and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` bits, itself included. Texts without words share the
    fingerprint zero and are linked like any other. Rows with a null id get
    the component of their fingerprint; it is null if that has null ids only.
    An empty table gives an empty result; other columns are ignored."""
    prints = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = connected_components(near_links(classes, max_bits))
    grouped = (classes.join(roots, F.col("fp") == F.col("node"), "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.join(smallest, "component").select("fp", "component_id"), "fp")
            .select("doc_id", "fp", "component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest id. The id names a document: rows that repeat a kept id stay,
    and so do rows whose id is null."""
    groups = simhash_components(docs.select("doc_id", "text"), words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``."""
    groups = simhash_components(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

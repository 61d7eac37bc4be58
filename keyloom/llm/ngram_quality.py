"""Rule-based and corpus-based quality filter for documents.

Two checks decide whether a document is kept. Fixed rules catch texts that
are too short or repeat themselves. The others are compared with a trusted
target corpus: hashed byte n-grams are counted in the target and in the raw
corpus, and a text's score is the mean logarithm of the ratio of the two
smoothed frequencies. Every document is held against the same limit: the score
that nearly all trusted documents reach which were not counted in the target.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import map_batches, part_of, read_table, stored, texts

BITS = 18
GRAM = 4
WINDOW = 5
BINS = 1 << 16
PRIOR = 0.1  # share of the raw corpus mixed into the target, so that unseen n-grams cost little
SYMBOLS = b"#*$%&|<>"


def gram_buckets(text: bytes) -> np.ndarray:
    """Hash bucket of every GRAM-byte window of a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    size = len(data) - GRAM + 1
    if size < 1:
        return np.zeros(0, np.uint32)
    packed = data[:size].copy()
    for i in range(1, GRAM):
        packed = (packed << np.uint32(8)) | data[i:i + size]
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def gram_sums(docs: DataFrame) -> np.ndarray:
    """Occurrences of every bucket in column ``text`` of all rows.

    Each task sends its sums per bucket, so what reaches the driver is one
    row for each of the 2 ** BITS buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for value in texts(batch):
                np.add.at(sums, gram_buckets(value), 1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bucket", "n"])

    counts = (map_batches(docs.select(F.col("text").cast("binary").alias("text")), run, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    sums = np.zeros(1 << BITS)
    sums[counts["bucket"].astype(int)] = counts["n"]
    return sums


def gram_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target to raw frequency for every bucket.

    All rows of ``docs`` are the raw corpus; ``target`` holds some of them.
    Without target rows all ratios are zero."""
    raw, wanted = (sums / max(1, sums.sum()) for sums in (gram_sums(docs), gram_sums(target)))
    if not wanted.any():
        return np.zeros(1 << BITS)
    mixed = (wanted + PRIOR * raw) / (1 + PRIOR)
    return np.log(np.divide(mixed, raw, out=np.ones(1 << BITS), where=raw > 0))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a WINDOW-word window which occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    starts = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + len(windows)] |= starts
    return int(covered.sum())


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a UTF-8 text."""
    words = text.split()
    joined = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(np.count_nonzero((joined & 0xC0) != 0x80)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def quality_measures(docs: DataFrame, ratios: np.ndarray, min_words: int = 10,
                     max_repeat_percent: int = 20) -> DataFrame:
    """Measures of every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` texts have fewer than ``min_words`` words or over
    ``max_repeat_percent`` % repeated ones. A null text is an empty one, whose
    ``ratio`` is zero."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(names)), np.int64)
            ratio = np.zeros(batch.num_rows)
            for row, value in enumerate(texts(batch)):
                found[row] = text_measures(value)
                grams = gram_buckets(value)
                ratio[row] = table.value[grams].mean() if len(grams) else 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[:, i]) for i in range(len(names))), pa.array(ratio)],
                ["doc_id", *names, "ratio"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, ratio double"
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), run, schema)
            .withColumn("base_failed", failed))


def trusted_limit(trusted: DataFrame, lost: float = 0.01) -> float:
    """The ratio that all but about the share ``lost`` of the measured ``trusted``
    documents reach; without any there is no limit.

    Ratios are counted in bins of 1 / BINS, so the limit doesn't depend on the order in which tasks finish."""
    bins = (trusted.where("not base_failed").groupBy(F.floor(F.col("ratio") * BINS).alias("bin")).count()
            .orderBy("bin").toPandas())  # a mean of logarithms spans a few units
    if bins.empty:
        return float("-inf")
    below = bins["count"].cumsum() - bins["count"]
    return float(bins["bin"][below <= lost * bins["count"].sum()].iloc[-1]) / BINS


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document.

    All documents labelled good are trusted: half of them make the target, the
    others set the limit. The raw corpus is all documents. Labels grow with the
    documents, so they are joined by a shuffle. Only texts of the target's half
    go through it; the limit is found on the measures, which are stored once."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    good = read_table(spark, source_dir, "labels").where("quality = 1").select("doc_id").hint("shuffle_hash")
    in_target = part_of("doc_id", 2) == 0
    target = docs.where(in_target).join(good.where(in_target), "doc_id", "left_semi")
    measures = stored(quality_measures(docs, gram_ratios(docs, target)), "quality-measures")
    limit = trusted_limit(measures.where(~in_target).join(good.where(~in_target), "doc_id", "left_semi"))
    return measures.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= limit))

"""Quality classifier with learned subword embeddings.

A document is the average of the vectors of its words and character n-grams,
looked up by hash; a softmax layer turns the average into class
probabilities. Vectors and layer are trained together by stochastic gradient
descent in numpy. As the layer is linear, each hashed feature's
contribution to the log odds is one number, so scoring a document is the mean
of one table lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import labelled_sample, map_batches, part_of, read_table, texts

BITS = 17
GRAMS = (3, 5)
MAX_FIT_ROWS = 4000


def features(text: bytes) -> np.ndarray:
    """Hash buckets of a text's words and of its byte n-grams of the sizes GRAMS."""
    words = text.split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint64)
    found = [np.fromiter(map(crc32, words), np.uint64, len(words))]
    for n in GRAMS:
        size = max(0, len(data) - n + 1)
        packed = np.full(size, n, np.uint64)
        for i in range(n):
            packed = (packed << np.uint64(8)) | data[i:i + size]
        found.append(packed)
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def fit(rows: list[tuple[bytes, int]], dim: int = 8, epochs: int = 4, rate: float = 1.0,
        seed: int = 1) -> tuple[np.ndarray, float]:
    """Log-odds table of the features and bias, trained on (text, 0 or 1) rows.

    Needs both classes; otherwise every text gets the share of ones as its score."""
    ones = sum(label for _, label in rows)
    if not 0 < ones < len(rows):
        return np.zeros(1 << BITS), float(np.log((ones + 0.5) / (len(rows) - ones + 0.5)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (1 << BITS, dim))
    layer, bias = random.uniform(-1, 1, (dim, 2)), np.zeros(2)
    data = []
    for text, label in rows:
        used, counts = np.unique(features(text), return_counts=True)
        data.append((used, counts / max(1, counts.sum()), label))
    steps, done = epochs * len(data), 0
    for _ in range(epochs):
        for k in random.permutation(len(data)):
            used, share, label = data[k]
            step = rate * (1 - done / steps)
            done += 1
            mean = share @ vectors[used]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Features share the step by their part of the text; scaled so that a rare one still moves.
            vectors[used] -= step * 20 * np.outer(share, back)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def fit_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> list[tuple[bytes, int]]:
    """At most about ``max_rows`` labelled texts, chosen by a hash of the id."""
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(labelled_sample(labels, label, max_rows), "doc_id").select("doc_id", "text", label).collect())
    return [(bytes(text or b""), value) for _, text, value in sorted(rows, key=lambda r: (r[0], r[1] or b""))]


def classify(docs: DataFrame, table: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score`` (probability of class 1) of every row; a null
    text is an empty one and gets the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.zeros(batch.num_rows)
            for row, value in enumerate(texts(batch)):
                found = features(value)
                odds[row] = bias + (model.value[found].mean() if len(found) else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")),
                       run, f"doc_id {kind}, score double")


def document_quality_scores(spark: SparkSession, source_dir: str, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Probability that a document is of good quality, for every document.

    Learns from about ``max_fit_rows`` labelled documents outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(part_of("doc_id", 4) != 2)
    scored = classify(docs, *fit(fit_sample(docs, labels, "quality", max_fit_rows)))
    return scored.select("doc_id", F.coalesce(part_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))

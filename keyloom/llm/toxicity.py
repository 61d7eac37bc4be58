"""Toxicity by a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts
and digits used as letters ("1d10t") are replaced, so that disguised words
match. All entries are then found in one pass by an Aho-Corasick automaton.
An entry is a word or the beginning of words; it weighs the more, the likelier it is in
toxic texts. Words inside an exception phrase ("trash can") don't count. The
sum of weights is normalised by the text's length.

The lexicon is learned from labelled documents: every word and every beginning
of one is counted once per document, by class.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import labelled_sample, map_batches, part_of, read_table, texts

# Letters that look like a Latin one: Cyrillic, then Greek.
LOOK_ALIKES = dict(zip("асеоруіјѕһԁӏвкмнтх" "αβεικνορτυχ", "aceopyijshdlbkmhtx" "abeiknoptyx"))
DIGITS = dict(zip("013457@", "oieasta"))
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "class clown", "pond scum")
MAX_FIT_ROWS = 20000
MIN_STEM = 4
TOXIC = 0.3  # probability from which a document counts as toxic
SLICE = 500  # documents whose stems a task counts at a time


class FoldTable(dict):
    """Replacements for lower-case characters, worked out when first met: letters lose
    their accents, look-alikes become Latin, and what is no letter becomes a space."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        found = (LOOK_ALIKES | DIGITS).get(chr(code)) or LOOK_ALIKES.get(base, base)
        # Combining marks vanish: they belong to the letter before.
        self[code] = found if found.isalpha() else "" if unicodedata.combining(chr(code)) else " "
        return self[code]


FOLD = FoldTable()


def fold(text: bytes) -> str:
    """Folded words of a UTF-8 text, with a space in front and behind."""
    return f" {text.decode('utf-8', 'replace').lower().translate(FOLD)} "


class Lexicon:
    """Matcher for weighted entries and exception phrases."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for entry, weight in weights.items():
            self.automaton.add_word(" " + entry, (len(entry), weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        self.automaton.make_automaton()

    def total(self, folded: str) -> float:
        """Sum over the words of the greatest weight among the entries that match them."""
        if not len(self.automaton):
            return 0.0
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        if excused:
            excused.sort()
            starts = [start for start, _ in excused]
            ends = list(accumulate((end for _, end in excused), max))  # how far the phrases up to each reach
            found = {at: w for at, w in found.items() if not (i := bisect_right(starts, at)) or ends[i - 1] <= at}
        return sum(found.values())


def _stems(folded: str) -> set[str]:
    return {word[:n] for word in set(folded.split()) for n in range(min(MIN_STEM, len(word)), min(len(word), 12) + 1)}


def learn_lexicon(labelled: DataFrame, min_documents: int = 8, min_weight: float = 1.5,
                  max_entries: int = 5000) -> dict[str, float]:
    """Entries and weights from rows of ``text`` and ``toxic`` (0 or 1).

    The weight is the log ratio of the shares of toxic and of clean documents
    that hold the entry. An entry is left out if a longer one stands for nearly
    all of its texts ("path" for "pathetic"), or if one that begins it weighs
    nearly as much. The ``max_entries`` heaviest make the lexicon."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            seen = (Counter(), Counter())
            for text, toxic in zip(texts(batch), batch.column(1).to_pylist()):
                seen[toxic].update(_stems(fold(text)))
            for toxic in (0, 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen[toxic]), pa.string()), pa.array([toxic] * len(seen[toxic]), pa.int32()),
                     pa.array(list(seen[toxic].values()), pa.int64())], ["stem", "toxic", "n"])

    size = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    found = (map_batches(labelled.select(F.col("text").cast("binary").alias("text"), "toxic"),
                         run, "stem string, toxic int, n long").groupBy("stem")
             .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
             .where(F.col("bad") >= min_documents).withColumn("weight", weight).where(F.col("weight") >= min_weight)
             .orderBy(F.desc("weight"), "stem").limit(max_entries).collect())
    longer: dict[str, int] = {}
    for row in found:
        for n in range(1, len(row["stem"])):
            longer[row["stem"][:n]] = max(row["bad"], longer.get(row["stem"][:n], 0))
    entries: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        shorter = max((entries.get(row["stem"][:n], 0.0) for n in range(1, len(row["stem"]))), default=0.0)
        if longer.get(row["stem"], 0) < 0.9 * row["bad"] and row["weight"] > shorter + 0.7:
            entries[row["stem"]] = row["weight"]
    return entries


def measure(docs: DataFrame, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """``docs`` with the column ``__density``: the lexicon's sum of weights in
    ``text``, divided by the square root of the number of words. A null or
    empty text has density zero."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Lexicon(lexicon, exceptions)
        for batch in batches:
            density = np.zeros(batch.num_rows)
            for row, value in enumerate(texts(batch, "__text")):
                folded = fold(value)
                if total := matcher.total(folded):
                    density[row] = total / np.sqrt(len(folded.split()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], pa.array(density)], [*names, "__density"])

    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names if c != "__text")
    return map_batches(docs.select("*", F.col("text").cast("binary").alias("__text")), run, f"{schema}__density double")


def fit_curve(density: np.ndarray, toxic: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of the logistic curve from density to probability (Newton's method)."""
    if not 0 < toxic.sum() < len(toxic):
        return 0.0, float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    x = np.stack([density, np.ones(len(density))], axis=1)
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, x.T @ (toxic - p) - 1e-3 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def with_toxicity(docs: DataFrame, labels: DataFrame, scored: DataFrame | None = None,
                  max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """``scored`` (by default ``docs``) with the column ``__toxicity``: the
    probability of being toxic, learned from ``docs`` with ``labels`` (``doc_id``, ``toxic``).

    Lexicon and curve are fitted on about ``max_fit_rows`` labelled documents,
    chosen by a hash of the id. Null and empty texts get the curve's value at
    zero. All rows and columns are kept; names that start with two underscores
    are reserved."""
    chosen = labelled_sample(labels, "toxic", max_fit_rows)
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    lexicon = learn_lexicon(labelled)
    sample = measure(labelled, lexicon).select("__density", "toxic").toPandas()
    slope, offset = fit_curve(sample["__density"].to_numpy(), sample["toxic"].to_numpy(float))
    return (measure(docs if scored is None else scored, lexicon)
            .withColumn("__toxicity", 1 / (1 + F.exp(-(F.lit(slope) * F.col("__density") + offset)))).drop("__density"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = TOXIC) -> DataFrame:
    """``docs`` without rows whose probability of being toxic is ``limit`` or more."""
    return with_toxicity(docs, labels).where(F.col("__toxicity") < limit).select(*docs.columns)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    labels = read_table(spark, source_dir, "labels").where(part_of("doc_id", 4) != 2)
    docs = read_table(spark, source_dir, "documents")
    scores = with_toxicity(docs, labels, docs.select("doc_id", "text")).withColumnRenamed("__toxicity", "score")
    return scores.select("doc_id", F.coalesce(part_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))

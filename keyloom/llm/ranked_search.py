"""Ranked lexical search with exact scores, by ball trees over sparse document vectors.

A document's score for a query is the inner product of two sparse vectors: the
query's term weights and the document's damped term frequencies. Each task
arranges its documents in ball trees: a node knows its documents' centroid, the radius of a ball around it
that holds them all, and how far the ball's documents reach along each term. So no document in it can
score more than the query's product with the centroid plus its length times the radius, nor
more than the centroid plus those reaches gives. A query has few of all terms, which mostly makes the second bound the lower one.
Nodes are visited in falling order of that bound, until it is below the worst of
the results found so far. Bounds are rounded up by more than floating-point
arithmetic can err. At the leaves scores are computed exactly, in integers.

Only terms of the queries count, so vectors hold no others. Queries go to all
tasks in blocks of a fixed number.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.common import map_batches, read_table, stored, texts

RESULTS = 10
LEAF_ROWS = 256
BLOCK_QUERIES = 2_000
SLACK = 1e-10  # relative; sums of a million products in doubles err by less
SPLITS = 64
NO_ID = np.iinfo(np.int64).max
# ASCII letters and digits and all other characters make terms; A-Z count as a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, repeats included."""
    return text.translate(FOLD).split()


class Vectors(NamedTuple):
    """Sparse rows: where each begins in ``places`` and ``values``, and its document's id."""
    ids: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        ends = np.append(self.starts[1:], len(self.places))
        sizes = (ends - self.starts)[rows]
        starts = np.cumsum(sizes) - sizes
        picked = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Vectors(self.ids[rows], starts, self.places[picked], self.values[picked])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector."""
        return np.add.reduceat(dense[self.places] * self.values, self.starts)


class BallTree:
    """Balls over non-empty ``rows``. Distances are taken after scaling each place by ``scale``."""

    def __init__(self, rows: Vectors, scale: np.ndarray):
        self.scale = scale
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.reaches: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: list[Vectors | None] = []
        self._add(rows)
        self.centre_table = np.array(self.centres)
        self.radius_table = np.array(self.radii)
        self.reach_table = np.array(self.reaches)

    def _add(self, rows: Vectors) -> int:
        node, count = len(self.centres), len(rows.ids)
        scaled = rows._replace(values=rows.values * self.scale[rows.places])
        centre = np.bincount(rows.places, scaled.values, len(self.scale)) / count
        squares = np.add.reduceat(scaled.values ** 2, rows.starts)
        length = centre @ centre
        distances = squares - 2 * scaled.dot(centre) + length
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(0.0, distances.max()) + SLACK * (squares.max() + length)))
        top = np.zeros(len(self.scale))
        np.maximum.at(top, rows.places, scaled.values)
        self.reaches.append(top - centre)
        self.children.append(None)
        self.leaves.append(rows if count <= LEAF_ROWS else None)
        if count > LEAF_ROWS:
            # Halves along the line between two rows that lie far apart.
            one = self._dense(scaled, int(distances.argmax()))
            other = self._dense(scaled, int((squares - 2 * scaled.dot(one)).argmax()))
            order = np.argsort(scaled.dot(one - other), kind="stable")
            self.children[node] = self._add(rows.take(order[:count // 2])), self._add(rows.take(order[count // 2:]))
        return node

    def _dense(self, rows: Vectors, row: int) -> np.ndarray:
        picked = rows.take(np.array([row]))
        return np.bincount(picked.places, picked.values, len(self.scale))

    def search(self, places: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], results: int) -> int:
        """Add the tree's best rows for a query to the heap ``best`` of (score, -id); the number of leaves scored."""
        query = weights / self.scale[places]
        spread = np.minimum(math.sqrt(query @ query) * self.radius_table, self.reach_table[:, places] @ query)
        bounds = (self.centre_table[:, places] @ query + spread) * (1 + SLACK) + 1
        dense = np.zeros(len(self.scale), np.int64)
        dense[places] = weights
        queue, scored = [(-bounds[0], 0)], 0
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == results and -bound < best[0][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (max(bound, -bounds[child]), child))
                continue
            leaf, scored = self.leaves[node], scored + 1
            scores = leaf.dot(dense)
            good = np.flatnonzero(scores >= (best[0][0] if len(best) == results else 1))
            if len(good) > results:
                good = good[np.lexsort((leaf.ids[good], -scores[good]))[:results]]
            for score, key in zip(scores[good].tolist(), leaf.ids[good].tolist()):
                if len(best) < results:
                    heapq.heappush(best, (score, -key))
                else:
                    heapq.heappushpop(best, (score, -key))
        return scored


def term_vectors(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms ``n`` and, for the terms in ``places``, their place and
    frequency, of every document that has a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, found, times, ends = [], [], [], [], [0]
            for row, text in enumerate(texts(batch)):
                if words := terms(text):
                    held = Counter(filter(None, map(places.get, words)))
                    rows.append(row)
                    sizes.append(len(words))
                    found.append(np.fromiter(held.keys(), np.int32, len(held)))
                    times.append(np.fromiter(held.values(), np.int32, len(held)))
                    ends.append(ends[-1] + len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*part, np.zeros(0, np.int32)])))
                     for part in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n", "places", "times"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")), run,
                       "doc_id long, n long, places array<int>, times array<int>")


def top_rows(found: DataFrame, results: int) -> DataFrame:
    """The best rows of each query with their ``rank``. Ranked in parts first, so
    that no task gets all tasks' results of a query."""
    order = F.desc("score"), F.col("doc_id").asc_nulls_last()
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(SPLITS))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= results)
    return found


def _search_block(docs: DataFrame, queries: list[tuple[int, list[bytes]]], results: int) -> DataFrame:
    """``query``, ``doc_id``, ``score`` and ``rank`` for one block of queries (number and terms)."""
    # Place 0 stays free: it stands for no term.
    places = {term: i for i, term in enumerate(sorted({t for _, words in queries for t in words}), 1)}
    vectors = stored(term_vectors(docs, places), "term-vectors")
    count, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(places) + 1, np.int64)
    for place, n in vectors.select(F.explode("places").alias("place")).groupBy("place").count().collect():  # one row a term
        holders[place] = n
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    asked = [(number, *(np.array(part, np.int64) for part in zip(*sorted(Counter(places[w] for w in words).items()))))
             for number, words in queries if words]
    scale = np.sqrt(np.maximum(weights, 1))
    table = docs.sparkSession.sparkContext.broadcast((asked, weights, scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, scale = table.value
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            starts = batch.column(2).offsets.to_numpy()[:-1].astype(np.int64)
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            times = batch.column(3).values.to_numpy().astype(np.int64)
            norm = np.repeat(25 + 75 * batch.column(1).to_numpy() * count // length, sizes)
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            rows = Vectors(ids, starts, batch.column(2).values.to_numpy(), 1_000_000_000 * times // (1000 * times + 8 * norm))
            if len(ids):
                tree = BallTree(rows, scale)
                for found, (_, held, repeats) in zip(best, asked):
                    tree.search(held, weights[held] * repeats, found, results)
        rows = [(number, None if key == -NO_ID else -key, score) for found, (number, _, _) in zip(best, asked) for score, key in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))],
                                         ["query", "doc_id", "score"])

    return top_rows(map_batches(vectors.where(F.size("places") > 0), run, "query long, doc_id long, score long"), results)


def search(docs: DataFrame, queries: DataFrame, key: str, results: int = RESULTS) -> DataFrame:
    """The ``results`` highest-scoring documents of each query: ``key``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``queries`` has ``key`` and ``text``. Equal scores are ranked by ascending ``doc_id``, null last. Null and empty
    queries, and those without a term in any document, give no rows. A query row that repeats in full counts once; rows
    that share only their key are ranked apart."""
    asked = stored(queries.select(key, "text").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    parts = []
    for number in range(blocks):
        rows = asked.where(block == number).select("query", F.col("text").cast("binary")).collect()
        parts.append(_search_block(docs, [(row[0], terms(bytes(row[1] or b""))) for row in rows], results))
    return reduce(DataFrame.union, parts).join(asked, "query").select(key, "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), "item_id")

"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere and takes the vectors that lie within a
cap around it. Near vectors pass mostly the same filters, so only vectors that
share one are compared, by their exact cosine. The directions form a product code:
every pair of a codeword for the first and one for the second half of the
dimensions is a direction, so all filters that a vector passes are listed from
two short sorted lists, without trying each.

A pair is counted in the first filter that both pass, and nowhere else. So
links are counted where they are found, as sums per vector, and pairs are
never written out. A filter with many vectors is split into pieces of
bounded size, and each two pieces are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import connected_components, map_batches, read_table, ship_package, stored

PIECE_ROWS = 1500
FILTERS_PASSED = 20
FILTER_ROWS = 50


def codewords(size: int, words: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors for the first and second half of ``size`` dimensions."""
    random = np.random.default_rng(seed)
    halves = [random.standard_normal((words, n)) for n in (size // 2, size - size // 2)]
    return tuple(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)


def filters_passed(vector: np.ndarray, code: tuple[np.ndarray, np.ndarray], reach: float, least: int = 4) -> np.ndarray:
    """Numbers of the filters whose direction has a product of at least
    ``reach`` with the unit ``vector``, and of the ``least`` nearest in any case."""
    half = len(vector) // 2
    first, second = code[0] @ vector[:half], code[1] @ vector[half:]
    rows, columns = np.argsort(-first), np.argsort(-second)
    ranked = second[columns]
    ends = np.searchsorted(-ranked, first[rows] - reach * np.sqrt(2), side="right")
    found = [row * len(second) + columns[:end] for row, end in zip(rows, ends) if end]
    found = np.concatenate(found) if found else np.zeros(0, np.int64)
    if len(found) < least:
        near = (first[rows[:least], None] + ranked[:least]).ravel()
        pairs = (rows[:least, None] * len(second) + columns[:least]).ravel()
        found = np.union1d(found, pairs[np.argsort(-near)[:least]])
    return np.sort(found)


def with_filters(classes: DataFrame, words: int) -> DataFrame:
    """``classes`` with the array of filters that each ``vector`` passes."""
    share = min(0.5, FILTERS_PASSED / words**2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, tuple] = {}
        for batch in batches:
            found = []
            for value in batch.column(batch.schema.get_field_index("vector")):
                vector = np.array(value.as_py())
                size = len(vector)
                if size not in codes:
                    codes[size] = codewords(size, words)
                # The product with a random direction is nearly normal with variance 1 / size.
                reach = NormalDist().inv_cdf(1 - share) / np.sqrt(size)
                found.append(filters_passed(vector, codes[size], reach))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "filters"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return map_batches(classes, run, f"{fields}, filters array<bigint>")


def compare(table: pa.Table, least_cosine: float) -> pa.Table:
    """Links between the vectors of two pieces of a filter (or within one).

    Returns for each vector with links how many rows it is linked to here, and the
    smallest class it hangs together with here."""
    names = ["class", "n", "root"]
    ids, sizes, sides = (table.column(c).to_numpy() for c in ("class", "size", "piece"))
    own, this = table.column("filters").to_pylist(), table.column("filter")[0].as_py()
    vectors = np.stack(table.column("vector").to_pylist()).astype(float)
    linked = vectors @ vectors.T >= least_cosine
    earlier = {f: i for i, f in enumerate({f for fs in own for f in fs if f < this})}
    member = np.zeros((len(ids), len(earlier)), np.float32)
    for row, filters in enumerate(own):
        member[row, [earlier[f] for f in filters if f < this]] = 1
    linked &= member @ member.T == 0
    if table.column("left")[0].as_py() != table.column("right")[0].as_py():
        linked &= sides[:, None] != sides
    np.fill_diagonal(linked, False)
    n = linked @ sizes
    rows = np.flatnonzero(n)
    ids, linked, root = ids[rows], linked[np.ix_(rows, rows)], ids[rows].copy()
    while len(rows):
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return pa.table([ids, n[rows], root], names=names)


def vector_links(rows: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between all rows of ``rows`` (``vec_id``, ``embedding``, ``label``)
    with equal labels and a cosine of at least ``least_cosine``.

    Returns per row ``vec_id``, ``n_links`` (rows linked directly) and
    ``component_id`` (smallest vec_id reachable, itself included). Rows with a
    null label, or whose vector is null, empty, zero or holds nulls or
    non-finite values, have no links; so have vectors of different lengths
    with each other. Equal vectors are compared once, as a class with a size."""
    spark = rows.sparkSession
    ship_package(spark)
    vector = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", "label", vector.alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite).where(norm > 0)
    classes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("size"))
                     .withColumn("class", F.monotonically_increasing_id()).withColumn("norm", norm), "vector-classes")
    unit = classes.select("class", "label", "size", F.expr("transform(vector, x -> x / norm)").alias("vector"))
    words = max(8, int(np.ceil(np.sqrt(classes.count() * FILTERS_PASSED / FILTER_ROWS / 8))))
    listed = stored(with_filters(unit, words), "vector-filters")

    passed = listed.withColumn("dims", F.size("vector")).withColumn("filter", F.explode("filters"))
    place = ["label", "dims", "filter"]
    pieces = (passed.groupBy(*place).agg(F.count("*").alias("rows")).where("rows > 1")
              .withColumn("pieces", F.ceil(F.col("rows") / PIECE_ROWS)))
    split = (passed.join(pieces, place).withColumn("piece", F.pmod(F.xxhash64("class"), "pieces"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .withColumn("left", F.least("piece", "other")).withColumn("right", F.greatest("piece", "other")))
    found = stored(split.select(*place, "left", "right", "piece", "class", "size", "vector", "filters")
                   .groupBy(*place, "left", "right")
                   .applyInArrow(lambda table: compare(table, least_cosine), "class long, n long, root long"), "vector-links")
    counts = found.groupBy("class").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    grouped = (classes.join(counts, "class", "left").join(roots, F.col("class") == F.col("node"), "left")
               .select("label", "vector", "first_id", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"),
                       F.coalesce("component", "class").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = usable.join(grouped.join(smallest, "component"), ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & (norm > 0), F.lit(False)))
    return linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector; ``kept`` marks one per group."""
    links = vector_links(read_table(spark, source_dir, "embeddings"))
    return links.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

"""Ordered per-key scans that stay parallel when one key is very large.

A per-key scan in ``seq`` order (running totals, the latest earlier value)
is a window partitioned by key. One key may hold a large share of all rows,
so a plain window would put all of it into one task. Instead, keys with more
than ``piece_rows`` rows are cut into pieces by ``seq`` range:

1. per-key row counts come from a partial aggregate; only keys over the threshold are
   kept, at most ``rows / piece_rows``. If there are none, the rest is a plain window;
2. a large key's rows are counted on a fine grid of ``seq``, which is cut into pieces of about equal size;
3. the window runs per (key, piece), spreading a large key over many tasks, whose number grows with the rows;
4. per-piece summaries of large keys (at most ``rows / piece_rows`` + one per
   large key) are combined across pieces and joined back, so each row adds
   what came before its piece.

Results are exact: pieces are contiguous ``seq`` ranges of one key, and the
combining step is associative (sum, count, max, last value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PIECE_ROWS = 2_000_000
CELLS = 256  # cells of seq that are counted for each piece of a large key
TASK_ROWS = 500_000  # rows that a task sorts on average, at most

PIECE = "_piece"
_LARGE = "_large"


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def key_sizes(df: DataFrame, keys: Sequence[str] | str, seq: str,
              piece_rows: int = DEFAULT_PIECE_ROWS) -> tuple[int, DataFrame | None]:
    """The number of rows, and the keys with more than ``piece_rows`` of them as :func:`large_keys` gives them.

    The counts are worked out at once, by an aggregate that combines a hot key map-side. At most
    rows / ``piece_rows`` keys come back."""
    if piece_rows < 1:
        raise ValueError("piece_rows must be at least 1")
    keys = _cols(keys)
    sizes = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(seq).alias("_lo"), F.max(seq).alias("_hi"))
        .withColumn("_pieces", F.ceil(F.col("_n") / F.lit(piece_rows)))
    )
    columns = [*keys, "_lo", "_hi", "_pieces"]
    large = F.when(F.col("_n") > F.lit(piece_rows), F.struct(*columns))
    found = sizes.agg(F.sum("_n").alias("rows"), F.collect_list(large).alias("large")).first()
    rows = found["large"]
    return found["rows"] or 0, df.sparkSession.createDataFrame(rows, sizes.select(*columns).schema) if rows else None


def large_keys(df: DataFrame, keys: Sequence[str] | str, seq: str,
               piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame | None:
    """Keys with more than ``piece_rows`` rows, with their seq bounds and piece count; None if there are none."""
    return key_sizes(df, keys, seq, piece_rows)[1]


def _cell(seq: str) -> Column:
    """Cell of a row's ``seq`` on the grid of its key, CELLS for each piece."""
    span = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    return F.floor((F.col(seq) - F.col("_lo")).cast("double") * F.col("_pieces") * F.lit(CELLS) / span).cast("int")


def _piece_grids(df: DataFrame, keys: list[str], seq: str, large: DataFrame) -> DataFrame:
    """``large`` with ``_grid``: the piece of every cell, cut so that pieces hold about equally many rows.

    It is worked out at once, so that the plans that use it don't count the cells again: about 1 KB for each piece."""
    cells = df.join(F.broadcast(large), keys).groupBy(*keys, "_pieces", _cell(seq).alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    in_key = Window.partitionBy(*keys)
    before = F.sum("_n").over(in_key.orderBy("_c")) - F.col("_n")
    piece = F.floor(before * F.col("_pieces") / F.sum("_n").over(in_key)).cast("int")
    # A cell without rows has the piece of the one before it.
    width = F.coalesce(F.lead("_c").over(in_key.orderBy("_c")), F.col("_pieces").cast("int") * CELLS) - F.col("_c")
    runs = cells.select(*keys, "_c", F.array_repeat(piece, width).alias("_run"))
    grid = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_c", "_run"))), lambda cell: cell["_run"]))
    grids = large.join(runs.groupBy(*keys).agg(grid.alias("_grid")), keys)
    return df.sparkSession.createDataFrame(grids.collect(), grids.schema)


def with_pieces(df: DataFrame, keys: Sequence[str] | str, seq: str,
                piece_rows: int = DEFAULT_PIECE_ROWS, stats_from: DataFrame | None = None,
                large: DataFrame | None = None) -> DataFrame:
    """Add ``_piece`` (0 for ordinary keys) and ``_large`` (true for split keys).

    Pieces of a key are contiguous, non-decreasing ``seq`` ranges with about equally many rows, also if most rows came
    in a burst. Row counts only steer the split, never the result, so ``stats_from`` may be a cheaper
    superset of the rows with the same key and seq columns (such as the raw
    log before parsing). ``large`` may pass a :func:`large_keys` table that
    was already computed. Without large keys nothing is joined."""
    keys = _cols(keys)
    source = df if stats_from is None else stats_from
    large = large_keys(source, keys, seq, piece_rows) if large is None else large
    return _tagged(df, keys, seq, source, large)


def _tagged(df: DataFrame, keys: list[str], seq: str, source: DataFrame, large: DataFrame | None) -> DataFrame:
    if large is None:
        return df.withColumns({PIECE: F.lit(0), _LARGE: F.lit(False)})
    # Dealt out by key for this join, all pieces of a large key would stay in one task. So the grids go to all tasks.
    tagged = df.join(F.broadcast(_piece_grids(source, keys, seq, large)), keys, "left")
    piece = F.get("_grid", F.greatest(F.lit(0), F.least(_cell(seq), F.size("_grid") - 1)))
    return tagged.select(*df.columns, F.coalesce(piece, F.lit(0)).alias(PIECE), F.col("_grid").isNotNull().alias(_LARGE))


def _dealt(df: DataFrame, keys: list[str], seq: str, piece_rows: int,
           stats_from: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """``df`` with its pieces as :func:`with_pieces` adds them, the same rows dealt out for a window per piece, and
    the large keys.

    Left to itself, Spark joins small partitions by their compressed size, and a log's sorted rows grow many times
    when they are read. So the number of tasks follows the number of rows."""
    source = df if stats_from is None else stats_from
    rows, large = key_sizes(source, keys, seq, piece_rows)
    p = _tagged(df, keys, seq, source, large)
    if rows <= TASK_ROWS:
        return p, p, large
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return p, p.repartition(tasks, *keys, *([] if large is None else [PIECE])), large


def _for_each_piece(table: DataFrame, keys: list[str], large: DataFrame | None) -> DataFrame:
    """``table``, which has one row per key, with ``_piece``: a row for every piece of a large key, 0 for other keys.

    Joined by key and piece, it leaves the rows of a large key in the tasks of their pieces."""
    if large is None:
        return table.withColumn(PIECE, F.lit(0))
    pieces = large.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_pieces").cast("int") - 1)).alias(PIECE))
    return table.join(F.broadcast(pieces), keys, "left").withColumn(PIECE, F.coalesce(PIECE, F.lit(0)))


def running_totals(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                   counts: Sequence[str] = (), sums: dict[str, str] | None = None,
                   maxes: dict[str, str] | None = None,
                   piece_rows: int = DEFAULT_PIECE_ROWS, stats_from: DataFrame | None = None,
                   start: DataFrame | None = None) -> DataFrame:
    """Running aggregates per key in ``order``, up to and including each row.

    ``counts`` names output columns holding the running row count; ``sums`` and
    ``maxes`` map output names to input columns. Other columns pass through.
    ``start`` may hold the totals to go on from: one row per key, with the output names as columns.
    """
    keys, order = _cols(keys), _cols(order)
    sums, maxes = dict(sums or {}), dict(maxes or {})
    p, dealt, large = _dealt(df, keys, order[0], piece_rows, stats_from)

    w = (Window.partitionBy(*keys, PIECE).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = {name: F.count(F.lit(1)).over(w) for name in counts}
    local.update({name: F.sum(col).over(w) for name, col in sums.items()})
    local.update({name: F.max(col).over(w) for name, col in maxes.items()})

    piece_aggs = [F.count(F.lit(1)).alias(f"_t_{n}") for n in counts]
    piece_aggs += [F.sum(c).alias(f"_t_{n}") for n, c in sums.items()]
    piece_aggs += [F.max(c).alias(f"_t_{n}") for n, c in maxes.items()]
    before = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum(f"_t_{n}").over(before).alias(f"_c_{n}") for n in counts]
    carry_cols += [F.sum(f"_t_{n}").over(before).alias(f"_c_{n}") for n in sums]
    carry_cols += [F.max(f"_t_{n}").over(before).alias(f"_c_{n}") for n in maxes]
    # Summaries only cover the rows of large keys.
    carry = (p.where(F.col(_LARGE)).groupBy(*keys, PIECE).agg(*piece_aggs)
             .select(*keys, PIECE, *carry_cols))

    scanned = dealt.select(*p.columns, *[c.alias(f"_l_{n}") for n, c in local.items()])
    joined, earlier = scanned.join(carry, [*keys, PIECE], "left"), ["_c"]
    if start is not None:
        totals = start.select(*keys, *[F.col(n).alias(f"_s_{n}") for n in [*counts, *sums, *maxes]])
        joined, earlier = joined.join(_for_each_piece(totals, keys, large), [*keys, PIECE], "left"), ["_c", "_s"]
    out = []
    for name in [*counts, *sums]:
        out.append(sum((F.coalesce(F.col(f"{e}_{name}"), F.lit(0)) for e in earlier), F.col(f"_l_{name}")).alias(name))
    for name in maxes:
        out.append(F.greatest(F.col(f"_l_{name}"), *[F.col(f"{e}_{name}") for e in earlier]).alias(name))
    keep = [c for c in df.columns if c not in local]
    return joined.select(*keep, *out)


def last_before(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                value: str, out: str, piece_rows: int = DEFAULT_PIECE_ROWS,
                stats_from: DataFrame | None = None) -> DataFrame:
    """For each row, the last non-null ``value`` of an earlier row of its key.

    "Earlier" is strictly before in ``order``. ``value`` should be a struct so
    that a present-but-empty entry (a tombstone) is distinguishable from rows
    that carry no entry (null). Result column ``out`` is null when no earlier
    row of the key carries a value.
    """
    keys, order = _cols(keys), _cols(order)
    p, dealt, _ = _dealt(df, keys, order[0], piece_rows, stats_from)

    w = (Window.partitionBy(*keys, PIECE).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    scanned = dealt.withColumn(out, F.last(value, ignorenulls=True).over(w))

    has = F.col(value).isNotNull()
    per_piece = (
        p.where(F.col(_LARGE)).groupBy(*keys, PIECE)
        .agg(F.max_by(F.when(has, F.col(value)),
                      F.when(has, F.struct(*order))).alias("_last"))
    )
    before = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_piece.select(*keys, PIECE,
                             F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    joined = scanned.join(carry, [*keys, PIECE], "left")
    return joined.select(*df.columns, F.coalesce(F.col(out), F.col("_carry")).alias(out))

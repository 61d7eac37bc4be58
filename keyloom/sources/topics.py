"""One order for the records of several topics and partitions.

A topic numbers its records only within a partition, and producers may send late, so neither offsets nor
timestamps order a whole topic. A record's effective time is the greatest timestamp in its partition up to it. It
never falls within a partition, so ordering by it keeps every partition's own order and follows the clock across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.scan import DEFAULT_PIECE_ROWS, running_totals
from keyloom.sources.sinks import write_table

BUCKETS = 4096
TOPIC_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def effective_times(records: DataFrame, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """``records`` (with :data:`TOPIC_COLUMNS`) and their ``effective_time``; a large partition is scanned in pieces."""
    return running_totals(records, ["topic", "partition"], ["offset"], maxes={"effective_time": "timestamp"}, piece_rows=piece_rows)


def merged_log(records: DataFrame, topics: Sequence[str], piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """All records in one order, numbered by ``position`` from 0 without gaps.

    They are ordered by effective time, then by their topic's place in ``topics`` (tables before the streams that
    look them up), then by partition and offset. Null keys and values are kept. Numbering is spread over
    ranges of time; a range's first number comes from the counts of those before it."""
    timed = effective_times(records.select(*TOPIC_COLUMNS), piece_rows)
    place = F.array_position(F.array(*map(F.lit, topics)), F.col("topic"))
    order = [F.col("effective_time"), F.col("_place"), F.col("partition"), F.col("offset")]
    low, high = timed.agg(F.min(F.unix_micros("effective_time")), F.max(F.unix_micros("effective_time"))).first()
    width = 1 if low is None else (high - low) // BUCKETS + 1
    dealt = timed.withColumns({"_place": place, "_range": F.floor((F.unix_micros("effective_time") - F.lit(low or 0)) / width)})
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # BUCKETS rows at most
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    numbered = dealt.withColumn("_row", F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1)
    return (numbered.join(F.broadcast(counts.select("_range", before.alias("_before"))), "_range")
            .select((F.col("_before") + F.col("_row")).alias("position"), *TOPIC_COLUMNS))


def write_merged_log(records: DataFrame, topics: Sequence[str], path: str) -> None:
    """Write :func:`merged_log` as a table at ``path``. With ``position`` as ``seq`` and the effective order it
    stands for, it is a log that joins and changelogs can read."""
    write_table(merged_log(records, topics), path)

"""Stateless record operators: de-duplication, keyed records and flat maps.

All work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Keep one row per ``seq``: rows that share an arrival number are copies of
    one record delivered twice, identical in every column.

    Select the columns that are needed first, so that raw payloads aren't shuffled.
    Since copies are identical rows this is a ``distinct``: a hash aggregate
    with a map-side step and one shuffle spread over whole rows, so a hot key
    does not land in one task. (``dropDuplicates([seq])`` gives the same rows,
    but on Spark 4.1 a later ``exceptAll`` over it fails to plan.)"""
    return df.distinct()


def keyed(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Records that can reach a keyed aggregate or table: non-null key and value."""
    return df.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def flat_map_values(df: DataFrame, array_expr: Column, value: str = "value",
                    position: str = "position") -> DataFrame:
    """Turn each record into zero or more records with the same key.

    ``array_expr`` yields the new values; each output row keeps the input's
    other columns and gets its 0-based ``position`` in the array, which
    extends the record's ``seq`` as a tie-break."""
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.posexplode(array_expr).alias(position, value))

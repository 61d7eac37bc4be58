"""Writing results: tables and keyed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    By default an existing table at ``path`` is an error, never silently
    replaced; pass ``mode="overwrite"`` to replace it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

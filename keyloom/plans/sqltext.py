"""Fragments shared by the DuckDB reference SQL of the jobs."""

from __future__ import annotations


def field_text_sql(v: str, field: str) -> str:
    """DuckDB expression for a JSON field as text: strings unquoted, other
    values as JSON text, JSON null and missing fields as NULL."""
    path = f"'$.\"{field}\"'"
    return (f"CASE json_type({v}, {path}) WHEN 'VARCHAR' THEN json_extract_string({v}, {path}) "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({v}, {path}) AS VARCHAR) END")


def objects_sql(table: str, columns: str = "seq, key, value", distinct: bool = False,
                where: str = "value IS NOT NULL") -> str:
    """Rows of ``table`` whose value is a JSON object, with ``v`` the value as JSON."""
    pick = "DISTINCT " if distinct else ""
    return (f"(SELECT *, CAST(value AS JSON) AS v FROM (SELECT {pick}{columns} FROM {table} "
            f"WHERE {where}) WHERE json_valid(value)) WHERE json_type(v) = 'OBJECT'")

"""Word count over a log of text lines, and its per-token changelog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import lowercase_text, tokenize_words
from keyloom.operators.records import flat_map_values
from keyloom.operators.scan import DEFAULT_PIECE_ROWS, running_totals
from keyloom.sources.logs import read_table
from keyloom.sources.sinks import write_table

LINES = "text_lines"


def tokens_of(lines: DataFrame) -> DataFrame:
    """(seq, position, word) for every token of every non-null line."""
    words = lines.where(F.col("value").isNotNull()).select(
        "seq", tokenize_words(lowercase_text(F.col("value"))).alias("tokens"))
    return (flat_map_values(words, F.col("tokens"), value="word", position="position")
            .select("seq", F.col("position").cast("int").alias("position"), "word"))


def count_words(lines: DataFrame) -> DataFrame:
    """(word, count) over all tokens: partial counts per task, then one shuffle."""
    return tokens_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return tokens_of(read_table(spark, source_dir, LINES))


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_words(read_table(spark, source_dir, LINES))


def word_count_changelog(spark: SparkSession, source_dir: str,
                         piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """A word's running count after every token, tokens ordered by (seq, position).

    Frequent words are split into seq pieces, so the most common word does
    not end up in a single task."""
    tokens = tokens_of(read_table(spark, source_dir, LINES))
    return (running_totals(tokens, "word", ["seq", "position"], counts=["count"],
                           piece_rows=piece_rows)
            .select("seq", "position", "word", "count"))


def run_word_count(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Count words of ``source_dir/text_lines`` and write ``output_dir/word_count``."""
    path = os.path.join(output_dir, "word_count")
    write_table(word_count(spark, source_dir), path)
    return path


# Reference result of word_count in DuckDB, written from the classic
# split rule: split on runs of non-word characters, drop trailing empty
# pieces, and an empty line is a single empty token.
WORD_COUNT_SQL = """
WITH parts AS (
  SELECT lower(value) AS l,
         string_split_regex(lower(value), '[^A-Za-z0-9_]+') AS p
  FROM text_lines WHERE value IS NOT NULL
), kept AS (
  SELECT CASE WHEN l = '' THEN [''] ELSE
           list_filter(p, lambda x, i: i <= list_max(list_transform(p, lambda y, j: CASE WHEN y <> '' THEN j ELSE 0 END)))
         END AS words
  FROM parts
)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM kept) GROUP BY word
"""

# Reference result of word_tokens in DuckDB (positions are 0-based).
WORD_TOKENS_SQL = """
WITH parts AS (
  SELECT seq, lower(value) AS l,
         string_split_regex(lower(value), '[^A-Za-z0-9_]+') AS p
  FROM text_lines WHERE value IS NOT NULL
), kept AS (
  SELECT seq, CASE WHEN l = '' THEN [''] ELSE
           list_filter(p, lambda x, i: i <= list_max(list_transform(p, lambda y, j: CASE WHEN y <> '' THEN j ELSE 0 END)))
         END AS words
  FROM parts
)
SELECT seq, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS word FROM kept
"""

# Reference result of word_count_changelog in DuckDB: a window count over the
# tokens of WORD_TOKENS_SQL.
WORD_COUNT_CHANGELOG_SQL = f"""
WITH tokens AS ({WORD_TOKENS_SQL})
SELECT seq, position, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM tokens
"""

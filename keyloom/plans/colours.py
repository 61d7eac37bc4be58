"""Favourite colour: users per current colour, where a user's latest valid
choice replaces the earlier one, so counts go down as well as up.

A line ``user,colour`` is a valid choice when it contains a comma and its
colour (the text after the first comma, up to the next one) is red, green or
blue after lowercasing; user and colour are lowercased but not trimmed.
Invalid lines never change a user's colour.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.text import lowercase_text, split_field
from keyloom.operators.scan import DEFAULT_PIECE_ROWS
from keyloom.operators.tables import (
    group_counts, group_deltas, latest_records, running_group_counts,
)
from keyloom.sources.logs import read_table
from keyloom.sources.sinks import write_table

LINES = "colour_lines"
# The colours a choice may name.
ALLOWED_COLOURS = ("red", "green", "blue")


def valid_choices(lines: DataFrame, *others: Column) -> DataFrame:
    """(seq, user_name, colour) and ``others`` for each valid choice."""
    line = F.col("value")
    parsed = lines.where(line.isNotNull() & line.contains(",")).select(
        "seq",
        lowercase_text(split_field(line, 0)).alias("user_name"),
        lowercase_text(split_field(line, 1)).alias("colour"),
        *others,
    )
    return parsed.where(F.col("colour").isin(*ALLOWED_COLOURS))


def is_valid_choice(line: Column) -> Column:
    """Whether a line names an allowed colour; never null."""
    colour = F.when(line.contains(","), lowercase_text(split_field(line, 1)))
    return F.coalesce(colour.isin(*ALLOWED_COLOURS), F.lit(False))


def choice_table(choices: DataFrame) -> DataFrame:
    """Each user's current colour and the seq of the choice that set it."""
    return latest_records(choices, "user_name", "seq", ["colour", "seq"])


def colour_deltas(choices: DataFrame, piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """(seq, step, colour, delta): +1 for the new colour, -1 for the one left."""
    return group_deltas(choices, "user_name", "colour", "seq", piece_rows)


def colour_counts(choices: DataFrame) -> DataFrame:
    """(colour, count) of users per current colour; emptied colours stay at 0."""
    return group_counts(choices, "user_name", "colour", "seq")


def valid_colour_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_choices(read_table(spark, source_dir, LINES))


def colour_choice_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return choice_table(valid_colour_choices(spark, source_dir))


def colour_count_deltas(spark: SparkSession, source_dir: str,
                        piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    return colour_deltas(valid_colour_choices(spark, source_dir), piece_rows)


def favourite_colour(spark: SparkSession, source_dir: str) -> DataFrame:
    return colour_counts(valid_colour_choices(spark, source_dir))


def favourite_colour_changelog(spark: SparkSession, source_dir: str,
                               piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """The changed colour's count after every valid choice, in (seq, step) order.

    A move emits the old colour's count after removal (step 0) and the new
    colour's count after adding (step 1); a repeat re-emits the unchanged count.
    There are only a few colours, so each is split into seq pieces."""
    deltas = colour_count_deltas(spark, source_dir, piece_rows)
    return running_group_counts(deltas, "colour", piece_rows=piece_rows)


def colour_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """(day, colour, users): users per favourite colour at the end of every UTC day, from the first to the last with a valid choice.

    A user's choices are first reduced to the latest of each day, so an active user brings one row a day."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("log_time") / 86_400_000_000).cast("int")).alias("day")
    choices = valid_choices(read_table(spark, source_dir, LINES), day)
    daily = choices.groupBy("user_name", "day").agg(F.max(F.struct("seq", "colour")).alias("last"))
    days = Window.partitionBy("user_name").orderBy("day")
    moves = daily.select("day", F.max("last").over(days.rowsBetween(Window.unboundedPreceding, 0))["colour"].alias("new"),
                         F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1))["colour"].alias("old"))
    changes = moves.where(~F.col("new").eqNullSafe(F.col("old"))).select("day", F.inline(F.array(
        F.struct(F.col("new").alias("colour"), F.lit(1).alias("change")), F.struct(F.col("old").alias("colour"), F.lit(-1).alias("change"))))).groupBy("day", "colour").sum("change")
    calendar = (choices.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
                .select(F.explode(F.sequence("first", "last")).alias("day"))
                .select("day", F.explode(F.array(*map(F.lit, ALLOWED_COLOURS))).alias("colour")))
    so_far = F.sum(F.coalesce(F.col("sum(change)"), F.lit(0))).over(Window.partitionBy("colour").orderBy("day"))
    return calendar.join(changes, ["day", "colour"], "left").select("day", "colour", so_far.alias("users"))


def run_colour_trend(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "colour_trend")
    write_table(colour_trend(spark, source_dir), path)
    return path


def run_favourite_colour(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    """Write ``output_dir/favourite_colour`` from ``source_dir/colour_lines``."""
    path = os.path.join(output_dir, "favourite_colour")
    write_table(favourite_colour(spark, source_dir), path)
    return path


def run_colour_choice_table(spark: SparkSession, source_dir: str, output_dir: str) -> str:
    path = os.path.join(output_dir, "colour_choice_table")
    write_table(colour_choice_table(spark, source_dir), path)
    return path


# Reference result of valid_colour_choices in DuckDB.
VALID_COLOUR_CHOICES_SQL = """
SELECT seq, user_name, colour FROM (
  SELECT seq, lower(split_part(value, ',', 1)) AS user_name,
         lower(split_part(value, ',', 2)) AS colour
  FROM colour_lines WHERE value IS NOT NULL AND strpos(value, ',') > 0)
WHERE colour IN ('red', 'green', 'blue')
"""

# Reference result of colour_choice_table in DuckDB.
COLOUR_CHOICE_TABLE_SQL = f"""
SELECT user_name, colour, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY seq DESC) AS rn
  FROM ({VALID_COLOUR_CHOICES_SQL}))
WHERE rn = 1
"""

# Reference result of colour_count_deltas in DuckDB, from lag() per user.
COLOUR_COUNT_DELTAS_SQL = f"""
WITH c AS (
  SELECT seq, user_name, colour,
         lag(colour) OVER (PARTITION BY user_name ORDER BY seq) AS prev
  FROM ({VALID_COLOUR_CHOICES_SQL}))
SELECT seq, 0::INTEGER AS step, colour, 1::BIGINT AS delta FROM c WHERE prev IS NULL
UNION ALL SELECT seq, 0, colour, 0 FROM c WHERE prev = colour
UNION ALL SELECT seq, 0, prev, -1 FROM c WHERE prev <> colour
UNION ALL SELECT seq, 1, colour, 1 FROM c WHERE prev <> colour
"""

# Reference result of favourite_colour in DuckDB: the deltas summed per colour.
FAVOURITE_COLOUR_SQL = f"""
SELECT colour, sum(delta)::BIGINT AS count FROM ({COLOUR_COUNT_DELTAS_SQL}) GROUP BY colour
"""

# Reference result of favourite_colour_changelog in DuckDB.
FAVOURITE_COLOUR_CHANGELOG_SQL = f"""
SELECT seq, step, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY seq, step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM ({COLOUR_COUNT_DELTAS_SQL})
"""

# Reference result of colour_trend in DuckDB: every day's table of choices is built anew.
COLOUR_TREND_SQL = f"""
WITH c AS (SELECT v.*, CAST(timezone('UTC', l.log_time) AS DATE) AS day FROM ({VALID_COLOUR_CHOICES_SQL}) v JOIN colour_lines l USING (seq)),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM c),
u AS (SELECT d.day, user_name, arg_max(colour, seq) AS colour FROM d JOIN c ON c.day <= d.day GROUP BY ALL)
SELECT d.day, k.colour, count(u.user_name)::BIGINT AS users
FROM d CROSS JOIN (SELECT unnest(['red', 'green', 'blue']) AS colour) k LEFT JOIN u ON u.day = d.day AND u.colour = k.colour GROUP BY ALL
"""

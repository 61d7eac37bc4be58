"""Instant parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with seconds and up to nine fraction
# digits, then 'Z' or a numeric offset. A time without a zone is not an instant.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)

MILLIS_PER_DAY = 86_400_000


def is_instant_text(text: Column) -> Column:
    """True when ``text`` is an ISO-8601 instant with 'Z' or a numeric offset."""
    return text.rlike(ISO_INSTANT)


def parse_instant_millis(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 instant, finer digits cut; null if invalid."""
    return F.when(is_instant_text(text), F.unix_millis(F.try_to_timestamp(text)))


def format_instant(millis: Column) -> Column:
    """Epoch milliseconds as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ``, with the
    ``.SSS`` left out when it is zero. Computed with integer arithmetic, so the
    session time zone does not matter."""
    day = F.floor(millis / F.lit(MILLIS_PER_DAY))
    in_day = millis - day * F.lit(MILLIS_PER_DAY)
    hours = F.floor(in_day / F.lit(3_600_000))
    minutes = F.floor((in_day % F.lit(3_600_000)) / F.lit(60_000))
    seconds = F.floor((in_day % F.lit(60_000)) / F.lit(1000))
    milli = in_day % F.lit(1000)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    fraction = F.when(milli == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(milli.cast("string"), 3, "0"))
    )
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"), two(hours), F.lit(":"), two(minutes), F.lit(":"), two(seconds),
        fraction, F.lit("Z"),
    )

"""Binary codecs for keyed-log payloads: UTF-8 text and 8-byte integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_int64_payload(payload: Column) -> Column:
    """True when the payload is exactly eight bytes."""
    return F.octet_length(payload) == 8


def decode_int64(payload: Column) -> Column:
    """Big-endian two's-complement 64-bit integer; null unless exactly 8 bytes."""
    return F.when(
        is_int64_payload(payload), F.conv(F.hex(payload), 16, -10).cast("bigint")
    )


def encode_int64(value: Column) -> Column:
    """A 64-bit integer as exactly 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def encode_utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def decode_utf8(payload: Column) -> Column:
    return F.decode(payload, "UTF-8")

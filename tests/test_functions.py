"""Column expressions: tokens, fields, JSON coercion, instants and binary codecs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyloom.functions.binary import decode_int64, encode_int64
from keyloom.functions.json import field_int, field_text, parse_object, with_object
from keyloom.functions.text import lowercase_text, split_field, tokenize_words
from keyloom.functions.time import format_instant, parse_instant_millis


@pytest.mark.parametrize("line, tokens", [
    ("Two ferries; one pier", ["two", "ferries", "one", "pier"]),
    ("A b.", ["a", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("!!", []),
    ("   ", []),
    ("Café x_1", ["caf", "x_1"]),
    ("it's", ["it", "s"]),
    ("a--b\tc", ["a", "b", "c"]),
    (None, None),
])
def test_tokenize_words(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(tokenize_words(lowercase_text(F.col("line"))).alias("t")).first()["t"]
    assert got == tokens


def test_tokenize_without_empty_tokens(spark):
    df = spark.createDataFrame([(" a",), ("",)], "line string")
    got = [r["t"] for r in df.select(tokenize_words(F.col("line"), keep_empty=False).alias("t")).collect()]
    assert got == [["a"], []]


def test_split_field(spark):
    df = spark.createDataFrame([("a,b,c",), ("a",), ("bob,",), (",red",)], "s string")
    got = [(r[0], r[1]) for r in df.select(split_field(F.col("s"), 0), split_field(F.col("s"), 1)).collect()]
    assert got == [("a", "b"), ("a", None), ("bob", ""), ("", "red")]


# Made-up JSON payloads covering each coercion rule.
@pytest.mark.parametrize("value, expected", [
    ('{"a":10}', 10), ('{"a":-3}', -3), ('{"a":"12"}', 12), ('{"a":3.9}', 3), ('{"a":-3.9}', -3),
    ('{"a":"3.9"}', 3), ('{"a":true}', 1), ('{"a":false}', 0), ('{"a":null}', 0), ('{"a":"n/a"}', 0),
    ('{"a":"2.9999999999"}', 2), ('{"a":"-0.99999999999"}', 0), ('{"a":{"x":1}}', 0), ('{"a":[1]}', 0), ('{"b":1}', 0), ('{"a":2147483647}', 2147483647),
])
def test_field_int(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(field_int(parse_object(F.col("v")), "a")).first()[0] == expected


@pytest.mark.parametrize("value, expected", [
    ('{"a":7}', "7"), ('{"a":"7"}', "7"), ('{"a":" 7"}', " 7"), ('{"a":null}', None), ('{}', None),
    ('{"a":{"id":1,"lines":[1, 2]}}', '{"id":1,"lines":[1,2]}'), ('{"a":true}', "true"),
    ('{"a":"caf\\u00e9"}', "café"),
])
def test_field_text(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(field_text(parse_object(F.col("v")), "a")).first()[0] == expected


# Made-up payloads, some deliberately truncated or not JSON at all.
@pytest.mark.parametrize("value", ['[1,2]', '{"a":1} trailing', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '"text"', '7', '{"a":1', 'junk', '', None])
def test_parse_object_rejects_non_objects(spark, value):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(parse_object(F.col("v"))).first()[0] is None


@pytest.mark.parametrize("text, millis", [
    ("2024-01-01T00:00:07.179575Z", 1704067207179),
    ("2024-01-01T00:00:07.179575123Z", 1704067207179),
    ("2024-01-01T01:00:07.123+01:00", 1704067207123),
    ("2023-12-31T00:00:00Z", 1703980800000),
    ("1969-01-01T00:00:00Z", -31536000000),
    ("2024-03-09T16:40:12", None),
    ("2024-01-01 00:00:00Z", None),
    ("yesterday", None),
    ("2024-02-30T00:00:00Z", None),
])
def test_parse_instant(spark, text, millis):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_instant_millis(F.col("t"))).first()[0] == millis


@pytest.mark.parametrize("millis, text", [
    (1704067207179, "2024-01-01T00:00:07.179Z"),
    (1704153600000, "2024-01-02T00:00:00Z"),
    (0, "1970-01-01T00:00:00Z"),
    (5, "1970-01-01T00:00:00.005Z"),
    (1704067207100, "2024-01-01T00:00:07.100Z"),
])
def test_format_instant(spark, millis, text):
    df = spark.createDataFrame([(millis,)], "m long")
    assert df.select(format_instant(F.col("m"))).first()[0] == text


def test_format_instant_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1704067207179,)], "m long")
        assert df.select(format_instant(F.col("m"))).first()[0] == "2024-01-01T00:00:07.179Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("hexbytes, value", [
    ("0000000000000002", 2), ("FFFFFFFFFFFFFFFF", -1), ("8000000000000000", -9223372036854775808),
    ("7FFFFFFFFFFFFFFF", 9223372036854775807), ("00000002", None), ("", None),
    ("000000000000000002", None),
])
def test_int64_codec(spark, hexbytes, value):
    df = spark.createDataFrame([(bytes.fromhex(hexbytes),)], "b binary")
    assert df.select(decode_int64(F.col("b"))).first()[0] == value
    if value is not None:
        back = df.select(F.hex(encode_int64(decode_int64(F.col("b"))))).first()[0]
        assert back == hexbytes


@pytest.mark.parametrize("text, order", [
    ('{"order":3.90}', "3.90"), ('{"order":1e2}', "1e2"), ('{"order": 1.0}', "1.0"), ('{"order":-0}', "-0"), ('{"order":7}', "7"),
    ('{"x":{"order":2.0},"order":2.00}', "2.00"), ('{"order":"3.90"}', "3.90"), ('{"order":true}', "true"), ('{"order":1,"order":2}', "2"),
    ('{"order":1}] {}', None), ('{"order":1},"end",{"a":1}', None), ('{"order":1} x', None)])
def test_numbers_as_written_in_strict_objects(spark, text, order):
    rows = with_object(spark.createDataFrame([(text,)], "value string"))
    assert rows.select(field_text(F.col("obj"), "order", F.col("value"))).first()[0] == order


def test_an_instant_ends_with_its_zone(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] for r in df.select(parse_instant_millis(F.col("t"))).collect()] == [1704067200000, None]

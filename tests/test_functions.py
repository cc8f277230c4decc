"""Column functions against Python models of the Java behaviour they reproduce."""

import json

import pytest

from tidewater.functions.json import parse_object
from tidewater.functions.sql import register_functions
from tidewater.functions.text import (java_string_hash, split_fields, strict_int, strict_long,
                                      tokens, utf16_length, utf8_text)


def java_hash(s):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


STRINGS = ["s1", "s2", "s3", "", "sensor_1", "Sensor_1 ", "ñandú", "水位", "😀x", "a" * 300, None]


def test_java_hash_and_utf16_length(spark):
    df = spark.createDataFrame([(s,) for s in STRINGS], "s string")
    rows = df.select("s", java_string_hash("s").alias("h"), utf16_length("s").alias("n")).collect()
    for r in rows:
        if r.s is None:
            assert r.h is None and r.n is None
        else:
            assert r.h == java_hash(r.s), r.s
            assert r.n == len(r.s.encode("utf-16-be")) // 2
    assert java_hash("s1") == 3614


def test_java_hash_registered_for_sql(spark):
    register_functions(spark)
    for fn in ["java_hash", "java_hash_expr"]:
        got = spark.sql(f"SELECT {fn}('s1') AS a, {fn}('😀') AS b, {fn}(CAST(NULL AS STRING)) AS c").first()
        assert (got.a, got.b, got.c) == (3614, java_hash("😀"), None)


def test_vectorized_java_hash(spark):
    from tidewater.functions.text import java_hash as vectorized
    df = spark.createDataFrame([(s,) for s in STRINGS], "s string")
    rows = df.select("s", vectorized("s").alias("h")).collect()
    assert all((r.h is None) if r.s is None else r.h == java_hash(r.s) for r in rows)


@pytest.mark.parametrize("line,expected", [
    ("a  b ", ["a", "", "b"]), ("", [""]), ("   ", []), (" a", ["", "a"]),
    ("x\ty", ["x\ty"]), ("hello world", ["hello", "world"]),
])
def test_tokens_follow_java_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "l string").select(tokens("l").alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize("line,fields", [
    ("s,1,2,", ["s", "1", "2"]), ("s,1,", ["s", "1"]), ("", [""]), ("a,,b", ["a", "", "b"]),
])
def test_split_fields_drops_trailing_empty_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "l string").select(split_fields("l").alias("f")).first().f
    assert got == fields


@pytest.mark.parametrize("text,as_long,as_int", [
    ("12", 12, 12), ("+5", 5, 5), ("-7", -7, -7), (" 5", None, None), ("5 ", None, None),
    ("1.5", None, None), ("", None, None), ("99999999999", 99999999999, None),
    ("99999999999999999999", None, None), ("007", 7, 7), ("١٢", None, None),
])
def test_strict_numbers(spark, text, as_long, as_int):
    r = spark.createDataFrame([(text,)], "t string").select(
        strict_long("t").alias("l"), strict_int("t").alias("i")).first()
    assert (r.l, r.i) == (as_long, as_int)


def test_utf8_text_replaces_maximal_invalid_subparts(spark):
    # Byte strings made up for the test, with truncated and invalid sequences.
    samples = [b"ok", b"ab\xff\xfecd\xe2\x82", b"\xf0\x9f\x98", b"\xc3\x28", b"\xed\xa0\x80", b""]
    df = spark.createDataFrame([(bytearray(b),) for b in samples], "b binary")
    got = [r.t for r in df.select(utf8_text("b").alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in samples]


@pytest.mark.parametrize("text,ok", [
    ('{"type": "insert"}', True), ("{}", True), ("{bad", False), ("[1]", False), ("null", False),
    ('{"a": 1} x', False), ("{'a': 1}", False), ('{"a": NaN}', False), ("word", False),
    (' {"a": [1, 2]} ', True), (None, False),
])
def test_strict_json_objects(text, ok):
    assert (parse_object(text) is not None) == ok


def test_parse_object_keeps_numbers_as_written():
    obj = parse_object('{"a": 1.50, "b": 1e5, "c": -0}')
    assert obj == {"a": "1.50", "b": "1e5", "c": "-0"}
    assert json.loads('{"a": 1}') == {"a": 1}


def test_scale_conf_sizes_partitions_from_input():
    from tidewater.session import scale_conf
    small = scale_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_conf(100 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)

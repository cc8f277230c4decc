"""Input that once was lost, misread or stopped a job. All values are made up for the tests."""

import datetime as dt
import glob
import json
import tempfile

import pytest

from tests.readings import readings
from tidewater.functions.json import change_fields
from tidewater.functions.text import strict_int, strict_long
from tidewater.functions.time import utc_format
from tidewater.operators import eventtime
from tidewater.sinks import custom
from tidewater.streaming.lateness import firings, late_window_stream
from tidewater.streaming.sinks import read_or_empty
from tidewater.streaming.stateful import delivered, delivery_stream


@pytest.mark.parametrize("text,value", [("12", 12), ("-3", -3), ("2\r", None), ("2\n", None), ("2 ", None), ("", None)])
def test_numbers_end_where_the_text_ends(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(strict_int("t"), strict_long("t")).first()
    assert tuple(row) == (value, value)


def test_deep_nesting_is_malformed():
    assert change_fields('{"data":' + "[" * 100_000 + "]" * 100_000 + "}") == (False, None, None, None)


def test_nested_numbers_and_lone_surrogates():
    ok, table, _, data = change_fields('{"table":"t","data":{"a":[1,2.50,"x",null,true],"b":"\\ud800!","c":1.50,"d":{"e":-0}}}')
    assert ok and table == "t"
    assert data == {"a": '[1,2.50,"x",null,true]', "b": "�!", "c": "1.50", "d": '{"e":-0}'}
    data["b"].encode()


def test_utc_text_ignores_clock_changes(spark):
    at = dt.datetime(2026, 3, 8, 2, 30, 15, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(at,), (None,)], "at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in rows.select(utc_format("at", "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2026-03-08 02:30:15.000", None]


def test_very_late_messages_are_delivered(spark):
    root = tempfile.mkdtemp(prefix="tw-late-")
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, msg_id string"
    for hours, name in ((0, "a"), (5, "b"), (-6, "c"), (9, "a")):
        row = ("t", 0, hours + 6, start + dt.timedelta(hours=hours), None, None, name)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    (delivery_stream(stream).writeStream.format("parquet").option("path", f"{root}/out")
     .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start().awaitTermination())
    assert sorted(r.msg_id for r in delivered(spark.read.parquet(f"{root}/out")).collect()) == ["a", "b", "c"]


def test_window_that_only_a_late_reading_reaches(spark):
    root = tempfile.mkdtemp(prefix="tw-window-")
    df = readings(spark, [("s1", 1, 1), ("s1", 23, 2), ("s1", 14, 7), ("s1", 60, 3)])
    for low, high in ((0, 2), (2, 4)):
        df.where(f"seq > {low} AND seq <= {high}").coalesce(1).write.mode("append").parquet(f"{root}/src")
        late_window_stream(spark, f"{root}/src", df.schema, f"{root}/out", f"{root}/ck", 10, 2, 3)
    got = sorted(tuple(r) for r in firings(spark, f"{root}/out", 10).collect())
    assert got == sorted(tuple(r) for r in eventtime.late_firings(df, 10, 2, 3).collect())
    assert ("s1", 10, 20, 1, 1, 7) in got


def test_only_a_missing_folder_counts_as_empty(spark):
    root = tempfile.mkdtemp(prefix="tw-state-")
    schema = spark.range(1).schema
    assert read_or_empty(spark, f"{root}/none", schema).count() == 0
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        read_or_empty(spark, "nosuchstore:/[", schema).count()


def test_failed_attempt_of_a_writer_leaves_no_rows():
    folder = tempfile.mkdtemp(prefix="tw-writer-")
    row = type("R", (), {"asDict": lambda self: {"n": 1}})()
    for error in (ValueError("lost"), None, None):
        writer = custom.JsonLinesWriter(folder)
        writer.open(3, 0)
        writer.process(row)
        writer.close(error)
    files = glob.glob(f"{folder}/*") + glob.glob(f"{folder}/.part*")
    assert len(files) == 1
    assert sum(json.loads(x)["_event"] == "row" for x in open(files[0], encoding="utf-8")) == 1

"""Sinks and sources: what a reader of the sink sees equals what was written."""

import glob
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.readings import readings

from tidewater.plans import keyed, routing
from tidewater.sinks import custom, tables
from tidewater.sources import kafka
from tidewater.sources.files import read_text_lines


def test_custom_writer_opens_and_closes_once_per_task(spark):
    folder = tempfile.mkdtemp(prefix="tw-writer-")
    df = readings(spark, list(range(40))).repartition(4)
    custom.write_with(df, lambda: custom.JsonLinesWriter(folder))
    events = {}
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        lines = [json.loads(x) for x in open(path, encoding="utf-8")]
        assert lines[0]["_event"] == "open" and lines[-1]["_event"] == "close"
        events[lines[0]["_task"]] = sum(1 for x in lines if x["_event"] == "row")
    assert sum(events.values()) == 40 and len(events) <= 4


def test_partition_map_runs_hooks_once_per_task(spark):
    folder = tempfile.mkdtemp(prefix="tw-hooks-")

    def mark(kind):
        def hook(index):
            with open(os.path.join(folder, f"{kind}-{index}"), "a") as f:
                f.write("x")
        return hook

    rows = readings(spark, [1, None, 3, 4]).select("seq", "vc").repartition(2)
    out = keyed.map_with_task_hooks(rows, mark("open"), mark("close"))
    assert sorted((r.seq, r.text) for r in out.collect()) == [
        (1, "data:1"), (2, "data:null"), (3, "data:3"), (4, "data:4")]
    names = os.listdir(folder)
    opens = [n for n in names if n.startswith("open")]
    closes = [n for n in names if n.startswith("close")]
    assert sorted(n[5:] for n in opens) == sorted(n[6:] for n in closes)
    assert all(open(os.path.join(folder, n)).read() == "x" for n in names)


def test_table_insert_appends_and_keeps_rows(spark):
    db = "tw_insert_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp()}/db'")
    tables.declare_table(spark, f"{db}.sensor_sink", "id STRING, ts BIGINT, vc INT")
    df = readings(spark, [1, None]).select("id", "ts", "vc")
    tables.append_to_table(df, f"{db}.sensor_sink")
    tables.declare_table(spark, f"{db}.sensor_sink", "id STRING, ts BIGINT, vc INT")
    tables.append_to_table(df, f"{db}.sensor_sink")
    assert spark.table(f"{db}.sensor_sink").count() == 4


def test_text_folder_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tw-text-")
    # Lines made up for the test: spaces, tabs, non-ASCII and an empty line.
    lines = ["  lead", "trail  ", "", "tab\there", "ñandú 水位 😀", "x"]
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("".join(x + "\n" for x in lines))
    got = sorted(r.line for r in read_text_lines(spark, folder).collect())
    assert got == sorted(lines)


def test_redistribute_laws(spark, sf001):
    n = 4
    total = spark.read.parquet(f"{sf001}/readings.parquet").count()
    for mode in ["single", "random", "round_robin", "rescale", "copy_to_all"]:
        out = routing.redistribute(spark, sf001, mode, n)
        sizes = [r["count"] for r in out.groupBy("part_id").count().collect()]
        placed = out.where(F.spark_partition_id() != F.col("part_id")).count()
        assert placed == 0, mode
        assert sum(sizes) == (total * n if mode == "copy_to_all" else total), mode
        if mode == "single":
            assert len(sizes) == 1
        if mode == "round_robin":
            assert max(sizes) - min(sizes) <= 1


def test_partition_by_function_places_rows(spark, sf001):
    out = routing.partition_by_function(spark, sf001, 4)
    assert out.where(F.spark_partition_id() != F.col("part_id")).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/emp_events.parquet").count()


def test_hash_column_matches_python(spark, sf001):
    from tests.test_functions import java_hash
    rows = keyed.hash_column(spark, sf001).collect()
    assert all((r.id_hash is None) if r.id is None else r.id_hash == java_hash(r.id) for r in rows)


def test_jump_alert_ttl_matches_state_machine(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/readings.parquet").dropna(subset=["id", "vc"]).sort_values("seq")
    state, want = {}, set()
    for seq, key, vc, arrival in zip(pdf.seq, pdf.id, pdf.vc, pdf.arrival):
        t = arrival.value // 1000
        s = state.get(key)
        if s is not None and t - s[1] >= 10_000_000:
            s = None
        baseline = 0 if s is None else s[0]
        if s is not None:
            s = (s[0], t)
        if abs(int(vc) - baseline) > 10:
            want.add((int(seq), key, int(vc), baseline))
        if vc > 10:
            s = (int(vc), t)
        state[key] = s
    got = {(r.seq, r.id, r.vc, r.baseline) for r in keyed.jump_alert_ttl(spark, sf001).collect()}
    assert got == want


def test_dedup_stream_drops_retries(spark):
    src = tempfile.mkdtemp(prefix="tw-msgs-")
    import datetime as dt

    from tidewater.streaming.stateful import delivered, delivery_stream
    # Topic records made up for the test: one retry of message a on another partition.
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    def hdr(m):
        return [("msg_id", bytearray(m.encode()))]
    rows = [(bytearray(b"k"), bytearray(b"v1"), "t", 0, 0, t0, 0, hdr("a")),
            (bytearray(b"k"), bytearray(b"v2"), "t", 0, 1, t0 + dt.timedelta(seconds=1), 0, hdr("b")),
            (bytearray(b"k"), bytearray(b"v1"), "t", 1, 0, t0 + dt.timedelta(seconds=2), 0, hdr("a"))]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int, headers array<struct<key:string,value:binary>>")
    df = spark.createDataFrame(rows, schema)
    df.where("offset = 0 and partition = 0").coalesce(1).write.parquet(f"{src}/log")
    df.where("not (offset = 0 and partition = 0)").coalesce(1).write.mode("append").parquet(f"{src}/log")
    stream = kafka.stream_topic_log(spark, f"{src}/log").withColumn("msg_id", kafka.message_id())
    q = (delivery_stream(stream).writeStream.format("memory").queryName("dedup_test")
         .option("checkpointLocation", f"{src}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.msg_id, r.partition, r.offset) for r in delivered(spark.table("dedup_test")).collect())
    assert got == [("a", 0, 0), ("b", 0, 1)]


def test_generators(spark):
    from tidewater.sources.generators import datagen_table, sequence_source
    seq = sequence_source(spark, 100, lambda i: [i.cast("string").alias("id"), i.alias("ts"),
                                                 (i % 100).cast("int").alias("vc")])
    assert seq.where("ts > 2").count() == 97
    gen = datagen_table(spark, 1000, {"id": ("random", 1, 10), "ts": ("sequence", 1),
                                      "vc": ("random", 1, 100)})
    r = gen.agg(F.min("id"), F.max("id"), F.min("vc"), F.max("vc"), F.countDistinct("ts")).first()
    assert r[0] >= 1 and r[1] <= 10 and r[2] >= 1 and r[3] <= 100 and r[4] == 1000
    assert sorted(gen.collect()) == sorted(datagen_table(spark, 1000, {
        "id": ("random", 1, 10), "ts": ("sequence", 1), "vc": ("random", 1, 100)}).repartition(7).collect())

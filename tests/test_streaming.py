"""Streaming jobs: stopped and restarted runs give the same result as one uninterrupted run."""

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tests.readings import EPOCH, readings
from tidewater.operators import eventtime
from tidewater.operators.words import word_count
from tidewater.sinks import files
from tidewater.streaming import jobs
from tidewater.streaming.sinks import read_batches


def _fresh():
    return tempfile.mkdtemp(prefix="tw-test-")


def test_word_count_resumes_after_restart(spark):
    root = _fresh()
    src, ck, sink = f"{root}/src", f"{root}/ck", f"{root}/sink"
    # Lines made up for the test; the repeated ones must be counted each time.
    lines = [(i, "f", t) for i, t in enumerate(["a b", "b  c ", "", "   ", "a", "A a"] * 3)]
    df = spark.createDataFrame(lines, "line_id long, source string, line string")
    parts = [df.where(F.col("line_id") < 6), df.where((F.col("line_id") >= 6) & (F.col("line_id") < 12)),
             df.where(F.col("line_id") >= 12)]
    parts[0].coalesce(1).write.mode("append").parquet(src)
    jobs.word_count_stream(spark, src, ck, sink)
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(src)
    jobs.word_count_stream(spark, src, ck, sink)
    jobs.word_count_stream(spark, src, ck, sink)
    got = {r.word: r.cnt for r in jobs.word_counts(spark, sink).collect()}
    want = {r.word: r.cnt for r in word_count(df).collect()}
    assert got == want


def test_late_rows_stream_keeps_watermark_across_restarts(spark):
    root = _fresh()
    src, ck, out, marks = f"{root}/src", f"{root}/ck", f"{root}/late", f"{root}/marks"
    df = readings(spark, [(1, 1), (12, 1), (2, 1), (3, 1), (15, 1), (4, 1), (40, 1), (21, 1)])
    schema = df.schema
    df.where("seq <= 3").coalesce(1).write.parquet(src)
    jobs.late_rows_stream(spark, src, schema, out, marks, ck, size=10, delay=2, lateness=3)
    df.where("seq > 3 and seq <= 6").coalesce(1).write.mode("append").parquet(src)
    df.where("seq > 6").coalesce(1).write.mode("append").parquet(src)
    jobs.late_rows_stream(spark, src, schema, out, marks, ck, size=10, delay=2, lateness=3)
    got = sorted(r.seq for r in read_batches(spark, out).collect())
    want = sorted(r.seq for r in eventtime.too_late(df, 10, 2, 3).collect())
    assert got == want == [6, 8]


def test_archive_stream_restart_neither_loses_nor_repeats(spark):
    root = _fresh()
    src, ck, path = f"{root}/src", f"{root}/ck", f"{root}/archive"
    df = readings(spark, [(i * 900_000, i) for i in range(12)])
    df.where("seq <= 5").coalesce(1).write.parquet(src)
    jobs.archive_readings_stream(spark, src, df.schema, path, ck)
    df.where("seq > 5").coalesce(1).write.mode("append").parquet(src)
    jobs.archive_readings_stream(spark, src, df.schema, path, ck)
    jobs.archive_readings_stream(spark, src, df.schema, path, ck)
    back = files.read_archive(spark, path)
    assert back.count() == 12
    per_bucket = {r.bucket: r["count"] for r in back.groupBy("bucket").count().collect()}
    assert per_bucket == {"2026-03-02 00": 4, "2026-03-02 01": 4, "2026-03-02 02": 4}


def test_line_ingest_stream_splits_good_and_bad(spark):
    root = _fresh()
    src = f"{root}/src"
    # Raw lines made up for the test, with malformed ones.
    lines = [(1, "sock", "s1,1,10,x"), (2, "sock", "s1,1"), (3, "sock", "s1,a,10"),
             (4, "sock", ""), (5, "sock", ",5,6"), (6, "sock", "s2, 1,2")]
    df = spark.createDataFrame(lines, "line_id long, source string, line string")
    df.coalesce(1).write.parquet(src)
    jobs.line_ingest_stream(spark, src, df.schema, f"{root}/good", f"{root}/bad", f"{root}/ck")
    good = sorted((r.line_id, r.id, r.ts, r.vc) for r in read_batches(spark, f"{root}/good").collect())
    bad = sorted(r.line_id for r in read_batches(spark, f"{root}/bad").collect())
    assert good == [(1, "s1", 1, 10), (5, "", 5, 6)]
    assert bad == [2, 3, 4, 6]
    assert os.path.isdir(f"{root}/ck")


def _run_stream(df, name, ck):
    q = (df.writeStream.format("memory").queryName(name).outputMode("append")
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()


def test_event_timer_stream_fires_each_deadline_once(spark):
    from tidewater.streaming.stateful import event_timer_stream
    root = _fresh()
    rows = [("s1", 1000, 1), ("s1", 1000, 2), ("s2", 3000, 1), ("s1", 9000, 1), ("s1", 60_000, 1)]
    df = readings(spark, rows)
    for i in range(len(rows)):
        df.where(F.col("seq") == i + 1).coalesce(1).write.mode("append").parquet(f"{root}/src")
    stream = event_timer_stream(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                                .parquet(f"{root}/src"))
    _run_stream(stream, "timers", f"{root}/ck")
    got = sorted(tuple(r) for r in spark.table("timers").collect())
    assert got == [("s1", 6000), ("s1", 14000), ("s2", 8000)]


def test_window_topn_stream_matches_batch_for_ordered_input(spark):
    from tidewater.operators.topn import window_topn_as_closed
    from tidewater.streaming.stateful import window_topn_stream
    root = _fresh()
    pts = [(1000, 1), (2000, 1), (3000, 2), (6000, 3), (7000, 3), (8000, 3), (12000, 3), (90000, 7)]
    df = readings(spark, pts)
    for i in range(len(pts)):
        df.where(F.col("seq") == i + 1).coalesce(1).write.mode("append").parquet(f"{root}/src")
    stream = window_topn_stream(spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                                .parquet(f"{root}/src"))
    _run_stream(stream, "topn_stream", f"{root}/ck")
    got = sorted(tuple(r) for r in spark.table("topn_stream").collect())
    want = sorted(tuple(r) for r in window_topn_as_closed(df, 10000, 5000, 2).collect()
                  if r.window_end <= 85000)
    assert got == want


def test_dimension_stream_matches_batch_after_restart(spark, data_root):
    from tidewater.plans.changes import dim_upsert
    from tidewater.sinks.cell_tables import CellTables
    from tidewater.streaming.dimensions import dimension_stream, dimension_tables
    data = os.path.join(data_root, "sf0.001")
    root = _fresh()
    cfg = spark.read.parquet(f"{data}/config_changes.parquet")
    db = spark.read.parquet(f"{data}/db_changes.parquet")
    store = CellTables(spark, "dimstream", f"{root}/tables")
    cfg.where("pos <= 10").coalesce(1).write.parquet(f"{root}/rules")
    db.where("offset < 30").coalesce(1).write.parquet(f"{root}/changes")
    dimension_stream(spark, f"{root}/rules", f"{root}/changes", f"{root}/state", f"{root}/ck", store)
    cfg.where("pos > 10").coalesce(1).write.mode("append").parquet(f"{root}/rules")
    db.where("offset >= 30 and offset < 60").coalesce(1).write.mode("append").parquet(f"{root}/changes")
    dimension_stream(spark, f"{root}/rules", f"{root}/changes", f"{root}/state", f"{root}/ck", store)
    db.where("offset >= 60").coalesce(1).write.mode("append").parquet(f"{root}/changes")
    dimension_stream(spark, f"{root}/rules", f"{root}/changes", f"{root}/state", f"{root}/ck", store)
    assert len(os.listdir(f"{root}/state/latest")) >= 3
    got = sorted(tuple(r) for r in dimension_tables(store, f"{root}/state").collect())
    want = sorted(tuple(r) for r in dim_upsert(spark, data).collect())
    assert got == want
    tables = {t for _, t in store.tables()}
    assert "dim_base_dic" in tables and "dim_spu" in tables and "dim_activity_info" not in tables


def test_late_window_stream_matches_batch_firings(spark):
    from tidewater.streaming.lateness import firings, late_window_stream
    root = _fresh()
    pts = [(1, 1), (12, 2), (2, 3), (3, 4), (15, 5), (4, 6), ("s2", 5, 7), (30, 8), ("s2", 9, 9),
           (31, 1), (21, 2), ("s2", 26, 3), (60, 4), (18, 5)]
    rows = [("s1",) + p if len(p) == 2 else p for p in pts]
    df = readings(spark, rows)
    cuts = [(0, 3), (3, 7), (7, 10), (10, 14)]
    for lo, hi in cuts[:2]:
        df.where(f"seq > {lo} and seq <= {hi}").coalesce(1).write.mode("append").parquet(f"{root}/src")
    late_window_stream(spark, f"{root}/src", df.schema, f"{root}/out", f"{root}/ck", 10, 2, 3)
    for lo, hi in cuts[2:]:
        df.where(f"seq > {lo} and seq <= {hi}").coalesce(1).write.mode("append").parquet(f"{root}/src")
    late_window_stream(spark, f"{root}/src", df.schema, f"{root}/out", f"{root}/ck", 10, 2, 3)
    got = sorted(tuple(r) for r in firings(spark, f"{root}/out", 10).collect())
    want = sorted(tuple(r) for r in eventtime.late_firings(df, 10, 2, 3).collect())
    assert got == want and len(want) >= 5
    late = sorted(r.seq for r in read_batches(spark, f"{root}/out/late").collect())
    assert late == sorted(r.seq for r in eventtime.too_late(df, 10, 2, 3).collect())


def test_rule_feed_stream_resumes(spark, sf001):
    from tidewater.operators.cdc import decode_envelopes
    from tidewater.streaming.ingest import rule_feed_stream
    root = _fresh()
    cfg = spark.read.parquet(f"{sf001}/config_changes.parquet")
    cfg.where("pos <= 10").coalesce(1).write.parquet(f"{root}/src")
    rule_feed_stream(spark, f"{root}/src", f"{root}/out", f"{root}/ck")
    cfg.where("pos > 10").coalesce(1).write.mode("append").parquet(f"{root}/src")
    rule_feed_stream(spark, f"{root}/src", f"{root}/out", f"{root}/ck")
    got = sorted(r.pos for r in spark.read.parquet(f"{root}/out").collect())
    assert got == sorted(r.pos for r in decode_envelopes(cfg).collect())


def test_sensor_topn_stream(spark):
    from tidewater.operators.topn import window_topn_as_closed
    from tidewater.sources.lines import good_rows, parse_lines
    from tidewater.streaming.ingest import sensor_topn_stream
    root = _fresh()
    # Raw lines made up for the test, in time order, with one bad line and a closing line.
    texts = ["s1,1000,1", "s1,2000,1", "bad", "s2,3000,2", "s1,6000,3", "s1,7000,3", "s1,8000,3", "s9,90000,7"]
    df = spark.createDataFrame([(i + 1, "sock", t) for i, t in enumerate(texts)],
                               "line_id long, source string, line string")
    for i in range(len(texts)):
        df.where(F.col("line_id") == i + 1).coalesce(1).write.mode("append").parquet(f"{root}/src")
    sensor_topn_stream(spark, f"{root}/src", f"{root}/out", f"{root}/bad", f"{root}/ck")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    good = good_rows(parse_lines(df)).withColumnRenamed("line_id", "seq")
    want = sorted(tuple(r) for r in window_topn_as_closed(good, 10000, 5000, 2).collect()
                  if r.window_end <= 85000)
    assert got == want
    assert [r.line_id for r in spark.read.parquet(f"{root}/bad").collect()] == [3]


def _parquet_stream(spark, df, root, parts):
    """Write ``df`` in ``parts`` seq ranges as files and return a stream over them."""
    n = df.count()
    step = -(-n // parts)
    for i in range(parts):
        df.where(f"seq > {i * step} and seq <= {(i + 1) * step}").coalesce(1).write.mode(
            "append").parquet(f"{root}/src")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/src")


def _drain(df, root, name="out"):
    q = (df.writeStream.format("parquet").option("path", f"{root}/{name}")
         .option("checkpointLocation", f"{root}/ck_{name}").trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.read.parquet(f"{root}/{name}")


def test_sql_over_stream_appends_same_rows(spark):
    root = _fresh()
    df = readings(spark, [(1, 1), (2, 2), (3, 3), (4, None)])
    stream = _parquet_stream(spark, df, root, 2)
    stream.select("id", "ts", "vc").createOrReplaceTempView("sensor_stream")
    out = _drain(spark.sql("SELECT id, ts, vc FROM sensor_stream WHERE ts > 2"), root)
    assert sorted(r.ts for r in out.collect()) == [3, 4]


def test_foreach_writer_on_stream(spark):
    import glob
    import json
    from tidewater.sinks.custom import JsonLinesWriter
    root = _fresh()
    df = readings(spark, list(range(10)))
    stream = _parquet_stream(spark, df, root, 2)
    q = (stream.writeStream.foreach(JsonLinesWriter(f"{root}/written"))
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = [json.loads(x) for p in glob.glob(f"{root}/written/*.jsonl") for x in open(p)]
    assert sorted(r["seq"] for r in rows if r["_event"] == "row") == list(range(1, 11))


def test_stream_stream_joins(spark):
    root = _fresh()
    emp = spark.createDataFrame([(1, "e1", 10, 10000), (2, "e2", 10, 30000), (3, "e3", None, 10000)],
                                "empno int, ename string, deptno int, ts long")
    dept = spark.createDataFrame([(10, "d", 4000), (10, "d", 15000), (10, "d", 16000)],
                                 "deptno int, dname string, ts long")
    emp.coalesce(1).write.parquet(f"{root}/emp")
    dept.coalesce(1).write.parquet(f"{root}/dept")
    e = spark.readStream.schema(emp.schema).parquet(f"{root}/emp").withColumnRenamed("ts", "emp_ts")
    d = spark.readStream.schema(dept.schema).parquet(f"{root}/dept").withColumnRenamed("ts", "dept_ts")
    full = _drain(e.join(d, "deptno"), root, "full")
    assert full.count() == 6
    et = e.withColumn("et", F.timestamp_millis("emp_ts")).withWatermark("et", "10 seconds")
    dt_ = d.withColumn("dtt", F.timestamp_millis("dept_ts")).withWatermark("dtt", "10 seconds")
    cond = (et.deptno == dt_.deptno) & dt_.dtt.between(et.et - F.expr("INTERVAL 5 SECONDS"),
                                                       et.et + F.expr("INTERVAL 5 SECONDS"))
    interval = _drain(et.join(dt_, cond).select(et.empno, "dept_ts"), root, "interval")
    assert sorted(tuple(r) for r in interval.collect()) == [(1, 15000)]


def test_union_of_bounded_and_unbounded_inputs(spark):
    from tidewater.sources.lines import good_rows, parse_lines
    root = _fresh()
    df = readings(spark, [1, 2, 2])
    # Raw lines made up for the test.
    lines = spark.createDataFrame([(1, "f", "s1,5,5"), (2, "f", "bad"), (3, "f", "s1,6,6")],
                                  "line_id long, source string, line string")
    df.coalesce(1).write.parquet(f"{root}/bounded")
    lines.coalesce(1).write.parquet(f"{root}/lines")
    bounded = spark.readStream.schema(df.schema).parquet(f"{root}/bounded").select(
        "id", "ts", "vc", F.lit("readings").alias("origin"))
    unbounded = good_rows(parse_lines(spark.readStream.schema(lines.schema).parquet(f"{root}/lines"))).select(
        "id", "ts", "vc", F.lit("lines").alias("origin"))
    out = _drain(bounded.unionByName(unbounded), root)
    assert sorted((r.ts, r.origin) for r in out.collect()) == [
        (1, "readings"), (2, "readings"), (3, "readings"), (5, "lines"), (6, "lines")]


@pytest.mark.parametrize("fold_name", ["RUNNING_SUM", "RUNNING_AVG", "RUNNING_EXTREME", "RUNNING_EXTREME_BY",
                                       "RUNNING_REDUCE", "RUNNING_TOPK", "COUNT_TUMBLING", "COUNT_SLIDING",
                                       "JUMP_ALERT_TTL"])
def test_fold_streams_match_batch_jobs_across_restart(spark, data_root, fold_name):
    from tidewater.plans import keyed, sensor
    from tidewater.streaming import folds
    fold = getattr(folds, fold_name)
    data = os.path.join(data_root, "sf0.001")
    root = _fresh()
    src = spark.read.parquet(f"{data}/readings.parquet")
    lo, hi = src.agg(F.min("seq"), F.max("seq")).first()
    cut = lo + (hi - lo) // 2
    src.where(F.col("seq") <= cut).coalesce(1).write.parquet(f"{root}/src")

    def run():
        stream = spark.readStream.schema(src.schema).parquet(f"{root}/src")
        q = (folds.fold_stream(stream, fold).writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    src.where(F.col("seq") > cut).coalesce(1).write.mode("append").parquet(f"{root}/src")
    run()
    job = getattr(keyed, fold.name, None) or getattr(sensor, fold.name)
    want = job(spark, data)
    got = spark.read.parquet(f"{root}/out").select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_histogram_stream_matches_batch(spark, data_root):
    from tidewater.plans import keyed
    from tidewater.streaming.folds import histogram_stream
    data = os.path.join(data_root, "sf0.001")
    root = _fresh()
    src = spark.read.parquet(f"{data}/readings.parquet")
    src.coalesce(1).write.parquet(f"{root}/src")
    out = _drain(histogram_stream(spark.readStream.schema(src.schema).parquet(f"{root}/src")), root)
    got = {r.seq: dict(r.counts) for r in out.collect()}
    want = {r.seq: dict(r.counts) for r in keyed.running_histogram(spark, data).collect()}
    assert got == want


def test_native_window_streams_for_ordered_input(spark):
    from tidewater.operators.eventtime import counted_windows
    from tidewater.operators.windows import processing_time_windows
    from tidewater.streaming.windows import arrival_window_stream, event_time_window_stream
    root = _fresh()
    pts = [(1000, 1), (4000, 2), (9000, 3), (12000, 4), (15000, 5), (21000, 6), (100000, 1)]
    df = readings(spark, pts)
    stream = _parquet_stream(spark, df, root, len(pts))
    got = _drain(event_time_window_stream(stream), root, "event")
    want = counted_windows(df, 10000, 0).where("window_end <= 30000")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    got2 = _drain(arrival_window_stream(stream), root, "arrival")
    want2 = processing_time_windows(df, ["id"], "arrival", "10 seconds",
                                    {"vc_sum": F.sum("vc").cast("long")})
    last_open = F.unix_millis("window_start") >= F.lit(int(EPOCH.timestamp() * 1000) + 100000)
    want2 = want2.where(~last_open)
    assert sorted(tuple(r) for r in got2.collect()) == sorted(tuple(r) for r in want2.collect())


def test_stream_appends_to_declared_table(spark):
    from tidewater.sinks.tables import append_stream_to_table, declare_table
    root = _fresh()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS tw_stream_sink LOCATION '{root}/db'")
    declare_table(spark, "tw_stream_sink.sensor_sink", "id STRING, ts BIGINT, vc INT")
    df = readings(spark, [1, None, 3, 4])
    stream = _parquet_stream(spark, df, root, 2).select("id", "ts", "vc")
    append_stream_to_table(stream, "tw_stream_sink.sensor_sink", f"{root}/ck")
    append_stream_to_table(stream, "tw_stream_sink.sensor_sink", f"{root}/ck")
    assert sorted(r.ts for r in spark.table("tw_stream_sink.sensor_sink").collect()) == [1, 2, 3, 4]


def test_routes_written_in_one_pass_batch_and_stream(spark):
    import glob
    from tidewater.operators.transforms import route, write_routes
    from tidewater.streaming.jobs import routes_stream
    root = _fresh()
    df = readings(spark, [("sensor_1", 1, 10), ("sensor_2", 2, 20), (None, 3, 30), ("x", 4, 10)])
    tagged = route(df, [("sensor_1", F.col("id") == "sensor_1"), ("sensor_2", F.col("id") == "sensor_2")])
    write_routes(tagged, f"{root}/batch")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{root}/batch/route=*")) == [
        "route=main", "route=sensor_1", "route=sensor_2"]
    back = spark.read.parquet(f"{root}/batch")
    assert sorted((r.seq, r.route) for r in back.collect()) == [
        (1, "sensor_1"), (2, "sensor_2"), (3, "main"), (4, "main")]
    stream = _parquet_stream(spark, df, root, 2)
    routes_stream(route(stream, [("warn", F.col("vc") == 10)]), f"{root}/stream", f"{root}/ck")
    got = spark.read.parquet(f"{root}/stream")
    assert sorted((r.seq, r.route) for r in got.collect()) == [(1, "warn"), (2, "main"), (3, "main"), (4, "warn")]


def test_compacted_counts_equal_full_history(spark):
    from tidewater.streaming.sinks import compact, latest_with_snapshot
    root = _fresh()
    src, ck, sink, snap = f"{root}/src", f"{root}/ck", f"{root}/sink", f"{root}/snap"
    # Lines made up for the test.
    df = spark.createDataFrame([(i, "f", t) for i, t in enumerate(["a b", "b c", "a", "c c", "d"])],
                               "line_id long, source string, line string")
    df.where("line_id < 3").coalesce(1).write.parquet(src)
    jobs.word_count_stream(spark, src, ck, sink)
    compact(spark, sink, snap, ["word"], ["cnt"])
    df.where("line_id >= 3").coalesce(1).write.mode("append").parquet(src)
    jobs.word_count_stream(spark, src, ck, sink)
    got = {r.word: r.cnt for r in latest_with_snapshot(spark, sink, snap, ["word"], ["cnt"]).collect()}
    assert got == {r.word: r.cnt for r in jobs.word_counts(spark, sink).collect()} == {
        "a": 2, "b": 2, "c": 3, "d": 1}


def test_an_earlier_copy_replaces_a_delivered_one_across_restarts(spark, tmp_path):
    from tidewater.streaming.sinks import versioned_writer
    from tidewater.streaming.stateful import delivered, delivery_stream
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, msg_id string"
    at = [dt.datetime(2026, 3, 2, 0, 0, second, tzinfo=dt.timezone.utc) for second in range(9)]
    batches = [[("t", 0, 5, at[5], b"k", b"late", "a"), ("t", 0, 6, at[6], None, None, None), ("t", 1, 1, at[1], None, b"b", "b")],
               [("t", 1, 2, at[2], b"k", b"first", "a"), ("t", 0, 7, at[7], b"k", b"later", "a"), ("t", 1, 3, at[6], None, None, None)],
               [("t", 2, 0, at[2], b"k", b"tie", "a"), ("t", 0, 1, at[1], None, b"b0", "b")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        (delivery_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/log")).writeStream
         .foreachBatch(versioned_writer(f"{tmp_path}/out")).option("checkpointLocation", f"{tmp_path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    got = delivered(spark.read.parquet(f"{tmp_path}/out").drop("batch_id")).collect()
    assert sorted((r.partition, r.offset, r.msg_id, r.value) for r in got) == [
        (0, 1, "b", b"b0"), (0, 6, None, None), (1, 2, "a", b"first"), (1, 3, None, None)]


def test_messages_are_delivered_once_without_a_state_store(spark, tmp_path):
    from tidewater.streaming.stateful import delivered, delivery_writer
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary, msg_id string"
    at = [dt.datetime(2026, 3, 2, 0, 0, second, tzinfo=dt.timezone.utc) for second in range(9)]
    batches = [[("t", 0, 5, at[5], b"k", b"late", "a"), ("t", 0, 6, at[6], None, None, None), ("t", 1, 1, at[1], None, b"b", "b")],
               [("t", 1, 2, at[2], b"k", b"first", "a"), ("t", 0, 7, at[7], b"k", b"later", "a"), ("t", 0, 8, None, b"k", b"untimed", "a")],
               [("t", 2, 0, at[2], b"k", b"tie", "a"), ("t", 0, 1, at[1], None, b"b0", "b")]]
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "absent")
    for rows in batches:
        session.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        (session.readStream.schema(schema).parquet(f"{tmp_path}/log").writeStream.foreachBatch(delivery_writer(f"{tmp_path}/out"))
         .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    last = session.createDataFrame(batches[2], schema)
    delivery_writer(f"{tmp_path}/out")(last, 2)
    changes = session.read.parquet(f"{tmp_path}/out").drop("batch_id")
    assert changes.where("change = 'retract'").count() == 2
    assert sorted((r.partition, r.offset, r.msg_id, r.value) for r in delivered(changes).collect()) == [
        (0, 1, "b", b"b0"), (0, 6, None, None), (1, 2, "a", b"first")]


def test_a_table_that_two_rules_share_outlives_one_of_them(spark, tmp_path):
    import json
    import uuid

    from tidewater.sinks.cell_tables import CellTables
    from tidewater.streaming.dimensions import dimension_stream, dimension_tables

    def rule(source):
        return {"source_table": source, "sink_table": "people", "sink_family": "info", "sink_columns": "id,name", "sink_row_key": "id"}

    def feed(rules, changes):
        spark.createDataFrame(rules, "pos long, value string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/rules")
        spark.createDataFrame(changes, "partition int, offset long, timestamp timestamp, value string").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/changes")
        dimension_stream(spark, f"{tmp_path}/rules", f"{tmp_path}/changes", f"{tmp_path}/state", f"{tmp_path}/checkpoint", store)
        return sorted((r.row_key, r.qualifier, r.value) for r in dimension_tables(store, f"{tmp_path}/state").collect())

    store = CellTables(spark, f"shared_{uuid.uuid4().hex[:8]}", f"{tmp_path}/tables")
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(0, i, now, json.dumps({"table": t, "type": "insert", "data": {"id": i, "name": n}})) for i, (t, n) in enumerate([("users", "ann"), ("staff", "bo")])]
    created = [(i, json.dumps({"before": None, "after": rule(t), "op": "c"})) for i, t in enumerate(["users", "staff"])]
    assert feed(created, rows) == [("0", "id", "0"), ("0", "name", "ann"), ("1", "id", "1"), ("1", "name", "bo")]
    assert feed([(2, json.dumps({"before": rule("users"), "after": None, "op": "d"}))], []) == [("1", "id", "1"), ("1", "name", "bo")]


def test_delivery_works_with_the_default_state_store(spark, tmp_path):
    from tidewater.streaming.stateful import delivered, delivery_stream

    plain = spark.newSession()
    plain.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    schema = "msg_id string, timestamp timestamp, partition int, offset long, topic string, key binary, value binary"
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    plain.createDataFrame([("m", at, 0, 1, "t", None, b"again"), ("m", at, 0, 0, "t", None, b"first")], schema).write.parquet(f"{tmp_path}/log")
    (delivery_stream(plain.readStream.schema(schema).parquet(f"{tmp_path}/log")).writeStream.format("parquet").option("path", f"{tmp_path}/out")
     .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert [(r.offset, bytes(r.value)) for r in delivered(plain.read.parquet(f"{tmp_path}/out")).collect()] == [(0, b"first")]

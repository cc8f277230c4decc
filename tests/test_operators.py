"""Operators on small hand-built inputs, including inputs split over many scan buckets."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.readings import EPOCH, readings
from tidewater.operators import cells, cdc, eventtime, joins, topn, windows, words
from tidewater.operators.scan import Agg, running as scan_running, seq_bucket


def rows_by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_count_windows(spark):
    df = readings(spark, list(range(1, 9)))
    tumble = windows.count_tumbling(df, ["id"], 5)
    assert [r.vcs for r in tumble.collect()] == [[1, 2, 3, 4, 5]]
    slide = windows.count_sliding(df, ["id"], 5, 2)
    assert [r.vcs for r in slide.orderBy("seq").collect()] == [
        [1, 2], [1, 2, 3, 4], [2, 3, 4, 5, 6], [4, 5, 6, 7, 8]]


def test_event_time_tumbling_and_sessions(spark):
    df = readings(spark, [(0, 1), (9, 1), (10, 1)])
    out = windows.event_time_windows(df, ["id"], "ts", 10)
    assert sorted((r.window_start, r.cnt) for r in out.collect()) == [(0, 2), (10, 1)]
    sess = windows.sessions(readings(spark, [(0, 1), (5000, 1), (11000, 1)]), "id", "ts", 5000,
                            {"cnt": F.count("*")})
    assert sorted((r.session_start, r.session_end, r.cnt) for r in sess.collect()) == [
        (0, 10000, 2), (11000, 16000, 1)]


def test_window_topn(spark):
    df = readings(spark, [(1000, 1), (2000, 1), (3000, 2), (6000, 3), (7000, 3), (8000, 3)])
    out = topn.window_topn(df, 10000, 5000, 2)
    got = sorted((r.window_end, r.rnk, r.vc, r.cnt) for r in out.collect())
    assert got == [(5000, 1, 1, 2), (5000, 2, 2, 1), (10000, 1, 3, 3), (10000, 2, 1, 2),
                   (15000, 1, 3, 3)]


def test_top_per_key_keeps_duplicates_and_floor(spark):
    df = readings(spark, [7, 7, 3]).unionByName(readings(spark, [-1, 0], key="s2"))
    out = topn.top_per_key(df, "id", "vc", 2)
    assert sorted((r.id, r.rnk, r.vc) for r in out.collect()) == [("s1", 1, 7), ("s1", 2, 7)]


def test_allowed_lateness_and_late_rows(spark):
    df = readings(spark, [(1, 1), (12, 1), (2, 1), (3, 1), (15, 1), (4, 1)])
    fires = eventtime.late_firings(df, 10, 2, 3)
    got = sorted((r.window_start, r.fire_no, r.cnt) for r in fires.collect())
    assert got == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (10, 1, 2)]
    late = eventtime.too_late(df, 10, 2, 3)
    assert [r.ts for r in late.collect()] == [4]


def test_bounded_watermark(spark):
    df = readings(spark, [(1, 1), (12, 1), (2, 1), (3, 1), (15, 1), (4, 1)])
    out = eventtime.counted_windows(df, 10, 2)
    assert sorted((r.window_start, r.cnt) for r in out.collect()) == [(0, 1), (10, 2)]


def test_interval_join_bounds_inclusive(spark):
    emp = spark.createDataFrame([(1, 10, 10000)], "empno int, deptno int, emp_ts long")
    dept = spark.createDataFrame([(10, t) for t in (4000, 5000, 15000, 16000)], "deptno int, dept_ts long")
    out = joins.interval_join(emp, dept, "deptno", "emp_ts", "dept_ts", -5000, 5000)
    assert sorted(r.dept_ts for r in out.collect()) == [5000, 15000]


def test_asof_threshold_join(spark):
    df = readings(spark, [(0, 5), (2000, 10), (3000, 11)])
    rules = spark.createDataFrame([(1, EPOCH + dt.timedelta(milliseconds=1000), 10)],
                                  "rule_id long, arrival timestamp, vc int")
    out = joins.asof_threshold_join(df, rules).where("vc > threshold")
    assert rows_by_seq(out, "vc", "threshold") == [(5, 0), (11, 10)]


def test_words(spark):
    lines = spark.createDataFrame([(1, "hello world"), (2, "hello river"), (3, "hello lake")],
                                  "line_id long, line string")
    counts = {r.word: r.cnt for r in words.word_count(lines).collect()}
    assert counts == {"hello": 3, "world": 1, "river": 1, "lake": 1}
    lat = words.split_words_lateral(spark.createDataFrame(
        [(1, "hello river"), (2, "hello world hi"), (3, "hello lake"), (4, "  ")], "line_id long, line string"))
    assert sorted((r.line_id, r.word_len) for r in lat.collect()) == [
        (1, 5), (1, 5), (2, 2), (2, 5), (2, 5), (3, 4), (3, 5), (4, None)]


def test_cell_delete_scopes(spark):
    # Cells made up for the test.
    base = [("t", "r1", "info", "name", 1, "v1"), ("t", "r1", "info", "name", 2, "v2"),
            ("t", "r1", "info", "age", 1, "9"), ("t", "r1", "msg", "x", 1, "m")]
    v = spark.createDataFrame(base, "table_name string, row_key string, family string, qualifier string, version long, value string")
    schema = "request_id long, table_name string, row_key string, family string, qualifier string, scope string"
    left = {}
    for scope in ["latest", "column", "family", "row", "Latest", None]:
        req = spark.createDataFrame([(1, "t", "r1", "info", "name", scope)], schema)
        left[scope] = cells.delete(v, req).count()
    assert left == {"latest": 3, "column": 2, "family": 1, "row": 0, "Latest": 4, None: 4}


def test_row_filters(spark):
    c = spark.createDataFrame(
        [("t", "r1", "info", "name", "ww", 1), ("t", "r1", "info", "age", "9", 1),
         ("t", "r2", "info", "name", "zs", 1), ("t", "r3", "info", "age", "7", 1)],
        "table_name string, row_key string, family string, qualifier string, value string, version long")
    rows = cells.rows_where_column_equals(c, "t", "info", "name", "ww")
    assert sorted(r.row_key for r in rows.collect()) == ["r1", "r1", "r3"]
    only = cells.cells_where_column_equals(c, "t", "info", "name", "ww")
    assert [(r.row_key, r.qualifier) for r in only.collect()] == [("r1", "name")]
    scan = cells.scan_rows(c.unionByName(c.withColumn("row_key", F.lit("10010"))), "t", "r1", "r2")
    assert sorted({r.row_key for r in scan.collect()}) == ["r1", "r2"]


def test_change_clean_and_actions(spark):
    # Change messages made up for the test, including malformed ones.
    msgs = ['{"type": "insert"}', '{"type": "bootstrap-insert"}', '{"type": "bootstrap-start"}',
            '{"type": "bootstrap-complete"}', "{}", "{bad", "[1]", None]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "offset long, value string")
    kept = cdc.clean_changes(cdc.parse_changes(df))
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 4]
    rule = '{"source_table": "a", "sink_table": "%s", "sink_family": "info,,x", "sink_columns": "id", "sink_row_key": "id"}'
    env = [(1, '{"before": null, "after": %s, "op": "r"}' % (rule % "t1")),
           (2, '{"before": null, "after": %s, "op": "c"}' % (rule % "t2")),
           (3, '{"before": %s, "after": %s, "op": "u"}' % (rule % "t2", rule % "t3")),
           (4, '{"before": %s, "after": null, "op": "d"}' % (rule % "t3"))]
    acts = cdc.table_actions(spark.createDataFrame(env, "pos long, value string"))
    got = [(r.pos, r.step, r.action, r.table_name, r.families) for r in acts.orderBy("pos", "step").collect()]
    assert got == [(1, 0, "create", "dim:t1", ["info", "x"]), (2, 0, "create", "dim:t2", ["info", "x"]),
                   (3, 0, "drop", "dim:t3", None), (3, 1, "create", "dim:t3", ["info", "x"]),
                   (4, 0, "drop", "dim:t3", None)]


def _model_running(rows):
    """Python model: per key in seq order, (sum, max, count, prev vc)."""
    state, out = {}, {}
    for seq, key, vc in rows:
        s = state.setdefault(key, [0, None, 0, 0])
        prev = s[3]
        s[0] += vc
        s[1] = vc if s[1] is None else max(s[1], vc)
        s[2] += 1
        s[3] = vc
        out[seq] = (s[0], s[1], s[2], prev)
    return out


@pytest.mark.parametrize("target_rows", [1, 3, 50, 10_000])
def test_bucketed_scan_matches_sequential_model(spark, target_rows):
    rnd = random.Random(target_rows)
    rows = [(i * 7 + rnd.randint(0, 5) * 0, rnd.choice(["hot"] * 6 + ["a", "b", "c"]), rnd.randint(-5, 40))
            for i in range(1, 400)]
    df = spark.createDataFrame(rows, "seq long, id string, vc int")
    width = max(1, target_rows * 7)
    last = F.struct(F.col("seq").alias("k"), F.col("vc").alias("v"))
    out = scan_running(df, keys=["id"], order=["seq"], bucket=seq_bucket("seq", width), aggs=[
        Agg("s", F.col("vc").cast("long"), "sum"), Agg("m", F.col("vc"), "max"),
        Agg("n", F.lit(1), "count"), Agg("p", last, "max", include_current=False)])
    model = _model_running(rows)
    for r in out.collect():
        prev = r.p.v if r.p is not None else 0
        assert (r.s, r.m, r.n, prev) == model[r.seq]


def test_count_windows_reach_over_blocks(spark):
    rows = readings(spark, [*range(40)])
    got = {r.seq: r.vcs for r in windows.count_sliding(rows, ["id"], 5, 2, block_rows=7).collect()}
    assert got == {n: [*range(max(0, n - 5), n)] for n in range(2, 41, 2)}


def test_weighted_average_of_large_scores(spark, tmp_path):
    from tidewater.plans.routing import weighted_avg
    most = 2**31 - 1
    rows = [("a", most, most)] * 3 + [("b", 4, 1), ("b", 1, 2), ("b", None, 5), ("c", 3, 0), ("d", None, None)]
    spark.createDataFrame(rows, "name string, score int, weight int").write.parquet(f"{tmp_path}/scores.parquet")
    assert {r.name: r.avg_score for r in weighted_avg(spark, str(tmp_path)).collect()} == {"a": float(most), "b": 2.0, "c": None, "d": None}


def test_delay_that_each_reading_needs(spark):
    # Windows of 10 s: the fourth reading's ends at 20 s, when 22 s have been seen; the fifth's at 20 s after 25 s.
    rows = readings(spark, [(1_000, 1), (12_000, 1), (22_000, 1), (15_000, 1), (25_000, 1), (19_999, 1)])
    got = eventtime.delay_costs(rows, 10_000).orderBy("delay_s").collect()
    assert [tuple(r) for r in got] == [(0, 4, 2, 2 / 6), (3, 1, 1, 1 / 6), (6, 1, 0, 0.0)]

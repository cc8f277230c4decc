"""Alert episodes, outages, gateway load and rises on small hand-built readings."""

from tests.readings import EPOCH, readings
from tidewater.operators import episodes, windows
from tidewater.operators.orders import payment_balances
from tidewater.streaming.sinks import batch_folder


def _marked(spark, vcs, first=1, key="s1"):
    rows = [(first + i, key, vc, vc > 10) for i, vc in enumerate(vcs)]
    return spark.createDataFrame(rows, "seq long, id string, vc int, alert boolean")


def test_runs_join_over_parts_of_the_stream(spark):
    levels = [20, 30, 1, 1, 15, 30, 30, 2, 3, 12]
    want = [("s1", 1, 2, 2, 30, 2, False), ("s1", 5, 7, 3, 30, 6, False), ("s1", 10, 10, 1, 12, 10, True)]
    for cuts in ([0, 10], [0, 1, 10], [0, 2, 4, 10], [0, 3, 5, 6, 8, 10], list(range(11))):
        runs = None
        for lo, hi in zip(cuts, cuts[1:]):
            part = episodes.alert_runs(_marked(spark, levels[lo:hi], first=lo + 1))
            runs = part if runs is None else runs.unionByName(part)
        assert sorted(tuple(r) for r in episodes.join_runs(runs).collect()) == want, cuts


def test_silence_starts_at_the_deadline_and_ends_with_the_next_reading(spark):
    signs = spark.createDataFrame(
        [("a", 1, 0), ("a", 2, 9_999), ("a", 3, 19_999), ("a", 4, 19_999), ("b", 5, 0)], "id string, seq long, t long")
    got = sorted(episodes.silences(signs, 10_000).select("id", "last_seq", "offline_at", "back_at").collect(), key=str)
    assert [tuple(r) for r in got] == [
        ("a", 2, 19_999, 19_999), ("a", 4, 29_999, None), ("b", 5, 10_000, None)]


def test_strongest_rise_needs_an_earlier_and_lower_reading(spark):
    out = episodes.strongest_rises(readings(spark, [5, 9, 3, 8, 2]).unionByName(readings(spark, [9, 8], key="falls")))
    assert [tuple(r) for r in out.collect()] == [("s1", 3, 3, 4, 8, 5)]
    ties = episodes.strongest_rises(readings(spark, [(1, 1), (2, 1), (3, 4), (4, 4), (4, 9), (4, 1)]))
    assert [tuple(r) for r in ties.collect()] == [("s1", 1, 1, 4, 9, 8)]


def test_peak_counts_only_the_sessions_own_rows(spark):
    # [-2, 8) and [4, 14) hold three rows each; the earlier one counts.
    rows = spark.createDataFrame([("g", i, t) for i, t in enumerate([1, 2, 7, 12, 13, 30])], "g string, seq long, t long")
    got = sorted(tuple(r) for r in windows.session_peaks(rows, "g", "t", 5, 10, 2).collect())
    assert got == [("g", 1, 18, 5, -2, 3), ("g", 30, 35, 1, 22, 1)]


def test_balance_counts_only_numbers(spark):
    rows = [("order_info", "1", {}, "10.005"), ("order_info", "2", {}, None),
            ("payment_info", "7", {"order_id": "1"}, "4"), ("payment_info", "8", {"order_id": "1"}, None),
            ("payment_info", "9", {}, "1e1"), ("payment_info", "10", {"order_id": None}, "1")]
    table = spark.createDataFrame(rows, "table string, id string, data map<string,string>, amount string")
    got = {r[0]: tuple(None if v is None else str(v) for v in r[1:]) for r in payment_balances(table).collect()}
    assert got == {"1": ("True", "10.01", "2", "4.00", "6.01"), "2": ("True", None, "0", None, "0.00"),
                   None: ("False", None, "2", "11.00", "-11.00")}


def test_outage_is_raised_by_other_sensors_and_completed_after_a_restart(spark, tmp_path):
    from tidewater.streaming.spells import outage_stream, outages
    rows = readings(spark, [("a", 0, 1), ("b", 5_000, 1), ("b", 12_000, 1), ("a", 30_000, 1)])
    root = str(tmp_path)
    for part in ("seq <= 3", "seq > 3"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{root}/source")
        outage_stream(spark.readStream.schema(rows.schema).parquet(f"{root}/source"), f"{root}/out", f"{root}/checkpoint")
    start = int(EPOCH.timestamp() * 1000)
    raised = spark.read.parquet(batch_folder(f"{root}/out/outages", 0))
    assert [(r.id, r.offline_at - start, r.back_at) for r in raised.collect()] == [("a", 10_000, None)]
    got = sorted((r.id, r.last_seq, r.offline_at - start, r.back_at and r.back_at - start)
                 for r in outages(spark, f"{root}/out").collect())
    assert got == [("a", 1, 10_000, 30_000), ("a", 4, 40_000, None), ("b", 3, 22_000, None)]


def test_deadlines_pass_on_a_live_stream_although_nothing_arrives(spark, tmp_path):
    import datetime
    import time

    from tidewater.streaming.spells import fired_timers, outage_stream, outages, timer_stream, with_clock
    now = datetime.datetime.now(datetime.timezone.utc)
    rows = spark.createDataFrame([(1, "a", 5, now), (2, "b", 5, now), (3, "b", 5, now)], "seq long, id string, vc int, arrival timestamp")
    rows.write.parquet(f"{tmp_path}/source")
    live = {"processingTime": "1 second"}
    source = with_clock(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/source"))
    queries = [timer_stream(source, f"{tmp_path}/timers", f"{tmp_path}/c1", 3_000, live),
               outage_stream(source, f"{tmp_path}/outages", f"{tmp_path}/c2", 3_000, live)]
    try:
        fired = raised = set()
        for _ in range(120):
            time.sleep(0.5)
            if all((query.lastProgress or {}).get("batchId", 0) > 1 for query in queries):
                fired = {r.id for r in fired_timers(spark, f"{tmp_path}/timers", at_end=False).collect()}
                raised = {r.id for r in spark.read.parquet(f"{tmp_path}/outages/outages").collect()}
            if fired and raised:
                break
    finally:
        for query in queries:
            query.stop()
    assert fired == raised == {"a", "b"}


def test_pending_timers_outlast_a_restart(spark, tmp_path):
    from tidewater.streaming.spells import fired_timers, timer_stream
    rows = readings(spark, [("a", 0, 1), ("a", 0, 1), ("b", 9_000, 1), ("b", 12_000, None), ("a", 30_000, 1)])
    start = int(EPOCH.timestamp() * 1000)
    for part, want in (("seq <= 4", {("a", 10_000)}), ("seq > 4", {("a", 10_000), ("b", 19_000)})):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        timer_stream(spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/source"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert {(r.id, r.deadline - start) for r in fired_timers(spark, f"{tmp_path}/out", at_end=False).collect()} == want
    assert {(r.id, r.deadline - start) for r in fired_timers(spark, f"{tmp_path}/out").collect()} == want | {("a", 40_000)}

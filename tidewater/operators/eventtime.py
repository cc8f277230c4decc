"""Watermarks, lateness and timers, defined on the data so batch runs are exact and repeatable.

A stream-wide watermark depends on arrival order. Here a row meets the watermark formed by
all rows delivered before it: ``M(r)``, the largest event time among rows with a smaller
``seq``. That running max is computed with the bucketed scan over ``seq``, so it never needs
a single-task pass over the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, Agg, auto_bucket, running
from tidewater.operators.windows import tumbling_start

MAX_BEFORE = "max_before"


def with_max_before(df: DataFrame, ts: str = "ts", seq: str = "seq",
                    target_rows: int | None = None) -> DataFrame:
    """Add ``max_before``: the largest ``ts`` among rows with a smaller ``seq`` (null for the first)."""
    return running(df, keys=[], order=[seq], bucket=auto_bucket(df, seq, target_rows),
                   aggs=[Agg(MAX_BEFORE, F.col(ts), "max", include_current=False)]).drop(BUCKET)


def window_end(ts: Column, size: int) -> Column:
    return tumbling_start(ts, size) + F.lit(size)


def closed_for(ts: Column, size: int, allowance: int) -> Column:
    """True when the row's tumbling window closed ``allowance`` ms before the watermark it met."""
    return F.coalesce(window_end(ts, size) + F.lit(allowance) <= F.col(MAX_BEFORE), F.lit(False))


def counted_windows(readings: DataFrame, size: int, delay: int, key: str = "id",
                    target_rows: int | None = None) -> DataFrame:
    """Counts and sums per key and tumbling window, dropping rows whose window had closed.

    A row is dropped when ``window_end + delay <= M(r)``; with ``delay = 0`` a window closes as
    soon as any row reaches its end. At end of input every window closes.
    """
    marked = with_max_before(readings, target_rows=target_rows)
    return (marked.where(~closed_for(F.col("ts"), size, delay))
            .groupBy(key, tumbling_start(F.col("ts"), size).alias("window_start"))
            .agg(F.count("*").alias("cnt"), F.sum("vc").cast("long").alias("vc_sum"))
            .select(key, "window_start", (F.col("window_start") + size).alias("window_end"),
                    "cnt", "vc_sum"))


def lateness_audit(readings: DataFrame, delay: int, target_rows: int | None = None) -> DataFrame:
    """Each row with the watermark it met (``M(r) - delay - 1``) and how far behind it it was."""
    marked = with_max_before(readings, target_rows=target_rows)
    wm = F.col(MAX_BEFORE) - F.lit(delay) - F.lit(1)
    return marked.select(
        "seq", "id", "ts", wm.alias("watermark"), (wm - F.col("ts")).alias("behind_ms"),
        F.coalesce(F.col("ts") <= wm, F.lit(False)).alias("late"))


def too_late(readings: DataFrame, size: int, delay: int, lateness: int,
             target_rows: int | None = None) -> DataFrame:
    """Rows whose window closed for good: ``window_end + delay + lateness <= M(r)``."""
    marked = with_max_before(readings, target_rows=target_rows)
    return marked.where(closed_for(F.col("ts"), size, delay + lateness)).drop(MAX_BEFORE)


def delay_costs(readings: DataFrame, size: int, target_rows: int | None = None) -> DataFrame:
    """What each watermark delay, in whole seconds, would lose: ``delay_s, cnt, lost, lost_share``.

    ``cnt`` rows need exactly this delay for their window of ``size`` to be still open when they come, and
    ``lost`` rows need more. There is a row for each delay that any row needs; the table that the totals are
    summed over has no more rows than the stream's greatest lateness has seconds. No rows give none.
    """
    marked = with_max_before(readings, target_rows=target_rows)
    behind = F.col(MAX_BEFORE) - window_end(F.col("ts"), size)
    needed = F.greatest(F.floor(F.coalesce(behind, F.lit(-1)) / 1000) + 1, F.lit(0)).cast("long")
    counts = marked.groupBy(needed.alias("delay_s")).agg(F.count("*").alias("cnt"))
    more = F.sum("cnt").over(Window.orderBy(F.desc("delay_s"))) - F.col("cnt")
    return counts.select("delay_s", "cnt", more.alias("lost"), (more / F.sum("cnt").over(Window.partitionBy())).alias("lost_share"))


def late_firings(readings: DataFrame, size: int, delay: int, lateness: int, key: str = "id",
                 target_rows: int | None = None) -> DataFrame:
    """Every firing of per-key tumbling windows with allowed lateness.

    A window fires once when the watermark passes its end (or at end of input) if it holds rows,
    then once more for each late row accepted within ``lateness``. Rows accepted before the
    watermark passed are exactly those with ``window_end + delay > M(r)``, and every late row
    comes after all of them, so each firing's totals are the on-time totals plus the late rows
    up to it. One window pass per (key, window), whose size is bounded by the window's time
    span, yields both kinds of firing. Output: key, window_start, window_end, fire_no, cnt, vc_sum.
    """
    marked = with_max_before(readings, target_rows=target_rows).withColumn(
        "window_start", tumbling_start(F.col("ts"), size))
    accepted = marked.where(~closed_for(F.col("ts"), size, delay + lateness)).withColumn(
        "_late", closed_for(F.col("ts"), size, delay))
    whole = Window.partitionBy(key, "window_start")
    upto = whole.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    late, vc = F.col("_late"), F.col("vc").cast("long")
    x = accepted.select(
        key, "window_start", "_late",
        F.count(F.when(~late, 1)).over(whole).alias("_on_cnt"),
        F.coalesce(F.sum(F.when(~late, vc)).over(whole), F.lit(0)).alias("_on_sum"),
        F.count(F.when(late, 1)).over(upto).alias("_late_n"),
        F.coalesce(F.sum(F.when(late, vc)).over(upto), F.lit(0)).alias("_late_s"),
        F.row_number().over(whole.orderBy("seq")).alias("_rn"))
    first = (F.col("_rn") == 1) & (F.col("_on_cnt") > 0)
    fired = F.when(F.col("_on_cnt") > 0, 1).otherwise(0)
    fires = F.array(
        F.when(first, F.struct(F.lit(1).alias("fire_no"), F.col("_on_cnt").alias("cnt"),
                               F.col("_on_sum").alias("vc_sum"))),
        F.when(late, F.struct((fired + F.col("_late_n")).cast("int").alias("fire_no"),
                              (F.col("_on_cnt") + F.col("_late_n")).alias("cnt"),
                              (F.col("_on_sum") + F.col("_late_s")).alias("vc_sum"))))
    return (x.select(key, "window_start", F.explode(F.filter(fires, lambda f: f.isNotNull())).alias("f"))
            .select(key, "window_start", (F.col("window_start") + size).alias("window_end"),
                    "f.fire_no", "f.cnt", "f.vc_sum"))


def source_progress(readings: DataFrame, source: str, idle_after: str) -> DataFrame:
    """Per source: latest event time, latest arrival, idleness and the overall progress.

    A source is idle when its last arrival is more than ``idle_after`` before the latest arrival
    of all sources; progress is the smallest latest event time among sources that are not idle.
    The window runs over the per-source table, one row per source.
    """
    per = readings.groupBy(source).agg(F.max("ts").alias("max_ts"),
                                       F.max("arrival").alias("last_arrival"))
    everyone = Window.partitionBy()
    idle = F.col("last_arrival") < F.max("last_arrival").over(everyone) - F.expr(
        f"INTERVAL {idle_after}")
    flagged = per.withColumn("idle", idle)
    return flagged.withColumn(
        "progress_ts", F.min(F.when(~F.col("idle"), F.col("max_ts"))).over(everyone))


def event_time_timers(readings: DataFrame, after_ms: int, key: str = "id") -> DataFrame:
    """Timers at ``ts + after_ms`` per key; equal registrations fire once, all fire eventually."""
    return readings.select(key, (F.col("ts") + F.lit(after_ms)).alias("deadline")).distinct()


def processing_time_timers(readings: DataFrame, after: str, key: str = "id") -> DataFrame:
    """Timers ``after`` the arrival (to the millisecond) per key; equal registrations fire once."""
    return readings.select(
        key, (F.date_trunc("millisecond", F.col("arrival")) + F.expr(f"INTERVAL {after}"))
        .alias("deadline")).distinct()

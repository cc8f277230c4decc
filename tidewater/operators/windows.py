"""Time windows, session windows and count windows over keyed readings.

Event-time windows use epoch milliseconds (BIGINT) and are computed arithmetically, so window
bounds are exact integers; processing-time windows use Spark's ``window`` on the arrival
TIMESTAMP. Grouped aggregates combine partially before the shuffle, so a hot key costs one
partial row per task and window, not one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.common import floor_to
from tidewater.operators.scan import Agg, running, with_buckets


def tumbling_start(ts: Column, size: int) -> Column:
    """Start of the half-open window ``[s, s + size)`` holding ``ts``."""
    return floor_to(ts, size)


def sliding_starts(ts: Column, size: int, slide: int) -> Column:
    """Starts of all windows ``[s, s + size)``, ``s`` a multiple of ``slide``, that hold ``ts``."""
    n = -(-size // slide)
    first = floor_to(ts, slide)
    starts = F.array(*[first - F.lit(k * slide) for k in range(n)])
    if size % slide == 0:
        return starts
    return F.filter(starts, lambda s: s + F.lit(size) > ts)


def event_time_windows(df: DataFrame, keys: Sequence[str], ts: str, size: int,
                       slide: int | None = None, aggs: dict[str, Column] | None = None) -> DataFrame:
    """Aggregates per key and tumbling (or sliding) event-time window on epoch-ms ``ts``.

    Output: keys, window_start, window_end and the given aggregate columns.
    """
    if slide is None or slide == size:
        w = df.withColumn("window_start", tumbling_start(F.col(ts), size))
    else:
        w = df.withColumn("window_start", F.explode(sliding_starts(F.col(ts), size, slide)))
    aggs = aggs or {"cnt": F.count("*")}
    return (w.groupBy(*keys, "window_start").agg(*[e.alias(n) for n, e in aggs.items()])
            .select(*keys, "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"),
                    *aggs))


def processing_time_windows(df: DataFrame, keys: Sequence[str], arrival: str, size: str,
                            aggs: dict[str, Column], slide: str | None = None) -> DataFrame:
    """Aggregates per key and tumbling (or sliding) window of ``arrival`` (epoch aligned)."""
    return (df.groupBy(*keys, F.window(arrival, size, slide).alias("w"))
            .agg(*[e.alias(n) for n, e in aggs.items()])
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), *aggs))


def sessions(df: DataFrame, key: str, ts: str, gap: Column | int, aggs: dict[str, Column],
             tiebreak: str = "seq", target_rows: int | None = None) -> DataFrame:
    """Gap sessions per key: each row covers ``[ts, ts + gap)``; covers that overlap or touch merge.

    Output: key, session_start, session_end and the aggregates.
    """
    return (with_session(df, key, ts, gap, tiebreak, target_rows).groupBy(key, "session_start")
            .agg(F.max("_end").alias("session_end"), *[e.alias(n) for n, e in aggs.items()])
            .select(key, "session_start", "session_end", *aggs))


def with_session(df: DataFrame, key: str, ts: str, gap: Column | int, tiebreak: str = "seq",
                 target_rows: int | None = None) -> DataFrame:
    """Each row with ``session_start``, the ``ts`` its session begins at, and ``_end``, its own cover's end.

    Sorted by ``ts``, a row starts a new session when its ``ts`` lies beyond the furthest cover
    end of the key's earlier rows. That furthest end is a running max, computed with the
    bucketed scan on ``ts`` so a long-lived busy key is still split across tasks.
    """
    gap_col = F.lit(gap) if isinstance(gap, int) else gap
    rows = with_buckets(df.withColumn("_end", F.col(ts) + gap_col), [key], ts, target_rows)
    order = [F.col(ts), F.col(tiebreak)]
    reach = running(rows, keys=[key], order=order, bucket=None,
                    aggs=[Agg("_reach", F.col("_end"), "max", include_current=False)])
    marked = reach.withColumn(
        "_start", F.when(F.col("_reach").isNull() | (F.col(ts) > F.col("_reach")), F.col(ts)))
    return running(marked.drop("_reach"), keys=[key], order=order, bucket=None,
                   aggs=[Agg("session_start", F.col("_start"), "max")]).drop("_start")


def session_peaks(df: DataFrame, key: str, ts: str, gap: int, size: int, slide: int) -> DataFrame:
    """Each session's row count and the sliding window of ``size`` that holds most of its rows.

    Rows are counted per ``slide`` first, and only those counts are copied to the windows that hold
    them, so a busy key costs one row per slide. ``size`` is a multiple of ``slide``; the earliest
    of equal windows wins. Output: key, session_start, session_end, cnt, peak_start, peak_cnt.
    """
    panes = (with_session(df, key, ts, gap).groupBy(key, "session_start", floor_to(F.col(ts), slide).alias("_pane"))
             .agg(F.count("*").alias("_n"), F.max("_end").alias("_end")))
    return (panes.withColumn("_w", F.explode(sliding_starts(F.col("_pane"), size, slide)))
            .groupBy(key, "session_start", "_w")
            .agg(F.sum("_n").alias("_held"), F.sum(F.when(F.col("_pane") == F.col("_w"), F.col("_n"))).alias("_own"),
                 F.max("_end").alias("_end"))
            .groupBy(key, "session_start")
            .agg(F.max("_end").alias("session_end"), F.sum("_own").alias("cnt"),
                 F.max(F.struct(F.col("_held").alias("n"), (-F.col("_w")).alias("w"))).alias("_peak"))
            .select(key, "session_start", "session_end", "cnt", (-F.col("_peak.w")).alias("peak_start"),
                    F.col("_peak.n").alias("peak_cnt")))


def keyed_row_number(df: DataFrame, key: Sequence[str], seq: str = "seq",
                     target_rows: int | None = None, name: str = "rn", bucket=None) -> DataFrame:
    """1-based position of each row among its key's rows in ``seq`` order (bucketed scan)."""
    rows = df if bucket is not None else with_buckets(df, key, seq, target_rows)
    return running(rows, keys=key, order=[seq], bucket=bucket,
                   aggs=[Agg(name, F.lit(1), "count")]).drop("_bucket")


def count_tumbling(df: DataFrame, key: Sequence[str], size: int, seq: str = "seq",
                   target_rows: int | None = None) -> DataFrame:
    """Blocks of ``size`` consecutive rows per key (rows 1..size are block 0); a short tail never fires.

    Output: key columns, window_no, vcs (values in ``seq`` order), vc_sum, first_seq, last_seq.
    Each block is a group of at most ``size`` rows, so hot keys spread over many groups.
    """
    numbered = keyed_row_number(df, key, seq, target_rows)
    return (numbered.withColumn("window_no", F.floor((F.col("rn") - 1) / size).cast("long"))
            .groupBy(*key, "window_no")
            .agg(F.count("*").alias("_n"),
                 F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col("vc").alias("v")))).alias("_rows"),
                 F.sum("vc").alias("vc_sum"), F.min(seq).alias("first_seq"), F.max(seq).alias("last_seq"))
            .where(F.col("_n") == size)
            .withColumn("vcs", F.transform("_rows", lambda r: r["v"]))
            .drop("_n", "_rows"))


#: Rows of a key that one task takes at once for its count windows.
BLOCK_ROWS = 1 << 16


def count_sliding(df: DataFrame, key: Sequence[str], size: int, slide: int, seq: str = "seq",
                  target_rows: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """At every ``slide``-th row of a key, its last ``size`` rows (fewer at the start), oldest first.

    The rows of a key are cut into blocks of row numbers. The last ``size - 1`` rows of a block are also
    sent to the next one, so a plain row frame works inside each and no other row is copied.
    Output: key columns, seq of the firing row, vcs.
    """
    block_rows = max(block_rows, size)
    numbered = keyed_row_number(df, key, seq, target_rows)
    block, place = F.floor((F.col("rn") - 1) / block_rows), (F.col("rn") - 1) % block_rows
    blocks = F.when(place > block_rows - size, F.array(block, block + 1)).otherwise(F.array(block))
    frame = Window.partitionBy(*key, "_block").orderBy("rn").rowsBetween(1 - size, 0)
    return (numbered.withColumn("_own", block).withColumn("_block", F.explode(blocks))
            .withColumn("_rows", F.collect_list(F.struct(F.col("vc").alias("v"))).over(frame))
            .where((F.col("_own") == F.col("_block")) & (F.col("rn") % slide == 0))
            .select(*key, seq, F.transform("_rows", lambda r: r["v"]).alias("vcs")))

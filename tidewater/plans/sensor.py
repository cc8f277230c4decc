"""Jobs over the water-level ``readings`` stream: windows, watermarks, lateness and timers.

A valid reading has both a sensor id and a level; re-delivered readings count again and ids
compare exactly. Times are epoch milliseconds except arrival, a TIMESTAMP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import utc_format
from tidewater.operators import eventtime, topn, windows
from tidewater.operators.common import valid_readings
from tidewater.session import read_table

WINDOW_MS = 10_000
SLIDE_MS = 5_000
DELAY_MS = 2_000
LATENESS_MS = 3_000


def _valid(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return valid_readings(read_table(spark, data_dir, "readings")).select(*cols)


# ----- event-time windows ---------------------------------------------------------------------

def window_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent levels in each 10 s window sliding by 5 s, over all sensors."""
    return topn.window_topn(_valid(spark, data_dir, "ts", "vc"), WINDOW_MS, SLIDE_MS, 2)


WINDOW_TOPN_SQL = """
WITH v AS (SELECT ts, vc FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
w AS (SELECT CAST(floor(ts / 5000.0) * 5000 AS BIGINT) - k * 5000 AS window_start, vc
      FROM v, (VALUES (0), (1)) AS h(k)),
c AS (SELECT window_start, vc, count(*) AS cnt FROM w GROUP BY window_start, vc),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, vc) AS rnk FROM c)
SELECT window_start, window_start + 10000 AS window_end, CAST(rnk AS INT) AS rnk, vc, cnt
FROM r WHERE rnk <= 2
"""


def window_topn_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 2 levels per sliding window, each window ranked once as a zero-delay watermark closes it."""
    return topn.window_topn_as_closed(_valid(spark, data_dir, "seq", "ts", "vc"),
                                      WINDOW_MS, SLIDE_MS, 2)


WINDOW_TOPN_STREAMING_SQL = """
WITH v AS (SELECT seq, ts, vc,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
w AS (SELECT CAST(floor(ts / 5000.0) * 5000 AS BIGINT) - k * 5000 AS window_start, vc, m
      FROM v, (VALUES (0), (1)) AS h(k)),
e AS (SELECT * FROM w WHERE m IS NULL OR window_start + 10000 > m),
c AS (SELECT window_start, vc, count(*) AS cnt FROM e GROUP BY window_start, vc),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, vc) AS rnk FROM c)
SELECT window_start, window_start + 10000 AS window_end, CAST(rnk AS INT) AS rnk, vc, cnt
FROM r WHERE rnk <= 2
"""


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per 10 s event-time window over the whole stream, without a key."""
    return windows.event_time_windows(
        _valid(spark, data_dir, "ts", "vc"), [], "ts", WINDOW_MS,
        aggs={"cnt": F.count("*"), "vc_sum": F.sum("vc").cast("long"), "vc_max": F.max("vc")})


WINDOW_ALL_SQL = """
SELECT window_start, window_start + 10000 AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS vc_sum, max(vc) AS vc_max
FROM (SELECT CAST(floor(ts / 10000.0) * 10000 AS BIGINT) AS window_start, vc
      FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY window_start
"""


def event_time_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sensor and 10 s event-time window over the whole bounded input."""
    return windows.event_time_windows(_valid(spark, data_dir, "id", "ts"), ["id"], "ts", WINDOW_MS,
                                      aggs={"cnt": F.count("*")})


EVENT_TIME_TUMBLING_SQL = """
SELECT id, window_start, window_start + 10000 AS window_end, count(*) AS cnt
FROM (SELECT id, CAST(floor(ts / 10000.0) * 10000 AS BIGINT) AS window_start
      FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id, window_start
"""


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum per sensor over 10 s event-time windows advancing every 5 s."""
    return windows.event_time_windows(
        _valid(spark, data_dir, "id", "ts", "vc"), ["id"], "ts", WINDOW_MS, SLIDE_MS,
        aggs={"cnt": F.count("*"), "vc_sum": F.sum("vc").cast("long")})


SLIDING_WINDOW_SQL = """
SELECT id, window_start, window_start + 10000 AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, CAST(floor(ts / 5000.0) * 5000 AS BIGINT) - k * 5000 AS window_start
      FROM readings, (VALUES (0), (1)) AS h(k) WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id, window_start
"""

def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, runs of readings separated by more than 5 s of event time."""
    rows = _valid(spark, data_dir, "seq", "id", "ts", "vc")
    return windows.sessions(rows, "id", "ts", 5_000,
                            {"cnt": F.count("*"), "vc_sum": F.sum("vc").cast("long")})


SESSION_WINDOW_SQL = """
WITH v AS (SELECT seq, id, ts, vc FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
p AS (SELECT *, max(ts + 5000) OVER (PARTITION BY id ORDER BY ts, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT id, min(ts) AS session_start, max(ts) + 5000 AS session_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY id, sid
"""


def dynamic_session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor sessions where each reading keeps the session open for ``vc`` seconds."""
    rows = _valid(spark, data_dir, "seq", "id", "ts", "vc").where(F.col("vc") > 0)
    return windows.sessions(rows, "id", "ts", F.col("vc").cast("long") * 1000,
                            {"cnt": F.count("*")})


DYNAMIC_SESSION_WINDOW_SQL = """
WITH v AS (SELECT seq, id, ts, CAST(vc AS BIGINT) * 1000 AS gap FROM readings
           WHERE id IS NOT NULL AND vc IS NOT NULL AND vc > 0),
p AS (SELECT *, max(ts + gap) OVER (PARTITION BY id ORDER BY ts, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
s AS (SELECT *, sum(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT id, min(ts) AS session_start, max(ts + gap) AS session_end, count(*) AS cnt
FROM s GROUP BY id, sid
"""


# ----- count windows --------------------------------------------------------------------------

def count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, every full block of 5 consecutive readings."""
    out = windows.count_tumbling(_valid(spark, data_dir, "seq", "id", "vc"), ["id"], 5)
    return out.select("id", "window_no", "vcs", "vc_sum")


COUNT_TUMBLING_SQL = """
WITH v AS (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
           FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
SELECT id, CAST((rn - 1) // 5 AS BIGINT) AS window_no, list(vc ORDER BY seq) AS vcs,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM v GROUP BY id, (rn - 1) // 5 HAVING count(*) = 5
"""


def count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, at every second reading, its last five readings (fewer at the start)."""
    return windows.count_sliding(_valid(spark, data_dir, "seq", "id", "vc"), ["id"], 5, 2)


COUNT_SLIDING_SQL = """
WITH v AS (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
                  list(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vcs
           FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
SELECT id, seq, vcs FROM v WHERE rn % 2 = 0
"""


def count_window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full block of 5 consecutive readings of the whole stream."""
    out = windows.count_tumbling(_valid(spark, data_dir, "seq", "vc"), [], 5)
    return out.select("window_no", "first_seq", "last_seq", "vc_sum")


COUNT_WINDOW_ALL_SQL = """
WITH v AS (SELECT seq, vc, row_number() OVER (ORDER BY seq) AS rn
           FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
SELECT CAST((rn - 1) // 5 AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM v GROUP BY (rn - 1) // 5 HAVING count(*) = 5
"""


# ----- processing-time windows ----------------------------------------------------------------

def _arrival_windows(spark, data_dir, aggs):
    return windows.processing_time_windows(
        _valid(spark, data_dir, "seq", "id", "ts", "vc", "arrival"), ["id"], "arrival",
        "10 seconds", aggs)


def tumbling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of levels per sensor and 10 s processing-time (arrival) window."""
    return _arrival_windows(spark, data_dir, {"vc_sum": F.sum("vc").cast("long")})


_ARRIVAL_WINDOW = """
  SELECT id, seq, ts, vc,
         make_timestamp(CAST(floor(epoch_us(arrival) / 10000000) * 10000000 AS BIGINT)) AS window_start,
         make_timestamp(CAST(floor(epoch_us(arrival) / 10000000) * 10000000 + 10000000 AS BIGINT)) AS window_end
  FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL"""

TUMBLING_REDUCE_SQL = f"""
SELECT id, window_start, window_end, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM ({_ARRIVAL_WINDOW}) GROUP BY id, window_start, window_end
"""


def arrival_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and their sum per sensor in 10 s windows of arrival time that advance by 2 s."""
    rows = _valid(spark, data_dir, "id", "vc", "arrival")
    aggs = {"cnt": F.count("*"), "vc_sum": F.sum("vc").cast("long")}
    return windows.processing_time_windows(rows, ["id"], "arrival", "10 seconds", aggs, slide="2 seconds")


ARRIVAL_SLIDING_SQL = """
SELECT id, make_timestamp(w) AS window_start, make_timestamp(w + 10000000) AS window_end, count(*) AS cnt,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, epoch_us(arrival) // 2000000 * 2000000 - k * 2000000 AS w
      FROM readings, (VALUES (0), (1), (2), (3), (4)) AS h(k) WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id, w
"""


def arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, runs of readings that arrived at most 5 s apart, with their count and sum."""
    rows = _valid(spark, data_dir, "seq", "id", "vc", "arrival").withColumn("t", F.unix_micros("arrival"))
    out = windows.sessions(rows, "id", "t", 5_000_000, {"cnt": F.count("*"), "vc_sum": F.sum("vc").cast("long")})
    return out.select("id", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros("session_end").alias("session_end"), "cnt", "vc_sum")


ARRIVAL_SESSIONS_SQL = """
WITH r AS (SELECT id, seq, vc, epoch_us(arrival) AS t FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) > 5000000, true) AS fresh FROM r),
s AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY id ORDER BY t, seq) AS no FROM m)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 5000000) AS session_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY id, no
"""


def tumbling_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed sum through an accumulator whose result is the sum's decimal text."""
    out = _arrival_windows(spark, data_dir, {"vc_sum": F.sum("vc").cast("long")})
    return out.select("id", "window_start", "window_end",
                      F.col("vc_sum").cast("string").alias("result"))


TUMBLING_AGGREGATE_SQL = f"""
SELECT id, window_start, window_end, CAST(CAST(sum(vc) AS BIGINT) AS VARCHAR) AS result
FROM ({_ARRIVAL_WINDOW}) GROUP BY id, window_start, window_end
"""


def window_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's processing-time windows with their row count and all rows in seq order."""
    row = F.struct(F.col("seq"), F.col("ts"), F.col("vc"))
    return _arrival_windows(spark, data_dir, {"cnt": F.count("*"),
                                              "rows": F.array_sort(F.collect_list(row))})


WINDOW_COLLECT_SQL = f"""
SELECT id, window_start, window_end, count(*) AS cnt,
       list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS rows
FROM ({_ARRIVAL_WINDOW}) GROUP BY id, window_start, window_end
"""


def window_aggregate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed sum labelled with sensor, UTC window bounds as text and the true row count."""
    out = _arrival_windows(spark, data_dir, {"cnt": F.count("*"), "vc_sum": F.sum("vc").cast("long")})
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    return out.select("id", utc_format("window_start", fmt).alias("window_start"),
                      utc_format("window_end", fmt).alias("window_end"), "cnt", "vc_sum")


WINDOW_AGGREGATE_BOUNDS_SQL = """
SELECT id, strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(make_timestamp((ws + 10000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, CAST(floor(epoch_us(arrival) / 10000000) * 10000 AS BIGINT) AS ws
      FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id, ws
"""


# ----- watermarks and lateness ---------------------------------------------------------------

_MAX_BEFORE = """
WITH v AS (SELECT seq, id, ts, vc, CAST(floor(ts / 10000.0) * 10000 AS BIGINT) AS ws,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mi
           FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL)"""


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 10 s counts; a window closes once any reading reaches its end."""
    return eventtime.counted_windows(_valid(spark, data_dir, "seq", "id", "ts", "vc"), WINDOW_MS, 0)


WATERMARK_MONOTONIC_SQL = _MAX_BEFORE + """
SELECT id, ws AS window_start, ws + 10000 AS window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM v WHERE m IS NULL OR ws + 10000 > m GROUP BY id, ws
"""


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 10 s counts tolerating 2 s of disorder; readings for closed windows are dropped."""
    return eventtime.counted_windows(_valid(spark, data_dir, "seq", "id", "ts", "vc"), WINDOW_MS,
                                     DELAY_MS)


WATERMARK_BOUNDED_SQL = _MAX_BEFORE + """
SELECT id, ws AS window_start, ws + 10000 AS window_end, count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM v WHERE m IS NULL OR ws + 12000 > m GROUP BY id, ws
"""


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the watermark it met (2 s delay) and how far behind it it was."""
    return eventtime.lateness_audit(_valid(spark, data_dir, "seq", "id", "ts", "vc"), DELAY_MS)


LATENESS_AUDIT_SQL = _MAX_BEFORE + """
SELECT seq, id, ts, m - 2001 AS watermark, m - 2001 - ts AS behind_ms,
       coalesce(ts <= m - 2001, false) AS late
FROM v
"""


def watermark_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watermark delay in seconds, how many readings 10 s windows would lose."""
    return eventtime.delay_costs(_valid(spark, data_dir, "seq", "ts"), WINDOW_MS)


WATERMARK_TUNING_SQL = _MAX_BEFORE + """,
n AS (SELECT CAST(greatest(floor((coalesce(m, ws) - ws - 10000) / 1000.0) + 1, 0) AS BIGINT) AS delay_s, count(*) AS cnt FROM v GROUP BY 1)
SELECT delay_s, cnt, CAST(sum(cnt) OVER (ORDER BY delay_s DESC) - cnt AS BIGINT) AS lost,
       (sum(cnt) OVER (ORDER BY delay_s DESC) - cnt) / sum(cnt) OVER () AS lost_share FROM n
"""


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose 10 s window closed for good (2 s delay plus 3 s allowed lateness)."""
    return eventtime.too_late(_valid(spark, data_dir, "seq", "id", "ts", "vc"), WINDOW_MS,
                              DELAY_MS, LATENESS_MS).select("seq", "id", "ts", "vc")


LATE_SIDE_OUTPUT_SQL = _MAX_BEFORE + """
SELECT seq, id, ts, vc FROM v WHERE ws + 15000 <= m
"""


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor window firings: once when the watermark passes, again for each late reading."""
    return eventtime.late_firings(_valid(spark, data_dir, "seq", "id", "ts", "vc"), WINDOW_MS,
                                  DELAY_MS, LATENESS_MS)


ALLOWED_LATENESS_SQL = _MAX_BEFORE + """,
a AS (SELECT * FROM v WHERE m IS NULL OR ws + 15000 > m),
wins AS (SELECT DISTINCT id, ws FROM a),
trig AS (SELECT w.id, w.ws, min(v.seq) AS p FROM wins w LEFT JOIN v ON v.mi >= w.ws + 12000
         GROUP BY w.id, w.ws),
fires AS (SELECT id, ws, coalesce(p, 9223372036854775807) AS fire_at FROM trig
          UNION ALL SELECT id, ws, seq FROM a WHERE ws + 12000 <= m),
tot AS (SELECT f.id, f.ws, f.fire_at, count(*) AS cnt, CAST(sum(a.vc) AS BIGINT) AS vc_sum
        FROM fires f JOIN a ON a.id = f.id AND a.ws = f.ws AND a.seq <= f.fire_at
        GROUP BY f.id, f.ws, f.fire_at)
SELECT id, ws AS window_start, ws + 10000 AS window_end,
       CAST(row_number() OVER (PARTITION BY id, ws ORDER BY fire_at) AS INT) AS fire_no, cnt, vc_sum
FROM tot
"""


def source_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway: latest event time, idleness (10 s) and the progress of the active ones."""
    rows = read_table(spark, data_dir, "readings").select("gateway", "ts", "arrival")
    return eventtime.source_progress(rows, "gateway", "10 seconds").select(
        "gateway", "max_ts", "last_arrival", "idle", "progress_ts")


SOURCE_PROGRESS_SQL = """
WITH g AS (SELECT gateway, max(ts) AS max_ts, make_timestamp(epoch_us(max(arrival))) AS last_arrival
           FROM readings GROUP BY gateway),
f AS (SELECT *, last_arrival < (SELECT max(last_arrival) FROM g) - INTERVAL 10 SECOND AS idle FROM g)
SELECT gateway, max_ts, last_arrival, idle, (SELECT min(max_ts) FROM f WHERE NOT idle) AS progress_ts
FROM f
"""


def event_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the timers registered 5 s of event time after each reading, as they fire."""
    return eventtime.event_time_timers(_valid(spark, data_dir, "id", "ts"), 5_000)


EVENT_TIMER_SQL = """
SELECT DISTINCT id, ts + 5000 AS deadline FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL
"""


def processing_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the timers 10 s of processing time after each reading arrives."""
    return eventtime.processing_time_timers(_valid(spark, data_dir, "id", "arrival"), "10 seconds")


PROCESSING_TIMER_SQL = """
SELECT DISTINCT id, make_timestamp(CAST(floor(epoch_us(arrival) / 1000) * 1000 + 10000000 AS BIGINT)) AS deadline
FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL
"""

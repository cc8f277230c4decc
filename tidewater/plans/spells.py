"""Jobs about spells of the readings stream: alert episodes, outages, gateway load and floods.

Alert episodes and outages also run as streams (``streaming/spells.py``) with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import episodes
from tidewater.operators.common import valid_readings
from tidewater.operators.joins import asof_threshold_join
from tidewater.operators.windows import session_peaks
from tidewater.plans.quality import ERROR_CODE, SPIKE
from tidewater.session import read_table


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading with whether its level exceeds the alert threshold in force."""
    rows = valid_readings(read_table(spark, data_dir, "readings")).select("seq", "id", "vc", "arrival")
    rules = read_table(spark, data_dir, "thresholds").where(F.col("vc").isNotNull())
    return asof_threshold_join(rows, rules.select("rule_id", "arrival", "vc")).select(
        "seq", "id", "vc", "arrival", (F.col("vc") > F.col("threshold")).alias("alert"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, unbroken runs of readings above the alert threshold in force, with their peak."""
    marked = _alerts(spark, data_dir).drop("arrival")
    return episodes.join_runs(episodes.alert_runs(marked))


ALERT_EPISODES_SQL = """
WITH t AS (SELECT arrival, arg_max(vc, rule_id) AS vc FROM thresholds WHERE vc IS NOT NULL GROUP BY arrival),
r AS (SELECT seq, id, vc, arrival FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
j AS (SELECT r.seq, r.id, r.vc, r.vc > coalesce(t.vc, 0) AS alert FROM r ASOF LEFT JOIN t ON r.arrival > t.arrival),
g AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq)
                - row_number() OVER (PARTITION BY id, alert ORDER BY seq) AS run,
             max(seq) OVER (PARTITION BY id) AS last_seq FROM j)
SELECT id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS cnt, max(vc) AS peak_vc,
       min(seq) FILTER (WHERE vc = top) AS peak_seq, max(seq) = max(last_seq) AS open
FROM (SELECT *, max(vc) OVER (PARTITION BY id, run) AS top FROM g WHERE alert) GROUP BY id, run
"""


def flood_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most sensors above the alert threshold at once: many in a flood, one if a sensor is faulty."""
    return episodes.daily_extent(_alerts(spark, data_dir).drop("vc"))


FLOOD_EXTENT_SQL = """
WITH t AS (SELECT arrival, arg_max(vc, rule_id) AS vc FROM thresholds WHERE vc IS NOT NULL GROUP BY arrival),
r AS (SELECT seq, id, vc, arrival FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
j AS (SELECT r.seq, r.id, make_timestamp(epoch_us(r.arrival)) AS came, CAST(r.vc > coalesce(t.vc, 0) AS INT) AS alert
      FROM r ASOF LEFT JOIN t ON r.arrival > t.arrival),
c AS (SELECT *, alert - coalesce(lag(alert) OVER (PARTITION BY id ORDER BY seq), 0) AS change FROM j),
e AS (SELECT *, CAST(sum(change) OVER (ORDER BY seq) AS BIGINT) AS extent FROM c)
SELECT CAST(came AS DATE) AS day, extent AS peak, seq AS peak_seq, came AS peak_at FROM e
QUALIFY row_number() OVER (PARTITION BY CAST(came AS DATE) ORDER BY extent DESC, seq) = 1
"""


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a sensor had sent nothing for 10 seconds, with when it came back."""
    signs = read_table(spark, data_dir, "readings").where(F.col("id").isNotNull()).select(
        "id", "seq", F.unix_millis("arrival").alias("t"))
    return outage_times(episodes.silences(signs, 10_000))


def outage_times(outages: DataFrame) -> DataFrame:
    """Outages with their times in epoch ms as timestamps."""
    return outages.select("id", "last_seq", F.timestamp_millis("offline_at").alias("offline_at"),
                          F.timestamp_millis("back_at").alias("back_at"))


SENSOR_OUTAGES_SQL = """
WITH s AS (SELECT id, seq, epoch_us(arrival) // 1000 AS t FROM readings WHERE id IS NOT NULL),
n AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t, seq) AS next FROM s)
SELECT id, seq AS last_seq, make_timestamp((t + 10000) * 1000) AS offline_at, make_timestamp(next * 1000) AS back_at
FROM n WHERE next IS NULL OR next >= t + 10000
"""


def gateway_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gateway's sessions of deliveries (5 s gap) and the heaviest 10 s in each, to size gateways."""
    rows = read_table(spark, data_dir, "readings").select(
        "gateway", "seq", F.unix_micros("arrival").alias("t"))
    second = 1_000_000
    out = session_peaks(rows, "gateway", "t", 5 * second, 10 * second, 2 * second)
    times = {c: F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end", "peak_start")}
    return out.select("gateway", times["session_start"], times["session_end"], "cnt", times["peak_start"], "peak_cnt")


GATEWAY_LOAD_SQL = """
WITH r AS (SELECT gateway, seq, epoch_us(arrival) AS t FROM readings),
m AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY gateway ORDER BY t, seq) > 5000000, true) AS fresh FROM r),
s AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY gateway ORDER BY t, seq) AS no FROM m),
w AS (SELECT gateway, no, t // 2000000 * 2000000 - k * 2000000 AS w, count(*) AS n
      FROM s, (VALUES (0), (1), (2), (3), (4)) AS h(k) GROUP BY 1, 2, 3),
p AS (SELECT gateway, no, max(n) AS peak_cnt, min(w) FILTER (WHERE n = top) AS w
      FROM (SELECT *, max(n) OVER (PARTITION BY gateway, no) AS top FROM w) GROUP BY gateway, no),
c AS (SELECT gateway, no, min(t) AS a, max(t) + 5000000 AS b, count(*) AS cnt FROM s GROUP BY gateway, no)
SELECT gateway, make_timestamp(a) AS session_start, make_timestamp(b) AS session_end, cnt,
       make_timestamp(w) AS peak_start, peak_cnt
FROM c JOIN p USING (gateway, no)
"""


def level_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the strongest rise from a level to a later, higher one, to rank floods."""
    rows = valid_readings(read_table(spark, data_dir, "readings")).where(~F.col("vc").isin(ERROR_CODE, SPIKE))
    return episodes.strongest_rises(rows.select("id", "ts", "vc"))


LEVEL_RISE_SQL = """
WITH r AS (SELECT id, ts, min(vc) AS low, max(vc) AS high FROM readings
           WHERE id IS NOT NULL AND vc NOT IN (-1, 99999) GROUP BY id, ts),
p AS (SELECT id, ts, high, min({'vc': low, 'ts': ts}) OVER (PARTITION BY id ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f FROM r)
SELECT id, f.ts AS low_ts, f.vc AS low_vc, ts AS high_ts, high AS high_vc, CAST(high - f.vc AS BIGINT) AS rise
FROM p WHERE high > f.vc
QUALIFY row_number() OVER (PARTITION BY id ORDER BY high - f.vc DESC, ts, f.ts) = 1
"""

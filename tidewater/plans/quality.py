"""Data-quality and monitoring jobs over the readings stream: per-sensor quality, re-deliveries,
gateway gaps, hourly level summaries and hourly threshold alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.eventtime import MAX_BEFORE, with_max_before
from tidewater.operators.joins import asof_threshold_join
from tidewater.operators.scan import BUCKET, Agg, running, with_buckets
from tidewater.session import read_table

ERROR_CODE = -1
SPIKE = 99999
DELAY_MS = 2_000


def sensor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor id (null ids as one group): how many readings it sent and how many were bad.

    Copies of one reading form small groups, so the re-delivery flag is a window over them.

    missing_level: null level; error_codes: level -1; spikes: level 99999; redeliveries:
    readings repeating an earlier (id, ts, vc, gateway); late: valid readings at or behind the
    stream watermark (largest earlier event time minus 2 s, minus 1 ms).
    """
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "ts", "vc", "gateway")
    copies = Window.partitionBy("id", "ts", "vc", "gateway").orderBy("seq")
    tagged = rows.select("seq", "id", "ts", "vc", (F.row_number().over(copies) > 1).alias("_again"))
    valid = tagged.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
    late = (with_max_before(valid.select("seq", "id", "ts"))
            .where(F.col("ts") <= F.col(MAX_BEFORE) - DELAY_MS - 1)
            .groupBy("id").agg(F.count("*").alias("late")))
    counts = tagged.groupBy("id").agg(
        F.count("*").alias("readings"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("missing_level"),
        F.count(F.when(F.col("vc") == ERROR_CODE, 1)).alias("error_codes"),
        F.count(F.when(F.col("vc") == SPIKE, 1)).alias("spikes"),
        F.count(F.when(F.col("_again"), 1)).alias("redeliveries"))
    return (counts.join(late, counts["id"].eqNullSafe(late["id"]), "left")
            .select(counts["id"], "readings", "missing_level", "error_codes", "spikes", "redeliveries",
                    F.coalesce("late", F.lit(0)).alias("late")))


SENSOR_QUALITY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id, ts, vc, gateway ORDER BY seq) > 1 AS again FROM readings),
v AS (SELECT id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL),
l AS (SELECT id, count(*) AS late FROM v WHERE ts <= m - 2001 GROUP BY id),
c AS (SELECT id, count(*) AS readings, count(*) FILTER (WHERE vc IS NULL) AS missing_level,
             count(*) FILTER (WHERE vc = -1) AS error_codes, count(*) FILTER (WHERE vc = 99999) AS spikes,
             count(*) FILTER (WHERE again) AS redeliveries FROM r GROUP BY id)
SELECT c.*, coalesce(l.late, 0) AS late FROM c LEFT JOIN l ON c.id IS NOT DISTINCT FROM l.id
"""


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once (same id, ts, vc and gateway): first and last seq, copies."""
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "ts", "vc", "gateway")
    return (rows.groupBy("id", "ts", "vc", "gateway")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


REDELIVERY_AUDIT_SQL = """
SELECT id, ts, vc, gateway, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies
FROM readings GROUP BY id, ts, vc, gateway HAVING count(*) > 1
"""


def gateway_silence(spark: SparkSession, data_dir: str, silent_after: str = "1 hour") -> DataFrame:
    """Per gateway: longest gap between consecutive deliveries, last delivery, and whether it fell
    silent (no delivery within ``silent_after`` of the stream's last arrival).

    Consecutive deliveries are in ``seq`` order per gateway; the previous arrival comes from the
    bucketed scan, so a gateway carrying most of the stream is still split across tasks.
    """
    rows = read_table(spark, data_dir, "readings").select("seq", "gateway", F.unix_micros("arrival").alias("t"))
    last = F.struct(F.col("seq").alias("k"), F.col("t").alias("v"))
    prev = running(with_buckets(rows, ["gateway"], "seq"), keys=["gateway"], order=["seq"], bucket=None,
                   aggs=[Agg("_prev", last, "max", include_current=False)]).drop(BUCKET)
    per = prev.groupBy("gateway").agg(
        F.max(F.col("t") - F.col("_prev.v")).alias("max_gap_us"), F.max("t").alias("last_us"))
    end = per.agg(F.max("last_us")).first()[0]
    limit_us = spark.sql(f"SELECT CAST(unix_micros(TIMESTAMP '2000-01-01' + INTERVAL {silent_after})"
                         " - unix_micros(TIMESTAMP '2000-01-01') AS BIGINT)").first()[0]
    return per.select("gateway", (F.col("max_gap_us") / 1000).cast("long").alias("max_gap_ms"),
                      F.timestamp_micros("last_us").alias("last_arrival"),
                      (F.lit(end) - F.col("last_us") > F.lit(limit_us)).alias("silent"))


GATEWAY_SILENCE_SQL = """
WITH g AS (SELECT gateway, epoch_us(arrival) - lag(epoch_us(arrival)) OVER (PARTITION BY gateway ORDER BY seq) AS gap,
                  epoch_us(arrival) AS t FROM readings),
p AS (SELECT gateway, max(gap) AS max_gap, max(t) AS last_us FROM g GROUP BY gateway)
SELECT gateway, CAST(max_gap // 1000 AS BIGINT) AS max_gap_ms, make_timestamp(last_us) AS last_arrival,
       (SELECT max(last_us) FROM p) - last_us > 3600000000 AS silent
FROM p
"""


HOUR_MS = 3_600_000


def sensor_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: count, min, max and mean level of plausible readings.

    Readings with a missing level, the error code -1 or the spike value 99999 are left out.
    Output: id, hour_start (epoch ms), cnt, vc_min, vc_max, vc_avg.
    """
    rows = read_table(spark, data_dir, "readings").where(
        F.col("id").isNotNull() & F.col("vc").isNotNull() & ~F.col("vc").isin(ERROR_CODE, SPIKE))
    hour = F.col("ts") - F.pmod(F.col("ts"), F.lit(HOUR_MS))
    return rows.groupBy("id", hour.alias("hour_start")).agg(
        F.count("*").alias("cnt"), F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"),
        F.avg("vc").alias("vc_avg"))


SENSOR_HOURLY_LEVELS_SQL = """
SELECT id, ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start, count(*) AS cnt, min(vc) AS vc_min,
       max(vc) AS vc_max, avg(vc) AS vc_avg
FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL AND vc NOT IN (-1, 99999)
GROUP BY id, ts - ((ts % 3600000) + 3600000) % 3600000
"""


def threshold_alert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival hour: readings above the alert threshold in force and the sensors raising them.

    The threshold in force comes from the as-of join against the threshold stream (0 before the
    first one). Output: hour_start (TIMESTAMP), alerts, sensors (distinct non-null ids).
    """
    readings = read_table(spark, data_dir, "readings").where(F.col("vc").isNotNull()).select(
        "seq", "id", "vc", "arrival")
    rules = read_table(spark, data_dir, "thresholds").where(F.col("vc").isNotNull()).select(
        "rule_id", "arrival", "vc")
    alerts = asof_threshold_join(readings, rules).where(F.col("vc") > F.col("threshold"))
    us = F.unix_micros("arrival")
    hour = F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_MS * 1000)))
    return (alerts.groupBy(hour.alias("hour_start"))
            .agg(F.count("*").alias("alerts"), F.countDistinct("id").alias("sensors")))


THRESHOLD_ALERT_HOURLY_SQL = """
WITH t AS (SELECT arrival, arg_max(vc, rule_id) AS vc FROM thresholds WHERE vc IS NOT NULL GROUP BY arrival),
r AS (SELECT seq, id, vc, arrival FROM readings WHERE vc IS NOT NULL),
j AS (SELECT r.id, r.arrival, r.vc, coalesce(t.vc, 0) AS threshold FROM r ASOF LEFT JOIN t ON r.arrival > t.arrival)
SELECT make_timestamp(CAST(floor(epoch_us(arrival) / 3600000000) * 3600000000 AS BIGINT)) AS hour_start,
       count(*) AS alerts, count(DISTINCT id) AS sensors
FROM j WHERE vc > threshold GROUP BY 1
"""

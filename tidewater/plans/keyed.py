"""Per-sensor running results, alerts, change logs and SQL functions over ``readings``.

Running results are one row per valid reading in ``seq`` (delivery) order, computed with the
bucketed scan so a hot sensor is split across tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import aggregates
from tidewater.functions.sql import register_functions
from tidewater.operators import folds, running, topn
from tidewater.operators.common import valid_readings
from tidewater.session import read_table


def _valid(spark, data_dir, *cols):
    return valid_readings(read_table(spark, data_dir, "readings")).select(*cols)


_RUN = "OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)"
_VALID = "FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL"


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative level per sensor after each reading (BIGINT, never wraps)."""
    return running.running_sum_avg(_valid(spark, data_dir, "seq", "id", "vc")).select(
        "seq", "id", "vc_sum")


RUNNING_SUM_SQL = f"SELECT seq, id, CAST(sum(vc) {_RUN} AS BIGINT) AS vc_sum {_VALID}"


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative mean level per sensor after each reading."""
    return running.running_sum_avg(_valid(spark, data_dir, "seq", "id", "vc")).select(
        "seq", "id", "vc_avg")


RUNNING_AVG_SQL = f"SELECT seq, id, avg(vc) {_RUN} AS vc_avg {_VALID}"


def running_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running max and min level per sensor, with the ts of the sensor's first reading."""
    out = running.running_extremes(_valid(spark, data_dir, "seq", "id", "ts", "vc"))
    return out.select("seq", "id", F.col("first.ts").alias("first_ts"), "vc_max", "vc_min")


RUNNING_EXTREME_SQL = f"""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       max(vc) {_RUN} AS vc_max, min(vc) {_RUN} AS vc_min {_VALID}
"""


def running_extreme_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading holding the sensor's highest level so far; the earlier wins ties."""
    out = running.running_extremes(_valid(spark, data_dir, "seq", "id", "ts", "vc"))
    return out.select("seq", "id", (-F.col("best.neg_seq")).alias("max_seq"),
                      F.col("best.ts").alias("ts"), F.col("best.vc").alias("vc"))


RUNNING_EXTREME_BY_SQL = f"""
SELECT seq, id, -b.ns AS max_seq, b.ts AS ts, b.vc AS vc
FROM (SELECT seq, id, max({{'vc': vc, 'ns': -seq, 'ts': ts}}) {_RUN} AS b {_VALID})
"""


def running_lowest_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading holding the sensor's lowest level so far; the earlier wins ties."""
    out = running.running_extremes(_valid(spark, data_dir, "seq", "id", "ts", "vc"))
    return out.select("seq", "id", F.col("lowest.seq").alias("min_seq"), "lowest.ts", "lowest.vc")


RUNNING_LOWEST_BY_SQL = f"""
SELECT seq, id, b.seq AS min_seq, b.ts AS ts, b.vc AS vc
FROM (SELECT seq, id, min({{'vc': vc, 'seq': seq, 'ts': ts}}) {_RUN} AS b {_VALID})
"""


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold seeded by the first reading: keeps its ts and the largest level so far."""
    out = running.running_extremes(_valid(spark, data_dir, "seq", "id", "ts", "vc"))
    return out.select("seq", "id", F.col("first.ts").alias("ts"), F.col("vc_max").alias("vc"))


RUNNING_REDUCE_SQL = f"""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts, max(vc) {_RUN} AS vc {_VALID}
"""


def running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the sensor's map from every level seen so far to its count."""
    return running.running_histogram(_valid(spark, data_dir, "seq", "id", "vc"))


RUNNING_HISTOGRAM_SQL = f"""
SELECT seq, id, histogram(vc) {_RUN} AS counts {_VALID}
"""


def running_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far, duplicates kept."""
    return running.running_topk(_valid(spark, data_dir, "seq", "id", "vc"), 3)


RUNNING_TOPK_SQL = f"""
SELECT seq, id, list_slice(list_sort(list(vc) {_RUN}, 'DESC'), 1, 3) AS top {_VALID}
"""


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous one (0 at first) by more than 10."""
    return running.jump_alerts(_valid(spark, data_dir, "seq", "id", "vc"), 10)


JUMP_ALERT_SQL = f"""
SELECT seq, id, vc, prev_vc FROM (
  SELECT seq, id, vc, lag(vc, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS prev_vc {_VALID})
WHERE abs(vc - prev_vc) > 10
"""


def jump_alert_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts against a baseline kept only above 10 and expiring after 10 s unused."""
    return running.jump_alerts_with_ttl(_valid(spark, data_dir, "seq", "id", "vc", "arrival"))


def shard_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows seen so far by each delivering gateway, after every row."""
    rows = read_table(spark, data_dir, "readings").select("seq", "gateway")
    return running.running_count(rows, ["gateway"], ["seq"], "seq").select("seq", "gateway", "cnt")


SHARD_RUNNING_COUNT_SQL = """
SELECT seq, gateway, count(*) OVER (PARTITION BY gateway ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt
FROM readings
"""


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL sum of levels per sensor as insert, retract and update change rows."""
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "vc")
    return running.sum_changelog(rows)


CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, id, vc,
         count(*) OVER w AS n, CAST(sum(vc) OVER w AS BIGINT) AS s, count(vc) OVER w AS nn
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, CASE WHEN nn - (CASE WHEN vc IS NULL THEN 0 ELSE 1 END) = 0 THEN NULL
                     ELSE s - coalesce(vc, 0) END AS prev FROM r)
SELECT seq, '+I' AS kind, id, s AS vc_sum FROM p WHERE n = 1
UNION ALL SELECT seq, '-U', id, prev FROM p WHERE n > 1 AND prev IS DISTINCT FROM s
UNION ALL SELECT seq, '+U', id, s FROM p WHERE n > 1 AND prev IS DISTINCT FROM s
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL total level per sensor; all null ids form one group."""
    read_table(spark, data_dir, "readings").select("id", "ts", "vc").createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor GROUP BY id")


GROUP_SUM_SQL = "SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum FROM readings GROUP BY id"


def sql_over_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings named as view ``sensor`` (id, ts, vc) and filtered in SQL on ``ts > 2``."""
    read_table(spark, data_dir, "readings").select("id", "ts", "vc").createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, ts, vc FROM sensor WHERE ts > 2")


SQL_OVER_STREAM_SQL = "SELECT id, ts, vc FROM readings WHERE ts > 2"


def top2_table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's two largest positive levels as (value, rank), duplicates kept."""
    return topn.top_per_key(_valid(spark, data_dir, "id", "vc"), "id", "vc", 2, floor=0)


TOP2_TABLE_AGGREGATE_SQL = """
SELECT id, CAST(rnk AS INT) AS rnk, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rnk
  FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL AND vc > 0) WHERE rnk <= 2
"""


def level_deadband(spark: SparkSession, data_dir: str, step: folds.Step = folds.deadband(10)) -> DataFrame:
    """Each sensor's readings thinned to those that moved by more than 10 from the last one kept.

    Any other fold with the same output can be given as ``step``.
    """
    rows = _valid(spark, data_dir, "seq", "id", "ts", "vc")
    return folds.fold_rows(rows, step, None, "seq long, id string, ts long, vc int, skipped long")


def level_quartiles(spark: SparkSession, data_dir: str, function=aggregates.quantiles(25, 50, 75)) -> DataFrame:
    """Each sensor's quartile levels as rows, by a user-written table aggregate called from SQL.

    Missing levels, the error code -1 and the spike 99999 don't count. ``function`` can be replaced.
    """
    aggregates.register_table_aggregate(spark, "quartiles", function, "id string", "pct int, vc int")
    rows = _valid(spark, data_dir, "id", "vc").where("vc NOT IN (-1, 99999)")
    aggregates.value_counts(rows, "id", "vc").createOrReplaceTempView("level_counts")
    return spark.sql("SELECT id, pct, vc FROM quartiles(TABLE(level_counts) PARTITION BY id ORDER BY value)")


LEVEL_QUARTILES_SQL = """
WITH r AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc) AS k, count(*) OVER (PARTITION BY id) AS n
           FROM readings WHERE id IS NOT NULL AND vc NOT IN (-1, 99999))
SELECT id, CAST(pct AS INTEGER) AS pct, min(vc) AS vc FROM r, (VALUES (25), (50), (75)) p(pct) WHERE k * 100 >= pct * n GROUP BY id, pct
"""


def hash_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the Java string hash of its sensor id, through the SQL function ``java_hash``."""
    register_functions(spark)
    read_table(spark, data_dir, "readings").select("seq", "id").createOrReplaceTempView("sensor_ids")
    return spark.sql("SELECT seq, id, java_hash(id) AS id_hash FROM sensor_ids")


def partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as text 'data:<vc>', through a map with per-task setup and teardown."""
    rows = read_table(spark, data_dir, "readings").select("seq", "vc")
    return map_with_task_hooks(rows)


def map_with_task_hooks(rows: DataFrame, on_open=None, on_close=None) -> DataFrame:
    """Map (seq, vc) to (seq, 'data:<vc>') per partition, calling hooks once per task.

    ``on_open(task_index)`` runs before the first batch and ``on_close(task_index)`` after the
    last one, also when the task fails.
    """
    def per_task(batches):
        index = TaskContext.get().partitionId()
        if on_open:
            on_open(index)
        try:
            for pdf in batches:
                text = "data:" + pdf["vc"].astype("Int64").astype("string").fillna("null")
                yield pd.DataFrame({"seq": pdf["seq"], "text": text.astype(object)})
        finally:
            if on_close:
                on_close(index)

    return rows.mapInPandas(per_task, "seq long, text string")


PARTITION_MAP_SQL = "SELECT seq, 'data:' || coalesce(CAST(vc AS VARCHAR), 'null') AS text FROM readings"

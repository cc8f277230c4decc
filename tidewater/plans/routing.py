"""Row-level jobs: parsing, projection, filtering, routing, redistribution, unions and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, transforms
from tidewater.sources.lines import SENSOR, good_rows, parse_lines
from tidewater.session import read_table, work_dir

_GOOD_LINE = """
  SELECT line_id, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INT) AS vc,
         len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
         AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INT) IS NOT NULL AS ok, line
  FROM (SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM sensor_lines)"""


def parse_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines parsed into typed rows; bad lines flagged and kept with their text."""
    return parse_lines(read_table(spark, data_dir, "sensor_lines"), SENSOR, mode="reject")


PARSE_DELIMITED_SQL = f"""
SELECT line_id, coalesce(ok, false) AS ok,
       CASE WHEN ok THEN id END AS id, CASE WHEN ok THEN ts END AS ts, CASE WHEN ok THEN vc END AS vc,
       CASE WHEN coalesce(ok, false) THEN NULL ELSE line END AS line
FROM ({_GOOD_LINE})
"""


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return read_table(spark, data_dir, "readings").select("seq", "id")


PROJECT_SQL = "SELECT seq, id FROM readings"


def filter_rows(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Readings of one sensor, by exact equality of id."""
    return (read_table(spark, data_dir, "readings").where(F.col("id") == F.lit(sensor))
            .select("seq", "id", "ts", "vc"))


FILTER_ROWS_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 'sensor_1'"


def conditional_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """sensor_1 readings give 'id:vc'; sensor_2 readings give 'id:vc' and 'id:ts'; others nothing."""
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "ts", "vc")
    text_vc = transforms.record_text("id", "vc")
    text_ts = transforms.record_text("id", "ts")
    out = transforms.conditional_expand(rows, [(F.col("id") == "sensor_1", [text_vc]),
                                               (F.col("id") == "sensor_2", [text_vc, text_ts])])
    return out.select("seq", "pos", "text")


CONDITIONAL_EXPAND_SQL = """
SELECT seq, 0 AS pos, id || ':' || coalesce(CAST(vc AS VARCHAR), 'null') AS text
FROM readings WHERE id IN ('sensor_1', 'sensor_2')
UNION ALL
SELECT seq, 1, id || ':' || coalesce(CAST(ts AS VARCHAR), 'null') FROM readings WHERE id = 'sensor_2'
"""


def split_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings split into even and odd levels (Java remainder); null levels go nowhere."""
    rows = read_table(spark, data_dir, "readings").select("seq", "vc")
    return transforms.split_by_predicates(rows, [("even", F.col("vc") % 2 == 0),
                                                 ("odd", F.col("vc") % 2 != 0)])


SPLIT_BY_PREDICATE_SQL = """
SELECT seq, vc, CASE WHEN vc % 2 = 0 THEN 'even' ELSE 'odd' END AS branch FROM readings WHERE vc IS NOT NULL
"""


def route_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings routed to sensor_1, sensor_2 or main, the first match winning, as read from a folder for each route."""
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "ts", "vc")
    routed = transforms.route(rows, [("sensor_1", F.col("id") == "sensor_1"),
                                     ("sensor_2", F.col("id") == "sensor_2")])
    folder = work_dir(spark, "route_by_tag")
    transforms.write_routes(routed, folder)
    return spark.read.schema(routed.schema).parquet(folder)


ROUTE_BY_TAG_SQL = """
SELECT seq, id, ts, vc, CASE WHEN id = 'sensor_1' THEN 'sensor_1' WHEN id = 'sensor_2' THEN 'sensor_2'
                             ELSE 'main' END AS route FROM readings
"""


def alert_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with level exactly 10 routed to warn, all others to main."""
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "vc")
    return transforms.route(rows, [("warn", F.col("vc") == 10)])


ALERT_SPLIT_SQL = """
SELECT seq, id, vc, CASE WHEN vc = 10 THEN 'warn' ELSE 'main' END AS route FROM readings
"""


def redistribute(spark: SparkSession, data_dir: str, mode: str = "round_robin", n: int = 4) -> DataFrame:
    """Readings moved between partitions by ``mode``, each with the partition it ends in."""
    rows = read_table(spark, data_dir, "readings").select("seq", "id", "ts", "vc")
    return transforms.redistribute(rows, mode, n)


def partition_by_function(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Employee events placed in partition ``empno mod n`` (non-negative)."""
    emp = read_table(spark, data_dir, "emp_events").select("empno", "ename", "deptno", "ts")
    return transforms.partition_by_function(emp, F.col("empno"), n)


PARTITION_BY_FUNCTION_SQL = """
SELECT empno, ename, deptno, ts, CAST(((empno % 4) + 4) % 4 AS INT) AS part_id FROM emp_events
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and the good parsed sensor lines merged, duplicates kept, tagged with their origin."""
    readings = read_table(spark, data_dir, "readings").select("id", "ts", "vc").withColumn(
        "origin", F.lit("readings"))
    lines = good_rows(parse_lines(read_table(spark, data_dir, "sensor_lines"))).select(
        "id", "ts", "vc").withColumn("origin", F.lit("lines"))
    return readings.unionByName(lines)


UNION_ALL_SQL = f"""
SELECT id, ts, vc, 'readings' AS origin FROM readings
UNION ALL SELECT id, ts, vc, 'lines' FROM ({_GOOD_LINE}) WHERE ok
"""


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and department events mapped to (kind, deptno, ts, label) and merged."""
    emp = read_table(spark, data_dir, "emp_events").select(
        F.lit("emp").alias("kind"), "deptno", "ts", F.col("ename").alias("label"))
    dept = read_table(spark, data_dir, "dept_events").select(
        F.lit("dept").alias("kind"), "deptno", "ts", F.col("dname").alias("label"))
    return emp.unionByName(dept)


CO_MAP_SQL = """
SELECT 'emp' AS kind, deptno, ts, ename AS label FROM emp_events
UNION ALL SELECT 'dept', deptno, ts, dname FROM dept_events
"""


def _emp(spark, data_dir):
    return read_table(spark, data_dir, "emp_events").select(
        "empno", "ename", F.col("ts").alias("emp_ts"), "deptno")


def _dept(spark, data_dir):
    return read_table(spark, data_dir, "dept_events").select(
        "deptno", "dname", F.col("ts").alias("dept_ts"))


def full_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee event paired with every department event of its department."""
    return joins.equi_join(_emp(spark, data_dir), _dept(spark, data_dir), ["deptno"]).select(
        "empno", "ename", "emp_ts", "deptno", "dname", "dept_ts")


FULL_HISTORY_JOIN_SQL = """
SELECT e.empno, e.ename, e.ts AS emp_ts, e.deptno, d.dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d ON e.deptno = d.deptno
"""


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and department events of one department within the same 10 s window."""
    emp = _emp(spark, data_dir).withColumnRenamed("emp_ts", "ts")
    dept = _dept(spark, data_dir).withColumnRenamed("dept_ts", "ts")
    emp = emp.withColumn("_ws", F.floor(F.col("ts") / 10000).cast("long"))
    dept = dept.withColumn("_ws", F.floor(F.col("ts") / 10000).cast("long")).withColumnRenamed(
        "ts", "dept_ts")
    out = joins.equi_join(emp.withColumnRenamed("ts", "emp_ts"), dept, ["deptno", "_ws"])
    return out.select("deptno", (F.col("_ws") * 10000).alias("window_start"),
                      (F.col("_ws") * 10000 + 10000).alias("window_end"),
                      "empno", "ename", "emp_ts", "dname", "dept_ts")


WINDOW_JOIN_SQL = """
SELECT e.deptno, CAST(floor(e.ts / 10000.0) * 10000 AS BIGINT) AS window_start,
       CAST(floor(e.ts / 10000.0) * 10000 AS BIGINT) + 10000 AS window_end,
       e.empno, e.ename, e.ts AS emp_ts, d.dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d
  ON e.deptno = d.deptno AND floor(e.ts / 10000.0) = floor(d.ts / 10000.0)
"""


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee event with its department's events within 5 s either side (inclusive)."""
    return joins.interval_join(_emp(spark, data_dir), _dept(spark, data_dir), "deptno",
                               "emp_ts", "dept_ts", -5000, 5000).select(
        "empno", "ename", "emp_ts", "deptno", "dname", "dept_ts")


INTERVAL_JOIN_SQL = """
SELECT e.empno, e.ename, e.ts AS emp_ts, e.deptno, d.dname, d.ts AS dept_ts
FROM emp_events e JOIN dept_events d
  ON e.deptno = d.deptno AND d.ts BETWEEN e.ts - 5000 AND e.ts + 5000
"""


def threshold_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level exceeds the alert threshold in force when they arrived (0 before any)."""
    readings = read_table(spark, data_dir, "readings").where(F.col("vc").isNotNull()).select(
        "seq", "id", "vc", "arrival")
    rules = read_table(spark, data_dir, "thresholds").where(F.col("vc").isNotNull()).select(
        "rule_id", "arrival", "vc")
    out = joins.asof_threshold_join(readings, rules)
    return out.where(F.col("vc") > F.col("threshold")).select("seq", "id", "vc", "threshold")


THRESHOLD_ASOF_JOIN_SQL = """
WITH t AS (SELECT arrival, arg_max(vc, rule_id) AS vc FROM thresholds WHERE vc IS NOT NULL GROUP BY arrival),
r AS (SELECT seq, id, vc, arrival FROM readings WHERE vc IS NOT NULL),
j AS (SELECT r.seq, r.id, r.vc, coalesce(t.vc, 0) AS threshold FROM r ASOF LEFT JOIN t ON r.arrival > t.arrival)
SELECT * FROM j WHERE vc > threshold
"""


def weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted average score per name: sum(score * weight) / sum(weight), without overflow."""
    scores = read_table(spark, data_dir, "scores")
    both = F.col("score").isNotNull() & F.col("weight").isNotNull()
    score, weight = F.col("score").cast("decimal(10, 0)"), F.col("weight").cast("decimal(10, 0)")
    sw, w = F.sum(F.when(both, score * weight)), F.sum(F.when(both, weight))
    return scores.groupBy("name").agg(F.try_divide(sw.cast("double"), w.cast("double")).alias("avg_score"))


WEIGHTED_AVG_SQL = """
SELECT name, CASE WHEN sum(w) = 0 THEN NULL ELSE sum(sw) / sum(w) END AS avg_score FROM (
  SELECT name, CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(score AS BIGINT) * weight END AS sw,
         CASE WHEN score IS NOT NULL AND weight IS NOT NULL THEN CAST(weight AS BIGINT) END AS w FROM scores)
GROUP BY name
"""

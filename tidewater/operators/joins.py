"""Joins of employee and department streams and the as-of threshold join.

No side is broadcast by a hint. The planner broadcasts a side whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, as department rows usually are, and otherwise shuffles
both, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.common import floor_to
from tidewater.operators.scan import Agg, auto_bucket, running


def equi_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Many-to-many inner join on ``on``; null keys match nothing, repeated rows repeat pairs."""
    return left.join(right, on, "inner")


def window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size: int) -> DataFrame:
    """Pairs with equal key whose ``ts`` fall in the same tumbling window ``[s, s + size)``."""
    lw = left.withColumn("window_start", floor_to(F.col(ts), size))
    rw = right.withColumn("window_start", floor_to(F.col(ts), size))
    return (lw.join(rw, [key, "window_start"], "inner")
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: int, upper: int) -> DataFrame:
    """Pairs with equal key and ``left_ts + lower <= right_ts <= left_ts + upper`` (inclusive).

    Both sides are cut into time buckets of the interval's width; a left row looks only in the
    (one or two) buckets its interval touches, so the join stays an equi-join on (key, bucket)
    plus an exact range filter, whatever the size of either side. Column names of the two
    sides must differ apart from ``key``.
    """
    width = max(1, upper - lower)
    rb = right.withColumn("_b", F.floor(F.col(right_ts) / width).cast("long"))
    lo = F.floor((F.col(left_ts) + lower) / width).cast("long")
    hi = F.floor((F.col(left_ts) + upper) / width).cast("long")
    lb = left.withColumn("_b", F.explode(F.sequence(lo, hi)))
    within = F.col(right_ts).between(F.col(left_ts) + lower, F.col(left_ts) + upper)
    return lb.join(rb, [key, "_b"], "inner").where(within).drop("_b")


def asof_threshold_join(readings: DataFrame, rules: DataFrame, default: int = 0,
                        target_rows: int | None = None) -> DataFrame:
    """Each reading with the rule value in force at its arrival.

    The rule in force is the one with the latest arrival strictly before the reading's, ties
    going to the larger ``rule_id``; before the first rule the value is ``default``. Readings and
    rules are merged into one arrival-ordered stream (readings first at equal times) and the
    latest rule is a running max of (arrival, rule_id, value) on the bucketed scan, so neither
    side is broadcast or gathered, however many rules arrive.
    Output: the reading columns plus ``threshold``.
    """
    cols = readings.columns
    r = readings.select(*cols, F.unix_micros("arrival").alias("_t"), F.lit(0).alias("_kind"),
                        F.lit(None).cast("struct<t:bigint,rule_id:bigint,vc:int>").alias("_rule"))
    k = rules.select(*[F.lit(None).cast(readings.schema[c].dataType).alias(c) for c in cols],
                     F.unix_micros("arrival").alias("_t"), F.lit(1).alias("_kind"),
                     F.struct(F.unix_micros("arrival").alias("t"), F.col("rule_id"),
                              F.col("vc")).alias("_rule"))
    both = r.unionByName(k)
    out = running(both, keys=[], order=["_t", "_kind", F.col("_rule.rule_id")],
                  bucket=auto_bucket(both, "_t", target_rows),
                  aggs=[Agg("_in_force", F.col("_rule"), "max")])
    return (out.where(F.col("_kind") == 0)
            .select(*cols, F.coalesce(F.col("_in_force.vc"), F.lit(default)).alias("threshold")))

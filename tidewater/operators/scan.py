"""Running aggregates in arrival order that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task, which
fails when a single sensor, word or gateway carries a large share of a 100 TB stream. Here the
order column is also cut into buckets (ranges of ``seq``, of time, ...):

1. each (key, bucket) is reduced to a partial aggregate, which is a small table;
2. a window over that small table, per key and ordered by bucket, gives the carry: the aggregate
   of everything in the key's earlier buckets;
3. the carry is joined back on (key, bucket), and a window per (key, bucket) ordered by the
   order columns adds the rows before the current one inside the bucket.

The only window over raw rows is partitioned by (key, bucket), so no task holds more than one
bucket of one key. The data itself is shuffled once, by (key, bucket); later steps that keep
the same keys and the bucket column reuse that partitioning.

Aggregates must be mergeable: sum, count, max and min (of any orderable type, structs
included, so "the row holding the largest value" and "the latest value" are max of a struct).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

#: Rows per bucket, over all keys. A bucket of the hottest key must fit one task comfortably;
#: the carry table has at most one row per (key, bucket), and the hottest key's carry window
#: holds one row per bucket.
TARGET_BUCKET_ROWS = 1 << 20


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``kind`` of ``expr`` over the key's rows so far."""

    name: str
    expr: Column
    kind: str  # "sum" | "count" | "max" | "min"
    include_current: bool = True


_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def seq_bucket(col: str | Column = "seq", width: int = 1) -> Column:
    """Bucket of an integer order column: the start of its range of ``width`` values."""
    c = (F.col(col) if isinstance(col, str) else col).cast("long")
    return c - F.pmod(c, F.lit(width).cast("long"))


def order_stats(df: DataFrame, col: str | Column) -> tuple[int, int, int]:
    """(1st percentile, 99th percentile, count) of an order column, in one pass over it."""
    c = (F.col(col) if isinstance(col, str) else col).cast("long")
    qs, n = df.agg(F.percentile_approx(c, [0.01, 0.99], 100), F.count(c)).first()
    if not n or qs is None:
        return 0, 0, 0
    return int(qs[0]), int(qs[1]), int(n)


def bucket_width(lo: int, hi: int, n: int, target_rows: int = TARGET_BUCKET_ROWS) -> int:
    """Width of value ranges that hold about ``target_rows`` rows each.

    Order columns such as delivery sequence numbers or timestamps are sparse, so the width is
    the density between the 1st and 99th percentiles (a few outlying values cannot stretch
    the buckets) scaled to ``target_rows``.
    """
    inner = max(1, int(n * 0.98))
    return max(1, int(math.ceil((hi - lo + 1) * target_rows / inner)))


def auto_bucket(df: DataFrame, col: str | Column, target_rows: int | None = None) -> Column:
    """``seq_bucket`` with a width measured on ``df``, for about ``target_rows`` rows a bucket."""
    target = target_rows or TARGET_BUCKET_ROWS
    c = (F.col(col) if isinstance(col, str) else col).cast("long")
    return seq_bucket(c, bucket_width(*order_stats(df, col), target))


def cut_busy_keys(df: DataFrame, keys: Sequence[str], col: str | Column, target_rows: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with the bucket column, set only in rows of keys with over ``target_rows`` rows, and how many tasks to deal it to.

    All other keys stay whole: their bucket is null. The number is 0 if all rows fit one bucket. Otherwise
    tasks get about half of ``target_rows`` rows.
    """
    target = target_rows or TARGET_BUCKET_ROWS
    lo, hi, n = order_stats(df, col)
    if n <= target:
        return df.withColumn(BUCKET, F.lit(None).cast("long")), 0
    bucket = seq_bucket(col, bucket_width(lo, hi, n, target))
    if keys:
        busy = df.groupBy(*[F.col(k).alias(f"_busy{i}") for i, k in enumerate(keys)]).agg(F.count("*").alias("_rows")).where(
            F.col("_rows") > target)
        same = [F.col(k).eqNullSafe(F.col(f"_busy{i}")) for i, k in enumerate(keys)]
        bucketed = df.join(F.broadcast(busy), same, "left").select(
            *df.columns, F.when(F.col("_rows").isNotNull(), bucket).alias(BUCKET))
    else:
        bucketed = df.withColumn(BUCKET, bucket)
    return bucketed, max(2 * n // target, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_buckets(df: DataFrame, keys: Sequence[str], col: str | Column, target_rows: int | None = None) -> DataFrame:
    """``df`` with the bucket column for ``running``, as :func:`cut_busy_keys` sets it, dealt to tasks by key and bucket.

    What is carried between buckets grows with the number of busy keys, of which there is at most one for
    every ``target_rows`` rows, and not with all keys.
    """
    bucketed, tasks = cut_busy_keys(df, keys, col, target_rows)
    return bucketed.repartition(tasks, *keys, BUCKET) if tasks else bucketed


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def _window(keys: Sequence[str], *cols):
    return Window.partitionBy(*keys, *cols) if (keys or cols) else Window.partitionBy()


def running(df: DataFrame, *, keys: Sequence[str], order: Sequence[str | Column],
            aggs: Sequence[Agg], bucket: Column | None, null_safe_keys: bool = False) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to this row in ``order``.

    ``bucket`` must not decrease along ``order`` within a key. With ``bucket=None`` the input's
    existing bucket column (from ``with_buckets`` or an earlier ``running`` with the same keys) is
    reused, so the pass keeps its partitioning and shuffles no data. With ``null_safe_keys`` null keys form one
    group, as in SQL ``GROUP BY``; otherwise callers filter null keys out first. An empty
    ``keys`` gives a running aggregate over the whole input, parallel by bucket. The output keeps the bucket column.
    """
    keys = list(keys)
    data = df if bucket is None else df.withColumn(BUCKET, bucket)
    partial = data.where(F.col(BUCKET).isNotNull()).groupBy(*keys, BUCKET).agg(
        *[_PARTIAL[a.kind](a.expr).alias(a.name) for a in aggs])
    earlier = _window(keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_keys = [f"_carry_key{i}" for i in range(len(keys))]
    carry = partial.select(
        *[F.col(k).alias(ck) for k, ck in zip(keys, carry_keys)],
        F.col(BUCKET).alias("_carry_bucket"),
        *[_MERGE[a.kind](F.col(a.name)).over(earlier).alias(f"_carry_{a.name}") for a in aggs])
    cond = [(F.col(k).eqNullSafe(F.col(ck)) if null_safe_keys else F.col(k) == F.col(ck))
            for k, ck in zip(keys, carry_keys)]
    cond.append(F.col(BUCKET) == F.col("_carry_bucket"))
    joined = data.join(carry if bucket is not None else F.broadcast(carry), cond, "left")
    inside = _window(keys, BUCKET).orderBy(*order)
    out = joined.select(
        *[F.col(c) for c in df.columns if c != BUCKET], F.col(BUCKET),
        *[_combine(a.kind, F.col(f"_carry_{a.name}"),
                   _PARTIAL[a.kind](a.expr).over(
                       inside.rowsBetween(Window.unboundedPreceding, 0 if a.include_current else -1))
                   ).alias(a.name) for a in aggs])
    return out


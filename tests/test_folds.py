"""User-written folds and table aggregates against plain Python, with busy keys cut into many buckets."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.readings import readings
from tidewater.functions.aggregates import quantiles, register_table_aggregate, value_counts
from tidewater.operators import scan
from tidewater.operators.folds import deadband, fold_rows


def rows_of(rng, n=3000):
    return [(rng.choice(["hot", "hot", "hot", "a", "b", None]), i, rng.randint(0, 60)) for i in range(n)]


@pytest.mark.parametrize("width", [70, 5000])
def test_deadband_equals_a_loop_over_the_rows(spark, width):
    rows = rows_of(random.Random(width))
    got = fold_rows(readings(spark, rows).select("seq", "id", "ts", "vc"), deadband(10), None, "seq long, id string, ts long, vc int, skipped long",
                    bucket=F.floor(F.col("seq") / width))
    want, kept, left = [], {}, {}
    for seq, (key, ts, vc) in enumerate(rows, 1):
        if key is not None and (key not in kept or abs(vc - kept[key]) > 10):
            want.append((seq, key, ts, vc, left.get(key, 0)))
            kept[key], left[key] = vc, 0
        elif key is not None:
            left[key] += 1
    assert sorted(map(tuple, got.collect())) == want


def test_a_fold_with_merge_needs_no_repetition(spark):
    rows = rows_of(random.Random(3))

    def step(total, part):
        sums = [total := total + vc for vc in part["vc"].to_pylist()]
        return total, pa.table({"seq": part["seq"], "total": pa.array(sums, pa.int64())})

    got = fold_rows(readings(spark, rows), step, 0, "seq long, total long", merge=lambda a, b: a + b, bucket=F.floor(F.col("seq") / 50))
    want, total = {}, {}
    for seq, (key, _, vc) in enumerate(rows, 1):
        if key is not None:
            want[seq] = total[key] = total.get(key, 0) + vc
    assert dict(map(tuple, got.collect())) == want
    assert fold_rows(readings(spark, rows).where("false"), step, 0, "seq long, total long").count() == 0


def test_only_busy_keys_are_folded_in_buckets(spark, monkeypatch):
    """A key's first state is merged with the end of every earlier bucket, so the sum of ones counts its buckets."""
    rows = spark.range(3000).selectExpr("id AS seq", "IF(id % 3 = 0, 'busy', concat('quiet', id % 7)) AS id")
    monkeypatch.setattr(scan, "TARGET_BUCKET_ROWS", 500)

    def step(buckets, part):
        return 1, pa.table({"id": part["id"], "earlier": pa.array([buckets] * len(part), pa.int64())}).slice(0, 1)

    got = fold_rows(rows, step, 0, "id string, earlier long", merge=lambda a, b: a + b).groupBy("id").agg(F.max("earlier").alias("most"))
    most = {r.id: r.most for r in got.collect()}
    assert most.pop("busy") > 3 and set(most.values()) == {0} and len(most) == 7


def test_table_aggregate_is_called_from_sql(spark):
    register_table_aggregate(spark, "quartiles", quantiles(25, 50, 75), "id string", "pct int, vc int")
    rows = readings(spark, [("a", 1, 4), ("a", 2, 2), ("a", 3, 1), ("a", 4, 3), ("b", 5, 9), ("c", 6, None), ("d", 7, 1), ("d", 8, 1), ("d", 9, 7)])
    value_counts(rows, "id", "vc").createOrReplaceTempView("level_counts")
    got = spark.sql("SELECT * FROM quartiles(TABLE(level_counts) PARTITION BY id ORDER BY value)").collect()
    assert sorted(map(tuple, got)) == [("a", 25, 1), ("a", 50, 2), ("a", 75, 3), ("b", 25, 9), ("b", 50, 9), ("b", 75, 9),
                                       ("d", 25, 1), ("d", 50, 1), ("d", 75, 7)]

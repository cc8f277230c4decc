"""Generated rows: a sequence of N rows as a function of their index, and random-field tables.

Rows come from ``spark.range``, so generation is split across tasks; random fields are a hash
of the row index and a seed, which keeps them stable when partitions are recomputed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_source(spark: SparkSession, n: int, row: Callable[[Column], list[Column]],
                    partitions: int | None = None) -> DataFrame:
    """``n`` rows, each a list of columns computed from its index ``id`` (0 to n-1)."""
    return spark.range(0, n, 1, partitions).select(*row(F.col("id")))


def sequence_stream(spark: SparkSession, rows_per_second: int, row: Callable[[Column], list[Column]]) -> DataFrame:
    """A rate-limited endless stream of rows computed from a rising index ``value``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*row(F.col("value")))


def bounded_random(index: Column, low: int, high: int, seed: int) -> Column:
    """An integer in ``[low, high]`` determined by the row index and ``seed``."""
    return (F.lit(low) + F.pmod(F.xxhash64(index, F.lit(seed)), F.lit(high - low + 1))).cast("int")


def datagen_table(spark: SparkSession, n: int, fields: dict[str, tuple], seed: int = 7) -> DataFrame:
    """A table of ``n`` rows whose fields are ``("sequence", start)`` or ``("random", low, high)``."""
    base = spark.range(0, n)
    cols = []
    for i, (name, spec) in enumerate(fields.items()):
        if spec[0] == "sequence":
            cols.append((F.col("id") + F.lit(spec[1])).alias(name))
        elif spec[0] == "random":
            cols.append(bounded_random(F.col("id"), spec[1], spec[2], seed + i).alias(name))
        else:
            raise ValueError(f"unknown field kind {spec[0]!r}")
    return base.select(*cols)

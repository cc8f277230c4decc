"""Row-wise transforms, routing to named outputs and physical redistribution."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def record_text(*parts: Column | str, sep: str = ":") -> Column:
    """Fields joined by ``sep`` with nulls written as the word null."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("null"))
            for p in parts]
    return F.concat_ws(sep, *cols)


def conditional_expand(df: DataFrame, cases: Sequence[tuple[Column, Sequence[Column]]]) -> DataFrame:
    """Zero or more outputs per row: the outputs of the first matching case, none if no case matches.

    Output: the input columns plus ``pos`` (0-based) and ``text``.
    """
    chosen = None
    for cond, outputs in cases:
        arr = F.array(*[o.cast("string") for o in outputs])
        chosen = F.when(cond, arr) if chosen is None else chosen.when(cond, arr)
    chosen = chosen.otherwise(F.array().cast("array<string>"))
    return df.select("*", F.posexplode(chosen).alias("pos", "text")).withColumn(
        "pos", F.col("pos").cast("int"))


def route(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Tag each row with the first route whose predicate holds (null counts as false)."""
    tag = None
    for label, cond in routes:
        c = F.coalesce(cond, F.lit(False))
        tag = F.when(c, F.lit(label)) if tag is None else tag.when(c, F.lit(label))
    return df.withColumn(name, tag.otherwise(F.lit(default)) if default is not None else tag)


def split_by_predicates(df: DataFrame, branches: Sequence[tuple[str, Column]],
                        name: str = "branch") -> DataFrame:
    """Rows tagged with the branch of the first predicate that holds; rows matching none are dropped."""
    return route(df, branches, default=None, name=name).where(F.col(name).isNotNull())


def write_routes(df: DataFrame, path: str, name: str = "route", fmt: str = "parquet") -> None:
    """Write every route in one pass, one folder ``<name>=<route>`` per route."""
    df.write.mode("append").partitionBy(name).format(fmt).save(path)


def redistribute(df: DataFrame, mode: str, n: int = 4, seed: int = 17) -> DataFrame:
    """Move rows between partitions and report where each row ends up (``part_id``).

    ``single`` puts all rows in one partition; ``random`` places rows by a seeded random number;
    ``round_robin`` deals rows out in turn so partition sizes differ by at most one;
    ``rescale`` merges neighbouring partitions without a shuffle (never raises the count);
    ``copy_to_all`` sends every row to each of the ``n`` partitions.
    """
    if mode == "single":
        out = df.repartition(1)
    elif mode == "random":
        out = df.repartition(n, F.rand(seed))
    elif mode == "round_robin":
        out = _deal(df, n)
    elif mode == "rescale":
        out = df.coalesce(n)
    elif mode == "copy_to_all":
        copies = df.withColumn("part_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        return copies.repartitionById(n, F.col("part_id"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.withColumn("part_id", F.spark_partition_id())


def _deal(df: DataFrame, n: int) -> DataFrame:
    """Round-robin with exact balance: a global row index taken modulo ``n``.

    The index is the row's position inside its input partition plus the number of rows in all
    earlier partitions; that offset table has one row per input partition, so it is broadcast.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_p", F.shiftright("_mid", 33)).withColumn(
        "_i", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_p").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    placed = tagged.join(F.broadcast(offsets), "_p").withColumn(
        "_target", F.pmod(F.coalesce(F.col("_off"), F.lit(0)) + F.col("_i"), F.lit(n)).cast("int"))
    return placed.repartitionById(n, F.col("_target")).drop("_mid", "_p", "_i", "_off", "_target")


def partition_by_function(df: DataFrame, part_id: Column, n: int) -> DataFrame:
    """Place each row in partition ``part_id`` (a user function of the row, taken modulo ``n``)."""
    target = F.pmod(part_id, F.lit(n)).cast("int")
    return df.withColumn("part_id", target).repartitionById(n, F.col("part_id"))

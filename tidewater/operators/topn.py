"""Top-N per window or per key.

Ranking uses ``row_number`` with a limit, which Spark plans as a window group limit: each task
keeps only the best N rows of every group before the shuffle, so a hot group ships N rows per
task instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.eventtime import MAX_BEFORE, with_max_before
from tidewater.operators.windows import sliding_starts


def rank_values_per_window(windowed: DataFrame, value: str, n: int) -> DataFrame:
    """From rows tagged with window_start, the ``n`` most frequent values of each window.

    Ties in count go to the smaller value. Output: window_start, rnk, value, cnt.
    """
    counts = windowed.groupBy("window_start", value).agg(F.count("*").alias("cnt"))
    order = Window.partitionBy("window_start").orderBy(F.desc("cnt"), F.asc(value))
    return (counts.withColumn("rnk", F.row_number().over(order))
            .where(F.col("rnk") <= n).withColumn("rnk", F.col("rnk").cast("int")))


def window_topn(df: DataFrame, size: int, slide: int, n: int, value: str = "vc",
                ts: str = "ts") -> DataFrame:
    """The ``n`` most frequent values in every sliding event-time window (bounded run)."""
    tagged = df.select(F.explode(sliding_starts(F.col(ts), size, slide)).alias("window_start"), value)
    return (rank_values_per_window(tagged, value, n)
            .select("window_start", (F.col("window_start") + size).alias("window_end"),
                    "rnk", value, "cnt"))


def window_topn_as_closed(df: DataFrame, size: int, slide: int, n: int, value: str = "vc",
                          ts: str = "ts", seq: str = "seq",
                          target_rows: int | None = None) -> DataFrame:
    """Top ``n`` per sliding window as a stream with a zero-delay watermark ranks it.

    A row enters a window only if the window's end exceeds the largest event time delivered
    before it; each window is ranked once over the rows that entered it.
    """
    marked = with_max_before(df.select(seq, ts, value), ts=ts, seq=seq, target_rows=target_rows)
    tagged = (marked.select(F.explode(sliding_starts(F.col(ts), size, slide)).alias("window_start"),
                            value, MAX_BEFORE)
              .where(F.col(MAX_BEFORE).isNull()
                     | (F.col("window_start") + F.lit(size) > F.col(MAX_BEFORE))))
    return (rank_values_per_window(tagged, value, n)
            .select("window_start", (F.col("window_start") + size).alias("window_end"),
                    "rnk", value, "cnt"))


def top_per_key(df: DataFrame, key: str, value: str, n: int, floor: int | None = 0) -> DataFrame:
    """The ``n`` largest values per key above ``floor``, as (key, rnk, value); duplicates kept."""
    rows = df if floor is None else df.where(F.col(value) > F.lit(floor))
    order = Window.partitionBy(key).orderBy(F.desc(value))
    return (rows.select(key, value, F.row_number().over(order).alias("rnk"))
            .where(F.col("rnk") <= n)
            .select(key, F.col("rnk").cast("int").alias("rnk"), value))

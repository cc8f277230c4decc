"""Window aggregates on streams with Spark's own watermarks (append mode).

A window is emitted once, when the watermark passes its end. Spark advances the watermark
between micro-batches, so rows behind it are dropped at micro-batch granularity; the batch
operators in ``operators.eventtime`` give the record-exact definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_time_window_stream(readings: DataFrame, size: str = "10 seconds", delay: str = "0 seconds") -> DataFrame:
    """Per-sensor tumbling event-time windows on epoch-ms ``ts``: id, window_start, window_end
    (epoch ms), cnt and vc_sum, each emitted once when ``delay`` behind the watermark closes it."""
    rows = (readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
            .withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay))
    agg = rows.groupBy("id", F.window("event_time", size).alias("w")).agg(
        F.count("*").alias("cnt"), F.sum("vc").cast("long").alias("vc_sum"))
    return agg.select("id", F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "cnt", "vc_sum")


def arrival_window_stream(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per-sensor processing-time (arrival) windows: id, window_start, window_end, vc_sum."""
    rows = (readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
            .withWatermark("arrival", "0 seconds"))
    agg = rows.groupBy("id", F.window("arrival", size).alias("w")).agg(
        F.sum("vc").cast("long").alias("vc_sum"))
    return agg.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "vc_sum")

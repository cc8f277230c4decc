"""Window sums with allowed lateness as a restartable stream, plus the too-late side output.

State lives in folders versioned by micro-batch id: ``marks`` (the high-water event time after
each batch) and ``windows`` (per open window: on-time count and sum, late count and sum, and
whether its on-time firing was emitted). Batch ``n`` reads only the state of batch ``n - 1``
and overwrites its own outputs, so a replayed batch repeats exactly what it did.

Firings follow the batch operator ``eventtime.late_firings``: a window fires once when the
watermark passes ``end + delay`` (if it holds on-time rows), then once for each late row
accepted within ``lateness``. ``flush_windows`` emits the firings due at end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.eventtime import MAX_BEFORE, with_max_before
from tidewater.operators.windows import tumbling_start
from tidewater.streaming.sinks import batch_folder, read_or_empty

STATE = T.StructType([T.StructField(n, t) for n, t in [
    ("id", T.StringType()), ("window_start", T.LongType()), ("on_cnt", T.LongType()),
    ("on_sum", T.LongType()), ("late_cnt", T.LongType()), ("late_sum", T.LongType()),
    ("fired", T.BooleanType())]])
FIRING_COLS = ["id", "window_start", "window_end", "fire_no", "cnt", "vc_sum"]


def _state(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the batch before ``batch_id`` left; only the first batch has none."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, batch_id - 1))


def late_window_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                       checkpoint: str, size: int = 10_000, delay: int = 2_000,
                       lateness: int = 3_000, files_per_batch: int = 1, trigger: dict | None = None):
    """Stream readings from ``source``; write ``firings``, ``late``, ``windows`` and ``marks`` under ``root``."""
    readings = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        marks = _state(s, f"{root}/marks", batch_id, T.StructType([T.StructField("high", T.LongType())]))
        start = marks.agg(F.max("high")).first()[0]
        state = _state(s, f"{root}/windows", batch_id, STATE)
        valid = batch.where(F.col("id").isNotNull() & F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
        marked = (with_max_before(valid)
                  .withColumn(MAX_BEFORE, F.greatest(F.col(MAX_BEFORE), F.lit(start).cast("long")))
                  .withColumn("window_start", tumbling_start(F.col("ts"), size))).cache()
        end = F.col("window_start") + size
        seen = F.coalesce(F.col(MAX_BEFORE), F.lit(None).cast("long"))
        too_late = F.coalesce(end + delay + lateness <= seen, F.lit(False))
        late = F.coalesce(end + delay <= seen, F.lit(False))
        marked.where(too_late).select("seq", "id", "ts", "vc").write.mode("overwrite").parquet(
            batch_folder(f"{root}/late", batch_id))

        # Windows that only late rows reach are part of the state too, with nothing on time.
        on_time = (marked.where(~too_late).groupBy("id", "window_start")
                   .agg(F.count_if(~late).alias("b_cnt"), F.sum(F.when(~late, F.col("vc"))).cast("long").alias("b_sum")))
        merged = (state.join(on_time, ["id", "window_start"], "full")
                  .select("id", "window_start",
                          (F.coalesce("on_cnt", F.lit(0)) + F.coalesce("b_cnt", F.lit(0))).alias("on_cnt"),
                          (F.coalesce("on_sum", F.lit(0)) + F.coalesce("b_sum", F.lit(0))).alias("on_sum"),
                          F.coalesce("late_cnt", F.lit(0)).alias("late_cnt"),
                          F.coalesce("late_sum", F.lit(0)).alias("late_sum"),
                          F.coalesce("fired", F.lit(False)).alias("fired")))
        per_window = Window.partitionBy("id", "window_start").orderBy("seq")
        late_rows = (marked.where(late & ~too_late)
                     .select("id", "window_start", F.row_number().over(per_window).alias("_n"),
                             F.sum("vc").over(per_window.rowsBetween(Window.unboundedPreceding, 0))
                             .cast("long").alias("_s")))
        late_fires = late_rows.join(merged, ["id", "window_start"], "left").select(
            "id", "window_start",
            (F.when(F.col("on_cnt") > 0, 1).otherwise(0) + F.col("late_cnt") + F.col("_n")).cast("int").alias("fire_no"),
            (F.col("on_cnt") + F.col("late_cnt") + F.col("_n")).alias("cnt"),
            (F.col("on_sum") + F.col("late_sum") + F.col("_s")).alias("vc_sum"))
        late_totals = late_rows.groupBy("id", "window_start").agg(
            F.max("_n").alias("b_late"), F.max("_s").alias("b_late_sum"))
        high = marked.agg(F.max("ts")).first()[0]
        if start is not None:
            high = start if high is None else max(high, start)
        due = F.lit(high).cast("long") >= F.col("window_start") + size + delay
        updated = (merged.join(late_totals, ["id", "window_start"], "left")
                   .withColumn("late_cnt", F.col("late_cnt") + F.coalesce("b_late", F.lit(0)))
                   .withColumn("late_sum", F.col("late_sum") + F.coalesce("b_late_sum", F.lit(0)))
                   .drop("b_late", "b_late_sum")
                   .withColumn("_fire_now", ~F.col("fired") & (F.col("on_cnt") > 0) & F.coalesce(due, F.lit(False))))
        first_fires = updated.where("_fire_now").select(
            "id", "window_start", F.lit(1).alias("fire_no"), F.col("on_cnt").alias("cnt"),
            F.col("on_sum").alias("vc_sum"))
        first_fires.unionByName(late_fires).withColumn("window_end", F.col("window_start") + size).select(
            *FIRING_COLS).write.mode("overwrite").parquet(batch_folder(f"{root}/firings", batch_id))
        closed = F.coalesce(F.lit(high).cast("long") >= F.col("window_start") + size + delay + lateness,
                            F.lit(False))
        (updated.withColumn("fired", F.col("fired") | F.col("_fire_now")).drop("_fire_now")
         .where(~closed).write.mode("overwrite").parquet(batch_folder(f"{root}/windows", batch_id)))
        s.createDataFrame([(high,)], "high long").write.mode("overwrite").parquet(
            batch_folder(f"{root}/marks", batch_id))
        marked.unpersist()

    query = (readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def flush_windows(spark: SparkSession, root: str, size: int = 10_000) -> DataFrame:
    """Firings due at end of input: open windows with on-time rows that never fired."""
    latest = read_or_empty(spark, f"{root}/windows", T.StructType([*STATE.fields, T.StructField("batch_id", T.LongType())]))
    last = latest.agg(F.max("batch_id")).first()[0]
    state = latest.where(F.col("batch_id") == last)
    return state.where(~F.col("fired") & (F.col("on_cnt") > 0)).select(
        "id", "window_start", (F.col("window_start") + size).alias("window_end"),
        F.lit(1).alias("fire_no"), F.col("on_cnt").alias("cnt"), F.col("on_sum").alias("vc_sum"))


def firings(spark: SparkSession, root: str, size: int = 10_000) -> DataFrame:
    """All firings emitted by the stream plus those due at end of input."""
    emitted = spark.read.parquet(f"{root}/firings").select(*FIRING_COLS)
    return emitted.unionByName(flush_windows(spark, root, size))

"""Alert episodes and sensor outages as restartable streams.

Each micro-batch writes its own ``batch_id=<n>`` folders and reads only what earlier batches left,
so a restarted or replayed batch changes nothing. Readings arrive in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.common import valid_readings
from tidewater.operators.episodes import alert_runs, join_runs, silences
from tidewater.operators.joins import asof_threshold_join
from tidewater.streaming.sinks import batch_folder, latest_per_key

LAST_SIGN = T.StructType([T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
                          T.StructField("t", T.LongType()), T.StructField("raised", T.BooleanType())])


def _start(readings: DataFrame, write, checkpoint: str, trigger: dict | None):
    """Run ``write`` on each micro-batch; without a trigger until the input is used up, else in the background."""
    query = (readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if not trigger:
        query.awaitTermination()
    return query


def with_clock(readings: DataFrame) -> DataFrame:
    """A stream of readings that also gets a row each second with nothing but the time as its ``arrival``.

    Streams that fire deadlines take the time from it when no reading arrives.
    """
    ticks = readings.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return readings.unionByName(ticks.select(F.col("timestamp").alias("arrival")), allowMissingColumns=True)


def alert_episode_stream(readings: DataFrame, rules_path: str, root: str, checkpoint: str,
                         trigger: dict | None = None):
    """Store each micro-batch's runs of readings above the threshold in force at their arrival.

    The thresholds are read anew for each batch. ``alert_episodes`` joins runs that go on over
    several batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = valid_readings(batch).select("seq", "id", "vc", "arrival")
        rules = batch.sparkSession.read.parquet(rules_path).where(F.col("vc").isNotNull())
        in_force = asof_threshold_join(rows, rules.select("rule_id", "arrival", "vc"))
        marked = in_force.select("seq", "id", "vc", (F.col("vc") > F.col("threshold")).alias("alert")).cache()
        alert_runs(marked).write.mode("overwrite").parquet(batch_folder(root, batch_id))
        marked.unpersist()

    return _start(readings, write, checkpoint, trigger)


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """All episodes of the runs that ``alert_episode_stream`` stored."""
    return join_runs(spark.read.parquet(root).drop("batch_id"))


def outage_stream(readings: DataFrame, root: str, checkpoint: str, after_ms: int = 10_000,
                  trigger: dict | None = None):
    """Raise an outage once a sensor has sent nothing for ``after_ms``, and complete it when it is back.

    The clock is the latest arrival of any row, so an outage is raised without a further
    reading of its own sensor. On a live stream use :func:`with_clock` and a trigger, and it is
    raised even if all sensors fall silent. The last sign of each sensor, with its pending deadline, is
    kept under ``last``; raised and completed outages go to ``outages``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = (spark.read.schema(LAST_SIGN).parquet(batch_folder(f"{root}/last", batch_id - 1)) if batch_id
                 else spark.createDataFrame([], LAST_SIGN))
        new = batch.where(F.col("id").isNotNull()).select(
            "id", "seq", F.unix_millis("arrival").alias("t"), F.lit(False).alias("raised"))
        signs = known.unionByName(new).cache()
        clock = batch.select(F.unix_millis("arrival").alias("t")).unionByName(known.select("t")).agg(F.max("t")).first()[0]
        passed = F.coalesce(F.col("offline_at") <= F.lit(clock).cast("long"), F.lit(False))
        raised = known.where("raised").select("id", F.col("seq").alias("last_seq"), F.lit(True).alias("_raised"))
        found = silences(signs, after_ms).join(raised, ["id", "last_seq"], "left").withColumn(
            "_raised", F.coalesce("_raised", F.lit(False))).cache()
        (found.where(F.col("back_at").isNotNull() | passed & ~F.col("_raised"))
         .select("id", "last_seq", "offline_at", "back_at")
         .write.mode("overwrite").parquet(batch_folder(f"{root}/outages", batch_id)))
        (found.where(F.col("back_at").isNull())
         .select("id", F.col("last_seq").alias("seq"), F.col("last_t").alias("t"), passed.alias("raised"))
         .write.mode("overwrite").parquet(batch_folder(f"{root}/last", batch_id)))
        found.unpersist()
        signs.unpersist()

    return _start(readings, write, checkpoint, trigger)


PENDING = T.StructType([T.StructField("id", T.StringType()), T.StructField("deadline", T.LongType())])


def timer_stream(readings: DataFrame, root: str, checkpoint: str, after_ms: int = 10_000, trigger: dict | None = None):
    """Fire a timer ``after_ms`` after each valid reading's arrival, once for equal times of a sensor.

    Timers fire as soon as the clock, the latest arrival of any row so far, reaches them; see
    :func:`with_clock` for live streams. Those still pending are kept under ``pending``, so they
    outlast a restart, and fired ones go to ``fired``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(PENDING).parquet(batch_folder(f"{root}/pending", batch_id - 1)) if batch_id
                  else spark.createDataFrame([], PENDING))
        new = valid_readings(batch).select("id", (F.unix_millis("arrival") + after_ms).alias("deadline"))
        clock = batch.agg(F.unix_millis(F.max("arrival"))).first()[0]
        timers = before.unionByName(new).distinct().cache()
        due = F.coalesce(F.col("deadline") <= F.lit(clock).cast("long"), F.lit(False))
        timers.where(due).write.mode("overwrite").parquet(batch_folder(f"{root}/fired", batch_id))
        timers.where(~due).write.mode("overwrite").parquet(batch_folder(f"{root}/pending", batch_id))
        timers.unpersist()

    return _start(readings, write, checkpoint, trigger)


def fired_timers(spark: SparkSession, root: str, at_end: bool = True) -> DataFrame:
    """``(id, deadline)`` in milliseconds of fired timers; ``at_end`` of input the pending ones count too."""
    fired = spark.read.parquet(f"{root}/fired").select("id", "deadline")
    if at_end:
        pending = spark.read.parquet(f"{root}/pending")
        newest = pending.agg(F.max("batch_id")).first()[0]
        fired = fired.unionByName(pending.where(F.col("batch_id") == newest).select("id", "deadline"))
    return fired.distinct()


def outages(spark: SparkSession, root: str, after_ms: int = 10_000) -> DataFrame:
    """All outages at end of input, when pending deadlines pass too: id, last_seq, offline_at, back_at (ms)."""
    stored = latest_per_key(spark, f"{root}/outages", ["id", "last_seq"], ["offline_at", "back_at"])
    last = spark.read.parquet(f"{root}/last")
    newest = last.agg(F.max("batch_id")).first()[0]
    pending = last.where((F.col("batch_id") == newest) & ~F.col("raised")).select(
        "id", F.col("seq").alias("last_seq"), (F.col("t") + after_ms).alias("offline_at"),
        F.lit(None).cast("long").alias("back_at"))
    return stored.unionByName(pending)

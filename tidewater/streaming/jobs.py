"""Restartable streaming jobs.

Every job keeps its source position and state in a checkpoint folder and writes through an
idempotent sink, so it can be stopped and started again at any point: a restart resumes from
the checkpoint and a replayed micro-batch leaves the output unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.eventtime import MAX_BEFORE, with_max_before
from tidewater.operators.windows import tumbling_start
from tidewater.operators.words import word_count
from tidewater.sinks import files
from tidewater.sources.lines import SENSOR, good_rows, parse_lines, rejects
from tidewater.streaming.sinks import batch_folder, latest_per_key, versioned_writer

WORD_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("source", T.StringType()),
                           T.StructField("line", T.StringType())])


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def word_count_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                      schema: T.StructType = WORD_LINES, files_per_batch: int = 1,
                      trigger: dict | None = None):
    """Running word counts of a folder of line files, upserted into ``sink`` per micro-batch.

    Counts and the source position live in ``checkpoint``; ``word_counts`` reads the result.
    """
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    counts = word_count(lines)
    writer = (counts.writeStream.outputMode("update").foreachBatch(versioned_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _run(writer, trigger)


def word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts written by ``word_count_stream``."""
    return latest_per_key(spark, sink, ["word"], ["cnt"])


def archive_readings_stream(spark: SparkSession, source: str, schema: T.StructType, path: str,
                            checkpoint: str, trigger: dict | None = None):
    """Stream readings from files into an hourly text archive ('id,ts,vc' lines per arrival hour)."""
    from tidewater.sinks.kafka import csv_text
    readings = spark.readStream.schema(schema).parquet(source)
    lines = readings.select(csv_text("id", "ts", "vc").alias("line"),
                            files.hour_bucket("arrival").alias("bucket"))
    query = files.archive_stream(lines, path, checkpoint, trigger=trigger or {"availableNow": True})
    query.awaitTermination()
    return query


def line_ingest_stream(spark: SparkSession, source: str, schema: T.StructType, readings_root: str,
                       rejects_root: str, checkpoint: str, files_per_batch: int = 1, trigger: dict | None = None):
    """Parse streamed sensor lines: good rows and rejects each to their own versioned table."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, SENSOR, keep=("line_id", "source")).cache()
        good_rows(parsed, SENSOR).write.mode("overwrite").parquet(batch_folder(readings_root, batch_id))
        rejects(parsed, keep=("line_id", "source")).write.mode("overwrite").parquet(
            batch_folder(rejects_root, batch_id))
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def late_rows_stream(spark: SparkSession, source: str, schema: T.StructType, out_root: str,
                     marks_root: str, checkpoint: str, size: int = 10_000, delay: int = 2_000,
                     lateness: int = 3_000, trigger: dict | None = None):
    """Stream readings and write those whose window closed for good to ``out_root``.

    The watermark a reading meets is the largest event time delivered before it (in ``seq``
    order), across micro-batches. Each batch stores its closing high-water mark under its
    batch id; a batch starts from the marks of earlier batches only, so a restarted or replayed
    batch classifies its rows exactly as the first time.
    """
    readings = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        start = None
        if batch_id:
            marks = s.read.parquet(marks_root).where(F.col("batch_id") < batch_id)
            start = marks.agg(F.max("high")).first()[0]
        valid = batch.where(F.col("id").isNotNull() & F.col("vc").isNotNull()).select(
            "seq", "id", "ts", "vc")
        marked = with_max_before(valid).withColumn(
            MAX_BEFORE, F.greatest(F.col(MAX_BEFORE), F.lit(start).cast("long")))
        late = marked.where(tumbling_start(F.col("ts"), size) + size + delay + lateness
                            <= F.col(MAX_BEFORE))
        late.select("seq", "id", "ts", "vc").write.mode("overwrite").parquet(batch_folder(out_root, batch_id))
        high = valid.agg(F.max("ts")).first()[0]
        if start is not None:
            high = start if high is None else max(high, start)
        s.createDataFrame([(high,)], "high long").write.mode("overwrite").parquet(
            batch_folder(marks_root, batch_id))

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def routes_stream(tagged: DataFrame, path: str, checkpoint: str, name: str = "route",
                  trigger: dict | None = None):
    """Write a stream of routed rows, every route in the same pass, one folder per route."""
    query = (tagged.writeStream.format("parquet").partitionBy(name).option("path", path)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query

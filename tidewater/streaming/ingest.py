"""Restartable ingestion streams: topic records to readings, rule change feed, lines to top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import utf8_text
from tidewater.operators.cdc import decode_envelopes
from tidewater.sources import kafka
from tidewater.sources.lines import SENSOR, good_rows, parse_lines, rejects
from tidewater.streaming.sinks import batch_folder
from tidewater.streaming.stateful import window_topn_stream

KEEP = ("topic", "partition", "offset", "msg_id")


def kafka_sensor_stream(spark: SparkSession, log_path: str, root: str, checkpoint: str,
                        files_per_batch: int = 1, trigger: dict | None = None):
    """Parse topic records and store them all, readings and unparsable records in folders of their own.

    Retried copies are stored too, and ``delivered_readings`` and ``delivered_rejects`` choose among
    them, so the result doesn't depend on the micro-batch in which a copy arrives, and the stream
    keeps no state. Each batch overwrites its own folder on replay.
    """
    records = (kafka.stream_topic_log(spark, log_path, files_per_batch).where(F.col("value").isNotNull())
               .withColumn("msg_id", kafka.message_id("headers")))

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.select(*KEEP, "timestamp", utf8_text(F.col("value")).alias("text"))
        parsed = parse_lines(decoded, SENSOR, line="text", keep=(*KEEP, "timestamp"))
        outcome = F.when(F.col("ok"), "reading").otherwise("reject")
        parsed.withColumn("outcome", outcome).drop("ok").write.mode("overwrite").partitionBy("outcome").parquet(
            batch_folder(root, batch_id))

    query = (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def _delivered(spark: SparkSession, root: str, outcome: str) -> DataFrame:
    return kafka.deliver_once(spark.read.parquet(root).drop("batch_id")).where(F.col("outcome") == outcome)


def delivered_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings stored by ``kafka_sensor_stream``, one per message id."""
    return _delivered(spark, root, "reading").select(*KEEP, "id", "ts", "vc")


def delivered_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The unparsable records stored by ``kafka_sensor_stream``, one per message id, with their text."""
    return _delivered(spark, root, "reject").select(*KEEP, "line")


CHANGE_ENVELOPES = T.StructType([T.StructField("pos", T.LongType()), T.StructField("value", T.StringType())])


def rule_feed_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                     trigger: dict | None = None):
    """Decode the rule table's change feed (snapshot first, then changes) into typed envelopes.

    The file source's checkpoint records which files were read, so a restart resumes after
    the last position read.
    """
    feed = spark.readStream.schema(CHANGE_ENVELOPES).option("maxFilesPerTrigger", 1).parquet(source)
    query = (decode_envelopes(feed).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


SENSOR_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("source", T.StringType()),
                             T.StructField("line", T.StringType())])


def sensor_topn_stream(spark: SparkSession, source: str, out: str, rejects_out: str, checkpoint: str,
                       trigger: dict | None = None):
    """Raw sensor lines to the top 2 levels per sliding window, ranked as windows close.

    Two queries share the line source: one ranks windows (append mode, one row per rank), the
    other sets bad lines aside. Each keeps its own checkpoint.
    """
    lines = spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(source)
    parsed = parse_lines(lines, SENSOR, keep=("line_id", "source"))
    ranked = window_topn_stream(good_rows(parsed, SENSOR).withColumnRenamed("line_id", "seq"))
    t = trigger or {"availableNow": True}
    q1 = (ranked.writeStream.format("parquet").option("path", out)
          .option("checkpointLocation", f"{checkpoint}/topn").trigger(**t).start())
    q2 = (rejects(parsed, keep=("line_id", "source")).writeStream.format("parquet")
          .option("path", rejects_out).option("checkpointLocation", f"{checkpoint}/rejects")
          .trigger(**t).start())
    q1.awaitTermination()
    q2.awaitTermination()
    return q1, q2

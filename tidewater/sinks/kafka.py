"""Topic records from rows, and publishing them with Spark's Kafka sink.

Spark's Kafka sink is at-least-once. Every record carries a deterministic ``msg_id`` header
derived from its source row, so a consumer that reads committed records and drops repeated ids
(``tidewater.sources.kafka.deliver_once``) sees each record once even after retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.transforms import record_text


def _headers(record_id: Column) -> Column:
    return F.array(F.struct(F.lit("msg_id").alias("key"), F.encode(record_id, "UTF-8").alias("value")))


def value_records(df: DataFrame, topic: str, value: Column, record_id: Column) -> DataFrame:
    """Unkeyed records: key null, value the UTF-8 bytes of ``value``."""
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.encode(value, "UTF-8").alias("value"), _headers(record_id).alias("headers"))


def sensor_text(id_col: str = "id", ts: str = "ts", vc: str = "vc") -> Column:
    """The reading's record text ``WaterSensor{id='ID', ts=TS, vc=VC}`` (nulls written null)."""
    return F.concat(F.lit("WaterSensor{id='"), F.coalesce(F.col(id_col), F.lit("null")),
                    F.lit("', ts="), F.coalesce(F.col(ts).cast("string"), F.lit("null")),
                    F.lit(", vc="), F.coalesce(F.col(vc).cast("string"), F.lit("null")), F.lit("}"))


def keyed_records(df: DataFrame, topic: str, key: Column, value: Column, record_id: Column,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed records; rows with a null key are skipped since they cannot be partitioned by key."""
    return df.where(key.isNotNull()).select(
        *keep, F.lit(topic).alias("topic"), F.encode(key, "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"), _headers(record_id).alias("headers"))


def csv_text(*cols: str) -> Column:
    """Fields as ``a,b,c`` text with nulls written null."""
    return record_text(*cols, sep=",")


def publish(records: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Write records with Spark's Kafka sink; a streaming input needs a checkpoint folder."""
    cols = [c for c in ("topic", "key", "value", "headers", "partition") if c in records.columns]
    out = records.select(*cols)
    if records.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    return None

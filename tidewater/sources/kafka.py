"""Topic records: reading from Kafka or from an exported record log, decoding and deduplication.

Records have Kafka's source schema (key, value, topic, partition, offset, timestamp,
timestampType, headers). A live topic is read with Spark's Kafka source; an exported log of the
same records (Parquet) is read with the same schema, in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def kafka_options(bootstrap_servers: str, topic: str, starting: str = "earliest",
                  committed_only: bool = True, starting_timestamp: int | None = None) -> dict:
    """Options for Spark's Kafka source: start position and transactional isolation.

    ``starting`` is ``earliest`` or ``latest``; a ``starting_timestamp`` (epoch ms) overrides it.
    A streaming query's checkpoint then holds the offsets, so restarts neither repeat nor skip.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting, "includeHeaders": "true"}
    if starting_timestamp is not None:
        opts["startingTimestamp"] = str(starting_timestamp)
        opts.pop("startingOffsets")
    if committed_only:
        opts["kafka.isolation.level"] = "read_committed"
    return opts


def read_topic(spark: SparkSession, options: dict, stream: bool = False) -> DataFrame:
    """A live topic through Spark's Kafka source (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    if not stream:
        options = {**options, "endingOffsets": "latest"}
    return reader.format("kafka").options(**options).load()


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """An exported record log of a topic, all records from the earliest offsets."""
    return spark.read.parquet(path)


def stream_topic_log(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The exported record log as a stream: each new file is a new batch of records."""
    schema = spark.read.parquet(path).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def message_id(headers: Column | str = "headers", name: str = "msg_id") -> Column:
    """UTF-8 text of the first header called ``name`` with a non-null value, else null."""
    h = F.col(headers) if isinstance(headers, str) else headers
    found = F.filter(h, lambda x: (x["key"] == name) & x["value"].isNotNull())
    return utf8_text(F.try_element_at(found, F.lit(1))["value"])


def decode_values(records: DataFrame) -> DataFrame:
    """Records with a value as (topic, partition, offset, text); null values are skipped."""
    return records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", utf8_text(F.col("value")).alias("text"))


def deliver_once(records: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One record per message id: the earliest by (timestamp, partition, offset).

    Records without an id are all kept. Retries of an id are few, and the choice is an
    aggregate that combines partially before the shuffle.
    """
    with_id = records.where(F.col(id_col).isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    cols = [c for c in records.columns if c != id_col]
    chosen = (with_id.groupBy(id_col).agg(F.min_by(F.struct(*cols), order).alias("_r"))
              .select(id_col, "_r.*"))
    return chosen.unionByName(records.where(F.col(id_col).isNull()))


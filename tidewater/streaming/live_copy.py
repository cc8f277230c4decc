"""A copy of tables that keep changing: a snapshot read in chunks, reconciled with the change log.

Reading a large table takes long, and it changes meanwhile. So it is read in chunks of its ids, and
each chunk is stored with the place that the log had reached just before the chunk was read. A
change after that place replaces the chunk's row; an earlier one is in the row already and must not
undo it. The order in which chunks and changes are stored doesn't matter, and storing either again
changes nothing, so both can be stopped at any time and started again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators import cdc
from tidewater.streaming.sinks import batch_folder, read_or_empty

ROW = "table string, id string, timestamp timestamp, partition int, offset bigint, type string, data map<string,string>"


def row_id(data: Column) -> Column:
    """The id of a business row: its ``id``, or its ``dic_code`` where it has none."""
    return F.coalesce(F.try_element_at(data, F.lit("id")), F.try_element_at(data, F.lit("dic_code")))


def row_changes(clean: DataFrame) -> DataFrame:
    """Clean changes as (table, id, timestamp, partition, offset, type, data); those of no row are left out."""
    return clean.select(
        F.col("_c.table").alias("table"), row_id(F.col("_c.data")).alias("id"), "timestamp", "partition", "offset",
        F.col("_c.type").alias("type"), F.col("_c.data").alias("data")).where("table IS NOT NULL AND id IS NOT NULL")


def copy_chunks(spark: SparkSession, chunks: Iterable[int], log_end: Callable[[], datetime],
                read: Callable[[int], DataFrame], root: str) -> list[int]:
    """Store the chunks that aren't stored yet, and return their numbers.

    ``log_end`` gives the time of the newest change in the log and is asked before each chunk.
    ``read`` gives the chunk's rows (table, id, data) as they stand when it is called. Every id must
    belong to one chunk only. A chunk counts as stored once it is marked, after its rows are complete.
    """
    marks = read_or_empty(spark, f"{root}/marks", StructType.fromDDL("chunk int"))
    stored = {r.chunk for r in marks.collect()}
    fresh = [chunk for chunk in chunks if chunk not in stored]
    for chunk in fresh:
        place = F.lit(log_end()).cast("timestamp")
        rows = read(chunk).select(
            "table", "id", place.alias("timestamp"), F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"),
            F.lit("snapshot").alias("type"), "data")
        rows.write.mode("overwrite").parquet(f"{root}/chunks/chunk={chunk}")
        spark.range(1).select(F.lit(chunk).alias("chunk")).write.mode("append").parquet(f"{root}/marks")
    return fresh


def change_stream(changes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Store each micro-batch's last change per row; malformed messages go to ``root/malformed``.

    ``changes`` is the log from the first chunk's place on, or from anywhere before it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = cdc.parse_changes(batch.select("partition", "offset", "timestamp", "value")).cache()
        cdc.malformed_changes(parsed).write.mode("overwrite").parquet(batch_folder(f"{root}/malformed", batch_id))
        last = cdc.newest_per_row(row_changes(cdc.clean_changes(parsed)))
        last.write.mode("overwrite").parquet(batch_folder(f"{root}/changes", batch_id))
        parsed.unpersist()

    query = (changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def copied_rows(spark: SparkSession, root: str) -> DataFrame:
    """The copy (table_name, row_id, data) as of the last stored change, once all chunks are stored."""
    schema = StructType.fromDDL(ROW)
    parts = [read_or_empty(spark, f"{root}/{part}", schema).select(*schema.names) for part in ("chunks", "changes")]
    held = cdc.held_rows(cdc.newest_per_row(parts[0].unionByName(parts[1])))
    return held.select(F.col("table").alias("table_name"), F.col("id").alias("row_id"), "data")

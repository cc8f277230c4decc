"""The table of current order lines, maintained from the stream of business changes.

Each micro-batch merges its changes into the last change per source row that the batch before it
left, and writes the order lines anew from them, so a product's later change shows on all its
lines. Everything goes to ``batch_id=<n>`` folders, which a replayed batch writes again unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.operators.orders import ORDER_TABLES, order_lines
from tidewater.streaming.sinks import batch_folder


def order_line_stream(changes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Maintain ``root/lines`` from a stream of changes; malformed ones go to ``root/malformed``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = cdc.parse_changes(batch.select("partition", "offset", "timestamp", "value")).cache()
        cdc.malformed_changes(parsed).write.mode("overwrite").parquet(batch_folder(f"{root}/malformed", batch_id))
        last = cdc.last_row_changes(cdc.clean_changes(parsed).where(F.col("_c.table").isin(ORDER_TABLES)))
        if batch_id:
            last = cdc.newest_per_row(spark.read.parquet(batch_folder(f"{root}/rows", batch_id - 1)).unionByName(last))
        rows = batch_folder(f"{root}/rows", batch_id)
        last.write.mode("overwrite").parquet(rows)
        parsed.unpersist()
        order_lines(cdc.held_rows(spark.read.parquet(rows))).write.mode("overwrite").parquet(
            batch_folder(f"{root}/lines", batch_id))

    query = (changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def current_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The order lines as of the newest micro-batch."""
    newest = spark.read.parquet(f"{root}/rows").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(batch_folder(f"{root}/lines", newest or 0))

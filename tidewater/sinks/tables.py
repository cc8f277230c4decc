"""Declared sink tables that a job appends to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def declare_table(spark: SparkSession, name: str, columns: str, location: str | None = None,
                  fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the given column list; an existing table is kept."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{loc}")


def append_to_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to the table by column position; earlier rows stay."""
    df.write.insertInto(name, overwrite=False)


def append_stream_to_table(df: DataFrame, name: str, checkpoint: str, trigger: dict | None = None):
    """Append a stream to a declared table; the checkpoint makes restarts neither lose nor repeat rows."""
    query = (df.writeStream.option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).toTable(name))
    query.awaitTermination()
    return query

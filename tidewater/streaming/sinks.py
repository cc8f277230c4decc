"""Idempotent micro-batch sinks.

A micro-batch replayed after a failure must not change the result. Each batch is written to
its own ``batch_id=<n>`` folder with overwrite, so a replay rewrites the same folder, and
readers take the latest version of every key across batches.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def versioned_writer(root: str):
    """``foreachBatch`` function writing each batch to ``root/batch_id=<n>`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(root, batch_id))
    return write


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches written by ``versioned_writer``, with their ``batch_id``."""
    return spark.read.parquet(root)


def latest_per_key(spark: SparkSession, root: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value columns of the newest batch that wrote each key."""
    rows = read_batches(spark, root)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, root: str, snapshot_root: str, keys: Sequence[str],
            values: Sequence[str]) -> int:
    """Write the latest value of every key, as of the newest batch, to ``snapshot_root``.

    The snapshot is stored under ``upto=<batch id>``; ``latest_with_snapshot`` reads it plus only
    the batches written after it. Returns the batch id the snapshot covers.
    """
    upto = read_batches(spark, root).agg(F.max("batch_id")).first()[0]
    latest = latest_per_key(spark, root, keys, values)
    latest.write.mode("overwrite").parquet(f"{snapshot_root.rstrip('/')}/upto={upto}")
    return upto


def latest_with_snapshot(spark: SparkSession, root: str, snapshot_root: str, keys: Sequence[str],
                         values: Sequence[str]) -> DataFrame:
    """Latest value per key from the newest snapshot and the batches written after it."""
    snaps = spark.read.parquet(snapshot_root)
    upto = snaps.agg(F.max("upto")).first()[0]
    base = snaps.where(F.col("upto") == upto).select(*keys, *values, F.lit(upto).cast("long").alias("batch_id"))
    newer = read_batches(spark, root).where(F.col("batch_id") > upto).select(*keys, *values, "batch_id")
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return (base.unionByName(newer).groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet files under ``path``, or no rows if it was never written.

    Any other failure to read is raised: taking it for an empty state would lose data.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

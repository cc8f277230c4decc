"""Text folders: one row per LF-terminated line of every file under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` (nested folders included) as ``line``.

    Lines end at LF only, so carriage returns and all other white space stay in the text.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path).withColumnRenamed("value", "line"))


def stream_text_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The same lines as a stream; new files in ``path`` arrive as new micro-batches."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).withColumnRenamed("value", "line")

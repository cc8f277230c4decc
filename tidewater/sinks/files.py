"""Text archives: UTF-8 lines written to one folder per time bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import utc_format


def hour_bucket(ts: Column | str) -> Column:
    """The UTC hour of a TIMESTAMP as ``yyyy-MM-dd HH``."""
    return utc_format(ts, "yyyy-MM-dd HH")


def archive_lines(df: DataFrame, path: str, line: str = "line", bucket: str = "bucket",
                  max_records_per_file: int | None = None) -> None:
    """Append text lines to ``path/bucket=<bucket>/``.

    Every task writes its own rows into the bucket folders it holds (input in arrival order
    touches few hours per task), so an hour is never funnelled through a single task;
    ``max_records_per_file`` bounds file sizes.
    """
    writer = df.select(line, bucket).write.mode("append").partitionBy(bucket)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.option("lineSep", "\n").text(path)


def archive_stream(df: DataFrame, path: str, checkpoint: str, line: str = "line",
                   bucket: str = "bucket", trigger: dict | None = None):
    """Start a streaming archive; the file sink's log makes restarts neither lose nor repeat lines."""
    writer = (df.select(line, bucket).writeStream.format("text").partitionBy(bucket)
              .option("checkpointLocation", checkpoint).option("path", path))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_archive(spark: SparkSession, path: str, bucket: str = "bucket") -> DataFrame:
    """Lines of an archive with the bucket they were filed under."""
    schema = T.StructType([T.StructField("value", T.StringType()),
                           T.StructField(bucket, T.StringType())])
    return (spark.read.schema(schema).option("lineSep", "\n").text(path)
            .select(bucket, F.col("value").alias("line")))

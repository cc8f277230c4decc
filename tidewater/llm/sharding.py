"""Random order over a whole corpus by a two-pass external shuffle, cut into shards.

The first pass scatters records uniformly into buckets that fit a task's memory, by a seeded hash.
The second loads one bucket at a time, shuffles it by Fisher-Yates with a generator seeded by the
bucket, and writes it out. Buckets laid end to end are then one random permutation of all records.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table, work_dir

#: Bytes of text that a bucket holds on average.
BUCKET_BYTES = 16 << 20

#: Bytes that a record counts beside its text.
RECORD_BYTES = 16


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A uniformly random order of ``range(n)``, by swapping each place with one not after it."""
    order = list(range(n))
    swaps = rng.integers(0, np.arange(n, 0, -1)) if n else []
    for last, other in zip(range(n - 1, 0, -1), swaps):
        order[last], order[other] = order[other], order[last]
    return np.array(order, dtype=np.int64)


def _shuffler(seed: int):
    """Shuffle each bucket and give its rows their positions in the whole corpus.

    The columns are the bucket, the number of rows in the buckets before it, and the row itself. Rows of a
    bucket come together and in a fixed order.
    """

    def shuffled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        bucket, ahead = (table.column(i)[0].as_py() for i in (0, 1))
        order = fisher_yates(len(table), np.random.default_rng([seed, bucket]))
        for at in range(0, len(table), 1024):
            rows = table.column(2).take(order[at:at + 1024]).combine_chunks()
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.arange(at, at + len(rows)) + ahead)], ["row", "position"])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            buckets = np.asarray(batch.column(0))
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            for start, end in zip(cuts, cuts[1:]):
                if held and end > start and held[0].column(0)[0].as_py() != buckets[start]:
                    yield from shuffled(held)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from shuffled(held)

    return shuffle


def _stretches(records: DataFrame, docs: DataFrame, shards: int) -> DataFrame:
    """``records`` with ``stretch``, the shard that their place among all stored rows of ``docs`` falls into.

    Files follow each other by the number in their name. The driver holds a row for each file.
    """
    files = sorted(docs.groupBy("_metadata.file_name").count().collect(), key=lambda f: (len(f.file_name), f.file_name))
    starts = np.cumsum([0, *(f["count"] for f in files)]).tolist()
    ahead = docs.sparkSession.createDataFrame([(f.file_name, start) for f, start in zip(files, starts)], "named string, start long")
    place = F.expr(f"((start + at + 1) * {shards} - 1) DIV {max(starts[-1], 1)}")
    return records.join(ahead, F.col("file") == F.col("named")).withColumn("stretch", place)


def shuffle_into_shards(docs: DataFrame, shards: int, *, text: str = "text", doc_id: str = "doc_id", seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES, keep_order: bool = False) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in the shard, gapless from 0.

    Every record gets a random place in one order of the whole corpus, of which each shard is a
    stretch, so the shards' row counts are at most one apart. The same rows, seed and bucket size
    give the same places, however the input is partitioned. Texts are shuffled once.

    With ``keep_order``, ``docs`` has to come straight from Parquet files that were written in training order.
    Each shard is then a stretch of that order, shuffled only inside.

    Records are scattered by id and text, so null ids and null, empty or very long texts are records like
    any other; rows that repeat both an id and its text share a bucket. An empty table gives no rows.
    Columns already called ``shard`` or ``slot`` are replaced; others pass through.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    key = F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.col(text))
    size = F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (bucket_bytes * (shards if keep_order else 1))))
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    if keep_order:
        records = _stretches(docs.select(key.alias("key"), row, F.col("_metadata.file_name").alias("file"),
                                         F.col("_metadata.row_index").alias("at")), docs, shards)
    else:
        records = docs.select(key.alias("key"), row, F.lit(0).alias("stretch"))
    records = records.select((F.col("stretch") * buckets + F.pmod("key", F.lit(buckets))).alias("bucket"), "key", "row")
    counts = records.groupBy(F.col("bucket").alias("of")).count()
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    rows = counts.agg(F.sum("count")).first()[0] or 0
    placed = (records.repartition("bucket").join(ahead, F.col("bucket") == F.col("of")).sortWithinPartitions("bucket", "key")
              .select("bucket", "ahead", "row").mapInArrow(_shuffler(seed), records.select("row").withColumn("position", F.lit(0).cast("long")).schema))
    return placed.withColumn("into", F.expr(f"((position + 1) * {shards} - 1) DIV {max(rows, 1)}")).select(
        "row.*", F.col("into").cast("int").alias("shard"), F.expr(f"position - (into * {rows}) DIV {shards}").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet per shard under ``path``, in files that each have their rows in slot order.

    The rows are written where they are, so a shard has a file from each task that holds a part of it.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order, written as 40 shards of equal row counts; the rows are those of the files."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), 40)
    folder = work_dir(spark, "document-shards")
    write_shards(sharded, folder)
    return spark.read.schema(sharded.schema).parquet(folder).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

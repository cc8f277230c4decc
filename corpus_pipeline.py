"""From raw documents to shuffled training shards, one written stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, languages, mixing, sharding, simhash
from tidewater.session import read_table, work_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is near a known language, with ``lang`` set where it was missing."""
    model = languages.fit_languages(docs.where(~languages.held_out()))
    found = languages.identify(docs, model, result="_language").where("NOT _language.rejected")
    return found.withColumn("lang", F.coalesce("lang", "_language.lang")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts, and drop documents that are mostly benchmark text."""
    return decontamination.remove_contamination(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that training reads, repeats included, by the sources' weight schedules."""
    return mixing.mixed_order(docs, mixing.ranked_schedule(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shards that follow the order in which ``docs`` is stored, each shuffled inside, with every row's slot."""
    return sharding.shuffle_into_shards(docs, 40, keep_order=True)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_copies),
    ("decontamination", remove_benchmarks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again, the last one's by shard."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    name, stage = STAGES[-1]
    shards = stage(spark, docs, sf_dir)
    sharding.write_shards(shards, f"{folder}/{name}")
    return spark.read.schema(shards.schema).parquet(f"{folder}/{name}")

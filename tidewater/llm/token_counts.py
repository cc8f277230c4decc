"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change names what a document was before and what it is now. It adds the new count to one total and
takes the old one from another, so inserts, deletes, recounts and moves between groups need no look
at any other document. Each batch is reduced to one row per group and committed as a folder of its
own; totals are the sum over all folders. Committing a batch again replaces its folder, so a job
that is run again after a failure counts nothing twice.
"""

from __future__ import annotations

import base64
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.sinks import read_or_empty

#: How public byte-level vocabularies of 50,256 ranks split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUP = ("source", "lang", "tokenizer")


def token_counter(ranks_file: str):
    """A function from a text column to its number of tokens, for a file of byte-pair ranks.

    The driver reads the file, so executors need not reach it. A null text has no tokens. Text that
    looks like a special token is ordinary text.
    """
    ranks = Path(ranks_file).read_bytes()
    name = Path(ranks_file).name

    def count(texts: pa.Array) -> pa.Array:
        encoder = _encoder(name, ranks)
        return pa.array([len(encoder.encode_ordinary(x)) if x else 0 for x in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")


_ENCODERS: dict = {}


def _encoder(name: str, ranks: bytes):
    """One encoder for each vocabulary and worker process."""
    if name not in _ENCODERS:
        import tiktoken

        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODERS[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
    return _ENCODERS[name]


def signed_changes(changes: DataFrame) -> DataFrame:
    """One batch as additions to totals: ``(source, lang, tokenizer, documents, tokens)``.

    ``changes`` has the structs ``before`` and ``after``, each with ``source``, ``lang``, ``tokenizer``
    and ``tokens``. An insert has no ``before``, a delete no ``after``, a recount both; a change with
    neither says nothing. Null sources, languages and tokenizers are groups of their own, a null
    count is 0. Every row counts, also repeated ones. Groups that a batch leaves as they were are absent.
    """
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("document")),
                              F.struct(F.lit(1).alias("sign"), F.col("after").alias("document"))))
    signed = changes.select(sides.alias("side")).where("side.document IS NOT NULL").select("side.sign", "side.document.*")
    return _totals(signed.select(*GROUP, F.col("sign").cast("long").alias("documents"),
                                 (F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens")))


def _totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 OR tokens <> 0")


def commit_batch(changes: DataFrame, rollup: str, batch: int) -> None:
    """Add a batch of changes to the rollup kept in the folder ``rollup``.

    The batch is written as ``batch=<number>`` below it and replaces an earlier commit of the same
    number, and nothing else.
    """
    signed_changes(changes).write.mode("overwrite").parquet(f"{rollup.rstrip('/')}/batch={batch}")


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` of every group that has any, over all committed batches; none before the first."""
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    return _totals(read_or_empty(spark, rollup, schema))


def document_image(tokens: Column, tokenizer: Column, source: str = "source", lang: str = "lang") -> Column:
    """What a change says of one side: a document's group and its number of tokens."""
    return F.struct(F.col(source).alias("source"), F.col(lang).alias("lang"), tokenizer.alias("tokenizer"), tokens.alias("tokens"))

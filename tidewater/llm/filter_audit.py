"""What each of several document filters removes, alone and after the others, in every order.

Filters that are applied one after another hide each other: a document counts for the first one that it
fails. So every document is reduced to a mask of all filters that it fails, and the corpus to the number of
documents of each mask. A Gray code then walks through all sets of active filters, one filter switched
on or off at a time. Each mask keeps how many active filters it fails; only masks whose number leaves or
reaches zero change what survives. The survivors of every set are stored, and a step of any order is the
difference of two of them, so no order needs another look at the documents.
"""

from __future__ import annotations

from itertools import permutations
from typing import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table

#: What is counted of every mask: documents, those labelled good and those labelled toxic.
MEASURES = ("n", "good", "toxic")


def text_failures(text: str = "text") -> dict[str, Column]:
    """Conditions under which a text fails a filter, by the filter's letter. Null counts as empty.

    A: fewer than 50 words. B: under 65% distinct words. C: over 5% capitals A-Z. D: a character of
    ``#$%&*|``. Words are runs of characters other than ASCII white space and differ by letter case.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.regexp_count(whole, F.lit("[A-Z]")) * 100 > F.length(whole) * 5,
        "D": whole.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], *, text: str = "text",
                  doc_id: str = "doc_id", part: str = "source") -> DataFrame:
    """``(part, mask, n, good, toxic)``: the documents of every part that fail exactly the filters of a mask.

    Bit ``i`` of the mask is the ``i``-th filter of ``failures``; the bit after them is one more filter,
    which a document fails if its text equals that of a smaller ``doc_id`` anywhere in ``docs``. ``labels``
    has ``doc_id``, ``quality`` and ``toxic``; of several labels of a document any 1 counts.

    A null text is an empty one, and a null part is the part ``""``. A document without an id has no
    labels, and neither repeats another nor is repeated. Rows that repeat id and text are documents of
    their own, none of them smaller. An empty table gives no rows. Texts are compared by 128-bit digests.
    """
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(failures.values())]
    copy = 1 << len(bits)
    digest = F.when(F.col(doc_id).isNotNull(), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))))
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                         digest.alias("digest"), sum(bits, F.lit(0)).alias("mask"))
    known = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    labelled = marked.where("doc_id IS NOT NULL").join(known, F.col("doc_id") == F.col("of"), "left")
    counts = [F.count("*").alias("n"), *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURES[1:]]]
    rows = labelled.groupBy("doc_id", "digest", "part", "mask").agg(*counts)
    # Copies fail the same filters, so of each text only counts go on, and those of its smallest id.
    texts = rows.groupBy("digest", "part", "mask").agg(
        F.struct(*[F.sum(m).alias(m) for m in MEASURES]).alias("all"), F.min("doc_id").alias("doc_id"),
        F.min_by(F.struct(*MEASURES), "doc_id").alias("own"))
    first = F.col("doc_id") == F.min("doc_id").over(Window.partitionBy("digest"))
    split = texts.withColumn("first", first).select("part", F.explode(F.array(
        F.struct("mask", *[F.when(F.col("first"), F.col(f"own.{m}")).otherwise(0).alias(m) for m in MEASURES]),
        F.struct((F.col("mask") + copy).alias("mask"), *[
            (F.col(f"all.{m}") - F.when(F.col("first"), F.col(f"own.{m}")).otherwise(0)).alias(m) for m in MEASURES]),
    )).alias("cell")).select("part", "cell.*")
    unnamed = marked.where("doc_id IS NULL").select("part", "mask", F.lit(1).alias("n"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    return split.unionByName(unnamed).groupBy("part", "mask").agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])


def surviving(masks: np.ndarray) -> np.ndarray:
    """What passes each set of filters, given what fails exactly each set; sets are bit masks, rows their measures."""
    sets = np.arange(len(masks))
    failed = np.zeros(len(masks), dtype=np.int64)
    passing, active, found = masks.sum(0), 0, np.empty_like(masks)
    found[0] = passing
    for step in range(1, len(masks)):
        toggled = step & -step
        active ^= toggled
        touched = sets & toggled > 0
        if active & toggled:
            passing = passing - masks[touched & (failed == 0)].sum(0)
            failed[touched] += 1
        else:
            failed[touched] -= 1
            passing = passing + masks[touched & (failed == 0)].sum(0)
        found[active] = passing
    return found


def audit_orders(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row for every part, order of the filters and step; ``cells`` is what :func:`failure_masks` gives.

    ``kept`` and ``removed`` count documents after and in the step, ``redundant`` those that fail its
    filter but had gone before, ``unique_fails`` those that fail no other, ``good_lost`` and ``toxic_lost``
    the labelled ones removed, and ``shapley`` what the filter removes summed over all orders. The rows of
    a part grow with the factorial of the number of filters. Without cells there are no rows.
    """
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[i] for i in order) for order in orders]
    used = np.array(orders)
    after = np.cumsum(1 << used, axis=1)
    before = after - (1 << used)

    def audit(table: pa.Table) -> pa.Table:
        masks = np.zeros((1 << len(filters), len(MEASURES)), dtype=np.int64)
        masks[np.asarray(table["mask"])] = np.stack([np.asarray(table[m]) for m in MEASURES], axis=1)
        states = surviving(masks)
        lost = states[before] - states[after]
        failing = np.array([masks[np.arange(len(masks)) >> i & 1 == 1, 0].sum() for i in range(len(filters))])
        shapley = np.bincount(used.ravel(), weights=lost[..., 0].ravel()).astype(np.int64)
        columns = {
            "part": pa.array([table["part"][0].as_py()] * used.size), "filter_order": pa.array(np.repeat(names, len(filters)).tolist()),
            "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)), "kept": states[after][..., 0],
            "removed": lost[..., 0], "redundant": failing[used] - lost[..., 0], "unique_fails": masks[1 << used, 0],
            "good_lost": lost[..., 1], "toxic_lost": lost[..., 2], "shapley": shapley[used]}
        return pa.table({k: v if isinstance(v, pa.Array) else pa.array(v.ravel()) for k, v in columns.items()})

    return cells.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
               "good_lost long, toxic_lost long, shapley long")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters act on each source, in all 120 orders of applying them."""
    failures = text_failures()
    cells = failure_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), failures)
    return audit_orders(cells, [*failures, "E"])

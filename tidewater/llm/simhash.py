"""Near-duplicate documents by SimHash, with Golay-code keys to find fingerprints a few bits apart.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. The binary Golay code is perfect:
every 23-bit word lies within 3 bits of exactly one of its 4096 codewords, so a segment can be
named by the index of its codeword, and the words one bit around it by one to six indices. Two
segments at most one bit apart share such an index: if they differ, one has even parity and
gives all indices around it, the other has odd parity and gives its own.

Fingerprints that differ in at most 3 bits spread these over the segments in one of two ways:

* a segment is equal and another differs in at most one bit: the key is the equal segment and the
  other's index;
* each segment differs in exactly one bit: the key is the indices of the first two and the half
  of the third that is equal.

Keys have 33 to 35 bits. Rows with equal keys are compared bit by bit, so the links are exact.
"""

from __future__ import annotations

from itertools import permutations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.session import checkpoint_root, read_table

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011

#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))

#: Most bits in which linked fingerprints may differ: what the segment keys guarantee to find.
MAX_DISTANCE = 3

#: Fingerprints with one key that a task compares at once. More of them are cut into blocks, and
#: every pair of blocks is a group of its own.
MAX_RUN = 1 << 16


def _remainders() -> np.ndarray:
    """Remainder modulo the generator of every value of the upper 12 bits of a word."""
    words = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


_REMAINDER = _remainders()


def _error_patterns() -> np.ndarray:
    """The one word of up to 3 bits that has each of the 2048 remainders."""
    bits = [0, *(1 << i for i in range(23))]
    words = np.unique([a | b | c for a in bits for b in bits for c in bits])
    patterns = np.zeros(1 << 11, dtype=np.int64)
    patterns[_REMAINDER[words >> 11] ^ (words & 0x7FF)] = words
    return patterns


_ERROR = _error_patterns()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index of the Golay codeword within 3 bits of each 23-bit word."""
    return (words ^ _ERROR[_REMAINDER[words >> 11] ^ (words & 0x7FF)]) >> 11


def near_indices(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, index)`` pairs: a word's own index and, for even parity, those one bit around it."""
    flips = np.array([0, *(1 << i for i in range(width))], dtype=np.int64)
    found = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    new = np.ones(found.shape, dtype=bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    odd = np.bitwise_count(words) & 1 == 1
    new[odd] = False
    rows, at = np.nonzero(new)
    odd_rows = np.flatnonzero(odd)
    return np.concatenate([rows, odd_rows]), np.concatenate([found[rows, at], codeword_index(words[odd_rows])])


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs such that fingerprints within 3 bits share at least one key."""
    bits = prints.view(np.uint64)
    parts = [(bits >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64) for start, width in SEGMENTS]
    near = [near_indices(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
    rows, keys = [], []
    for kind, (same, other) in enumerate(permutations(range(3), 2)):
        row, index = near[other]
        rows.append(row)
        keys.append(kind << 40 | parts[same][row] << 12 | index)
    (row_a, index_a), (row_b, index_b) = near[0], near[1]
    order = np.argsort(row_b, kind="stable")
    row_b, index_b = row_b[order], index_b[order]
    first = np.searchsorted(row_b, np.arange(len(prints) + 1))
    count = np.diff(first)[row_a]
    a = np.repeat(np.arange(len(row_a)), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[row_a[a]]
    row, both = row_a[a], index_a[a] << 12 | index_b[b]
    for kind, half in enumerate((parts[2] & 0x1FF, parts[2] >> 9), 6):
        rows.append(row)
        keys.append(kind << 40 | both << 9 | half[row])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the XXH64 values of a text's word shingles; A-Z count as a-z.

    A text with fewer words than a shingle has one shingle, all its words; without any word the
    fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[shingle - 1:] or [len(joined)]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 4096):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + 4096], ends[at:at + 4096])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(x.as_py(), shingle) for x in texts.cast(pa.binary())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return F.arrow_udf(prints, "long")


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.asarray(batch.column(0))
        for at in range(0, len(prints), 8192):
            part = prints[at:at + 8192]
            rows, keys = golay_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "print"])


def _close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _link_run(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance``: a spanning forest, not every pair."""
    rest, a, b = np.unique(prints), [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _close(rest, at, distance)
            if near.any():
                found, rest = rest[near], rest[~near]
                a.append(np.full(len(found), at))
                b.append(found)
                queue.extend(found)
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _linker(distance: int, max_run: int):
    """Links among the rows of each key, which come in order; runs over ``max_run`` pass through."""

    def emit(a: np.ndarray, b: np.ndarray, key: int | None = None) -> pa.RecordBatch:
        nulls = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a), pa.array(b) if key is None else nulls,
             nulls if key is None else pa.array(np.full(len(a), key))], ["a", "b", "key"])

    def complete(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Runs of 2 to 16 rows are compared at once by lag, longer ones each on its own."""
        if not len(keys):
            return
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        size = np.diff(np.r_[first, len(keys)])
        small = np.repeat(size <= 16, size)
        for lag in range(1, min(16, int(size.max()))):
            near = (small[lag:] & (keys[lag:] == keys[:-lag])
                    & _close(prints[lag:], prints[:-lag], distance) & (prints[lag:] != prints[:-lag]))
            if near.any():
                yield emit(prints[:-lag][near], prints[lag:][near])
        for at, n in zip(first[size > 16], size[size > 16]):
            yield emit(*_link_run(prints[at:at + n], distance))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.empty(0, dtype=np.int64)
        passing = None
        for batch in batches:
            keys = np.concatenate([keys, np.asarray(batch.column(0))])
            prints = np.concatenate([prints, np.asarray(batch.column(1))])
            if not len(keys):
                continue
            if passing is not None:
                n = int(np.searchsorted(keys, passing, side="right"))
                yield emit(prints[:n], prints[:n], passing)
                keys, prints = keys[n:], prints[n:]
                if not len(keys):
                    continue
                passing = None
            last = int(np.searchsorted(keys, keys[-1]))
            yield from complete(keys[:last], prints[:last])
            keys, prints = keys[last:], prints[last:]
            if len(keys) > max_run:
                passing = int(keys[0])
                yield emit(prints, prints, passing)
                keys = prints = keys[:0]
        yield from complete(keys, prints)

    return link


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, max_run: int = MAX_RUN) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one long column. Chains of links reach exactly the fingerprints that chains
    of close pairs reach; not every close pair is listed. An empty input gives no links.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    checkpoint_root(prints.sparkSession)
    link = _linker(distance, max_run)
    keyed = prints.distinct().mapInArrow(_keyed, "key long, print long")

    def linked(rows: DataFrame) -> DataFrame:
        return (rows.repartition("key").sortWithinPartitions("key")
                .mapInArrow(link, "a long, b long, key long").distinct().checkpoint())

    found = linked(keyed)
    large = found.where("key is not null")
    links = found.where("key is null").select("a", "b")
    while not large.isEmpty():
        blocks = large.groupBy("key").agg(F.ceil(F.count("*") * 2.0 / max_run).alias("n"))
        number = F.pmod(F.xxhash64("a"), F.col("n"))
        numbered = large.select("key", "a").join(blocks, "key").withColumn("own", number)
        pairs = numbered.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        found = linked(pairs.select(
            F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
            F.col("a").alias("print")))
        large = found.where("key is not null")
        links = links.unionByName(found.where("key is null").select("a", "b"))
    return links


def near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, print, component_id)`` of every row of ``docs``.

    Documents are linked when the fingerprints of their whole texts differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that chains of links reach, the
    row's own included. A null text counts as empty, and all texts without a word are linked.
    Rows with a null id take part and get their component's smallest id, which is null only if no
    member has one. Repeated rows give repeated result rows; an empty table gives none.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"), _fingerprints(shingle)(text).alias("print")).checkpoint()
    groups = connected_components(link_fingerprints(prints.select("print"), distance))
    least = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    of = least.join(groups, least["print"] == groups["node"], "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component"))
    named = of.join(of.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    return prints.join(named.select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each group of near duplicates.

    Different texts with one id are documents of their own. Of rows that repeat both one stays. Rows without
    an id can't stand for a group and always stay.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    prints = rows.where("id IS NOT NULL").select("id", "digest", _fingerprints(shingle)("text").alias("print")).checkpoint()
    groups = connected_components(link_fingerprints(prints.select("print"), distance))
    least = prints.groupBy("print").agg(F.min(F.struct("id", "digest")).alias("first"))
    kept = least.join(groups, F.col("print") == F.col("node"), "left").groupBy(F.coalesce("component", "print").alias("group")).agg(
        F.min("first").alias("first")).select("first.*")
    rows = rows.drop("text")
    named = rows.join(kept, ["id", "digest"], "left_semi")
    repeated = prints.groupBy("id", "digest").count().where("count > 1")
    once = named.join(repeated, ["id", "digest"], "left_anti")
    several = named.join(repeated, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"])
    return once.unionByName(several).select("row.*").unionByName(docs.where(F.col(doc_id).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

"""Approximate nearest neighbours with a forest of hash prefixes.

A tree gives each vector a string of 32 bits, one for each side of a random plane, and keeps the
strings sorted, so vectors that share a prefix lie together and a binary search finds them. A query
descends in every tree to the longest prefix it shares with any vector, then ascends in all trees
at once, bit by bit, until the vectors under its prefixes are enough candidates. Their distances are
exact.

Rows are indexed where they lie, in blocks that fit a task. The queries are a stated set; they
go to all blocks, so many at a time, and what is found for them is stored before the next ones are
collected.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, read_table

#: Bits of a hash string.
BITS = 32

#: Vectors in one forest; a task builds one after another.
BLOCK_ROWS = 8192

#: Queries that are sent to the tasks at once: bounds what a pass broadcasts.
QUERY_ROWS = 20_000


class PrefixForest:
    """Sorted hash strings of one block of vectors in several trees."""

    def __init__(self, vectors: np.ndarray, planes: np.ndarray):
        self.vectors = vectors
        hashes = hash_strings(vectors, planes)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def candidates(self, hashes: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, given by its hash in every tree, the rows under its prefixes.

        The prefix length is the longest, equal in all trees, at which at least ``enough`` entries
        are found; with fewer vectors than that, all rows.
        """
        trees, n = hashes.shape
        low = np.zeros((BITS + 1, trees, n), dtype=np.int64)
        high = np.full((BITS + 1, trees, n), self.sorted.shape[1], dtype=np.int64)
        for length in range(1, BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree in range(trees):
                low[length, tree] = np.searchsorted(self.sorted[tree], hashes[tree] & ~rest)
                high[length, tree] = np.searchsorted(self.sorted[tree], hashes[tree] | rest, side="right")
        found = (high - low).sum(1) >= enough
        lengths = BITS - found[::-1].argmax(0)
        lengths[~found.any(0)] = 0
        seen = np.zeros(len(self.vectors), dtype=bool)
        for query, length in enumerate(lengths):
            seen[:] = False
            for tree in range(trees):
                seen[self.order[tree, low[length, tree, query]:high[length, tree, query]]] = True
            yield np.flatnonzero(seen)


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Bit strings as integers, first bit highest: one row for each tree."""
    sides = np.einsum("nd,tdb->tnb", vectors, planes, optimize=True) > 0
    return (sides * (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))).sum(2, dtype=np.uint64)


def _usable(vectors: DataFrame, vector: str, vec_id: str) -> DataFrame:
    values = F.col(vector).cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector")).where(F.col("vec_id").isNotNull() & good)


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(-1, dims)


def _by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, ids and matrix of the vectors of each length."""
    lengths = pc.list_value_length(batch.column(1))
    for dims in pc.unique(lengths).to_pylist():
        part = batch.filter(pc.equal(lengths, dims))
        yield dims, np.asarray(part.column(0)), _matrix(part.column(1), dims)


def _searcher(wanted: pa.Table, trees: int, seed: int, k: int, share: float, block_rows: int):
    """Search the vectors of each length for the queries of that length."""
    kinds = {dims: (ids, queries) for dims, ids, queries in _by_length(wanted)}

    def best(found_ids: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = np.lexsort((found_ids, far))[:k]
        return found_ids[top], far[top]

    def searched(ids: np.ndarray, queries: np.ndarray):
        planes = np.random.default_rng(seed).standard_normal((trees, queries.shape[1], BITS))
        hashes = hash_strings(queries, planes)
        near = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

        def visit(held: list[tuple[np.ndarray, np.ndarray]]) -> None:
            block_ids, block = (np.concatenate(x) for x in zip(*held))
            forest = PrefixForest(block, planes)
            for at in range(0, len(ids), 512):
                for i, rows in enumerate(forest.candidates(hashes[:, at:at + 512], int(np.ceil(share * len(block) * len(planes)))), at):
                    rows = rows[block_ids[rows] != ids[i]]
                    far = np.sqrt(((block[rows] - queries[i]) ** 2).sum(1))
                    if len(far) > k:
                        kept = far <= np.partition(far, k - 1)[k - 1]
                        rows, far = rows[kept], far[kept]
                    near[i] = best(np.concatenate([near[i][0], block_ids[rows]]), np.concatenate([near[i][1], far]))

        return near, visit

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {dims: searched(*kind) for dims, kind in kinds.items()}
        held = {dims: [] for dims in kinds}
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                for dims, ids, block in _by_length(batch.slice(at, block_rows)):
                    if dims not in kinds:
                        continue
                    if held[dims] and sum(len(x) for x, _ in held[dims]) + len(ids) > block_rows:
                        found[dims][1](held[dims])
                        held[dims] = []
                    held[dims].append((ids, block))
        for dims, (near, visit) in found.items():
            if held[dims]:
                visit(held[dims])
            for number, (query, (ids, far)) in enumerate(zip(kinds[dims][0], near)):
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), dims << 32 | number)), pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(far)],
                        ["query", "query_id", "vec_id", "score"])

    return search


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, *, vector: str = "embedding", vec_id: str = "vec_id",
                       trees: int = 12, share: float = 0.07, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every query, from rank 1.

    ``score`` is the Euclidean distance in double precision; equal distances come by smaller id.
    Rows with the query's own id are not candidates. Every tree gives ``share`` of a block's
    rows on average, so candidates, and with them recall, keep their share as the table grows.

    Vectors that are null, all zero, or hold a null or a value that isn't finite take no part, nor
    do rows without an id. A query is compared with vectors of its own length only. Repeated ids are
    rows of their own, so two queries with one id get their neighbours each. Without queries or vectors there are no rows.
    """
    queries, rows = _usable(queries, vector, vec_id), _usable(vectors, vector, vec_id)
    passes = max(1, -(-queries.count() // QUERY_ROWS))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    checkpoint_root(rows.sparkSession)
    found = None
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        near = rows.mapInArrow(_searcher(part, trees, seed, k, share, block_rows), "query long, query_id long, vec_id long, score double")
        near = near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").checkpoint()
        found = near if found is None else found.unionByName(near)
    return found


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, 10)

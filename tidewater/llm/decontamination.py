"""Removal of benchmark passages from training text with a generalised suffix automaton.

All benchmark items are put into one automaton over words, whose states stand for every run of
words that occurs in some item. A document is streamed through it once: after each word the state
and the length of the longest match that ends there are known, so every occurrence of a window of
``window`` consecutive item words is found in time linear in the document, whatever the number of
items.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import checkpoint_root, read_table

#: Bytes outside a word become a space and A-Z become a-z; digits, a-z and non-ASCII bytes stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_WORD = re.compile(rb"[^ ]+")

#: Words of benchmark text that one automaton holds. It takes about 300 bytes a word in each
#: Python worker; a larger benchmark is scanned for in several passes.
MAX_AUTOMATON_WORDS = 300_000

_SCAN = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("starts", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("clean", T.StringType()),
])


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text: runs of digits, letters and non-ASCII characters."""
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of word sequences that knows which items own each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self._mark(items)

    def _new(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """The state for the strings of ``q`` that are at most one word longer than ``p``."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        state = self._new(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p >= 0:
            self.link[state] = self._split(p, word, self.next[p][word])
        return state

    def _mark(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """Give each window's state its items, and each state the states to report when it is met."""
        self.owners: dict[int, set[str | None]] = {}
        for item_id, item in items:
            state = 0
            for i, word in enumerate(item, 1):
                state = self.next[state][word]
                if i >= self.window or i == len(item):
                    at = state
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    self.owners.setdefault(at, set()).add(item_id)
        self.report: list[tuple[tuple[int, int], ...]] = [()] * len(self.link)
        self.least = [1 << 60] * len(self.link)  # shortest match at which a state has something to report
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = ()
            if s in self.owners:
                own = ((min(self.length[s], self.window), s),)
            self.report[s] = own + self.report[self.link[s]]
            if self.report[s]:
                self.least[s] = self.report[s][-1][0]

    def scan(self, text: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Word ranges ``[start, end)`` covered by windows, merged and in order, and the items met."""
        follow, link, length, least = self.next, self.link, self.length, self.least
        ranges: list[list[int]] = []
        met: set[int] = set()
        state = matched = 0
        for i, word in enumerate(text):
            to = follow[state].get(word)
            if to is None:
                while state:
                    state = link[state]
                    to = follow[state].get(word)
                    if to is not None:
                        matched = length[state]
                        break
                else:
                    matched = 0
                    continue
            state = to
            matched += 1
            if matched >= least[state]:
                size = 0
                for n, at in self.report[state]:
                    if n <= matched:
                        met.add(at)
                        size = max(size, n)
                start, end = i + 1 - size, i + 1
                while ranges and start <= ranges[-1][1]:
                    start = min(start, ranges.pop()[0])
                ranges.append([start, end])
        return ranges, {x for at in met for x in self.owners[at]}


def merged(ranges: list[list[int]]) -> list[list[int]]:
    """The same positions as disjoint ranges in order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_words(text: bytes, ranges: list[list[int]]) -> str:
    """``text`` less the characters from the first to the last word of each range."""
    places = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def _scanner(automaton: ItemAutomaton):
    def scan(texts: pa.Array, starts: pa.Array, ends: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for text, a, b, ids in zip(texts.cast(pa.binary()), starts, ends, items):
            text = text.as_py() or b""
            found = words(text)
            ranges, met = automaton.scan(found)
            if a.is_valid and len(a):
                ranges = merged(ranges + [list(x) for x in zip(a.as_py(), b.as_py())])
            met = {x for x in met if x is not None} | set(ids.as_py() or ())
            out.append({"n_words": len(found), "n_hit": sum(e - s for s, e in ranges),
                        "starts": [s for s, _ in ranges], "ends": [e for _, e in ranges],
                        "items": sorted(met), "clean": without_words(text, ranges) if ranges else None})
        ints = pa.list_(pa.int32())
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("starts", ints),
                                        ("ends", ints), ("items", pa.list_(pa.string())), ("clean", pa.string())]))

    return F.arrow_udf(scan, _SCAN)


def _blocks(items: DataFrame, text: str, item_id: str, max_words: int):
    """The items as lists of at most ``max_words`` words each (one longer item is a list alone)."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        item = words((row[1] or "").encode())
        if item and block and size + len(item) > max_words:
            yield block
            block, size = [], 0
        if item:
            block.append((row[0], item))
            size += len(item)
    yield block


def find_contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", item_text: str = "text",
                       item_id: str = "item_id", window: int = 10, scan: str = "contamination",
                       max_words: int = MAX_AUTOMATON_WORDS) -> DataFrame:
    """Add a struct column ``scan`` that tells which words of each text occur in benchmark items.

    A word is hit when it lies in an occurrence of ``window`` consecutive words of one item; an
    item with fewer words, but not none, counts as one window. The struct holds ``n_words``,
    ``n_hit``, the hit ranges of word numbers (``starts``, ``ends``), the sorted ids of the
    ``items`` whose windows occur, and ``clean``: the text without the hit ranges, or null where
    nothing was hit.

    A null or empty text has no words. Items without an id are searched for but not listed;
    repeated items count once. Without items nothing is hit. An existing column called ``scan``
    is replaced; all other columns pass through, whatever their names. Items stream through the
    driver in blocks of ``max_words``, and each block is one pass over the documents.
    """
    nothing = [F.lit(None).cast("array<int>"), F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")]
    first = True
    for block in _blocks(items, item_text, item_id, max_words):
        if not first:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()  # one automaton at a time in a worker's memory
            nothing = [F.col(scan)[x] for x in ("starts", "ends", "items")]
        docs = docs.withColumn(scan, _scanner(ItemAutomaton(block, window))(F.col(text), *nothing))
        first = False
    return docs


def remove_contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", max_coverage: float = 0.5,
                         length: str | None = "n_chars", **options) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Hit spans are cut out of the text. A document with more than ``max_coverage`` of its words
    hit is mostly benchmark material and goes as a whole. ``length``, where it is a column, gets
    the new number of characters of changed texts. Documents without a hit, null texts included,
    stay as they are. ``options`` are those of ``find_contamination``.
    """
    columns = docs.columns
    found = find_contamination(docs, items, text=text, scan="_contamination", **options)
    clean = F.col("_contamination.clean")
    kept = found.where(F.col("_contamination.n_hit") <= F.col("_contamination.n_words") * max_coverage)
    changed = {text: F.coalesce(clean, F.col(text))}
    if length in columns:
        kind = dict(docs.dtypes)[length]
        changed[length] = F.when(clean.isNull(), F.col(length)).otherwise(F.length(clean)).cast(kind)
    return kept.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in columns])


def _ids_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(ids), ","), 256)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, in windows of 10 words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), window=10, scan="scan")
    return found.select(
        "doc_id", "scan.n_words", "scan.n_hit", F.size("scan.items").cast("long").alias("n_items"),
        _ids_digest(F.col("scan.items")).alias("items_sha256"), (F.col("scan.n_hit") > 0).alias("contaminated"))

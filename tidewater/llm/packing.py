"""Packing of tokenised documents into sequences of one length, with as little padding as possible.

Only lengths matter for packing, so all planning is done on their histogram. Patterns are the ways to fill a
sequence exactly with up to three pieces. How often each is used is fitted to the histogram by non-negative
least squares, rounded and cut to the pieces there are. What is left is packed from the longest length
to the shortest, always into the fullest sequences that still have room. The plan gives every piece its place by
its number among those of its length.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, read_table

#: Token id that ends every document.
END = 0

#: Unicode's white space characters, as a part of a character class.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Letters of Latin scripts, as a part of a character class.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"

#: Stretches of text that byte-level vocabularies never merge across: a whole word of Latin letters, other
#: characters up to the next white space, each with the space before it, or white space.
STRETCH = re.compile(rf" ?[{LATIN}]++(?![^\W\d_])| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")

WORD = re.compile(f" ?[{LATIN}]+")

#: The character that byte-level vocabularies write for each byte: itself if it can be seen, else the next one from 256 on.
SEEN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
WRITTEN = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - set(SEEN)))}

#: Stretches whose ids a worker remembers at most twice over.
REMEMBERED = 400_000


class _Stretches(dict):
    """Token ids, 4 bytes each, of stretches met before; those not met for long are forgotten."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if text.isascii():  # then only a space is written differently, as a letter
            written = text.replace(" ", chr(WRITTEN[0x20]))
            whole = written.isalpha()
        else:
            written = text.encode().decode("latin-1").translate(WRITTEN)
            whole = WORD.fullmatch(text)
        if whole:  # no need to split it
            return b"".join([x.id.to_bytes(4, "little") for x in self.model.tokenize(written)])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, stretch: str) -> bytes:
        ids = self.earlier.get(stretch) or self.encode(stretch)
        if len(stretch) < 64:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[stretch] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self.__getitem__, STRETCH.findall(text)))


@lru_cache(maxsize=1)
def _stretches(vocabulary: str) -> _Stretches:
    """One memory for each worker process, kept from task to task."""
    return _Stretches(vocabulary)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the token ids of every document, cut where it exceeds ``size``.

    ``tokenizer`` is a file of a byte-level vocabulary that the driver reads. Each document ends with the id
    0. A longer one gives pieces of ``size`` ids, but for the first, which is shorter if it doesn't divide
    evenly. ``ids`` holds 4 bytes for each id, lowest first. Null and empty texts have one id, the end.
    Repeated rows and null ids are documents like others; an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([END], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _stretches(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, pieces, starts, ids = [], [], [], []
                for row, value in enumerate(part.column(1)):
                    whole = known.ids(value.as_py() or "") + end
                    n = len(whole) // 4
                    first = (n - 1) % size + 1
                    for piece, start in enumerate([0, *range(first, n, size)]):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        ids.append(whole[4 * start:4 * (start + size if piece else first)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    read = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to reach ``size`` with up to three of the lengths, longest first; 0 stands for none."""
    present = np.zeros(size + 1, dtype=bool)
    present[lengths] = present[0] = True
    values, found = np.flatnonzero(present), []
    for a in values[values * 3 >= size]:
        b = values[(values <= a) & (values <= size - a) & (2 * values >= size - a)]
        b = b[present[size - a - b]]
        found.append(np.stack([np.full(len(b), a), b, size - a - b], axis=1))
    return np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 1000) -> np.ndarray:
    """Counts, none negative, with which the patterns come closest to the histogram in the sense of least squares.

    A length counts by its size, as a long piece without a partner wastes most room. This is coordinate
    descent: each pattern's best change is known from the lengths it holds. In every step the
    patterns with the largest changes move, of those that share a length only the first, so they don't
    disturb each other. It ends when no pattern gains half a piece.
    """
    a, b, c = (np.ascontiguousarray(column) for column in patterns.T)
    weight = np.arange(len(histogram)) / len(histogram)
    norm = weight[a] + weight[b] + weight[c] + 2 * weight[a] * (a == b) + 2 * weight[b] * (b == c) + 2 * weight[a] * (a == c)
    counts, rest = np.zeros(len(patterns)), histogram.astype(float)
    rest[0] = 0
    for _ in range(steps if len(patterns) else 0):
        pull = rest * weight
        change = np.maximum((pull[a] + pull[b] + pull[c]) / norm, -counts)
        most = np.abs(change).max()
        if most < 0.5:
            break
        large = np.flatnonzero(np.abs(change) > most / 2)
        taken: set[int] = set()
        for at in large[np.argsort(-np.abs(change[large]), kind="stable")[:4 * len(rest)]].tolist():
            lengths = {int(a[at]), int(b[at]), int(c[at])} - {0}
            if taken.isdisjoint(lengths):
                taken |= lengths
                counts[at] += change[at]
                for length in (a[at], b[at], c[at]):
                    rest[length] -= change[at]
        rest[0] = 0
    return counts


def plan_sequences(histogram: np.ndarray, size: int) -> np.ndarray:
    """Where the pieces of each length go: rows of ``(length, number, sequence, together, offset)``.

    Pieces of a length are numbered from 0. Those from ``number`` on, up to the length's next row, go to
    ``sequence`` and those after it, ``together`` of them side by side in each, from ``offset`` on.
    ``histogram[i]`` is the number of pieces of length ``i``, up to ``size``.
    """
    left, used, slots, sequences = histogram.copy(), np.zeros(size + 1, dtype=np.int64), [], 0

    def place(length: int, pieces: int, sequence: int, together: int, offset: int) -> None:
        slots.append((length, used[length], sequence, together, offset))
        used[length] += pieces
        left[length] -= pieces

    patterns = full_patterns(np.flatnonzero(histogram), size)
    counts = np.rint(fit_counts(patterns, histogram)).astype(np.int64)
    for at in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
        lengths = [int(x) for x in patterns[at] if x]
        times = min(int(counts[at]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if times > 0:
            for offset, length in zip(np.cumsum([0, *lengths]), lengths):
                place(length, times, sequences, 1, int(offset))
            sequences += times

    room: dict[int, list[tuple[int, int]]] = {}  # by free places: first sequence and number of them
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            free = min((x for x in room if x >= length), default=size)
            if free in room:
                first, n = room[free].pop()
                if not room[free]:
                    del room[free]
            else:
                first, n = sequences, -(-int(left[length]) // (size // length))
                sequences += n
            together = min(free // length, int(left[length]))
            full = min(n, int(left[length]) // together)
            place(length, full * together, first, together, size - free)
            for begin, count, space in ((first, full, free - together * length), (first + full, n - full, free)):
                if count and space:
                    room.setdefault(space, []).append((begin, count))
    return np.array(slots, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``size`` tokens.

    ``pieces`` has a column ``length`` of 1 to ``size``; all other columns pass through, but for those called
    like the new ones. The pieces of a sequence lie side by side from 0 on. The input is written to the
    checkpoint folder first, as places depend on how it is partitioned. No rows give none.
    """
    checkpoint_root(pieces.sparkSession)
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    stored = pieces.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("length").cast("long").alias("length"),
                           F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at")).checkpoint()
    counted = stored.groupBy("length", "task").count()
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, n in counted.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n
    slots = plan_sequences(histogram, size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    keys = slots[:, 0] << 42 | slots[:, 1]

    @F.arrow_udf("long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = np.asarray(length), np.asarray(number)
        _, first, sequence, together, offset = slots[np.searchsorted(keys, length << 42 | number, side="right") - 1].T
        row, beside = np.divmod(number - first, together)
        return pa.array((sequence + row) * size + offset + beside * length)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counted.select(F.col("length").alias("of"), F.col("task").alias("by"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ahead"))
    number = F.col("ahead") + F.row_number().over(Window.partitionBy("length", "task").orderBy("at")) - 1
    placed = stored.join(ahead, (F.col("length") == F.col("of")) & (F.col("task") == F.col("by"))).select(
        "row", "length", number.alias("number")).withColumn("place", place("length", "number"))
    return placed.select("row.*", F.expr(f"place DIV {size}").alias("sequence_id"), (F.col("place") % size).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each sequence, from pieces that still have their ``ids``."""
    return packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, CAST('' AS BINARY), (all, part) -> concat(all, part.ids))").alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens.

    Without a ``tokenizer`` file, the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` is used.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), file, 2048)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)

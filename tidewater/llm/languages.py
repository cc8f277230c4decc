"""Language identification by the nearest centroid of byte n-gram vectors.

A text is the TF-IDF vector of its lower-case byte n-grams, hashed to a fixed number of places and
scaled to length one. Each language has several centroids, found by clustering vectors of its
texts, since one language's texts fall into kinds. A text gets the language of the centroid with
the largest cosine; one that is far from every centroid is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, read_table

_LETTER = re.compile(r"[^\W\d_]")

#: Hashed places of a vector.
PLACES = 1 << 14

#: Texts of each language that are clustered, as an expected number. Document frequencies and all
#: other counts use every labelled text.
CLUSTERED_TEXTS = 600

#: Distinct n-grams from which a text is judged by the full rejection limit.
FULL_PLACES = 200

#: Most languages whose counts are sent to every task; with more, texts and counts are shuffled to each other.
BROADCAST_LANGUAGES = 10_000

#: Label of texts that have no letter.
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; the pattern also finds number signs such as a raised 2."""
    found = _LETTER.search(text)
    return bool(found) and (found[0].isalpha() or any(map(str.isalpha, text)))


#: ASCII bytes other than letters become spaces: digits and punctuation belong to no language.
_LETTERS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts by hashed place of the byte trigrams of the text's lower-case words.

    Words are joined by single spaces, with one before the first and after the last.
    """
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), dtype=np.uint8).astype(np.uint32)
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA6B)) ^ (data[2:] * np.uint32(0xC2B2AE35))
    return np.bincount((mixed ^ mixed >> np.uint32(15)) % np.uint32(PLACES), minlength=PLACES)


def _scaled(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one."""
    return _scaled(np.stack([np.log1p(ngram_counts(x), dtype=np.float32) for x in texts]) * idf)


def clustered(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors by spherical k-means, started far from each other."""
    centers = _scaled(rows.mean(0, keepdims=True))
    while len(centers) < min(k, len(rows)):
        centers = np.vstack([centers, rows[(rows @ centers.T).max(1).argmin()]])
    for _ in range(steps):
        nearest = (rows @ centers.T).argmax(1)
        centers = _scaled(np.stack([rows[nearest == i].mean(0) for i in np.unique(nearest)]))
    return centers


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages; ``idf`` weighs the places.

    ``reject_below`` is the least cosine of a text with ``FULL_PLACES`` distinct n-grams or more.
    Shorter texts can't come as close to a centroid, and the limit falls with the square root of
    their number.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    reject_below: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine of the nearest centroid, and whether even that is too far.

        Texts without a letter are ``und``, with cosine 0, and rejected.
        """
        names, scores, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        real = [i for i, x in enumerate(texts) if x and has_letter(x)]
        for at in range(0, len(real) if self.languages else 0, 64):
            part = real[at:at + 64]
            rows = vectors([texts[i] for i in part], self.idf)
            near = rows @ self.centroids.T
            scores[part] = near.max(1).clip(0, 1)
            limit = self.reject_below * np.sqrt((np.count_nonzero(rows, axis=1) / FULL_PLACES).clip(0, 1))
            rejected[part] = scores[part] < limit
            for i, best in zip(part, near.argmax(1)):
                names[i] = self.languages[best]
        return names, scores, rejected


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(PLACES, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            total += ngram_counts(text.as_py()) > 0
            n += 1
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, places]), pa.array(np.r_[n, total[places]])], ["place", "n"])


def fit_languages(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  centroids: int = 4, clustered_texts: int = CLUSTERED_TEXTS, reject_below: float = 0.1) -> LanguageModel:
    """Learn a model from the rows of ``labelled`` that have a language and a text with letters.

    Two passes: document frequencies over every such row, then about ``clustered_texts`` rows of
    each language, picked by a hash of ``key``, are clustered in one task per language. ``key``
    only picks rows; it never becomes a feature. Without any usable row the model knows no language
    and every text is undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.select("text").mapInArrow(_frequencies, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    frequency = np.zeros(PLACES)
    seen = dict(map(tuple, counts))
    n = seen.pop(-1, 0)
    for place, count in seen.items():
        frequency[place] = count
    idf = (np.log((1 + n) / (1 + frequency)) + 1).astype(np.float32)

    checkpoint_root(rows.sparkSession)
    sizes = rows.groupBy("lang").count().checkpoint()
    if sizes.count() <= BROADCAST_LANGUAGES:
        sizes = F.broadcast(sizes)
    share = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) * F.col("count") < clustered_texts * 1_000_000
    picked = rows.join(sizes, "lang").where(share).select("lang", "text")

    def cluster(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        found = clustered(vectors(group.column("text").to_pylist(), idf), centroids)
        return pa.table({"lang": [key[0].as_py()] * len(found), "centroid": pa.array(found.astype(np.float32).tolist(), pa.list_(pa.float32()))})

    found = picked.groupBy("lang").applyInArrow(cluster, "lang string, centroid array<float>").toArrow()
    centers = np.array(found.column("centroid").to_pylist(), dtype=np.float32).reshape(-1, PLACES)
    return LanguageModel(idf, centers, tuple(found.column("lang").to_pylist()), reject_below)


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", result: str = "language") -> DataFrame:
    """Add a struct column ``result``: ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null or empty text, or one without letters, is ``und`` with score 0. ``rejected`` is true for
    those and for texts whose nearest centroid has a cosine under the model's limit. An existing
    column called ``result`` is replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, rejected = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)],
                                          ["lang", "score", "rejected"])

    return docs.withColumn(result, F.arrow_udf(predict, "lang string, score double, rejected boolean")(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from, by CRC32 of the id's digits."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model, result="found")
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.rejected")

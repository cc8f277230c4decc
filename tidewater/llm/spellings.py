"""Grouping of spelling variants: words one letter apart, led to the more frequent form.

All words at an edit distance of one are found by pivotal grams. A word's bigrams are ordered from rare to
frequent, and the first three are its prefix. Any three bigrams hold two that don't overlap; of these pairs
dynamic programming chooses the rarest as the word's pivots. One edit can spoil only one of the two, so of two near
words, the pivots of one meet the prefix of the other. As one edit moves what follows it by one letter at
most, and only if the lengths differ, pivots are joined on bigram, length and position together. What
meets is compared inside the join, first by the letters held and then letter by letter.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: Letters of which words consist. There are 8,100 pairs of them in lower case.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def lower_ascii(word: str | Column) -> Column:
    """The word with a-z for A-Z; accented letters stay as they are."""
    word = F.col(word) if isinstance(word, str) else word
    return F.when(word.rlike("[A-Z]"), F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(word)


def text_words(docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters, A-Z as a-z. Null and empty texts have none."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("word")).select(
        "doc_id", lower_ascii("word").alias("word"))


def word_counts(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)`` for words of enough letters that occur often enough; ``words`` has a row for each occurrence."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def pivots(prefix: Sequence[tuple[int, int]], count: int = 2) -> list[int]:
    """Positions of the ``count`` bigrams that don't overlap and are rarest together.

    ``prefix`` lists ``(position, frequency)``. ``best[k]`` holds the rarest choices of ``k`` among the
    bigrams so far, by where they end; each further one extends a choice that ends two letters before.
    """
    best: list[list[tuple[int, list[int]]]] = [[(0, [])]] + [[] for _ in range(count)]
    for at, frequency in sorted(prefix):
        for k in range(count, 0, -1):
            before = [x for x in best[k - 1] if not x[1] or x[1][-1] <= at - 2]
            if before:
                cost, chosen = min(before)
                best[k].append((cost + frequency, [*chosen, at]))
    return min(best[count])[1]


def _postings(frequency: dict[str, int]):
    """The prefix bigrams of every word with their positions, which of them are pivots, and the word's odd letters.

    ``letters`` has a bit for each letter that the word holds an odd number of times.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, places, chosen, letters = [], [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                order = sorted((frequency[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
                last = order[2][:2]  # a bigram that occurs again is in the prefix each time
                prefix = [x for x in order if x[:2] <= last]
                own = pivots([(at, n) for n, _, at in prefix])
                odd = 0
                for letter in word:
                    odd ^= 1 << ord(letter) % 63
                for _, gram, at in prefix:
                    rows.append(row)
                    grams.append(gram)
                    places.append(at)
                    chosen.append(at in own)
                    letters.append(odd)
            part = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(grams, pa.string()), pa.array(places, pa.int32()), pa.array(chosen, pa.bool_()),
                                              pa.array(letters, pa.int64())], ["word", "n", "gram", "at", "pivot", "letters"])

    return post


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all words that one inserted, deleted or replaced letter separates.

    ``words`` has distinct words of at least four letters and their ``n``. Each pair comes in both
    directions. The table of bigram frequencies that every task gets has a row for each pair of letters.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    frequency = dict(map(tuple, grams.groupBy("gram").count().collect()))
    posted = words.select("word", "n").mapInArrow(_postings(frequency), "word string, n long, gram string, at int, pivot boolean, letters long")
    posted = posted.withColumn("length", F.length("word"))
    # A shared bigram stands at the same place, or next to it on the side on which a longer word has its extra letter.
    meets = F.explode(F.expr("""array(struct(length, at), struct(length + 1 AS length, at), struct(length + 1 AS length, at + 1 AS at),
                                      struct(length - 1 AS length, at), struct(length - 1 AS length, at - 1 AS at))""")).alias("of")
    others = posted.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"), "gram", meets).select(
        "other", "other_n", "other_letters", "gram", "of.*")
    few = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2  # one edit changes two letters at most
    found = posted.where("pivot").join(others, ["gram", "length", "at"]).where(
        few & (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    return found.unionByName(found.selectExpr("other AS word", "other_n AS n", "word AS other", "n AS other_n")).distinct()


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words``, which has ``word`` and ``n``.

    ``n_near`` counts the near words. ``form`` is the most frequent of them, of equal ones the first in code
    point order, if it is at least ``ratio`` times as frequent as the word; else it is null. ``root`` is
    where following the forms ends, the word itself if it has none. An empty table gives no rows. A null
    word or one of under four letters has no near words.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = near_words(words.where("length(word) >= 4")).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form"))).alias("best"))
    known = near.select(F.col("word").alias("of"), "n_near", F.when(-F.col("best.minus") >= F.col("n") * ratio, F.struct(
        "best.form", (-F.col("best.minus")).alias("form_n"))).alias("form")).checkpoint()
    # Every step doubles how far the roots reach; frequencies rise along the forms, so there are no circles.
    roots = known.where("form IS NOT NULL").select("of", F.col("form.form").alias("root"))
    while True:
        further = roots.select(F.col("of").alias("via"), F.col("root").alias("next"))
        stepped = roots.join(further, F.col("root") == F.col("via"), "left").select(
            "of", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("of", "root")
        if stepped.where("moved").isEmpty():
            break
    return (words.join(known, F.col("word") == F.col("of"), "left").drop("of").join(roots, F.col("word") == F.col("of"), "left")
            .select("word", "form.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    "form.form_n"))

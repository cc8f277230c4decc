"""Word counts over lines of text, with Java ``split(" ")`` tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import tokens, utf16_length
from tidewater.operators.scan import Agg, auto_bucket, running


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct word over all lines (partial counts combine before the shuffle)."""
    return (lines.select(F.explode(tokens(F.col(line))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("cnt")))


def word_positions(lines: DataFrame, line_id: str = "line_id", line: str = "line",
                   keep_empty: bool = False) -> DataFrame:
    """One row per token: line id, 0-based position and word.

    With ``keep_empty`` a line without tokens keeps one row with null position and word, as a
    left lateral join does.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return lines.select(line_id, explode(tokens(F.col(line))).alias("pos", "word"))


def running_word_count(lines: DataFrame, line_id: str = "line_id", line: str = "line",
                       target_rows: int | None = None) -> DataFrame:
    """At every word occurrence, how often that word has occurred so far (line id, then position).

    Word frequencies are heavily skewed, so the count runs on the bucketed scan keyed by word
    with buckets over line ids.
    """
    words = word_positions(lines, line_id, line)
    out = running(words, keys=["word"], order=[line_id, "pos"],
                  bucket=auto_bucket(lines, line_id, target_rows),
                  aggs=[Agg("cnt", F.lit(1), "count")])
    return out.select(line_id, F.col("pos").cast("int").alias("pos"), "word", "cnt")


def split_words_lateral(lines: DataFrame, line_id: str = "line_id", line: str = "line") -> DataFrame:
    """Each line joined laterally to its (pos, word, word_len) tokens; token-less lines kept once."""
    return (word_positions(lines, line_id, line, keep_empty=True)
            .select(line_id, F.col("pos").cast("int").alias("pos"), "word",
                    utf16_length(F.col("word")).alias("word_len")))

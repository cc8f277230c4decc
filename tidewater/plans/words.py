"""Word counts over free text lines (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.sql import register_functions
from tidewater.operators import words
from tidewater.session import read_table

#: Tokens in SQL: trailing spaces dropped, then split at every single space.
_TOKENS = ("CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(line, ' '), ' ') END")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated, case-sensitive word over all lines."""
    return words.word_count(read_table(spark, data_dir, "word_lines"))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({_TOKENS}) AS word FROM word_lines) GROUP BY word
"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every word occurrence, how often the word has occurred so far."""
    return words.running_word_count(read_table(spark, data_dir, "word_lines").select("line_id", "line"))


RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word
           FROM (SELECT line_id, {_TOKENS} AS toks FROM word_lines))
SELECT line_id, CAST(pos AS INT) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM t
"""


def split_words_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined laterally to their words, from the SQL function ``words_of``; token-less lines kept."""
    register_functions(spark)
    read_table(spark, data_dir, "word_lines").select("line_id", "line").createOrReplaceTempView(
        "text_lines")
    return spark.sql("SELECT line_id, w.pos, w.word, w.word_len "
                     "FROM (SELECT line_id, words_of(line) AS words FROM text_lines) "
                     "LATERAL VIEW OUTER inline(words) w AS pos, word, word_len")


SPLIT_WORDS_LATERAL_SQL = f"""
WITH t AS (SELECT line_id, toks FROM (SELECT line_id, {_TOKENS} AS toks FROM word_lines)),
x AS (SELECT line_id, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS word FROM t)
SELECT line_id, CAST(pos AS INT) AS pos, word,
       CAST(length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INT) AS word_len
FROM x
UNION ALL SELECT line_id, NULL, NULL, NULL FROM t WHERE len(toks) = 0
"""

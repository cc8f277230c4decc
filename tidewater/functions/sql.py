"""Functions registered on a session for use in SQL.

The table function and ``utf16_length`` are SQL functions (``CREATE TEMPORARY FUNCTION ...
RETURN``), so they expand into built-in expressions and stay inside the JVM. ``java_hash`` is
an Arrow-batched NumPy function: the pure-SQL form (``java_hash_expr``) folds over code units
with interpreted lambdas and measured about four times slower. The weighted-average
aggregate, which SQL cannot define, is a vectorized pandas aggregate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import java_hash

JAVA_HASH_EXPR_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION java_hash_expr(s STRING) RETURNS INT
RETURN CASE WHEN s IS NULL THEN NULL ELSE CAST(
  (aggregate(transform(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '([0-9A-F]{4})', 1),
                       u -> CAST(conv(u, 16, 10) AS BIGINT)),
             CAST(0 AS BIGINT), (h, c) -> pmod(h * 31 + c, 4294967296))
   + 2147483648) % 4294967296 - 2147483648 AS INT) END
"""

UTF16_LENGTH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT
RETURN CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT)
"""

SPLIT_WORDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_words(line STRING)
RETURNS TABLE (pos INT, word STRING, word_len INT)
RETURN SELECT pos, col AS word, utf16_length(col) AS word_len
FROM (SELECT posexplode(CASE WHEN line <> '' AND rtrim(line) = '' THEN array()
                             ELSE split(rtrim(line), ' ', -1) END))
"""

WORDS_OF_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION words_of(line STRING)
RETURNS ARRAY<STRUCT<pos: INT, word: STRING, word_len: INT>>
RETURN transform(CASE WHEN line <> '' AND rtrim(line) = '' THEN array() ELSE split(rtrim(line), ' ', -1) END,
                 (word, pos) -> struct(pos, word, CAST(octet_length(encode(word, 'UTF-16BE')) / 2 AS INT) AS word_len))
"""


@F.pandas_udf(T.DoubleType())
def weighted_avg(score: pd.Series, weight: pd.Series) -> float:
    """``sum(score * weight) / sum(weight)`` over rows with both set; null for no rows or zero weight."""
    ok = score.notna() & weight.notna()
    s = score[ok].astype("int64").to_numpy()
    w = weight[ok].astype("int64").to_numpy()
    total = int(w.sum()) if len(w) else 0
    if total == 0:
        return np.nan
    return float(int((s * w).sum())) / total


def register_functions(spark: SparkSession) -> None:
    """Register ``java_hash`` (vectorized), ``java_hash_expr`` (pure SQL), ``utf16_length``,
    ``split_words``, ``words_of`` and ``weighted_avg`` for SQL.

    ``split_words`` is a table function. Spark joins its rows back to a table's by their text, so for many lines
    select ``words_of(line)`` and use ``LATERAL VIEW inline`` on it, which gives the same words without a join.
    """
    spark.sql(UTF16_LENGTH_SQL)
    spark.sql(JAVA_HASH_EXPR_SQL)
    spark.udf.register("java_hash", java_hash)
    spark.sql(SPLIT_WORDS_SQL)
    spark.sql(WORDS_OF_SQL)
    spark.udf.register("weighted_avg", weighted_avg)

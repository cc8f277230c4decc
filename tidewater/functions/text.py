"""Text expressions that follow Java string semantics where results must match Java programs.

All of these are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def tokens(line) -> Column:
    """Words of a line as Java's ``line.split(" ")`` gives them.

    Trailing U+0020 spaces are dropped first, then the text is cut at every single space, so
    consecutive spaces give empty words. An all-space line gives no word and the empty line gives
    one empty word. Tabs and other white space stay inside words.
    """
    line = _c(line)
    trimmed = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None))
            .when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def utf16_length(s) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()``: an emoji counts 2."""
    return (F.octet_length(F.encode(_c(s), "UTF-16BE")) / 2).cast("int")


def java_string_hash(s) -> Column:
    """Java's ``String.hashCode()``: ``h = 31 * h + c`` over UTF-16 code units, 32-bit signed.

    The code units come from the UTF-16BE bytes (four hex digits each); the fold keeps ``h``
    in [0, 2^32) and the final value is mapped to the signed range.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_c(s), "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    codes = F.transform(units, lambda u: F.conv(u, 16, 10).cast("long"))
    h = F.aggregate(codes, F.lit(0).cast("long"),
                    lambda acc, c: F.pmod(acc * 31 + c, F.lit(4294967296)))
    signed = F.when(h >= 2147483648, h - 4294967296).otherwise(h).cast("int")
    return F.when(_c(s).isNull(), F.lit(None).cast("int")).otherwise(signed)


_MASK32 = np.uint64(0xFFFFFFFF)


def java_hash_values(values: pd.Series) -> pd.Series:
    """Java ``String.hashCode()`` of a batch of strings, vectorized with NumPy.

    All UTF-16 code units of the batch form one array; each unit is weighted by 31 to the
    power of its distance from the end of its string and the weights are summed per string.
    Sums wrap modulo 2^64, which keeps them exact modulo 2^32.
    """
    enc = [None if v is None else v.encode("utf-16-be") for v in values]
    lens = np.fromiter((0 if e is None else len(e) // 2 for e in enc), dtype=np.int64, count=len(enc))
    out = np.zeros(len(enc), dtype=np.uint64)
    total = int(lens.sum())
    if total:
        units = np.frombuffer(b"".join(e for e in enc if e), dtype=">u2").astype(np.uint64)
        powers = np.ones(int(lens.max()), dtype=np.uint64)
        for i in range(1, len(powers)):
            powers[i] = (powers[i - 1] * np.uint64(31)) & _MASK32
        ends = np.cumsum(lens)
        owner = np.repeat(np.arange(len(enc)), lens)
        from_end = ends[owner] - 1 - np.arange(total, dtype=np.int64)
        terms = (units * powers[from_end]) & _MASK32
        filled = lens > 0
        out[filled] = np.add.reduceat(terms, (ends - lens)[filled]) & _MASK32
    signed = out.astype(np.int64)
    signed = np.where(signed >= 2**31, signed - 2**32, signed).astype(np.int32)
    return pd.Series(signed).astype("Int32").where(pd.Series([e is not None for e in enc]), pd.NA)


java_hash = F.pandas_udf(java_hash_values, T.IntegerType())
java_hash.__doc__ = "Java string hash as an Arrow-batched function (faster than the expression form)."


def split_fields(line) -> Column:
    """Comma-separated fields as Java's ``line.split(",")``: trailing empty fields are dropped."""
    return F.split(F.regexp_replace(_c(line), r",+\z", ""), ",", -1)


#: ``\z`` is the very end of the text; ``$`` would also match before a final line break.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_long(text) -> Column:
    """A BIGINT from text that is an optional sign and ASCII digits only, else null.

    Spark's cast trims white space and accepts other forms, so the text is checked first;
    values out of range give null through ``try_cast``.
    """
    text = _c(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text) -> Column:
    """An INT from text that is an optional sign and ASCII digits only, else null."""
    text = _c(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def utf8_text(binary) -> Column:
    """Bytes decoded as UTF-8; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(_c(binary).cast("string"))

"""Property tests: column functions against Python models on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.text import split_fields, strict_int, strict_long, tokens

TEXT = st.text(alphabet=st.sampled_from([" ", "a", "B", "\t", ",", "1", "-", "+", "é", "😀", "0"]),
               max_size=12)


def java_split_space(line):
    """Java's line.split(" "): trailing empty tokens dropped; an all-space line gives none."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_split_comma(line):
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts if parts != [""] or line == "" else [""]


def strict(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_and_fields_match_java_models(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, l string")
    rows = df.select("i", "l", tokens("l").alias("t"), split_fields("l").alias("f"),
                     strict_long("l").alias("n"), strict_int("l").alias("m")).collect()
    for r in rows:
        assert r.t == java_split_space(r.l), r.l
        assert r.f == java_split_comma(r.l), r.l
        assert r.n == strict(r.l, 64) and r.m == strict(r.l, 32), r.l

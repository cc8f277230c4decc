"""Comma-separated sensor, employee and department lines to typed rows.

Fields follow Java's ``line.split(",")`` (trailing empty fields dropped) and numbers must be an
optional sign and ASCII digits that fit the target type; nothing is trimmed. Bad lines either
stop the job or are kept aside with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_fields, strict_int, strict_long

#: Field layouts: name and parser of each leading field.
SENSOR = (("id", None), ("ts", strict_long), ("vc", strict_int))
EMPLOYEE = (("empno", strict_int), ("ename", None), ("deptno", strict_int), ("ts", strict_long))
DEPARTMENT = (("deptno", strict_int), ("dname", None), ("ts", strict_long))


def parse_lines(lines: DataFrame, layout=SENSOR, line: str = "line", mode: str = "reject",
                keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every line with ``ok``, the typed fields (null when bad) and ``line`` (kept only when bad).

    ``mode="fail"`` raises on the first bad line instead, failing the job.
    """
    fields = lines.select(*keep, F.col(line).alias("_line"), split_fields(F.col(line)).alias("_f"))
    ok = F.size("_f") >= len(layout)
    typed = {}
    for i, (name, parse) in enumerate(layout):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        typed[name] = raw if parse is None else parse(raw)
        if parse is not None:
            ok = ok & typed[name].isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    if mode == "fail":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad line: "), F.col("_line"))))
    elif mode != "reject":
        raise ValueError(f"unknown mode {mode!r}")
    with_ok = fields.withColumn("ok", ok)
    return with_ok.select(*keep, "ok", *[F.when(F.col("ok"), c).alias(n) for n, c in typed.items()],
                          F.when(~F.col("ok"), F.col("_line")).alias("line"))


def good_rows(parsed: DataFrame, layout=SENSOR, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The typed rows of good lines."""
    return parsed.where("ok").select(*keep, *[n for n, _ in layout])


def rejects(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The bad lines with their text."""
    return parsed.where(~F.col("ok")).select(*keep, "line")

"""Time expressions: epoch milliseconds and wall-clock text in UTC whatever the session zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts) -> Column:
    """A TIMESTAMP as epoch milliseconds (BIGINT)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


#: Where each part of a format stands in ``yyyy-MM-dd HH:mm:ss``.
_PARTS = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}


def utc_format(ts, fmt: str) -> Column:
    """Format a TIMESTAMP as UTC wall-clock text, for formats of yyyy, MM, dd, HH, mm, ss and SSS.

    The instant is counted from 1970 on a clock without a zone, so the session's time zone and its
    clock changes have no part in it.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.floor(F.unix_micros(ts) / 1_000_000)).cast("decimal(18,6)")
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    parts = {part: F.substring(text, *place) for part, place in _PARTS.items()}
    parts["SSS"] = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    pieces = re.findall("|".join(parts) + r"|[^yMdHmsS]+", fmt)
    return F.concat(*[parts.get(piece, F.lit(piece)) for piece in pieces])

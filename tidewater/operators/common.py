"""Small building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings that carry both a sensor id and a level; the rest cannot be keyed or summed."""
    return readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull())


def floor_to(col: Column, size: int) -> Column:
    """``col`` rounded down to a multiple of ``size`` (also for negative values), in integers."""
    c = col.cast("long")
    return c - F.pmod(c, F.lit(size).cast("long"))

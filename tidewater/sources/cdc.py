"""The rule table's change feed: a snapshot read over JDBC followed by its change log.

The snapshot rows become ``op = r`` envelopes numbered before the first change position, so
the combined feed has the same shape as a change log that starts with a snapshot. A restart
reads the change log past the last position it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.cdc import RULE_FIELDS


def snapshot_envelopes(snapshot: DataFrame, ts_ms: int, first_pos: int = 1) -> DataFrame:
    """Rule table rows as snapshot envelopes ``(pos, value)`` with ``op`` r.

    The rule table is configuration (one row per source table), so numbering its rows with
    one ordered window is cheap; positions follow ``source_table``.
    """
    after = F.struct(*[F.col(c).cast("string").alias(c) for c in RULE_FIELDS])
    envelope = F.to_json(F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"),
                                  F.lit("r").alias("op"), F.lit(ts_ms).alias("ts_ms")))
    pos = F.row_number().over(Window.orderBy("source_table")) + F.lit(first_pos - 1)
    return snapshot.select(pos.cast("long").alias("pos"), envelope.alias("value"))


def snapshot_then_changes(snapshot: DataFrame, changes: DataFrame, ts_ms: int) -> DataFrame:
    """One feed: the snapshot envelopes, then the changes positioned after them."""
    envelopes = snapshot_envelopes(snapshot, ts_ms)
    offset = envelopes.agg(F.max("pos")).first()[0] or 0
    return envelopes.unionByName(changes.select((F.col("pos") + F.lit(offset)).alias("pos"), "value"))

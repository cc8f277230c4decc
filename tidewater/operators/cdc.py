"""Change feeds: clean business changes, decode routing rules, route and upsert dimensions.

The rule feed is a change log of a routing-rule table (snapshot rows first, then inserts,
updates and deletes); the business feed is a topic of row changes. Rules route business
changes to dimension tables; each dimension row ends as its latest image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import parse_change

RULE_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]
RULE = T.StructType([T.StructField(f, T.StringType()) for f in RULE_FIELDS])
ENVELOPE = T.StructType([
    T.StructField("before", RULE), T.StructField("after", RULE),
    T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
])
BOOTSTRAP_MARKERS = ["bootstrap-start", "bootstrap-complete"]


def parse_changes(changes: DataFrame, value: str = "value") -> DataFrame:
    """Business change messages with a strict parse: ok, table, type and data (text map)."""
    return changes.withColumn("_c", parse_change(F.col(value)))


def clean_changes(parsed: DataFrame) -> DataFrame:
    """Messages that are strict JSON objects and not bootstrap start/complete markers.

    Objects without a type, or with a null type, are kept; malformed messages are dropped
    without failing the job.
    """
    not_marker = F.coalesce(~F.col("_c.type").isin(BOOTSTRAP_MARKERS), F.lit(True))
    return parsed.where(F.col("_c.ok") & not_marker)


def malformed_changes(parsed: DataFrame) -> DataFrame:
    """Messages that are not strict JSON objects, set aside for inspection."""
    return parsed.where(~F.col("_c.ok")).drop("_c")


def decode_envelopes(config: DataFrame) -> DataFrame:
    """Rule-change envelopes as (pos, op, ts_ms, snapshot, before, after)."""
    env = F.from_json(F.col("value"), ENVELOPE)
    return config.select("pos", env.alias("e")).select(
        "pos", "e.op", "e.ts_ms", F.coalesce(F.col("e.op") == "r", F.lit(False)).alias("snapshot"),
        "e.before", "e.after")


def decode_rules(config: DataFrame) -> DataFrame:
    """Each envelope's rule image: ``before`` for deletes, ``after`` otherwise, with ``op``."""
    env = decode_envelopes(config)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return env.select("pos", "op", image.alias("rule")).select(
        "pos", "op", *[F.col(f"rule.{f}").alias(f) for f in RULE_FIELDS])


def table_actions(config: DataFrame, namespace: str = "dim") -> DataFrame:
    """Rule changes as ordered table actions (pos, step, action, table_name, families).

    Snapshot and insert create the rule's table; delete drops it; any other change drops and
    then recreates the new image's table, so a rename leaves the old table in place. Families
    are the comma-separated ``sink_family`` items, empty ones removed.
    """
    rules = decode_rules(config)
    name = F.concat(F.lit(namespace + ":"), F.col("sink_table"))
    families = F.filter(F.split(F.col("sink_family"), ","), lambda x: x != "")
    create = F.struct(F.lit("create").alias("action"), families.alias("families"))
    drop = F.struct(F.lit("drop").alias("action"),
                    F.lit(None).cast("array<string>").alias("families"))
    steps = (F.when(F.col("op").isin("r", "c"), F.array(create))
             .when(F.col("op") == "d", F.array(drop))
             .otherwise(F.array(drop, create)))
    return (rules.select("pos", name.alias("table_name"), F.posexplode(steps).alias("step", "a"))
            .select("pos", F.col("step").cast("int").alias("step"), "a.action", "table_name",
                    "a.families"))


def final_rules(config: DataFrame) -> DataFrame:
    """The rule per source table after applying the whole rule feed in ``pos`` order.

    Snapshot, insert and update set the after image for its source table (an update first
    removes the before image's source table); a delete removes the before image's.
    """
    env = decode_envelopes(config)
    remove = F.struct(F.lit(0).alias("step"), F.col("before.source_table").alias("source_table"),
                      F.lit(None).cast(RULE).alias("rule"))
    put = F.struct(F.lit(1).alias("step"), F.col("after.source_table").alias("source_table"),
                   F.col("after").alias("rule"))
    events = (F.when(F.col("op") == "d", F.array(remove))
              .when(F.col("op") == "u", F.array(remove, put))
              .otherwise(F.array(put)))
    ev = env.select("pos", F.explode(events).alias("e")).select(
        "pos", "e.step", "e.source_table", "e.rule").where(F.col("source_table").isNotNull())
    last = ev.groupBy("source_table").agg(F.max(F.struct("pos", "step", "rule")).alias("_l"))
    return last.where(F.col("_l.rule").isNotNull()).select("_l.rule.*")


def route_changes(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Business changes whose table has a rule, with the target table, row key and rule columns.

    The rule table has one row per source table, so the planner can broadcast it.
    ``data`` keeps only the rule's columns present in the change.
    """
    joined = clean.join(rules, F.col("_c.table") == F.col("source_table"), "inner")
    cols = F.split(F.col("sink_columns"), ",")
    data = F.map_filter(F.col("_c.data"), lambda k, v: F.array_contains(cols, k))
    return joined.select(
        "partition", "offset", "timestamp", "sink_table", F.col("_c.type").alias("type"),
        F.try_element_at(F.col("_c.data"), F.col("sink_row_key")).alias("row_key"),
        data.alias("data"), "sink_family")


def current_rows(clean: DataFrame, **fields) -> DataFrame:
    """The rows that the source tables hold now: (table, id, data), by each row's last change.

    The last change of a (table, id) by (timestamp, partition, offset) decides: a delete leaves no
    row, any other type a row equal to its data. Changes without an id in their data are skipped.
    ``fields`` are further columns to take from the deciding change.
    """
    return held_rows(last_row_changes(clean, **fields))


def last_row_changes(clean: DataFrame, **fields) -> DataFrame:
    """The last change of every (table, id), deletes included, so that later changes can be merged."""
    changes = clean.select(
        F.col("_c.table").alias("table"), F.try_element_at("_c.data", F.lit("id")).alias("id"),
        "timestamp", "partition", "offset", F.col("_c.type").alias("type"), F.col("_c.data").alias("data"),
        *[column.alias(name) for name, column in fields.items()])
    return newest_per_row(changes.where(F.col("table").isNotNull() & F.col("id").isNotNull()))


def newest_per_row(changes: DataFrame) -> DataFrame:
    """One change per (table, id): the last by (timestamp, partition, offset)."""
    rest = [c for c in changes.columns if c not in ("table", "id")]
    last = F.max_by(F.struct(*rest), F.struct("timestamp", "partition", "offset")).alias("_l")
    return changes.groupBy("table", "id").agg(last).select("table", "id", "_l.*")


def held_rows(last: DataFrame) -> DataFrame:
    """The rows left by their last changes: all but the deleted ones."""
    return last.where(~F.coalesce(F.col("type") == "delete", F.lit(False))).drop(
        "timestamp", "partition", "offset", "type")


LATEST_FIELDS = ["timestamp", "partition", "offset", "type", "data", "sink_family"]


def latest_changes(routed: DataFrame) -> DataFrame:
    """Per (sink_table, row_key) the last change by (timestamp, partition, offset), with its fields.

    The result can be merged with newer changes by applying ``latest_changes`` to the union.
    """
    return (routed.where(F.col("row_key").isNotNull())
            .groupBy("sink_table", "row_key")
            .agg(F.max_by(F.struct(*LATEST_FIELDS), F.struct("timestamp", "partition", "offset")).alias("_l"))
            .select("sink_table", "row_key", "_l.*"))


def image_history(routed: DataFrame) -> DataFrame:
    """Every image each dimension row held, with the interval it was current.

    Per (sink_table, row_key), changes in (timestamp, partition, offset) order; an image is
    current from its change's timestamp until the next change's (null while current). A delete
    ends the row: it appears with ``deleted`` true and no data. A message delivered twice (same
    partition and offset) counts once. Groups are one row key's changes.
    """
    order = Window.partitionBy("sink_table", "row_key").orderBy("timestamp", "partition", "offset")
    rows = routed.where(F.col("row_key").isNotNull()).dropDuplicates(["partition", "offset"])
    deleted = F.coalesce(F.col("type") == "delete", F.lit(False))
    return rows.select(
        "sink_table", "row_key", F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(order).alias("valid_to"), "partition", "offset",
        deleted.alias("deleted"), F.when(~deleted, F.col("data")).alias("data"))


def images_from_latest(latest: DataFrame) -> DataFrame:
    """Dimension cells from the last change per row key (deletes leave no row)."""
    family = F.try_element_at(F.filter(F.split(F.col("sink_family"), ","), lambda x: x != ""), F.lit(1))
    live = latest.where(~F.coalesce(F.col("type") == "delete", F.lit(False)))
    return (live.select("sink_table", "row_key", family.alias("family"),
                        F.explode(F.col("data")).alias("qualifier", "value"))
            .where(F.col("value").isNotNull()))


def latest_images(routed: DataFrame) -> DataFrame:
    """Dimension cells: per (sink_table, row_key) the last change by (timestamp, partition, offset).

    A delete leaves no row; any other change makes the row equal its data, one cell per
    non-null column in the first non-empty family of the rule.
    """
    return images_from_latest(latest_changes(routed))


CELL = ["sink_table", "row_key", "family", "qualifier"]


def cell_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Cells that only one of two sets of dimension cells has, or whose values differ.

    Both have sink_table, row_key, family, qualifier and value, one row per cell. Output: the
    cell with its ``expected`` and ``stored`` values, null where it is absent.
    """
    both = expected.select(*CELL, F.col("value").alias("expected")).join(
        stored.select(*CELL, F.col("value").alias("stored")), CELL, "full")
    return both.where(~F.col("expected").eqNullSafe(F.col("stored")))

"""The dimension-loading job as a stream over the rule feed and the business change feed.

Each micro-batch:

1. logs its rule changes and its strictly valid business changes under ``batch_id=<n>``
   (malformed messages go to a separate folder), overwriting on replay;
2. applies the batch's rule changes in ``pos`` order as create and drop actions on the
   dimension tables;
3. merges the batch's routed changes into the previous batch's snapshot of the last change
   per (table, row key), stored under ``latest/batch_id=<n>``; a batch with rule changes
   rebuilds that snapshot from the logs instead, because routing follows the final rules;
4. rewrites the live dimension tables touched by the batch from the snapshot.

Each batch reads only the state of the batch before it, so a replayed or restarted batch
leaves the same tables. Between rule changes a batch costs the size of the dimension tables,
not of the whole change history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import cdc
from tidewater.sinks.cell_tables import CellTables
from tidewater.streaming.sinks import batch_folder, read_or_empty

RULE_FEED = T.StructType([T.StructField("pos", T.LongType()), T.StructField("value", T.StringType())])
CHANGE_FEED = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                            T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.StringType())])


LATEST = T.StructType([
    T.StructField("sink_table", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("type", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
    T.StructField("sink_family", T.StringType())])


def current_images(spark: SparkSession, root: str) -> DataFrame:
    """Latest dimension cells rebuilt from the logs: (sink_table, row_key, family, qualifier, value)."""
    return cdc.images_from_latest(_latest_from_logs(spark, root))


def _latest_from_logs(spark, root):
    rules = read_or_empty(spark, f"{root}/rule_log", RULE_FEED)
    changes = read_or_empty(spark, f"{root}/change_log", CHANGE_FEED)
    routed = cdc.route_changes(cdc.clean_changes(cdc.parse_changes(changes)), cdc.final_rules(rules))
    return cdc.latest_changes(routed)


def dimension_stream(spark: SparkSession, rules_source: str, changes_source: str, root: str,
                     checkpoint: str, store: CellTables, namespace: str = "dim",
                     files_per_batch: int = 1, trigger: dict | None = None):
    """Run the job over two folders of feed files; ``store`` holds the dimension tables."""
    rules = spark.readStream.schema(RULE_FEED).option("maxFilesPerTrigger", files_per_batch).parquet(rules_source)
    changes = spark.readStream.schema(CHANGE_FEED).option("maxFilesPerTrigger", files_per_batch).parquet(changes_source)
    feed = rules.select(F.lit("rule").alias("feed"), "pos", F.lit(None).cast("int").alias("partition"),
                        F.lit(None).cast("long").alias("offset"),
                        F.lit(None).cast("timestamp").alias("timestamp"), "value").unionByName(
        changes.select(F.lit("change").alias("feed"), F.lit(None).cast("long").alias("pos"),
                       "partition", "offset", "timestamp", "value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch_rules = batch.where(F.col("feed") == "rule").select("pos", "value")
        batch_rules.write.mode("overwrite").parquet(batch_folder(f"{root}/rule_log", batch_id))
        parsed = cdc.parse_changes(batch.where(F.col("feed") == "change").select(
            "partition", "offset", "timestamp", "value"))
        cdc.malformed_changes(parsed).write.mode("overwrite").parquet(
            batch_folder(f"{root}/malformed", batch_id))
        cdc.clean_changes(parsed).select("partition", "offset", "timestamp", "value").write.mode(
            "overwrite").parquet(batch_folder(f"{root}/change_log", batch_id))
        actions = cdc.table_actions(batch_rules, namespace)
        touched = {r.table_name.split(":", 1)[1] for r in actions.select("table_name").collect()
                   if r.table_name}
        store.apply_actions(actions)
        rules = cdc.final_rules(read_or_empty(spark, f"{root}/rule_log", RULE_FEED))
        for rule in rules.select("sink_table", "sink_family").collect() if touched else ():
            # a table that a deleted rule shared with one still in force was dropped above and comes back
            store.create(namespace, rule.sink_table, (rule.sink_family or "").split(","))
        routed = cdc.route_changes(cdc.clean_changes(parsed), rules)
        touched |= {r.sink_table for r in routed.select("sink_table").distinct().collect()}
        if batch_id > 0 and actions.limit(1).count() == 0:
            previous = read_or_empty(spark, batch_folder(f"{root}/latest", batch_id - 1), LATEST)
            latest = cdc.latest_changes(previous.unionByName(
                routed.select("sink_table", "row_key", *cdc.LATEST_FIELDS)))
        else:
            latest = _latest_from_logs(spark, root)
        latest.write.mode("overwrite").parquet(batch_folder(f"{root}/latest", batch_id))
        batch.unpersist()
        live = {t for ns, t in store.tables() if ns == namespace}
        images = cdc.images_from_latest(read_or_empty(spark, batch_folder(f"{root}/latest", batch_id), LATEST))
        for table in sorted(touched & live):
            store.write_cells(namespace, table, images.where(F.col("sink_table") == table)
                              .withColumn("version", F.lit(batch_id).cast("long")))

    query = (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    return query


def dimension_tables(store: CellTables, root: str, namespace: str = "dim") -> DataFrame:
    """Content of the tables the current rules load: (sink_table, row_key, family, qualifier, value).

    Tables left behind by a renamed rule keep their old cells but are not part of the result.
    """
    rules = cdc.final_rules(read_or_empty(store.spark, f"{root}/rule_log", RULE_FEED))
    targets = {r.sink_table for r in rules.select("sink_table").collect()}
    parts = [store.read_cells(namespace, t).withColumn("sink_table", F.lit(t))
             for ns, t in sorted(store.tables()) if ns == namespace and t in targets]
    if not parts:
        schema = "sink_table string, row_key string, family string, qualifier string, value string"
        return store.spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("sink_table", "row_key", "family", "qualifier", "value")

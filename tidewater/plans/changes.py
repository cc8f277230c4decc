"""Change-feed jobs: clean business changes, decode rules, route and load dimension tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cdc, cells
from tidewater.session import read_table, work_dir
from tidewater.sinks.cell_tables import CellTables


def _clean(spark, data_dir):
    return cdc.clean_changes(cdc.parse_changes(read_table(spark, data_dir, "db_changes")))


def change_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business change messages that are strict JSON objects and not bootstrap markers."""
    return _clean(spark, data_dir).select("partition", "offset", "value")


CHANGE_CLEAN_SQL = """
SELECT "partition", "offset", value FROM db_changes
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND coalesce(json_extract_string(value, '$.type') NOT IN ('bootstrap-start', 'bootstrap-complete'), true)
"""


def cdc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing-rule change feed as typed envelopes, snapshot rows flagged."""
    return cdc.decode_envelopes(read_table(spark, data_dir, "config_changes")).select(
        "pos", "op", "ts_ms", "snapshot", "before", "after")


def config_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule change as a rule: the before image for deletes, otherwise the after image."""
    return cdc.decode_rules(read_table(spark, data_dir, "config_changes"))


CONFIG_DECODE_SQL = """
WITH e AS (SELECT pos, value ->> '$.op' AS op,
                  CASE WHEN value ->> '$.op' = 'd' THEN value -> '$.before' ELSE value -> '$.after' END AS img
           FROM config_changes)
SELECT pos, op, img ->> '$.source_table' AS source_table, img ->> '$.sink_table' AS sink_table,
       img ->> '$.sink_family' AS sink_family, img ->> '$.sink_columns' AS sink_columns,
       img ->> '$.sink_row_key' AS sink_row_key
FROM e
"""


def config_table_sync(spark: SparkSession, data_dir: str, namespace: str = "dim") -> DataFrame:
    """Rule changes as ordered create and drop actions on dimension tables."""
    return cdc.table_actions(read_table(spark, data_dir, "config_changes"), namespace)


CONFIG_TABLE_SYNC_SQL = f"""
WITH r AS ({CONFIG_DECODE_SQL})
SELECT pos, 0 AS step, 'create' AS action, 'dim:' || sink_table AS table_name,
       list_filter(string_split(sink_family, ','), lambda x: x <> '') AS families
FROM r WHERE op IN ('r', 'c')
UNION ALL SELECT pos, 0, 'drop', 'dim:' || sink_table, NULL FROM r WHERE op NOT IN ('r', 'c') OR op IS NULL
UNION ALL SELECT pos, 1, 'create', 'dim:' || sink_table, list_filter(string_split(sink_family, ','), lambda x: x <> '')
FROM r WHERE op NOT IN ('r', 'c', 'd') OR op IS NULL
"""


def _routed(spark, data_dir):
    rules = cdc.final_rules(read_table(spark, data_dir, "config_changes"))
    return cdc.route_changes(_clean(spark, data_dir), rules)


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business changes whose table has a final rule, with target table, row key and rule columns."""
    return _routed(spark, data_dir).select("partition", "offset", "sink_table", "type", "row_key",
                                           "data")


_ROUTED = """
WITH e AS (SELECT pos, value ->> '$.op' AS op, value -> '$.before' AS b, value -> '$.after' AS a FROM config_changes),
ev AS (SELECT pos, 0 AS step, b ->> '$.source_table' AS st, NULL::JSON AS rule FROM e WHERE op IN ('d', 'u')
       UNION ALL SELECT pos, 1, a ->> '$.source_table', a FROM e WHERE op <> 'd'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY st ORDER BY pos DESC, step DESC) AS r
                        FROM ev WHERE st IS NOT NULL) WHERE r = 1 AND rule IS NOT NULL),
rules AS (SELECT st AS source_table, rule ->> '$.sink_table' AS sink_table, rule ->> '$.sink_family' AS sink_family,
                 rule ->> '$.sink_columns' AS sink_columns, rule ->> '$.sink_row_key' AS sink_row_key FROM last),
clean AS (SELECT "partition", "offset", "timestamp", value ->> '$.table' AS tbl, value ->> '$.type' AS type,
                 value -> '$.data' AS d FROM db_changes
          WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
            AND coalesce(json_extract_string(value, '$.type') NOT IN ('bootstrap-start', 'bootstrap-complete'), true)),
routed AS (SELECT c."partition", c."offset", c."timestamp", r.sink_table, c.type, r.sink_family,
                  json_extract_string(c.d, '$.' || r.sink_row_key) AS row_key,
                  map_from_entries(list_transform(
                      list_filter(string_split(r.sink_columns, ','),
                                  lambda k: json_type(c.d) = 'OBJECT' AND list_contains(json_keys(c.d), k)),
                      lambda k: {'k': k, 'v': json_extract_string(c.d, '$.' || k)})) AS data
           FROM clean c JOIN rules r ON c.tbl = r.source_table)"""

DIM_ROUTE_SQL = _ROUTED + """
SELECT "partition", "offset", sink_table, type, row_key, data FROM routed
"""

DIM_UPSERT_SQL = _ROUTED + """,
last_change AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS r
  FROM routed WHERE row_key IS NOT NULL) WHERE r = 1 AND coalesce(type <> 'delete', true)),
cells AS (SELECT sink_table, row_key, list_filter(string_split(sink_family, ','), lambda x: x <> '')[1] AS family,
                 unnest(map_keys(data)) AS qualifier, unnest(map_values(data)) AS value FROM last_change)
SELECT sink_table, row_key, family, qualifier, value FROM cells WHERE value IS NOT NULL
"""

DIMENSION_LOAD_SQL = DIM_UPSERT_SQL


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension cells holding every row's latest image after the routed changes."""
    return cdc.latest_images(_routed(spark, data_dir)).select(
        "sink_table", "row_key", "family", "qualifier", "value")


def dimension_reconcile(spark: SparkSession, data_dir: str, namespace: str = "dim") -> DataFrame:
    """Where the stored dimension tables differ from the business database: missing, outdated and left-over cells."""
    rules = cdc.final_rules(read_table(spark, data_dir, "config_changes"))
    tables = rules.select("sink_table", F.concat(F.lit(namespace + ":"), "sink_table").alias("table_name")).distinct()
    puts = read_table(spark, data_dir, "cell_puts").join(tables.select("table_name"), "table_name", "left_semi")
    return cdc.cell_differences(dim_upsert(spark, data_dir), cells.upsert(puts).join(tables, "table_name"))


DIMENSION_RECONCILE_SQL = f"""
WITH wanted AS ({DIM_UPSERT_SQL}),
targets AS (SELECT DISTINCT sink_table FROM ({_ROUTED} SELECT sink_table FROM rules)),
kept AS (SELECT t.sink_table, p.row_key, p.family, p.qualifier, p.value
         FROM cell_puts p JOIN targets t ON p.table_name = 'dim:' || t.sink_table
         QUALIFY row_number() OVER (PARTITION BY p.table_name, p.row_key, p.family, p.qualifier
                                    ORDER BY p.version DESC, p.value DESC) = 1)
SELECT sink_table, row_key, family, qualifier, wanted.value AS expected, kept.value AS stored
FROM wanted FULL JOIN kept USING (sink_table, row_key, family, qualifier)
WHERE wanted.value IS DISTINCT FROM kept.value
"""


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image each dimension row held and when it was current, routed by the final rules."""
    return cdc.image_history(_routed(spark, data_dir)).select(
        "sink_table", "row_key", "valid_from", "valid_to", "partition", "offset", "deleted", "data")


DIMENSION_HISTORY_SQL = _ROUTED + """
SELECT sink_table, row_key, make_timestamp(epoch_us("timestamp")) AS valid_from,
       make_timestamp(epoch_us(lead("timestamp") OVER (PARTITION BY sink_table, row_key
                                ORDER BY "timestamp", "partition", "offset"))) AS valid_to,
       "partition", "offset", coalesce(type = 'delete', false) AS deleted,
       CASE WHEN coalesce(type = 'delete', false) THEN NULL ELSE data END AS data
FROM (SELECT * FROM routed WHERE row_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "partition") = 1)
"""


def dimension_load(spark: SparkSession, data_dir: str, namespace: str = "dim") -> DataFrame:
    """The dimension job in batch: sync tables from the rule feed, then load the latest images.

    Rule changes create and drop the dimension tables in order; the routed business changes
    then replace the content of each table a current rule loads with its rows' latest images.
    Tables left behind by a renamed rule stay as they are. The result is the content of the
    tables the current rules load.
    """
    config = read_table(spark, data_dir, "config_changes")
    store = CellTables(spark, f"dims_{uuid.uuid4().hex[:12]}", work_dir(spark, "dimension_load"))
    store.apply_actions(cdc.table_actions(config, namespace))
    rules = cdc.final_rules(config).cache()
    images = cdc.latest_images(cdc.route_changes(_clean(spark, data_dir), rules))
    images = images.withColumn("version", F.lit(0).cast("long")).cache()
    targets = {r.sink_table for r in rules.select("sink_table").collect()}
    live = {t for ns, t in store.tables() if ns == namespace and t in targets}
    for table in sorted(live):
        store.write_cells(namespace, table, images.where(F.col("sink_table") == table))
    parts = [store.read_cells(namespace, t).withColumn("sink_table", F.lit(t)) for t in sorted(live)]
    images.unpersist()
    if not parts:
        return images.select("sink_table", "row_key", "family", "qualifier", "value").limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("sink_table", "row_key", "family", "qualifier", "value")

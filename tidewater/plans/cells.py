"""Jobs over wide-column cells: table DDL, upserts, gets, scans, filters and deletes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cells
from tidewater.session import read_table, work_dir
from tidewater.sinks.cell_store import CellStore
from tidewater.sinks.cell_tables import CellTables

_CURRENT = """
WITH cur AS (SELECT table_name, row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS r FROM cell_puts) WHERE r = 1)"""


def _current(spark, data_dir):
    return cells.upsert(read_table(spark, data_dir, "cell_puts"))


def _store(spark: SparkSession, job: str) -> CellTables:
    return CellTables(spark, f"cells_{uuid.uuid4().hex[:12]}", work_dir(spark, job))


def cell_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one table per table named in the puts (twice, to show it is idempotent); the catalog."""
    store = _store(spark, "cell_table_create")
    requests = cells.table_requests(read_table(spark, data_dir, "cell_puts"))
    store.create_all(requests)
    store.create_all(requests)
    return store.catalog()


CELL_TABLE_CREATE_SQL = """
SELECT CASE WHEN instr(table_name, ':') > 0 THEN split_part(table_name, ':', 1) ELSE 'default' END AS namespace,
       CASE WHEN instr(table_name, ':') > 0 THEN substr(table_name, instr(table_name, ':') + 1) ELSE table_name END AS "table",
       list_sort(list(DISTINCT family) FILTER (WHERE family <> '')) AS families
FROM cell_puts GROUP BY table_name HAVING count(*) FILTER (WHERE family <> '') > 0
"""


def cell_table_drop(spark: SparkSession, data_dir: str,
                    names: tuple[str, ...] = ("dim:dim_sku_info", "dim:dim_absent")) -> DataFrame:
    """Drop the named tables (absent ones are ignored) from the catalog of the puts' tables."""
    store = _store(spark, "cell_table_drop")
    store.create_all(cells.table_requests(read_table(spark, data_dir, "cell_puts")))
    for name in names:
        ns, _, table = name.partition(":") if ":" in name else ("default", "", name)
        store.drop(ns, table)
    return store.catalog()


CELL_TABLE_DROP_SQL = f"""
SELECT * FROM ({CELL_TABLE_CREATE_SQL}) WHERE namespace || ':' || "table" NOT IN ('dim:dim_sku_info', 'dim:dim_absent')
"""


def _stored(spark: SparkSession, data_dir: str, job: str) -> CellStore:
    """A new store of wide-column tables that holds all puts as its first batch."""
    store = CellStore(spark, work_dir(spark, job))
    store.put(read_table(spark, data_dir, "cell_puts"), 1)
    return store


def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all puts to stored tables; every cell as read back, holding its newest version."""
    return _stored(spark, data_dir, "cell_upsert").current()


CELL_UPSERT_SQL = _CURRENT + " SELECT * FROM cur"


def cell_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk get of info:name for every row key of ops:device_meta."""
    puts = read_table(spark, data_dir, "cell_puts")
    requests = (puts.where(F.col("table_name") == "ops:device_meta").select("table_name", "row_key")
                .distinct().withColumn("family", F.lit("info")).withColumn("qualifier", F.lit("name")))
    return cells.get_cells(cells.upsert(puts), requests).select("row_key", "value", "version")


CELL_GET_SQL = _CURRENT + """
SELECT row_key, value, version FROM cur
WHERE table_name = 'ops:device_meta' AND family = 'info' AND qualifier = 'name'
"""


def row_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of the stored dim:dim_user_info rows with keys from 1001 to 1010 inclusive (bytes)."""
    return _stored(spark, data_dir, "row_range_scan").current("dim:dim_user_info", "1001", "1010").drop("table_name")


ROW_RANGE_SCAN_SQL = _CURRENT + """
SELECT row_key, family, qualifier, value, version FROM cur
WHERE table_name = 'dim:dim_user_info' AND row_key >= '1001' AND row_key <= '1010'
"""


def row_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ops:device_meta whose info:name is ww, or that have no info:name, in full."""
    return cells.rows_where_column_equals(_current(spark, data_dir), "ops:device_meta", "info",
                                          "name", "ww").select(
        "row_key", "family", "qualifier", "value", "version")


ROW_VALUE_FILTER_SQL = _CURRENT + """,
c AS (SELECT * FROM cur WHERE table_name = 'ops:device_meta'),
bad AS (SELECT DISTINCT row_key FROM c WHERE family = 'info' AND qualifier = 'name' AND value <> 'ww')
SELECT row_key, family, qualifier, value, version FROM c WHERE row_key NOT IN (SELECT row_key FROM bad)
"""


def cell_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the info:name cells of ops:device_meta whose value is exactly ww."""
    return cells.cells_where_column_equals(_current(spark, data_dir), "ops:device_meta", "info",
                                           "name", "ww").select(
        "row_key", "family", "qualifier", "value", "version")


CELL_VALUE_FILTER_SQL = _CURRENT + """
SELECT row_key, family, qualifier, value, version FROM cur
WHERE table_name = 'ops:device_meta' AND family = 'info' AND qualifier = 'name' AND value = 'ww'
"""


def cell_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions left in stored tables after the delete requests (latest, column, family or row scope)."""
    store = _stored(spark, data_dir, "cell_delete")
    store.delete(read_table(spark, data_dir, "cell_deletes"), 2)
    return store.versions()


#: Version from which puts of the upkeep job come after the deletes: 2026-03-06 UTC in milliseconds.
LATER_PUTS = 1772755200000


def cell_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tables after early puts, all deletes, late puts and a compaction; every cell's newest version.

    Late puts bring deleted cells back, but not their deleted versions.
    """
    puts = read_table(spark, data_dir, "cell_puts")
    store = CellStore(spark, work_dir(spark, "cell_table_upkeep"))
    store.put(puts.where(F.col("version") < LATER_PUTS), 1)
    store.delete(read_table(spark, data_dir, "cell_deletes"), 2)
    store.put(puts.where(F.col("version") >= LATER_PUTS), 3)
    store.compact()
    return store.current()


def unnamed_device_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners of devices whose name is missing or the placeholder ww, once all puts and deletes applied."""
    device = F.col("table_name") == "ops:device_meta"
    name = (F.col("family") == "info") & (F.col("qualifier") == "name")
    owner = (F.col("family") == "msg") & (F.col("qualifier") == "owner")
    puts = read_table(spark, data_dir, "cell_puts").where(device & (name | owner))
    left = cells.delete(cells.versions(puts), read_table(spark, data_dir, "cell_deletes").where(device))
    newest = F.struct("version", "value")
    return (left.groupBy("row_key")
            .agg(F.max(F.when(name, newest)).alias("_name"), F.max(F.when(owner, newest)).alias("_owner"))
            .select("row_key", F.col("_name.value").alias("name"), F.col("_owner.value").alias("owner"),
                    F.col("_owner.version").alias("version"))
            .where((F.col("name").isNull() | (F.col("name") == "ww")) & (F.col("owner") != "")))


CELL_DELETE_SQL = """
WITH v AS (SELECT table_name, row_key, family, qualifier, version, max(value) AS value
           FROM cell_puts GROUP BY table_name, row_key, family, qualifier, version),
col AS (SELECT DISTINCT table_name, row_key, family, qualifier FROM cell_deletes
        WHERE scope = 'column' AND family IS NOT NULL AND qualifier IS NOT NULL),
fam AS (SELECT DISTINCT table_name, row_key, family FROM cell_deletes WHERE scope = 'family' AND family IS NOT NULL),
rw AS (SELECT DISTINCT table_name, row_key FROM cell_deletes WHERE scope = 'row'),
lat AS (SELECT table_name, row_key, family, qualifier, count(*) AS n FROM cell_deletes
        WHERE scope = 'latest' AND family IS NOT NULL AND qualifier IS NOT NULL
        GROUP BY table_name, row_key, family, qualifier),
k AS (SELECT * FROM v
      WHERE NOT EXISTS (SELECT 1 FROM col c WHERE c.table_name = v.table_name AND c.row_key = v.row_key
                        AND c.family = v.family AND c.qualifier = v.qualifier)
        AND NOT EXISTS (SELECT 1 FROM fam f WHERE f.table_name = v.table_name AND f.row_key = v.row_key
                        AND f.family = v.family)
        AND NOT EXISTS (SELECT 1 FROM rw WHERE rw.table_name = v.table_name AND rw.row_key = v.row_key)),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC) AS rn
      FROM k)
SELECT r.table_name, r.row_key, r.family, r.qualifier, r.version, r.value
FROM r LEFT JOIN lat ON lat.table_name = r.table_name AND lat.row_key = r.row_key
                     AND lat.family = r.family AND lat.qualifier = r.qualifier
WHERE rn > coalesce(n, 0)
"""

CELL_TABLE_UPKEEP_SQL = f"""
WITH early AS ({CELL_DELETE_SQL.replace("FROM cell_puts", f"FROM cell_puts WHERE version < {LATER_PUTS}")}),
stored AS (SELECT table_name, row_key, family, qualifier, version, value FROM early UNION ALL
           SELECT table_name, row_key, family, qualifier, version, value FROM cell_puts WHERE version >= {LATER_PUTS})
SELECT table_name, row_key, family, qualifier, value, version FROM stored
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
"""

UNNAMED_DEVICE_OWNERS_SQL = f"""
WITH c AS (SELECT * FROM ({CELL_DELETE_SQL}) WHERE table_name = 'ops:device_meta'),
n AS (SELECT row_key, arg_max(value, version) AS name FROM c WHERE family = 'info' AND qualifier = 'name' GROUP BY row_key),
o AS (SELECT row_key, arg_max(value, version) AS owner, max(version) AS version FROM c
      WHERE family = 'msg' AND qualifier = 'owner' GROUP BY row_key)
SELECT o.row_key, n.name, o.owner, o.version FROM o LEFT JOIN n ON n.row_key = o.row_key
WHERE (n.name IS NULL OR n.name = 'ww') AND o.owner <> ''
"""

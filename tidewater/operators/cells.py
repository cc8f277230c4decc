"""Wide-column tables as long-format DataFrames of cells.

A cell is (table_name, row_key, family, qualifier) holding versioned values. Point and range
operations of a wide-column store become bulk operators: a join against a table of requests
or a filter that Parquet can prune on ``row_key``. Strings compare as UTF-8 bytes, which is
the store's key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["table_name", "row_key", "family", "qualifier"]


def split_table_name(name) -> tuple:
    """(namespace, table) of ``namespace:table``; names without a colon are in ``default``."""
    name = F.col(name) if isinstance(name, str) else name
    has_ns = F.instr(name, ":") > 0
    ns = F.when(has_ns, F.substring_index(name, ":", 1)).otherwise(F.lit("default"))
    table = F.when(has_ns, F.regexp_extract(name, r"^[^:]*:(.*)$", 1)).otherwise(name)
    return ns, table


def versions(puts: DataFrame) -> DataFrame:
    """Distinct versions of every cell; equal versions keep the greatest value (byte order)."""
    return puts.groupBy(*CELL, "version").agg(F.max("value").alias("value"))


def upsert(puts: DataFrame, max_versions: int = 1) -> DataFrame:
    """Cells after applying all puts, keeping each cell's newest ``max_versions`` versions.

    Exact repeats change nothing and the result does not depend on the order of the puts, so a
    replayed batch of puts gives the same table.
    """
    if max_versions == 1:
        newest = F.max(F.struct("version", "value")).alias("_v")
        return puts.groupBy(*CELL).agg(newest).select(*CELL, "_v.value", "_v.version")
    order = Window.partitionBy(*CELL).orderBy(F.desc("version"))
    return (versions(puts).withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= max_versions).drop("_r"))


def get_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Bulk get: the retained versions of the requested cells (a semi join), newest first."""
    return cells.join(requests.select(*CELL).distinct(), CELL, "left_semi").orderBy(
        *CELL, F.desc("version"))


def scan_rows(cells: DataFrame, table: str, start: str, stop: str) -> DataFrame:
    """Cells of rows with ``start <= row_key <= stop`` (both inclusive, byte order)."""
    return cells.where((F.col("table_name") == table) & (F.col("row_key") >= start)
                       & (F.col("row_key") <= stop))


def rows_where_column_equals(cells: DataFrame, table: str, family: str, qualifier: str,
                             value: str) -> DataFrame:
    """All cells of rows whose current ``family:qualifier`` equals ``value``, or that lack it."""
    t = cells.where(F.col("table_name") == table)
    failing = t.where((F.col("family") == family) & (F.col("qualifier") == qualifier)
                      & ~F.col("value").eqNullSafe(F.lit(value))).select("row_key")
    return t.join(failing, "row_key", "left_anti")


def cells_where_column_equals(cells: DataFrame, table: str, family: str, qualifier: str,
                              value: str) -> DataFrame:
    """Only the matching ``family:qualifier`` cells whose value equals ``value``."""
    return cells.where((F.col("table_name") == table) & (F.col("family") == family)
                       & (F.col("qualifier") == qualifier) & (F.col("value") == value))


def delete(cell_versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Versions left after delete requests at scopes latest, column, family and row.

    Deletes only remove, so their order matters only for ``latest``: a cell loses everything if
    any column, family or row request covers it, and otherwise its newest ``L`` versions, ``L``
    being the number of ``latest`` requests naming it. Requests with another scope, or without
    the family or qualifier their scope needs, do nothing.

    Equal requests are counted first, so a row's list of requests is no longer than the columns
    it names. Versions meet that list in one join, whose partitioning the ranking reuses.
    """
    family, qualifier, scope = F.col("family"), F.col("qualifier"), F.col("scope")
    complete = ((scope == "row") | (scope == "family") & family.isNotNull()
                | scope.isin("column", "latest") & family.isNotNull() & qualifier.isNotNull())
    per_row = (requests.where(complete).groupBy(*CELL, "scope").agg(F.count("*").alias("n"))
               .groupBy("table_name", "row_key")
               .agg(F.collect_list(F.struct("scope", "family", "qualifier", "n")).alias("_requests")))

    def same_column(r):
        return (r["family"] == family) & (r["qualifier"] == qualifier)

    covered = F.exists("_requests", lambda r: (r["scope"] == "row")
                       | (r["scope"] == "family") & (r["family"] == family)
                       | (r["scope"] == "column") & same_column(r))
    latest = F.get(F.filter("_requests", lambda r: (r["scope"] == "latest") & same_column(r)), F.lit(0))["n"]
    newest_first = Window.partitionBy(*CELL).orderBy(F.desc("version"))
    return (cell_versions.join(per_row, ["table_name", "row_key"], "left")
            .where(~F.coalesce(covered, F.lit(False)))
            .withColumn("_drop", F.coalesce(latest, F.lit(0))).drop("_requests")
            .withColumn("_r", F.row_number().over(newest_first))
            .where(F.col("_r") > F.col("_drop"))
            .drop("_r", "_drop"))


def table_requests(puts: DataFrame) -> DataFrame:
    """One create request per table named in the puts: namespace, table, families used (sorted)."""
    ns, table = split_table_name("table_name")
    return (puts.groupBy("table_name")
            .agg(F.array_sort(F.collect_set("family")).alias("families"))
            .select(ns.alias("namespace"), table.alias("table"), "families"))

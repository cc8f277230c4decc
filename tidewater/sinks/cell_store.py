"""Wide-column tables in storage, changed batch by batch.

All tables of a store are one folder of Parquet, partitioned by table and by slices of the row keys, which
are the keys with the same first characters. A batch of puts or deletes rewrites the slices it touches and
no others, and a scan of a range of keys reads only its slices.

A delete removes nothing at first. It leaves a marker that hides what was stored before it, so later puts
to the same cells are seen. Compaction writes the slices anew without markers and what they hide. Every
row names its batch, and a batch that runs again replaces its own rows, so it changes nothing. Batches
are numbered in the order in which they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.operators.cells import CELL

SCHEMA = ("row_key string, family string, qualifier string, version long, value string, batch long, scope string, "
          "table_name string, slice string")
COLUMNS = ["row_key", "family", "qualifier", "version", "value", "batch", "scope", "table_name", "slice"]

#: What a marker covers, by its scope.
COVERS = {"row": CELL[:2], "family": CELL[:3], "column": CELL, "version": [*CELL, "version"]}


class CellStore:
    """The tables under ``path``; ``prefix`` is the number of characters that keys of one slice share."""

    def __init__(self, spark: SparkSession, path: str, prefix: int = 2):
        self.spark, self.path, self.prefix = spark, path, prefix

    def _slice(self, row_key: str | Column) -> Column:
        """The slice of a key. The letter before it keeps the empty key apart from a missing one."""
        return F.concat(F.lit("k"), F.substring(row_key, 1, self.prefix))

    def _rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMA)

    def _write(self, rows: DataFrame) -> None:
        """Replace the slices that ``rows`` names; files are sorted by key, and a large slice has several."""
        order = ["table_name", "slice", "row_key"]
        (rows.select(*COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name", "slice").parquet(self.path))

    def _apply(self, new: DataFrame, batch: int) -> None:
        """Add the rows of a batch to their slices, in place of rows that an earlier run of it left."""
        new = new.withColumn("slice", self._slice("row_key")).withColumn("batch", F.lit(batch).cast("long"))
        touched = _slices_of(new)
        if touched:
            kept = self._rows().where(F.col("batch") != batch).where(_any(touched))
            self._write(kept.unionByName(new.select(*COLUMNS)))

    def put(self, puts: DataFrame, batch: int) -> None:
        """Store versions of cells: ``table_name, row_key, family, qualifier, value, version``.

        Of equal versions of a cell the greatest value in byte order counts. Puts without a table or row key are left out.
        """
        named = puts.where("table_name IS NOT NULL AND row_key IS NOT NULL")
        self._apply(named.groupBy(*CELL, "version").agg(F.max("value").alias("value")).withColumn("scope", F.lit(None).cast("string")), batch)

    def delete(self, requests: DataFrame, batch: int) -> None:
        """Hide what requests name among the versions stored by earlier batches.

        Requests have the columns of a cell and a ``scope``: ``latest`` takes the cell's newest version,
        several such requests as many, ``column`` all of its versions, ``family`` the row's cells of the
        family and ``row`` all cells of the row. Any other scope, or a missing name, does nothing.
        """
        needs = {"latest": CELL, "column": CELL, "family": CELL[:3], "row": CELL[:2]}
        wanted = requests.where(_any([(F.col("scope") == scope) & _all([F.col(c).isNotNull() for c in names]) for scope, names in needs.items()]))
        times = wanted.where("scope = 'latest'").groupBy(*CELL).agg(F.count("*").alias("times"))
        newest = F.row_number().over(Window.partitionBy(*CELL).orderBy(F.desc("version")))
        latest = self.versions(before=batch).join(times, CELL).withColumn("newest", newest).where("newest <= times").withColumn("scope", F.lit("version"))
        wide = wanted.where("scope <> 'latest'").select(
            "table_name", "row_key", F.when(F.col("scope") != "row", F.col("family")).alias("family"),
            F.when(F.col("scope") == "column", F.col("qualifier")).alias("qualifier"), F.lit(None).cast("long").alias("version"), "scope").distinct()
        self._apply(wide.unionByName(latest.select(*wide.columns)).withColumn("value", F.lit(None).cast("string")), batch)

    def versions(self, table: str | None = None, start: str | None = None, stop: str | None = None, before: int | None = None) -> DataFrame:
        """The versions that can be seen: ``table_name, row_key, family, qualifier, version, value``.

        They can be narrowed to a table and to its rows from ``start`` to ``stop``, both included and
        compared as bytes, or to what had been stored ``before`` a batch.
        """
        rows = self._rows()
        if table is not None:
            rows = rows.where(F.col("table_name") == table)
        if start is not None:
            rows = rows.where((F.col("slice") >= self._slice(F.lit(start))) & (F.col("row_key") >= start))
        if stop is not None:
            rows = rows.where((F.col("slice") <= self._slice(F.lit(stop))) & (F.col("row_key") <= stop))
        if before is not None:
            rows = rows.where(F.col("batch") < before)
        return _seen(rows).groupBy(*CELL, "version").agg(F.max("value").alias("value"))

    def current(self, *args, **options) -> DataFrame:
        """Every cell's newest version, narrowed as in :meth:`versions`."""
        newest = F.max(F.struct("version", "value")).alias("newest")
        return self.versions(*args, **options).groupBy(*CELL).agg(newest).select(*CELL, "newest.value", "newest.version")

    def compact(self) -> None:
        """Drop markers and what they hide for good, in the slices that have any.

        Such a slice keeps an empty row, because one without any row would not be written and so keep its old ones.
        """
        rows = self._rows()
        markers = rows.where("scope IS NOT NULL")
        marked = _slices_of(markers)
        if marked:
            empty = markers.select("table_name", "slice").distinct().select("table_name", "slice", *[F.lit(None).alias(c) for c in COLUMNS[:-2]])
            self._write(_seen(rows.where(_any(marked))).select(*COLUMNS).unionByName(empty))


def _slices_of(rows: DataFrame) -> list[Column]:
    """One condition per table for the slices that ``rows`` lie in.

    The scan reads only these slices, and no row is sent to a task by its slice, which may be large.
    """
    slices: dict[str, list[str]] = {}
    for row in rows.select("table_name", "slice").distinct().collect():
        slices.setdefault(row.table_name, []).append(row.slice)
    return [(F.col("table_name") == table) & F.col("slice").isin(names) for table, names in slices.items()]


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def _all(conditions: list[Column]) -> Column:
    return ~_any([~condition for condition in conditions])


def _seen(rows: DataFrame) -> DataFrame:
    """The stored puts that no later marker hides. All windows share one shuffle by row key and one sort."""
    hidden = [F.max(F.when(F.col("scope") == scope, F.col("batch"))).over(Window.partitionBy(*names)) for scope, names in COVERS.items()]
    return (rows.where("row_key IS NOT NULL").repartition("table_name", "row_key")
            .sortWithinPartitions(*COVERS["version"]).withColumn("hidden", F.greatest(*hidden))
            .where("scope IS NULL AND (hidden IS NULL OR batch > hidden)").drop("hidden"))

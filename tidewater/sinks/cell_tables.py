"""Wide-column tables kept in the Spark catalog.

Each namespace is a database and each wide-column table a Parquet table of cells
(row_key, qualifier, value, version) partitioned by family, with its declared families in the
table properties. Only table-level DDL runs on the driver; cells are written by Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()), T.StructField("table", T.StringType()),
    T.StructField("families", T.ArrayType(T.StringType())),
])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class CellTables:
    """The wide-column tables of one store: ``prefix`` keeps stores apart in one catalog."""

    def __init__(self, spark: SparkSession, prefix: str, root: str):
        self.spark, self.prefix, self.root = spark, prefix, root.rstrip("/")

    def _db(self, namespace: str) -> str:
        return f"{self.prefix}__{namespace}"

    def _ident(self, namespace: str, table: str) -> str:
        return f"{_q(self._db(namespace))}.{_q(table)}"

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self._ident(namespace, table))

    def create(self, namespace: str, table: str, families) -> bool:
        """Create the table unless it exists or no family is given; True when created."""
        families = [f for f in (families or []) if f]
        if not families or self.exists(namespace, table):
            return False
        db = self._db(namespace)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)} LOCATION '{self.root}/{db}'")
        fams = ",".join(families).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._ident(namespace, table)} "
            "(row_key STRING, qualifier STRING, value STRING, version BIGINT, family STRING) "
            f"USING parquet PARTITIONED BY (family) TBLPROPERTIES ('families' = '{fams}')")
        return True

    def drop(self, namespace: str, table: str) -> bool:
        """Drop the table with all its cells; absent tables are ignored. True when dropped."""
        if not self.exists(namespace, table):
            return False
        self.spark.sql(f"DROP TABLE IF EXISTS {self._ident(namespace, table)}")
        return True

    def create_all(self, requests: DataFrame) -> None:
        """Apply create requests (namespace, table, families); the request table is small."""
        for r in requests.select("namespace", "table", "families").collect():
            self.create(r["namespace"], r["table"], r["families"])

    def apply_actions(self, actions: DataFrame) -> None:
        """Apply ordered (pos, step, action, table_name, families) create/drop actions."""
        for a in actions.orderBy("pos", "step").collect():
            ns, _, table = a["table_name"].partition(":") if ":" in (a["table_name"] or "") else (
                "default", "", a["table_name"])
            if table is None:
                continue
            if a["action"] == "create":
                self.create(ns, table, a["families"])
            elif a["action"] == "drop":
                self.drop(ns, table)

    def tables(self) -> list[tuple[str, str]]:
        out = []
        for db in self.spark.catalog.listDatabases(f"{self.prefix}__*"):
            ns = db.name[len(self.prefix) + 2:]
            out.extend((ns, t.name) for t in self.spark.catalog.listTables(db.name)
                       if not t.isTemporary)
        return out

    def families(self, namespace: str, table: str) -> list[str]:
        props = self.spark.sql(f"SHOW TBLPROPERTIES {self._ident(namespace, table)} ('families')")
        value = props.first()["value"]
        return sorted(f for f in value.split(",") if f)

    def catalog(self) -> DataFrame:
        """The tables of the store: namespace, table and families (sorted by code point)."""
        rows = [(ns, t, self.families(ns, t)) for ns, t in self.tables()]
        return self.spark.createDataFrame(rows, CATALOG_SCHEMA)

    def write_cells(self, namespace: str, table: str, cells: DataFrame) -> None:
        """Replace the table's content with ``cells`` (row_key, family, qualifier, value, version)."""
        cells.select("row_key", "qualifier", "value", "version", "family").write.insertInto(
            f"{_q(self._db(namespace))}.{_q(table)}", overwrite=True)

    def read_cells(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(self._ident(namespace, table)).select(
            F.lit(f"{namespace}:{table}").alias("table_name"), "row_key", "family", "qualifier",
            "value", "version")

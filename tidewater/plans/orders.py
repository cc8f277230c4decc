"""Jobs over the shop's change topic: current order lines and the match of orders with payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import amount_in_data, number_in_data
from tidewater.operators import cdc, orders
from tidewater.session import checkpoint_root, read_table

_ROWS = """
WITH m AS (SELECT "timestamp", "partition", "offset", value FROM db_changes
           WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
c AS (SELECT *, value ->> '$.table' AS tbl, value ->> '$.type' AS type, value -> '$.data' AS d FROM m),
k AS (SELECT *, d ->> '$.id' AS id FROM c
      WHERE coalesce(type NOT IN ('bootstrap-start', 'bootstrap-complete'), true) AND json_type(d) = 'OBJECT'),
l AS (SELECT * FROM k WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tbl, id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
h AS (SELECT * FROM l WHERE coalesce(type <> 'delete', true))"""


def _changes(spark: SparkSession, data_dir: str, tables: list[str]) -> DataFrame:
    parsed = cdc.parse_changes(read_table(spark, data_dir, "db_changes"))
    return cdc.clean_changes(parsed).where(F.col("_c.table").isin(tables))


def order_line_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines, each with its order, province, product and brand."""
    return orders.order_lines(cdc.current_rows(_changes(spark, data_dir, orders.ORDER_TABLES)))


ORDER_LINE_WIDE_SQL = _ROWS + """
SELECT x.id AS detail_id, x.d ->> '$.order_id' AS order_id, x.d ->> '$.sku_id' AS sku_id,
       x.d ->> '$.sku_num' AS sku_num, x.d ->> '$.order_price' AS order_price, o.d ->> '$.user_id' AS user_id,
       p.d ->> '$.name' AS province, s.d ->> '$.sku_name' AS sku_name, t.d ->> '$.tm_name' AS brand
FROM (SELECT * FROM h WHERE tbl = 'order_detail') x
LEFT JOIN (SELECT * FROM h WHERE tbl = 'order_info') o ON o.id = x.d ->> '$.order_id'
LEFT JOIN (SELECT * FROM h WHERE tbl = 'base_province') p ON p.id = o.d ->> '$.province_id'
LEFT JOIN (SELECT * FROM h WHERE tbl = 'sku_info') s ON s.id = x.d ->> '$.sku_id'
LEFT JOIN (SELECT * FROM h WHERE tbl = 'base_trademark') t ON t.id = s.d ->> '$.tm_id'
"""


def order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders against their payments, to find unpaid, wrongly paid and unknown orders."""
    amount = number_in_data("total_amount")(F.col("value"))
    return orders.payment_balances(cdc.current_rows(_changes(spark, data_dir, orders.PAYMENT_TABLES), amount=amount))


ORDER_PAYMENT_MATCH_SQL = _ROWS + """,
a AS (SELECT tbl, id, d, CASE WHEN json_type(d -> '$.total_amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                              THEN TRY_CAST(d ->> '$.total_amount' AS DECIMAL(38, 2)) END AS amount FROM h),
p AS (SELECT d ->> '$.order_id' AS order_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38, 2)) AS paid
      FROM a WHERE tbl = 'payment_info' GROUP BY 1),
o AS (SELECT id, amount FROM a WHERE tbl = 'order_info')
SELECT coalesce(o.id, p.order_id) AS order_id, o.id IS NOT NULL AS order_exists, o.amount AS order_amount,
       coalesce(p.payments, 0) AS payments, p.paid AS paid_amount,
       CAST(coalesce(o.amount, 0) - coalesce(p.paid, 0) AS DECIMAL(38, 2)) AS balance
FROM o FULL JOIN p ON o.id = p.order_id
"""


def brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per brand, each order line credited to the brand its product had at the time.

    The few fields needed are parsed once and stored, since lines, products and brands each read them.
    """
    checkpoint_root(spark)
    fields = [F.try_element_at("_c.data", F.lit(name)).alias(name) for name in ("id", "sku_id", "tm_id", "tm_name")]
    changes = _changes(spark, data_dir, orders.SALES_TABLES).select(
        F.col("_c.table").alias("table"), "timestamp", "partition", "offset", F.col("_c.type").alias("type"), *fields,
        amount_in_data("sku_num", "order_price")(F.col("value")).alias("amount"))
    return orders.sales_by_brand(changes.where(F.col("id").isNotNull()).checkpoint())


BRAND_SALES_SQL = _ROWS + """,
n AS (SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS place,
             coalesce(type = 'delete', false) AS gone FROM k WHERE id IS NOT NULL),
s AS (SELECT place, "timestamp", d ->> '$.sku_id' AS sku_id,
             CASE WHEN json_type(d -> '$.sku_num') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   AND json_type(d -> '$.order_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN round(CAST(d ->> '$.sku_num' AS DECIMAL(15, 4)) * CAST(d ->> '$.order_price' AS DECIMAL(15, 4)), 2)
             END AS amount
      FROM (SELECT * FROM n WHERE tbl = 'order_detail' QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1)
      WHERE NOT gone),
p AS (SELECT s.*, CASE WHEN NOT v.gone THEN v.d ->> '$.tm_id' END AS tm_id
      FROM s ASOF LEFT JOIN (SELECT * FROM n WHERE tbl = 'sku_info') v ON s.sku_id = v.id AND s.place >= v.place),
b AS (SELECT p.*, CASE WHEN NOT v.gone THEN v.d ->> '$.tm_name' END AS brand
      FROM p ASOF LEFT JOIN (SELECT * FROM n WHERE tbl = 'base_trademark') v ON p.tm_id = v.id AND p.place >= v.place)
SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day, brand, count(*) AS sales,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue
FROM b GROUP BY ALL
"""

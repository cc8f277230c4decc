"""Order tables from the current rows of the shop's change topic.

``rows`` is the output of ``cdc.current_rows``: (table, id, data), all values as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cdc import newest_per_row
from tidewater.operators.scan import Agg, auto_bucket, running

ORDER_TABLES = ["order_detail", "order_info", "base_province", "sku_info", "base_trademark"]
SALES_TABLES = ["order_detail", "sku_info", "base_trademark"]
PAYMENT_TABLES = ["order_info", "payment_info"]
MONEY = "decimal(38,2)"


def _field(name: str) -> Column:
    return F.try_element_at("data", F.lit(name))


def _table(rows: DataFrame, name: str, id_name: str, **fields: str) -> DataFrame:
    return rows.where(F.col("table") == name).select(
        F.col("id").alias(id_name), *[_field(source).alias(target) for target, source in fields.items()])


def order_lines(rows: DataFrame) -> DataFrame:
    """Every order line with its order's user and province and its product's name and brand.

    Lines whose order, province, product or brand is unknown stay, with nulls.
    """
    lines = _table(rows, "order_detail", "detail_id", order_id="order_id", sku_id="sku_id", sku_num="sku_num",
                   order_price="order_price")
    orders = _table(rows, "order_info", "order_id", user_id="user_id", province_id="province_id")
    provinces = _table(rows, "base_province", "province_id", province="name")
    products = _table(rows, "sku_info", "sku_id", sku_name="sku_name", tm_id="tm_id")
    brands = _table(rows, "base_trademark", "tm_id", brand="tm_name")
    orders = orders.join(provinces, "province_id", "left")
    products = products.join(brands, "tm_id", "left")
    return (lines.join(orders, "order_id", "left").join(products, "sku_id", "left")
            .select("detail_id", "order_id", "sku_id", "sku_num", "order_price", "user_id", "province", "sku_name",
                    "brand"))


def payment_balances(rows: DataFrame) -> DataFrame:
    """Per order id of an order or a payment: the order's amount, what was paid and the difference.

    ``rows`` has a further column ``amount``, the text of the row's amount where it is a number.
    Amounts are rounded half up to cents and added exactly. Payments without an order id share
    one row with a null id.
    """
    amount = F.col("amount").try_cast(MONEY)
    orders = rows.where(F.col("table") == "order_info").select(
        F.col("id").alias("_order"), amount.alias("order_amount"))
    payments = (rows.where(F.col("table") == "payment_info").groupBy(_field("order_id").alias("_paid_order"))
                .agg(F.count("*").alias("payments"), F.try_sum(amount).cast(MONEY).alias("paid_amount")))
    zero = F.lit(0).cast(MONEY)
    return (orders.join(payments, F.col("_order") == F.col("_paid_order"), "full")
            .select(F.coalesce("_order", "_paid_order").alias("order_id"),
                    F.col("_order").isNotNull().alias("order_exists"), "order_amount",
                    F.coalesce("payments", F.lit(0)).alias("payments"), "paid_amount",
                    (F.coalesce("order_amount", zero) - F.coalesce("paid_amount", zero)).cast(MONEY).alias("balance")))


PLACE = ["timestamp", "partition", "offset"]


def _as_it_stood(rows: DataFrame, key: str, changes: DataFrame, table: str, field: str) -> DataFrame:
    """``rows`` with ``field`` of the row of ``table`` whose id is their ``key``, as it stood at their place in the log.

    Rows and changes are merged in log order and the last change is carried along per key, so a
    product in very many lines is still split across tasks.
    """
    value = F.when(~F.coalesce(F.col("type") == "delete", F.lit(False)), F.col(field)).alias("value")
    versions = changes.where(F.col("table") == table).select(
        F.col("id").alias(key), *PLACE, F.struct(*PLACE, value).alias("_version"))
    both = rows.unionByName(versions, allowMissingColumns=True)
    found = running(both, keys=[key], order=PLACE, bucket=auto_bucket(both, F.unix_micros("timestamp")),
                    aggs=[Agg("_stood", F.col("_version"), "max")])
    return found.where(F.col("_version").isNull()).select(*rows.columns, F.col("_stood.value").alias(field))


def sales_by_brand(changes: DataFrame) -> DataFrame:
    """Daily sales and revenue per brand; a line counts for the brand its product had when the line last changed.

    ``changes`` has table, id, timestamp, partition, offset, type, sku_id, tm_id, tm_name and the
    line's ``amount``. Lines whose product or brand was unknown then share a null brand.
    """
    lines = newest_per_row(changes.where(F.col("table") == "order_detail"))
    lines = lines.where(~F.coalesce(F.col("type") == "delete", F.lit(False))).select(*PLACE, "sku_id", "amount")
    branded = _as_it_stood(_as_it_stood(lines, "sku_id", changes, "sku_info", "tm_id"),
                           "tm_id", changes, "base_trademark", "tm_name")
    return branded.groupBy(F.to_date("timestamp").alias("day"), F.col("tm_name").alias("brand")).agg(
        F.count("*").alias("sales"), F.try_sum("amount").cast(MONEY).alias("revenue"))

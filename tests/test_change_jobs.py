"""Jobs over changing tables and alerts, on hand-written rows with the expected results beside them."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json import amount_of, parse_object
from tidewater.operators import cdc, episodes, orders, scan
from tidewater.streaming import live_copy

START = dt.datetime(2026, 3, 2, 12)
LOG = "partition int, offset bigint, timestamp timestamp, value string"
CHANGES = ("table string, id string, timestamp timestamp, partition int, offset bigint, type string, sku_id string, "
           "tm_id string, tm_name string, amount decimal(38,2)")


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def change(minute: int, table: str, kind: str, **data):
    return 0, minute, at(minute), json.dumps({"table": table, "type": kind, "data": data})


def test_extent_counts_sensors_alerting_at_once(spark, monkeypatch):
    alerts = [("a", True), ("b", True), ("a", False), ("a", False), ("c", True)]
    rows = [(i, s, alert, at(i)) for i, (s, alert) in enumerate(alerts)]
    rows += [(9, "b", False, at(24 * 60)), (10, "c", True, at(24 * 60 + 1))]
    readings = spark.createDataFrame(rows, "seq bigint, id string, alert boolean, arrival timestamp")
    expected = [(START.date(), 2, 1, at(1)), (START.date() + dt.timedelta(days=1), 1, 9, at(24 * 60))]
    assert sorted(tuple(r) for r in episodes.daily_extent(readings).collect()) == expected
    monkeypatch.setattr(scan, "TARGET_BUCKET_ROWS", 2)
    assert sorted(tuple(r) for r in episodes.daily_extent(readings).collect()) == expected


def test_extent_of_no_readings(spark):
    empty = spark.createDataFrame([], "seq bigint, id string, alert boolean, arrival timestamp")
    assert episodes.daily_extent(empty).collect() == []


def test_sales_keep_the_brand_of_their_time(spark):
    def row(minute, table, id, kind="update", **fields):
        return table, id, at(minute), 0, minute, kind, *[fields.get(f) for f in ("sku_id", "tm_id", "tm_name", "amount")]

    rows = [row(0, "base_trademark", "7", tm_name="Old"), row(1, "sku_info", "1", tm_id="7"),
            row(2, "order_detail", "d1", sku_id="1", amount=Decimal("2.50")),
            row(3, "base_trademark", "7", tm_name="New"),
            row(4, "order_detail", "d2", sku_id="1", amount=Decimal("1.00")),
            row(5, "order_detail", "d3", sku_id="1"),
            row(6, "order_detail", "gone", sku_id="1", amount=Decimal("9.00")),
            row(7, "order_detail", "gone", "delete", sku_id="1", amount=Decimal("9.00")),
            row(8, "order_detail", "early", sku_id="2", amount=Decimal("4.00")), row(9, "sku_info", "2", tm_id="7"),
            row(10, "sku_info", "1", "delete", tm_id="7"),
            row(11, "order_detail", "late", sku_id="1"), row(12, "order_detail", "nameless")]
    got = {r.brand: (r.day, r.sales, r.revenue) for r in orders.sales_by_brand(spark.createDataFrame(rows, CHANGES)).collect()}
    assert got == {"Old": (START.date(), 1, Decimal("2.50")), "New": (START.date(), 2, Decimal("1.00")),
                   None: (START.date(), 3, Decimal("4.00"))}


@pytest.mark.parametrize("number, price, amount", [
    ("3", "0.335", "1.01"), ("1", "0.005", "0.01"), ("-1", "0.005", "-0.01"), ("1e2", "1.5", "150.00"), ('"3"', "1", None),
    ("null", "1", None), ("1e40", "1", None), ("1e99999999", "1e99999999", None)])
def test_amounts_are_exact(number, price, amount):
    data = parse_object(f'{{"n": {number}, "p": {price}}}')
    assert amount_of(data, "n", "p") == (amount and Decimal(amount))


def test_differences_between_expected_and_stored_cells(spark):
    def cells(**values):
        rows = [("t", "1", "info", name, value) for name, value in values.items()]
        return spark.createDataFrame(rows, "sink_table string, row_key string, family string, qualifier string, value string")

    got = cdc.cell_differences(cells(same="x", other="new", missing=""), cells(same="x", other="old", left="y"))
    assert {(r.qualifier, r.expected, r.stored) for r in got.collect()} == {
        ("other", "new", "old"), ("missing", "", None), ("left", None, "y")}


def test_copy_of_a_table_that_changes_while_it_is_read(spark, tmp_path):
    """Made-up rows change before, between and after the reads of two chunks; the copy stops after the first."""
    log = [change(0, "t", "insert", id=1, v="a"), change(1, "t", "insert", id=2, v="a"), change(2, "t", "insert", id=3, v="a"),
           change(3, "t", "insert", id=4, v="a"),
           # The first chunk (odd ids) is read at minute 4, the second one (even ids) at minute 8.
           change(5, "t", "update", id=1, v="b"), change(6, "t", "delete", id=2, v="a"), change(7, "t", "update", id=4, v="b"),
           (0, 8, at(8), "{broken"),
           change(9, "t", "delete", id=3, v="a"), change(10, "t", "insert", id=6, v="c"), change(11, "t", "insert", dic_code="x1")]
    table = spark.createDataFrame(log, LOG)
    whole = live_copy.row_changes(cdc.clean_changes(cdc.parse_changes(table))).cache()
    root, now, reads = str(tmp_path / "copy"), {0: 4, 1: 8}, []

    def read(chunk):
        reads.append(chunk)
        seen = whole.where((F.col("id").try_cast("int") % 2 == 1 - chunk) & (F.col("timestamp") <= F.lit(at(now[chunk]))))
        return cdc.held_rows(cdc.newest_per_row(seen))

    def follow(rows):
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = spark.readStream.schema(table.schema).parquet(str(tmp_path / "log"))
        live_copy.change_stream(stream, root, str(tmp_path / "checkpoint"))

    def copy():
        return {r.row_id: r.data.get("v") for r in live_copy.copied_rows(spark, root).collect()}

    assert live_copy.copy_chunks(spark, [0], lambda: at(now[len(reads)]), read, root) == [0]
    follow(log[4:6])
    assert copy() == {"1": "b", "3": "a"}
    assert live_copy.copy_chunks(spark, [0, 1], lambda: at(now[len(reads)]), read, root) == [1]
    # The second chunk was read after the change of row 4, which the log brings only now.
    assert copy() == {"1": "b", "3": "a", "4": "b"}
    follow(log[6:])
    assert copy() == {"1": "b", "4": "b", "6": "c", "x1": None}
    assert live_copy.copy_chunks(spark, [0, 1], lambda: at(now[len(reads)]), read, root) == [] and reads == [0, 1]

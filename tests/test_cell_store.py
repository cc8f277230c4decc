"""Stored wide-column tables against a dictionary that applies the same batches. All cells are made up for the tests."""

import random

from tidewater.sinks.cell_store import CellStore

CELLS = "table_name string, row_key string, family string, qualifier string, value string, version long"
REQUESTS = "table_name string, row_key string, family string, qualifier string, scope string"


def apply_delete(stored, table, row, family, qualifier, scope):
    cell = (table, row, family, qualifier)
    if scope == "latest" and None not in cell:
        newest = max((v for c, v in stored if c == cell), default=None)
        stored.pop((cell, newest), None)
    covers = {"column": (4, cell), "family": (3, cell[:3]), "row": (2, cell[:2])}
    if scope in covers and None not in covers[scope][1]:
        n, names = covers[scope]
        for key in [k for k in stored if k[0][:n] == names]:
            del stored[key]


def test_batches_equal_a_dictionary_and_compaction_changes_nothing(spark, tmp_path):
    rng, stored = random.Random(8), {}
    store = CellStore(spark, str(tmp_path / "cells"), prefix=1)

    def cell():
        return rng.choice(["ns:a", "b"]), rng.choice(["", "1", "10", "2é", "31"]), rng.choice("fg"), rng.choice("pq")

    def seen():
        return {((r.table_name, r.row_key, r.family, r.qualifier), r.version): r.value for r in store.versions().collect()}

    assert seen() == {}
    for batch in range(6):
        if batch in (1, 4):
            requests = [(*cell(), rng.choice(["latest", "latest", "column", "family", "row", "Latest", None])) for _ in range(9)]
            requests += [("b", "1", "f", None, "column"), ("b", "1", None, None, "family"), ("b", "absent", None, None, "row")]
            rows = spark.createDataFrame(requests, REQUESTS)
            for _ in range(2):
                store.delete(rows, batch)
            for request in requests:
                apply_delete(stored, *request)
        else:
            puts = [(*cell(), rng.choice(["", "x", "y", "ü"]), rng.randint(1, 4)) for _ in range(60)]
            for _ in range(2):
                store.put(spark.createDataFrame(puts, CELLS), batch)
            for *names, value, version in puts:
                key = (tuple(names), version)
                stored[key] = max(stored.get(key, ""), value)
        assert seen() == stored, batch
    store.compact()
    assert seen() == stored
    assert store._rows().where("scope IS NOT NULL").isEmpty()


def test_a_slice_that_loses_all_cells_stays_empty(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "cells"))
    store.put(spark.createDataFrame([("t", "1", "f", "q", "v", 1), ("t", "22", "f", "q", "w", 1)], CELLS), 1)
    store.delete(spark.createDataFrame([("t", "1", None, None, "row")], REQUESTS), 2)
    store.compact()
    assert [tuple(r) for r in store.current().collect()] == [("t", "22", "f", "q", "w", 1)]
    assert store._rows().where("value = 'v'").isEmpty()


def test_only_touched_slices_are_written_and_only_slices_in_range_read(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "cells"))
    store.put(spark.createDataFrame([("t", str(k), "f", "q", "v", 1) for k in range(100, 1000)], CELLS), 1)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "cells").rglob("*.parquet")}
    store.put(spark.createDataFrame([("t", "105", "f", "q", "new", 2)], CELLS), 2)
    left = {f: f.stat().st_mtime_ns for f in (tmp_path / "cells").rglob("*.parquet")}
    assert {f.parent.name for f in files if left.get(f) != files[f]} == {"slice=k10"}
    scanned = store.current("t", "105", "115")
    assert {r.row_key: r.value for r in scanned.collect()} == {"105": "new", **{str(k): "v" for k in range(106, 116)}}
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "slice" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_cells_are_sorted_once_for_all_markers(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "cells"))
    store.put(spark.createDataFrame([("t", "10", "f", "q", "x", 1)], CELLS), 1)
    assert plan_of(store.versions()).split("== Initial Plan ==")[-1].count(" Sort [") == 1


def test_compaction_sends_no_rows_by_slice(spark, tmp_path):
    """A slice may hold much of a table, so its rows must not meet in one task."""
    store, written = CellStore(spark, str(tmp_path / "cells")), []
    store.put(spark.createDataFrame([("t", "10", "f", "q", "x", 1), ("t", "20", "f", "q", "y", 1)], CELLS), 1)
    store.delete(spark.createDataFrame([("t", "10", "f", "q", "column")], REQUESTS), 2)
    store._write = written.append
    store.compact()
    assert "Join" not in plan_of(written[0])
    assert [r.row_key for r in written[0].collect()] == [None]

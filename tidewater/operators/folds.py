"""Folds written by users, over each key's rows in order, that stay parallel when one key is busy.

A fold takes a state and the next rows of a key and gives the new state and the rows to put out. The rows of a busy
key are cut into buckets by ranges of the order column, and all buckets are folded at once, each from the start
state. Any other key is one bucket, so the stored states grow with the keys and not with keys times ranges. What a bucket really starts from is the state that the one before it ends with:

* a fold whose states can be merged gets it by merging the ends of all earlier buckets;
* any other fold is run again for the buckets whose start turns out different, until none is left. Folds that
  forget, such as thinning or debouncing, need a round or two, as their ends soon don't depend on the start.

Then every bucket is folded once more from its right start to put out its rows. No task holds more than a
batch of rows.
"""

from __future__ import annotations

import json
from typing import Any, Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, cut_busy_keys
from tidewater.session import checkpoint_root

#: Takes the state and the next rows of one key; gives the new state and the rows to put out. However the rows
#: are cut into calls, the result must be the same. A state is anything that JSON can hold.
Step = Callable[[Any, pa.Table], tuple[Any, pa.Table]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """Stretches of rows with the same key, bucket and start, which are the first three columns."""
    for batch in batches:
        if len(batch):
            changes = pc.or_(*[pc.not_equal(column.slice(1), column.slice(0, len(batch) - 1)) for column in batch.columns[:2]])
            cuts = [0, *(np.flatnonzero(np.asarray(changes)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                yield tuple(part.column(i)[0].as_py() for i in range(3)), pa.Table.from_batches([part]).drop_columns(["_key", "_bucket", "_start"])


def fold_rows(rows: DataFrame, step: Step, start: Any, schema: str, *, key: str = "id", order: str = "seq",
              merge: Callable[[Any, Any], Any] | None = None, bucket: Column | None = None) -> DataFrame:
    """What ``step`` puts out for every key's rows in ``order``, with the columns of ``schema``.

    ``start`` is each key's first state. ``merge(a, b)``, if the fold has one, gives the state after two
    stretches of rows from the states that each gives alone. Rows without a key are left out. The order must be
    unique within a key. An empty input gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    named, tasks = rows.where(F.col(key).isNotNull()), 0
    if bucket is None:
        named, tasks = cut_busy_keys(named, [key], order)
        bucket = F.coalesce(BUCKET, F.lit(0))
    kept = named.select(F.col(key).alias("_key"), bucket.alias("_bucket"), *rows.columns)
    kept = kept.repartition(*([tasks] if tasks else []), "_key", "_bucket").checkpoint()
    kind = kept.schema["_key"].dataType.simpleString()
    first, place = json.dumps(start), ["_key", "_bucket"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Any, pa.Table]]:
        at = state = None
        for names, part in _runs(batches):
            if names != at:
                at, state = names, json.loads(names[2])
            state, out = step(state, part)
            yield names, state, out

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for names, state, _ in run(batches):
            if last and last[:3] != names:
                yield pa.RecordBatch.from_pylist([dict(zip((*place, "_start", "_end"), last))])
            last = (*names, json.dumps(state))
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip((*place, "_start", "_end"), last))])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, out in run(batches):
            yield from out.to_batches()

    def started(starts: DataFrame) -> DataFrame:
        return kept.join(starts, place).select(*place, "_start", *rows.columns).sortWithinPartitions(*place, order)

    end_schema = f"_key {kind}, _bucket long, _start string, _end string"
    found = kept.withColumn("_start", F.lit(first)).select(*place, "_start", *rows.columns).sortWithinPartitions(*place, order).mapInArrow(
        ends, end_schema).checkpoint()
    if merge:
        def chain(table: pa.Table) -> pa.Table:
            table, state, starts = table.sort_by("_bucket"), start, []
            for end in table["_end"].to_pylist():
                starts.append(json.dumps(state))
                state = merge(state, json.loads(end))
            return table.select(place).append_column("_start", pa.array(starts, pa.string()))

        starts = found.groupBy("_key").applyInArrow(chain, f"_key {kind}, _bucket long, _start string").checkpoint()
    else:
        before = F.coalesce(F.lag("_end").over(Window.partitionBy("_key").orderBy("_bucket")), F.lit(first))
        while True:
            starts = found.select(*place, F.col("_start").alias("_used"), before.alias("_start"), "_end")
            wrong = starts.where("_start <> _used").select(*place, "_start").checkpoint()
            if wrong.isEmpty():
                break
            again = started(wrong).mapInArrow(ends, end_schema)
            found = found.join(wrong, place, "left_anti").unionByName(again).checkpoint()
        starts = found.select(*place, "_start")
    return started(starts).mapInArrow(outputs, schema)


def deadband(width: int, value: str = "vc") -> Step:
    """Keep a row if its value differs by more than ``width`` from that of the last row kept, or is the first.

    ``skipped`` counts the rows left out since then. The state is the last value kept and that count.
    """
    def step(state: list | None, rows: pa.Table) -> tuple[list, pa.Table]:
        kept, left = state or (None, 0)
        places, skipped = [], []
        for place, level in enumerate(rows[value].to_pylist()):
            if kept is None or abs(level - kept) > width:
                places.append(place)
                skipped.append(left)
                kept, left = level, 0
            else:
                left += 1
        return [kept, left], rows.take(pa.array(places, pa.int64())).append_column("skipped", pa.array(skipped, pa.int64()))

    return step

"""Per-row keyed results on streams: one stateful processor driven by small fold definitions.

Each fold turns a key's state and its next row (in ``seq`` order) into the new state and
an optional output row. The state is a small JSON document in checkpointed value state, so a
restarted query continues every key where it stopped. Within a micro-batch a key's rows are
sorted by ``seq`` first; results equal the batch operators when a key's ``seq`` rises from one
micro-batch to the next.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


@dataclass(frozen=True)
class Fold:
    """``step(state, row) -> (state, output or None)``; ``output`` is a tuple in ``schema`` order."""

    name: str
    initial: Callable[[], dict]
    step: Callable[[dict, dict], tuple]
    schema: str
    inputs: tuple[str, ...] = ("seq", "id", "ts", "vc")


def _sum(st, r):
    st["s"] += r["vc"]
    return st, (r["seq"], r["id"], st["s"])


def _avg(st, r):
    st["s"] += r["vc"]
    st["n"] += 1
    return st, (r["seq"], r["id"], st["s"] / st["n"])


def _extreme(st, r):
    if st["n"] == 0:
        st.update(first_ts=r["ts"], hi=r["vc"], lo=r["vc"])
    st["n"] += 1
    st["hi"], st["lo"] = max(st["hi"], r["vc"]), min(st["lo"], r["vc"])
    return st, (r["seq"], r["id"], st["first_ts"], st["hi"], st["lo"])


def _extreme_by(st, r):
    if st["best"] is None or r["vc"] > st["best"][2]:
        st["best"] = [r["seq"], r["ts"], r["vc"]]
    return st, (r["seq"], r["id"], *st["best"])


def _reduce(st, r):
    if st["acc"] is None:
        st["acc"] = [r["ts"], r["vc"]]
    elif r["vc"] > st["acc"][1]:
        st["acc"][1] = r["vc"]
    return st, (r["seq"], r["id"], *st["acc"])


def _topk(k):
    def step(st, r):
        st["top"] = heapq.nlargest(k, st["top"] + [r["vc"]])
        return st, (r["seq"], r["id"], list(st["top"]))
    return step


def _histogram(st, r):
    key = str(r["vc"])
    st["counts"][key] = st["counts"].get(key, 0) + 1
    keys = list(st["counts"])
    return st, (r["seq"], r["id"], [int(k) for k in keys], [st["counts"][k] for k in keys])


def _count_tumbling(size):
    def step(st, r):
        st["buf"].append(r["vc"])
        if len(st["buf"]) < size:
            return st, None
        out = (r["id"], st["no"], list(st["buf"]), sum(st["buf"]))
        st["buf"], st["no"] = [], st["no"] + 1
        return st, out
    return step


def _count_sliding(size, slide):
    def step(st, r):
        st["buf"] = (st["buf"] + [r["vc"]])[-size:]
        st["n"] += 1
        return st, ((r["id"], r["seq"], list(st["buf"])) if st["n"] % slide == 0 else None)
    return step


def _jump_ttl(threshold, keep_above, ttl_us):
    def step(st, r):
        t = r["t"]
        if st["v"] is not None and t - st["last"] >= ttl_us:
            st["v"] = None
        baseline = 0 if st["v"] is None else st["v"]
        if st["v"] is not None:
            st["last"] = t
        out = (r["seq"], r["id"], r["vc"], baseline) if abs(r["vc"] - baseline) > threshold else None
        if r["vc"] > keep_above:
            st["v"], st["last"] = r["vc"], t
        return st, out
    return step


RUNNING_SUM = Fold("running_sum", lambda: {"s": 0}, _sum, "seq long, id string, vc_sum long")
RUNNING_AVG = Fold("running_avg", lambda: {"s": 0, "n": 0}, _avg, "seq long, id string, vc_avg double")
RUNNING_EXTREME = Fold("running_extreme", lambda: {"n": 0}, _extreme,
                       "seq long, id string, first_ts long, vc_max int, vc_min int")
RUNNING_EXTREME_BY = Fold("running_extreme_by", lambda: {"best": None}, _extreme_by,
                          "seq long, id string, max_seq long, ts long, vc int")
RUNNING_REDUCE = Fold("running_reduce", lambda: {"acc": None}, _reduce, "seq long, id string, ts long, vc int")
RUNNING_HISTOGRAM = Fold("running_histogram", lambda: {"counts": {}}, _histogram,
                         "seq long, id string, levels array<int>, counts array<bigint>")
RUNNING_TOPK = Fold("running_topk", lambda: {"top": []}, _topk(3), "seq long, id string, top array<int>")
COUNT_TUMBLING = Fold("count_tumbling", lambda: {"buf": [], "no": 0}, _count_tumbling(5),
                      "id string, window_no long, vcs array<int>, vc_sum long")
COUNT_SLIDING = Fold("count_sliding", lambda: {"buf": [], "n": 0}, _count_sliding(5, 2),
                     "id string, seq long, vcs array<int>")
JUMP_ALERT_TTL = Fold("jump_alert_ttl", lambda: {"v": None, "last": None},
                      _jump_ttl(10, 10, 10_000_000), "seq long, id string, vc int, baseline int",
                      ("seq", "id", "vc", "t"))


class FoldProcessor(StatefulProcessor):
    """Applies a ``Fold`` to each key's rows in ``seq`` order, keeping its state across batches."""

    def __init__(self, fold: Fold):
        self.fold = fold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", T.StructType([T.StructField("json", T.StringType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows)).sort_values("seq")
        st = json.loads(self.state.get()[0]) if self.state.exists() else self.fold.initial()
        out = []
        cols = [pdf[c].tolist() for c in self.fold.inputs]
        for values in zip(*cols):
            st, emitted = self.fold.step(st, dict(zip(self.fold.inputs, values)))
            if emitted is not None:
                out.append(emitted)
        self.state.update((json.dumps(st),))
        names = [c.strip().split(" ")[0] for c in self.fold.schema.split(", ")]
        yield pd.DataFrame(out, columns=names)

    def close(self) -> None:
        pass


def histogram_stream(readings: DataFrame) -> DataFrame:
    """Streaming running histogram per sensor: after each reading, its map from level to count."""
    out = fold_stream(readings, RUNNING_HISTOGRAM)
    return out.select("seq", "id", F.map_from_arrays("levels", "counts").alias("counts"))


def fold_stream(readings: DataFrame, fold: Fold) -> DataFrame:
    """Run ``fold`` per sensor over a stream of readings (valid readings only), append mode."""
    rows = readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
    if "t" in fold.inputs:
        rows = rows.withColumn("t", F.unix_micros("arrival"))
    return rows.select(*fold.inputs).groupBy("id").transformWithStateInPandas(
        statefulProcessor=FoldProcessor(fold), outputStructType=fold.schema, outputMode="Append",
        timeMode="None")

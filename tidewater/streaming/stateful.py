"""Stateful stream processors on ``transformWithStateInPandas``, and deliveries on ``applyInPandasWithState``.

Each processor receives a key's new rows of a micro-batch, orders them by ``seq`` and folds
them into checkpointed state, so results survive restarts and match the batch operators as
long as a key's ``seq`` rises from one micro-batch to the next.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.streaming.sinks import batch_folder, read_or_empty

JUMP_OUTPUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                            T.StructField("vc", T.IntegerType()), T.StructField("prev_vc", T.IntegerType())])
TIMER_OUTPUT = T.StructType([T.StructField("id", T.StringType()), T.StructField("deadline", T.LongType())])


class JumpAlertProcessor(StatefulProcessor):
    """Alerts when a level differs from the key's previous one (0 at first) by more than a threshold."""

    def __init__(self, threshold: int = 10):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.prev = handle.getValueState("prev", T.StructType([T.StructField("vc", T.IntegerType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows)).sort_values("seq")
        prev = int(self.prev.get()[0]) if self.prev.exists() else 0
        out = []
        for seq, vc in zip(pdf["seq"].to_numpy(), pdf["vc"].to_numpy()):
            if abs(int(vc) - prev) > self.threshold:
                out.append((int(seq), key[0], int(vc), prev))
            prev = int(vc)
        self.prev.update((prev,))
        yield pd.DataFrame(out, columns=["seq", "id", "vc", "prev_vc"])

    def close(self) -> None:
        pass


def jump_alert_stream(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Streaming jump alerts per sensor (append mode)."""
    rows = readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull()).select("seq", "id", "vc")
    return rows.groupBy("id").transformWithStateInPandas(
        statefulProcessor=JumpAlertProcessor(threshold), outputStructType=JUMP_OUTPUT,
        outputMode="Append", timeMode="None")


class DeadlineTimerProcessor(StatefulProcessor):
    """Registers a timer ``after_ms`` past each row's event time and emits (key, deadline) when it fires.

    Registering an existing deadline again adds nothing, so every (key, deadline) fires once.
    """

    def __init__(self, after_ms: int):
        self.after_ms = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for ts in pd.unique(pdf["ts"].to_numpy()):
                self.handle.registerTimer(int(ts) + self.after_ms)
        yield pd.DataFrame(columns=["id", "deadline"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]], "deadline": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def event_timer_stream(readings: DataFrame, after_ms: int = 5000) -> DataFrame:
    """Per sensor, timers at ``ts + after_ms`` that fire as the zero-delay event-time watermark passes."""
    rows = (readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
            .select("id", "ts", F.timestamp_millis("ts").alias("event_time"))
            .withWatermark("event_time", "0 seconds"))
    return rows.groupBy("id").transformWithStateInPandas(
        statefulProcessor=DeadlineTimerProcessor(after_ms), outputStructType=TIMER_OUTPUT,
        outputMode="Append", timeMode="EventTime")


def window_topn_stream(readings: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                       n: int = 2) -> DataFrame:
    """Top ``n`` levels per sliding window in two streaming stages, each window ranked once.

    Stage one counts readings per (window, level) and emits each count when the zero-delay
    watermark closes the window; stage two ranks a window's counts as they arrive together.
    Output: window_start, window_end (epoch ms), rnk, vc, cnt, one row per kept rank.
    """
    rows = (readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull())
            .select("vc", F.timestamp_millis("ts").alias("event_time"))
            .withWatermark("event_time", "0 seconds"))
    counts = rows.groupBy(F.window("event_time", size, slide).alias("w"), "vc").agg(
        F.count("*").alias("cnt"))
    ranked = counts.groupBy("w").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), F.col("vc"))
                                            )), 1, n).alias("top"))
    return ranked.select(F.unix_millis(F.col("w.start")).alias("window_start"),
                         F.unix_millis(F.col("w.end")).alias("window_end"),
                         F.posexplode("top").alias("pos", "t")).select(
        "window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rnk"),
        F.col("t.vc").alias("vc"), (-F.col("t.neg")).alias("cnt"))


class RunningCountProcessor(StatefulProcessor):
    """Emits, for each new row of a key in ``order`` columns, the key's row count so far."""

    def __init__(self, key: str, order: list[str]):
        self.key, self.order = key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows)).sort_values(self.order)
        start = int(self.count.get()[0]) if self.count.exists() else 0
        pdf = pdf.assign(cnt=range(start + 1, start + 1 + len(pdf)))
        self.count.update((start + len(pdf),))
        yield pdf[[*self.order, self.key, "cnt"]]

    def close(self) -> None:
        pass


def running_count_stream(rows: DataFrame, key: str, order: list[str], schema: T.StructType) -> DataFrame:
    """Streaming running count per key (rows of one key must arrive in rising ``order``)."""
    return rows.groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningCountProcessor(key, order), outputStructType=schema,
        outputMode="Append", timeMode="None")


CHANGELOG_OUTPUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
                                 T.StructField("id", T.StringType()), T.StructField("vc_sum", T.LongType())])


class SumChangelogProcessor(StatefulProcessor):
    """An updating ``sum(vc)`` per key as change rows: +I first, then -U old and +U new on change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sum = handle.getValueState("sum", T.StructType([T.StructField("s", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows)).sort_values("seq")
        seen = self.sum.exists()
        current = self.sum.get()[0] if seen else None
        current = None if current is None or pd.isna(current) else int(current)
        out = []
        for seq, vc in zip(pdf["seq"].to_numpy(), pdf["vc"].tolist()):
            vc = None if vc is None or pd.isna(vc) else int(vc)
            new = current if vc is None else (vc if current is None else current + vc)
            if not seen:
                out.append((int(seq), "+I", key[0], new))
                seen = True
            elif new != current:
                out.append((int(seq), "-U", key[0], current))
                out.append((int(seq), "+U", key[0], new))
            current = new
        self.sum.update((current,))
        yield pd.DataFrame(out, columns=["seq", "kind", "id", "vc_sum"]).astype({"vc_sum": "Int64"})

    def close(self) -> None:
        pass


def changelog_stream(readings: DataFrame) -> DataFrame:
    """Streaming change rows of ``sum(vc)`` per sensor id (null ids form one group)."""
    rows = readings.select("seq", "id", "vc")
    return rows.groupBy("id").transformWithStateInPandas(
        statefulProcessor=SumChangelogProcessor(), outputStructType=CHANGELOG_OUTPUT,
        outputMode="Append", timeMode="None")


DELIVERY_OUTPUT = T.StructType([
    T.StructField("change", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("msg_id", T.StringType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType())])


PLACE = ["micros", "partition", "offset"]
DELIVERED = [*PLACE, "topic", "msg_id"]
DELIVERED_STATE = "micros array<long>, partition array<int>, offset array<long>, topic array<string>, msg_id array<string>"


def _deliver(key: tuple, copies: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Deliver the earliest copy of each message, and take back later ones delivered before it came."""
    before = pd.DataFrame(dict(zip(DELIVERED, state.get if state.exists else [[]] * len(DELIVERED)))).assign(held=True)
    copied = pd.concat(copies, ignore_index=True).assign(held=False)
    both = pd.concat([before, copied], ignore_index=True) if len(before) else copied
    earliest = both.sort_values(PLACE, kind="stable").drop_duplicates("msg_id")
    new = earliest[~earliest["held"].astype(bool)]
    if len(new):
        gone = before[before["msg_id"].isin(new["msg_id"])].assign(change="retract", key=None, value=None)
        state.update(tuple(earliest[name].tolist() for name in DELIVERED))
        for changes in (gone, new.assign(change="deliver")):
            if len(changes):
                yield changes[DELIVERY_OUTPUT.names]


def delivery_stream(records: DataFrame, slices: int = 1024) -> DataFrame:
    """Topic records with their ``msg_id`` as changes that deliver each message once, whatever order copies come in.

    The earliest copy by timestamp, partition and offset counts. If it comes after another has been delivered,
    that one is retracted. The state keeps the place of one copy for each id, so earlier records needn't be
    read again, and any state store can hold it. Records without an id are all delivered. :func:`delivered` nets
    the stored changes.

    Ids are dealt to ``slices`` by hash, and a micro-batch handles and stores anew each slice that it touches.
    A topic with very many ids needs more of them; a stream keeps the number that it was started with.
    """
    named = records.where(F.col("msg_id").isNotNull()).select(
        F.unix_micros("timestamp").alias("micros"), "partition", "offset", "topic", "key", "value", "msg_id",
        F.pmod(F.xxhash64("msg_id"), F.lit(slices)).alias("slice"))
    changes = named.groupBy("slice").applyInPandasWithState(
        _deliver, DELIVERY_OUTPUT, DELIVERED_STATE, "append", GroupStateTimeout.NoTimeout)
    unnamed = records.where(F.col("msg_id").isNull()).select(F.lit("deliver").alias("change"), *DELIVERY_OUTPUT.names[1:])
    return changes.unionByName(unnamed)


STORED_CHANGES = T.StructType([*DELIVERY_OUTPUT, T.StructField("micros", T.LongType()), T.StructField("batch_id", T.LongType())])


def delivery_writer(root: str):
    """``foreachBatch`` function that stores the changes of :func:`delivery_stream` under ``root/batch_id=<n>``.

    It needs no state store: what was delivered before is read from the folders of earlier batches, so a
    replayed batch stores the same changes again. Batches take records with their ``msg_id``.
    """
    place = F.struct(*[part for name in PLACE for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])

    def earliest(copies: DataFrame, name: str) -> DataFrame:
        copy = F.struct(place.alias("place"), "topic", "partition", "offset", "micros", "key", "value")
        return copies.where("msg_id IS NOT NULL").groupBy("msg_id").agg(F.min_by(copy, place).alias(name))

    def write(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumn("micros", F.unix_micros("timestamp"))
        before = read_or_empty(batch.sparkSession, root, STORED_CHANGES).where((F.col("batch_id") < batch_id) & (F.col("change") == "deliver"))
        held = earliest(before.withColumns({"key": F.lit(None).cast("binary"), "value": F.lit(None).cast("binary")}), "held")
        new = earliest(records, "new").join(held, "msg_id", "left").where("held IS NULL OR new.place < held.place")
        changes = [new.where(f"{copy} IS NOT NULL").select(F.lit(change).alias("change"), "msg_id", f"{copy}.*").drop("place")
                   for change, copy in (("deliver", "new"), ("retract", "held"))]
        unnamed = records.where("msg_id IS NULL").withColumn("change", F.lit("deliver"))
        columns = [*DELIVERY_OUTPUT.names, "micros"]
        stored = changes[0].select(*columns).unionByName(changes[1].select(*columns)).unionByName(unnamed.select(*columns))
        stored.write.mode("overwrite").parquet(batch_folder(root, batch_id))

    return write


def delivered(changes: DataFrame) -> DataFrame:
    """The records that stay delivered after all changes: topic, partition, offset, msg_id, key, value."""
    named = F.struct("msg_id", "key", "value")
    return (changes.groupBy("topic", "partition", "offset")
            .agg(F.bool_or(F.col("change") == "retract").alias("gone"), F.max_by(named, F.col("change") == "deliver").alias("record"))
            .where("NOT gone").select("topic", "partition", "offset", "record.*"))

"""Spells of a sensor's stream: runs of alerts, silences and rises of the level.

Each looks at a reading together with its sensor's earlier ones, on the bucketed scan, so that a
sensor with much of the stream is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, Agg, auto_bucket, running, with_buckets


def alert_runs(readings: DataFrame, key: str = "id") -> DataFrame:
    """Unbroken runs of alerting readings per key, in ``seq`` order.

    ``readings`` has seq, vc and the boolean ``alert``. A run is the readings between two quiet
    ones, with the quiet one that ends it. Output: key, first_seq, start_seq, end_seq, cnt, peak
    (vc and -seq of the first highest reading) and ended. The first run of a key is there even
    if it holds no alert, so that ``join_runs`` knows that an earlier part's run ended.
    """
    quiet = F.when(~F.col("alert"), 1)
    numbered = running(with_buckets(readings, [key], "seq"), keys=[key], order=["seq"], bucket=None,
                       aggs=[Agg("_run", quiet, "count", include_current=False)])
    seq = F.when(F.col("alert"), F.col("seq"))
    peak = F.when(F.col("alert"), F.struct(F.col("vc").alias("vc"), (-F.col("seq")).alias("neg_seq")))
    return (numbered.groupBy(key, "_run")
            .agg(F.min("seq").alias("first_seq"), F.min(seq).alias("start_seq"), F.max(seq).alias("end_seq"),
                 F.count(seq).alias("cnt"), F.max(peak).alias("peak"), F.bool_or(~F.col("alert")).alias("ended"))
            .where((F.col("cnt") > 0) | (F.col("_run") == 0)).drop("_run"))


def join_runs(runs: DataFrame, key: str = "id") -> DataFrame:
    """Episodes from the runs of consecutive parts of a stream; a run may go on in later parts.

    Output: key, start_seq, end_seq, cnt, peak_vc, peak_seq and open, true while nothing quiet followed.
    """
    numbered = running(with_buckets(runs, [key], "first_seq"), keys=[key], order=["first_seq"], bucket=None,
                       aggs=[Agg("_episode", F.when(F.col("ended"), 1), "count", include_current=False)])
    return (numbered.groupBy(key, "_episode")
            .agg(F.min("start_seq").alias("start_seq"), F.max("end_seq").alias("end_seq"), F.sum("cnt").alias("cnt"),
                 F.max("peak").alias("_peak"), (~F.bool_or("ended")).alias("open"))
            .where(F.col("cnt") > 0)
            .select(key, "start_seq", "end_seq", "cnt", F.col("_peak.vc").alias("peak_vc"),
                    (-F.col("_peak.neg_seq")).alias("peak_seq"), "open"))


def silences(signs: DataFrame, after_ms: int, key: str = "id") -> DataFrame:
    """Times at which a key had sent nothing for ``after_ms``, and when it came back.

    ``signs`` has the key, seq and ``t``, the arrival in epoch ms. A key goes silent ``after_ms``
    after a row unless its next row arrives earlier; the last row of each key is always followed
    by silence. Output: key, last_seq, last_t, offline_at, back_at (null if it never came back).
    """
    here = F.struct(F.col("t").alias("t"), F.col("seq").alias("seq"))
    before = running(with_buckets(signs, [key], "t"), keys=[key], order=["t", "seq"], bucket=None,
                     aggs=[Agg("_last", here, "max", include_current=False)]).drop(BUCKET)
    ended = before.where(F.col("t") >= F.col("_last.t") + after_ms).select(key, "_last", F.col("t").alias("back_at"))
    lasting = signs.groupBy(key).agg(F.max(here).alias("_last")).withColumn("back_at", F.lit(None).cast("long"))
    return ended.unionByName(lasting).select(
        key, F.col("_last.seq").alias("last_seq"), F.col("_last.t").alias("last_t"),
        (F.col("_last.t") + after_ms).alias("offline_at"), "back_at")


def strongest_rises(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per key, the largest rise from a reading to one with a later ``ts``; keys without a rise are left out.

    Of equal rises the one with the earliest high, then the earliest low counts. Readings of one
    time are reduced to their lowest and highest level first, so repeated ones change nothing.
    """
    times = readings.groupBy(key, "ts").agg(F.min("vc").alias("_low"), F.max("vc").alias("_high"))
    low = F.struct(F.col("_low").alias("vc"), F.col("ts").alias("ts"))
    with_low = running(with_buckets(times, [key], "ts"), keys=[key], order=["ts"], bucket=None,
                       aggs=[Agg("_from", low, "min", include_current=False)])
    rise = F.col("_high").cast("long") - F.col("_from.vc")
    best = F.struct(rise.alias("rise"), (-F.col("ts")).alias("high_ts"), (-F.col("_from.ts")).alias("low_ts"),
                    F.col("_from.vc").alias("low_vc"), F.col("_high").alias("high_vc"))
    return (with_low.where(rise > 0).groupBy(key).agg(F.max(best).alias("_b"))
            .select(key, (-F.col("_b.low_ts")).alias("low_ts"), "_b.low_vc", (-F.col("_b.high_ts")).alias("high_ts"),
                    "_b.high_vc", "_b.rise"))


def daily_extent(readings: DataFrame, key: str = "id") -> DataFrame:
    """Per day of arrival, the most keys that alerted at once, and the first reading that made it so many.

    ``readings`` has the key, seq, arrival and the boolean ``alert``. A key alerts while its latest
    reading does, however old that is. Output: day, peak, peak_seq, peak_at.
    """
    latest = F.struct(F.col("seq").alias("seq"), F.col("alert").cast("int").alias("alert"))
    known = running(readings, keys=[key], order=["seq"], bucket=auto_bucket(readings, "seq"),
                    aggs=[Agg("_before", latest, "max", include_current=False)])
    change = F.col("alert").cast("int") - F.coalesce("_before.alert", F.lit(0))
    # The same buckets of seq serve the second scan, which runs over all keys together.
    counted = running(known, keys=[], order=["seq"], bucket=None, aggs=[Agg("_extent", change, "sum")])
    most = F.max(F.struct(F.col("_extent").alias("peak"), (-F.col("seq")).alias("neg_seq"), F.col("arrival").alias("at")))
    return (counted.groupBy(F.to_date("arrival").alias("day")).agg(most.alias("_m"))
            .select("day", "_m.peak", (-F.col("_m.neg_seq")).alias("peak_seq"), F.col("_m.at").alias("peak_at")))

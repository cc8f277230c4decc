"""Training order from several sources by weights that change over the course of training.

Each source has a weight schedule, linear between given times from 0 to 1. Its integral is the
source's share of all training words, and the integral up to a time is the words it has to give by
then. Inverting that gives every document, in a seeded order within its source, the time at which
its words are due. Sorted by time, the documents of all sources follow the schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Agg, running
from tidewater.session import read_table

#: Most often that a document is repeated.
MAX_EPOCHS = 3

#: Rows of each source are cut by hash into at least so many buckets, so that a source with much of
#: the corpus is summed up by many tasks; larger inputs have a bucket for every 2^20 rows.
MIN_BUCKETS = 256


def word_count(text: str):
    """Number of words, that is, runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that each source gives, and the pieces of its schedule.

    ``sizes`` is ``(source, source_size)``, ``schedule`` ``(source, time, weight)`` with each
    source's first time 0 and last time 1. Sources share the total of all sizes by the integrals of
    their weights. A source stops at ``max_epochs`` times its size and the others share the rest,
    so there is one level for which ``min(max_epochs * size, level * weight)`` sums to the total;
    with the sources in the order in which they reach their limit, it is the largest that the words
    left by those before a source give to it and those after it.
    """
    own = Window.partitionBy("source").orderBy("time")
    pieces = schedule.select(
        "source", F.col("time").cast("double"), F.col("weight").cast("double"),
        F.lead(F.col("time").cast("double")).over(own).alias("until"),
        F.lead(F.col("weight").cast("double")).over(own).alias("then")).where("until > time").withColumn(
        "area", F.expr("(until - time) * (weight + then) / 2"))
    pieces = pieces.withColumn("before", F.sum("area").over(own) - F.col("area"))
    shares = pieces.groupBy("source").agg(
        F.sum("area").alias("share"), F.array_sort(F.collect_list(F.struct("before", "area", "time", "until", "weight", "then"))).alias("pieces"))
    joined = sizes.join(shares.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "pieces", F.coalesce("share", F.lit(0.0)).alias("share"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("most"))
    order = Window.orderBy(F.expr("most / nullif(share, 0)").asc_nulls_last(), "source")
    all_rows = Window.partitionBy()
    level = F.expr("(total - full) / nullif(open, 0)")
    return (joined.withColumn("total", F.sum("source_size").over(all_rows))
            .withColumn("full", F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(level).over(all_rows))
            .select("source", "source_size", "pieces", "share",
                    F.coalesce(F.least("most", F.col("level") * F.col("share")),
                               F.when(F.col("share") > 0, F.col("most")), F.lit(0.0)).alias("target")))


def training_positions(docs: DataFrame, schedule: DataFrame, *, text: str = "text", doc_id: str = "doc_id",
                       source: str = "source", seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` with a struct column ``mix``: ``size``, ``source_size``, ``target`` and ``positions``.

    ``positions`` holds the times, 0 to 1, at which training reads the document: none if its source
    has reached its target without it, up to ``max_epochs`` if the source is repeated. A source's
    documents come in an order seeded by ``seed`` and a copy is read if its middle word is within the
    target, so the words taken miss the target by half a document at most.

    Null is a source of its own. A source without a schedule, or with weight 0 throughout, is not
    read. Null or empty texts have no words; they get positions but take nothing. Repeated rows are
    separate documents. An empty table gives no rows. A column called ``mix`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "mix"]
    # The caller's columns go by number meanwhile, so that none is called like one made here.
    sized = docs.select(*[F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(columns)], F.col(doc_id).alias("_id"), F.col(source).alias("_source"), word_count(text).alias("_size"),
                        F.xxhash64(F.lit(seed), F.col(doc_id).cast("string")).alias("_order"))
    rows = docs.count()
    buckets = max(MIN_BUCKETS, rows >> 20)
    sized = sized.withColumn("_bucket", F.shiftrightunsigned("_order", 1) % buckets)
    counted = sized.groupBy("_source", "_bucket").agg(F.sum("_size").alias("size"))
    sizes = counted.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    ahead = Window.partitionBy("_source").orderBy("_bucket")
    starts = counted.select("_source", "_bucket", (F.sum("size").over(ahead) - F.col("size")).alias("start"))
    plan = starts.join(source_targets(sizes, schedule, max_epochs), F.col("_source").eqNullSafe(F.col("source"))).select(
        F.col("_source").alias("_of"), F.col("_bucket").alias("_in"), "start", "source_size", "target", "share", "pieces")
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "_id", "_size").rowsBetween(Window.unboundedPreceding, 0)
    joined = sized.join(plan, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_in")))
    middle = joined.withColumn("_middle", F.col("start") + F.sum("_size").over(inside) - F.col("_size") / 2)
    due = middle.withColumn("_due", F.expr(
        f"filter(transform(sequence(0, {max_epochs - 1}), i -> (_middle + i * source_size) / nullif(target, 0)), q -> q < 1)"))
    # Within a piece the words due are its area so far: a quadratic in the time since its start.
    position = """transform(coalesce(_due, array()), q -> try_element_at(transform(
        filter(pieces, p -> p.before <= q * share), p -> p.time + least(p.until - p.time, coalesce(
            2 * (q * share - p.before) / nullif(p.weight + sqrt(greatest(0, p.weight * p.weight
                + 2 * (p.then - p.weight) / (p.until - p.time) * (q * share - p.before))), 0), 0))), -1))"""
    return due.select(*[F.col(f"column{i}").alias(c) for i, c in enumerate(columns)], F.struct(
        F.col("_size").alias("size"), "source_size", "target", F.expr(position).alias("positions")).alias("mix"))


def mixed_order(docs: DataFrame, schedule: DataFrame, **options) -> DataFrame:
    """The rows that training reads, in its order: the columns of ``docs``, repeats included."""
    placed = training_positions(docs, schedule, **options)
    read = placed.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.explode("mix.positions").alias("position"))
    return read.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def reading_places(placed: DataFrame, row: str) -> DataFrame:
    """``placed``, from ``training_positions``, with ``places``: the numbers, from 1, of the document's readings in training order.

    ``row`` is a column that tells the rows apart. All readings are sorted by position in ranges, each by
    one task, and a range goes on from the number of readings before it. Documents that aren't read have no places.
    """
    ranges = max(MIN_BUCKETS, placed.count() >> 18)
    read = placed.select(row, F.explode_outer("mix.positions").alias("position"), F.struct(
        *[F.col(f"`{c}`") for c in placed.columns]).alias("_placed"))
    # Documents without a reading come first, spread over ranges of their own.
    part = F.coalesce(F.floor(F.col("position") * ranges), -1 - F.pmod(F.xxhash64(row), F.lit(ranges)))
    numbered = running(read, keys=[], order=["position", row], bucket=part, aggs=[Agg("place", F.col("position"), "count")])
    return numbered.groupBy(row).agg(
        F.first("_placed").alias("_placed"),
        F.array_sort(F.collect_list(F.when(F.col("position").isNotNull(), F.col("place")))).alias("places")).select("_placed.*", "places")


def ranked_schedule(docs: DataFrame, source: str = "source") -> DataFrame:
    """Average weights 1, 2, 3, repeating, for the sources in code point order, null last.

    Every other source starts at one and a half times its weight and falls to half of it; the rest
    rise from half to one and a half.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = docs.select(F.col(source).alias("source")).distinct().withColumn("n", number)
    knots = F.explode(F.array(F.struct(F.lit(0.0).alias("time"), (1.5 - F.col("n") % 2).alias("tilt")),
                              F.struct(F.lit(1.0).alias("time"), (0.5 + F.col("n") % 2).alias("tilt"))))
    return ranked.select("source", "n", knots.alias("knot")).select(
        "source", "knot.time", ((F.col("n") % 3 + 1) * F.col("knot.tilt")).alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a curriculum over all sources takes, and at which places of the training order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    placed = training_positions(docs.withColumn("row", F.monotonically_increasing_id()), ranked_schedule(docs))
    return reading_places(placed.select("row", "doc_id", "mix"), "row").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.size("places") * F.col("mix.size")).cast("long").alias("taken"), "mix.positions", "places")

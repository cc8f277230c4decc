"""URL filtering against dated block and allow lists, as they stood when each page was fetched.

A list is a history of entries added and removed. For every host the entries that concern it become
a timeline of intervals without overlap, each with the number of entries in force. A capture then
meets exactly one interval, that of its fetch time, by an equi-join on the host with a range
condition: the answer is what the lists said then, not what they say now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A URL up to its host, the group, with user info before it and a port after it.
_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?+(\[[^\]/?#\\\s]*\]|[^:/?#\\\s]*)(?::[0-9]*)?(?=[/?#\\]|$)"


def host_of(url: str | Column) -> Column:
    """The lower-case host of a URL, without a final dot; null if there is none.

    Only the part that names the host is looked at, so characters that a path or query shouldn't
    hold don't matter. Hosts may have underscores and letters beyond ASCII.
    """
    host = F.lower(F.regexp_extract(F.trim(url), _AUTHORITY, 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org`` gives ``a.b.org``, ``b.org`` and ``org``."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "."))


def list_intervals(entries: DataFrame) -> DataFrame:
    """``(action, domain, begins, ends)``: when each entry of a dated list was in force.

    ``entries`` has ``list``, ``domain``, ``action`` (``block`` or ``allow``), ``change`` (``add`` or
    ``remove``) and ``changed_at``. An entry holds from its addition to the next change of the same
    list, action and domain; ``ends`` is null while it still holds. Adding it twice is one entry
    after another. Of changes at one instant a removal comes first. Entries without a domain, action
    or time, and changes other than these two, are ignored.
    """
    known = entries.where("domain IS NOT NULL AND changed_at IS NOT NULL AND action IN ('block', 'allow') AND change IN ('add', 'remove')")
    own = Window.partitionBy("list", "action", "domain").orderBy("changed_at", F.col("change") == "add")
    return (known.withColumn("domain", F.lower("domain")).withColumn("ends", F.lead("changed_at").over(own))
            .where("change = 'add' AND (ends IS NULL OR ends > changed_at)")
            .select("action", "domain", F.col("changed_at").alias("begins"), "ends"))


def host_timelines(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """``(host, begins, ends, n_block, n_allow)`` for the hosts that any entry concerns.

    Intervals of one host never overlap; the first one begins with its first entry.
    """
    concerned = hosts.withColumn("domain", F.explode(_domains(F.col("host")))).join(intervals, "domain")
    block = F.when(F.col("action") == "block", 1).otherwise(0)
    changes = concerned.select("host", block.alias("block"), F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")))).alias("change")).where("change.at IS NOT NULL")
    steps = changes.groupBy("host", F.col("change.at").alias("begins")).agg(
        F.sum(F.col("change.step") * F.col("block")).alias("block"),
        F.sum(F.col("change.step") * (1 - F.col("block"))).alias("allow"))
    line = Window.partitionBy("host").orderBy("begins")
    return steps.select("host", "begins", F.lead("begins").over(line).alias("ends"),
                        F.sum("block").over(line).alias("n_block"), F.sum("allow").over(line).alias("n_allow"))


def filter_captures(captures: DataFrame, entries: DataFrame, *, url: str = "url", fetched_at: str = "fetched_at",
                    result: str = "listed") -> DataFrame:
    """Add a struct column ``result``: ``host``, ``n_block``, ``n_allow`` and ``blocked``.

    An entry concerns its domain and all hosts below it. A capture is blocked if, when it was
    fetched, at least one block entry and no allow entry was in force; an entry counts from the
    instant of its addition and no longer at that of its removal.

    Captures with a null or malformed URL, or without a fetch time, meet no entry and are not
    blocked. Repeated captures are judged each on its own, none is dropped, and an empty list blocks
    nothing. A column called ``result`` is replaced; others pass through.
    """
    columns = [F.col(f"`{c}`") for c in captures.columns if c.lower() != result.lower()]
    named = captures.select(F.struct(*columns).alias("row"), host_of(F.col(url)).alias("_host"), F.col(fetched_at).alias("_fetched"))
    hosts = named.where("_host IS NOT NULL").select(F.col("_host").alias("host")).distinct()
    line = host_timelines(hosts, list_intervals(entries)).select(*[F.col(c).alias(f"_line_{c}") for c in
                                                                  ("host", "begins", "ends", "n_block", "n_allow")])
    found = named.join(line, F.expr("_host = _line_host AND _fetched >= _line_begins "
                                    "AND (_line_ends IS NULL OR _fetched < _line_ends)"), "left")
    block, allow = (F.coalesce(F.col(f"_line_n_{x}"), F.lit(0)) for x in ("block", "allow"))
    return found.select("row.*", F.struct(F.col("_host").alias("host"), block.alias("n_block"), allow.alias("n_allow"),
                                           ((block > 0) & (allow == 0)).alias("blocked")).alias(result))

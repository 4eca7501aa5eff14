"""Captures filtered by dated URL lists, each by the entries in force when it was fetched.

A list's history is a table of dated entries that add a host to a list or remove
it.  The entries of a host become validity intervals, and each capture is joined
as of its fetch time, on its host and every parent domain.

Cases: a capture without a URL, host or fetch time is on no list.  An entry holds
from its own moment on; of entries for the same list, host and moment a removal
wins.  Adding a host twice or removing one that isn't listed changes nothing.
Entries with a null are ignored.  Repeated captures are each judged; rows that
share a ``page_id`` and all else stay separate.  An empty list blocks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.tables import store


def url_host(url: Column) -> Column:
    """The lower-case host of a URL without a leading ``www.``, or null."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, host, since, until) from dated entries (list, host, action, changed_at).

    ``action`` is ``add`` or ``remove``; ``until`` is the first moment at which the
    host is no longer listed, or null.
    """
    plain = entries.select(F.col("list"), F.regexp_replace(F.lower(F.trim("host")), r"^www\.|\.$", "").alias("host"),
                           (F.lower("action") == "add").alias("listed"), F.col("changed_at").alias("since"))
    moments = plain.dropna().groupBy("list", "host", "since").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list", "host").orderBy("since")
    before = F.coalesce(F.lag("listed").over(history), F.lit(False))
    changes = moments.withColumn("_before", before).where(F.col("listed") != F.col("_before"))
    return (changes.withColumn("until", F.lead("since").over(history)).where("listed")
                   .select("list", "host", "since", "until"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures (page_id, url, fetched_at) with ``lists``, those in force against each, and ``blocked``."""
    intervals = store(validity_intervals(entries), "list-intervals")
    rows = captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("_host"))
    hosts = rows.where(F.col("fetched_at").isNotNull()).select("_host", "fetched_at").dropna().distinct()
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = hosts.select("_host", "fetched_at", F.explode(domains).alias("_domain"))
    in_force = ((F.col("_domain") == F.col("host")) & (F.col("since") <= F.col("fetched_at"))
                & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    listed = (asked.join(intervals, in_force).groupBy(F.col("_host").alias("_h"), F.col("fetched_at").alias("_t"))
                   .agg(F.sort_array(F.collect_set("list")).alias("_lists")))
    found = F.coalesce("_lists", F.array().cast("array<string>"))
    return (rows.join(listed, (F.col("_host") == F.col("_h")) & (F.col("fetched_at") == F.col("_t")), "left")
                .select("page_id", "url", "fetched_at", found.alias("lists"), (F.size(found) > 0).alias("blocked")))

"""URL filter lists that change over time.

A list is a log of dated entries.  Each entry becomes a validity interval, and
every capture is judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flock.llm.arrays import with_computed
from flock.operators.common import small


def _plain(url: str | Column) -> Column:
    """Host and path in one string: no scheme, user, port, query or fragment; the host in lower case."""
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"
    url = F.col(url) if isinstance(url, str) else url
    return F.concat(F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"\.$", ""), F.regexp_extract(url, parts, 2))


def validity_intervals(entries: DataFrame, pattern_col: str = "pattern", listed_col: str = "listed",
                       since_col: str = "since") -> DataFrame:
    """``pattern, valid_from, valid_to`` for each span of time in which a pattern was listed.

    ``listed`` tells whether the pattern is on the list from ``since`` on.  Of
    entries with the same pattern and time, one that lists it wins.  An
    interval excludes its end, which is null while it is open.  Entries with
    a null or empty pattern, a null time or a null flag are skipped.
    """
    dated = (entries.select(F.regexp_replace(_plain(pattern_col), "/$", "").alias("pattern"),
                            F.col(since_col).alias("valid_from"), F.col(listed_col).alias("listed"))
             .filter("pattern <> '' and valid_from is not null and listed is not null")
             .groupBy("pattern", "valid_from").agg(F.bool_or("listed").alias("listed")))
    order = Window.partitionBy("pattern").orderBy("valid_from")
    return (dated.withColumn("valid_to", F.lead("valid_from").over(order)).filter("listed")
            .select("pattern", "valid_from", "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and ``blocked_by``, the longest pattern that was active at fetch time.

    A pattern without a path covers its domain and all subdomains; one with a
    path covers that path of that host and all below it.  Captures with a null
    url or time are not blocked, and rows equal in both get equal answers.
    Existing columns named like the two new ones are replaced.
    """
    intervals = validity_intervals(entries).withColumn("depth", F.size(F.split("pattern", "/")) - 1)
    deepest = intervals.agg(F.coalesce(F.max("depth"), F.lit(0)).alias("deepest"))
    asked = (captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("time"))
             .filter("url is not null and time is not null").distinct())
    parts = with_computed(asked.crossJoin(F.broadcast(deepest)), steps=F.split(_plain("url"), "/"))
    named = with_computed(parts, labels=F.split(F.get("steps", F.lit(0)), r"\."))
    domains = F.transform("labels", lambda _, i: F.array_join(F.slice("labels", i + 1, F.size("labels")), "."))
    # Only as many steps of a path as the deepest pattern has.
    depth = F.least(F.size("steps") - 1, F.col("deepest"))
    paths = F.when(depth > 0, F.transform(F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice("steps", 1, n + 1), "/")))
    keys = named.select("url", "time", F.explode(F.array_distinct(F.concat(domains, F.coalesce(paths, F.array())))).alias("pattern"))
    active = (keys.join(small(intervals.drop("depth")), "pattern")
              .filter("valid_from <= time and (valid_to is null or time < valid_to)")
              .groupBy("url", "time").agg(F.max(F.struct(F.length("pattern"), "pattern")).alias("best"))
              .select("url", "time", F.col("best.pattern").alias("by")))
    # The whole row travels as one column, so that its names can't clash with those used here.
    rows = captures.select(F.struct("*").alias("row"), F.col(url_col).alias("url"), F.col(time_col).alias("time"))
    kept = [F.col("row")[c].alias(c) for c in captures.columns if c not in ("blocked", "blocked_by")]
    return (rows.join(active, ["url", "time"], "left")
            .select(*kept, F.col("by").isNotNull().alias("blocked"), F.col("by").alias("blocked_by")))

"""How long search requests wait for the first post about their term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flock.operators import routing
from flock.operators.common import materialize
from flock.session import run_folder


def request_waits(requests: DataFrame, posts: DataFrame, slot_s: int = 60) -> DataFrame:
    """``offset, term, requested_at, first_post_at, wait_seconds``: one row per request that names a term.

    ``requests`` has ``offset, ts, search_str`` and ``posts`` has ``ts, tweet``.
    The first post is the earliest one at or after the request that matches
    the term; both last columns are null if there is none, or if the request
    has no time.  Posts without text or time match nothing.

    Time is cut into slots of ``slot_s`` seconds.  A request first looks in its own
    slot, then takes the first post of the next slot that has any, so a term
    that most posts match is still spread over as many tasks as it has slots.
    """
    asked = (requests.select("offset", F.trim("search_str").alias("term"), F.col("ts").alias("requested_at"))
             .filter(F.col("term") != "").withColumn("_key", F.lower("term")))
    terms = asked.select(F.col("_key").alias("term")).distinct()
    posted = routing.route_posts(posts.filter("ts is not null"), terms, ["ts"]).select("term", "ts", F.col("ts").alias("post"))
    moments = posted.unionByName(asked.select(F.col("_key").alias("term"), F.col("requested_at").alias("ts")), allowMissingColumns=True)
    slot = F.floor(F.unix_seconds("ts") / slot_s)
    moments = materialize(moments.filter("ts is not null").groupBy("term", "ts").agg(F.max("post").alias("post"))
                          .withColumn("slot", slot), run_folder(requests.sparkSession, "request-moments"))

    # Latest first: the rows up to a request's own are then those that follow it in time.
    inside = Window.partitionBy("term", "slot").orderBy(F.desc("ts"))
    after = Window.partitionBy("term").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    later = moments.groupBy("term", "slot").agg(F.min("post").alias("first")).select(
        "term", "slot", F.min("first").over(after).alias("later"))
    found = (moments.withColumn("own", F.min("post").over(inside)).join(later, ["term", "slot"])
             .select(F.col("term").alias("_key"), F.col("ts").alias("requested_at"), F.coalesce("own", "later").alias("first_post_at")))
    wait = (F.unix_micros("first_post_at") - F.unix_micros("requested_at")) / 1e6
    return (asked.join(found, ["_key", "requested_at"], "left")
            .select("offset", "term", "requested_at", "first_post_at", wait.alias("wait_seconds")))

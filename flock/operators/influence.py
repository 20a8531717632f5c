"""Influence of accounts in the network of who mentions whom: weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flock.operators.common import materialize
from flock.session import run_folder

# '@' and a handle: a letter, then one or more letters, digits, '-' or '_'.
_MENTION = r"@([A-Za-z][A-Za-z0-9_-]+)"
STEPS_PER_WRITE = 5


def mentions(posts: DataFrame, text_col: str = "tweet", author_col: str = "username") -> DataFrame:
    """``author, mentioned, n``: how many of an author's posts mention an account, in lower case.

    A post counts once for each account in it; authors don't mention themselves.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all(text_col, F.lit(_MENTION), F.lit(1)), F.lower))
    pairs = posts.select(F.lower(author_col).alias("author"), F.explode(found).alias("mentioned"))
    return pairs.filter("author <> mentioned").groupBy("author", "mentioned").agg(F.count(F.lit(1)).alias("n"))


def rank_accounts(accounts: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``account, influence``: the converged PageRank of each account; all of them add up to 1.

    ``accounts`` has one row per ``account``; ``links`` has ``author, mentioned, n``
    with each pair once and both ends among the accounts.  Accounts pass on their influence in
    proportion to ``n``; one without links passes it evenly to all.

    That even share is the same for every account, so it only scales the
    result.  The steps therefore leave it out, start from 1 for each account
    and are divided by their sum at the end.  Only accounts that pass something
    on have to take part in them.  A step is one join on the links'
    partitioning and one aggregation, combined before its shuffle.  Steps end
    when another one would move less than ``tolerance`` of the whole.
    """
    spark = accounts.sparkSession
    root = run_folder(spark, "influence")
    out = links.groupBy("author").agg(F.sum("n").alias("all"))
    shares = materialize(links.join(out, "author").select("author", "mentioned", (damping * F.col("n") / F.col("all")).alias("share")),
                         f"{root}/links")
    # What an account receives counts further only if it mentions somebody itself.
    passing = materialize(shares.select("author").distinct(), f"{root}/authors")
    inner = materialize(shares.join(passing.withColumnRenamed("author", "mentioned"), "mentioned", "left_semi"), f"{root}/inner")

    def received(scores: DataFrame, along: DataFrame) -> DataFrame:
        return (along.join(scores, "author").groupBy("mentioned")
                .agg(F.sum(F.col("share") * F.col("score")).alias("received")))

    scores = passing.withColumn("score", F.lit(1.0))
    step = 0
    while True:
        before = scores
        for _ in range(STEPS_PER_WRITE):
            before = scores
            scores = (passing.join(received(scores, inner).withColumnRenamed("mentioned", "author"), "author", "left")
                      .select("author", (1 + F.coalesce("received", F.lit(0.0))).alias("score")))
        change = scores.join(before.withColumnRenamed("score", "last"), "author")
        scores = materialize(change, f"{root}/step={step}")
        moved, total = scores.agg(F.sum(F.abs(F.col("score") - F.col("last"))), F.sum("score")).first()
        scores, step = scores.select("author", "score"), step + 1
        if not total or moved * damping / (1 - damping) <= tolerance * total:
            break
    final = materialize(accounts.select("account").join(received(scores, shares).withColumnRenamed("mentioned", "account"), "account", "left")
                        .select("account", (1 + F.coalesce("received", F.lit(0.0))).alias("score")), f"{root}/scores")
    whole = final.agg(F.sum("score")).first()[0] or 1.0
    return final.select("account", (F.col("score") / whole).alias("influence"))

"""Percentiles of likes from merged daily sketches, within their error of the exact ranks."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from flock.operators.approx import merge_summaries, quantile_summaries
from flock.plans import jobs


def check(estimate, share, values):
    values = sorted(values)
    assert estimate in values
    assert bisect_left(values, estimate) <= (share + 0.005) * len(values) + 1e-9
    assert bisect_right(values, estimate) >= (share - 0.005) * len(values) - 1e-9


def test_likes_per_term(spark, sf001):
    exact = defaultdict(list)
    for r in jobs.route_posts_to_terms(spark, sf001).select("term", "date", "nlikes").collect():
        if r.date is not None and r.nlikes is not None:
            day = r.date.date()
            exact[r.term, "day", day].append(r.nlikes)
            exact[r.term, "week", day - dt.timedelta(days=day.weekday())].append(r.nlikes)
    got = {(r.term, r.period, r.starts): r for r in jobs.term_like_percentiles(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, r in got.items():
        assert r.n_posts == len(exact[key]) and r.p50 <= r.p90 <= r.p99
        for estimate, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            check(estimate, share, exact[key])


def test_merged_sketches_keep_their_bound(spark):
    # A skewed distribution with many ties, over days of very different sizes.
    rows = spark.range(200_000).select((F.floor(F.sqrt(F.col("id") / 5000)) % 7).alias("day"),
                                       F.floor(F.exp(F.rand(3) * 9)).cast("bigint").alias("likes")).persist()
    week = merge_summaries(quantile_summaries(rows, ["day"], "likes"), [F.lit(0).alias("week")])
    values = [r.likes for r in rows.collect()]
    for share in (0.5, 0.9, 0.99):
        estimate, n = week.select(F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)), "n").first()
        assert n == len(values)
        check(estimate, share, values)

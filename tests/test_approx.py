"""Heavy hitters, distinct-count sketches and hash sampling."""

import collections
import math
import random

from pyspark.sql import functions as F

from flock.operators import approx


def test_heavy_hitters_bounds(spark):
    rng = random.Random(7)
    items = [f"hot{i}" for i in range(5) for _ in range(300 * (i + 1))]
    items += [f"w{rng.randrange(20000)}" for _ in range(30000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "ngram string").repartition(6)
    phi, eps = 0.01, 0.002
    got = {r.item: r.est_count for r in approx.heavy_hitters(df, "ngram", phi, eps).collect()}
    true = collections.Counter(items)
    m = len(items)
    for item, c in true.items():
        if c >= phi * m:
            assert item in got
    for item, est in got.items():
        assert true[item] >= (phi - eps) * m
        assert true[item] - eps * m <= est <= true[item]


def test_approx_distinct_close(spark):
    rows = [("a", i % 5000) for i in range(20000)] + [("b", i) for i in range(60)] + [("b", 1)]
    df = spark.createDataFrame(rows, "term string, user_id long")
    got = {r.term: r.n for r in approx.approx_distinct(df, ["term"], "user_id", "n").collect()}
    assert abs(got["a"] - 5000) <= 0.05 * 5000
    assert got["b"] == 60


def test_hash_sample(spark):
    df = spark.createDataFrame([("t", i) for i in range(20000)] + [("u", i) for i in range(50)], "term string, id long")
    a = {tuple(r) for r in approx.hash_sample(df, ["term", "id"], 0.05, 17).collect()}
    b = {tuple(r) for r in approx.hash_sample(df.repartition(3), ["term", "id"], 0.05, 17).collect()}
    assert a == b
    for term, n in [("t", 20000), ("u", 50)]:
        k = sum(1 for x in a if x[0] == term)
        assert abs(k - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1


def test_heavy_hitters_make_the_items_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def item(i):
        made.add(1)
        return "often" if i % 2 else str(i)

    found = approx.heavy_hitters(spark.range(1000).select(item("id").alias("item")), "item", 0.1, 0.01).collect()
    assert [r.item for r in found] == ["often"] and 490 <= found[0].est_count <= 500
    assert made.value == 1000

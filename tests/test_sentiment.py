"""The trained classifier learns the labels well enough on held-out posts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flock.operators import sentiment
from flock.plans import jobs
from flock.sources.posts import current_posts, read_raw_posts, read_table
from tests.conftest import data_dir


def test_clean_labels(spark):
    labels = spark.createDataFrame([(1, " Positive ", "a"), (2, "negative", "a"), (2, "neutral", "b"),
                                    (3, "neutral", "a"), (3, "neutral", "b"), (4, None, "a"), (5, "meh", "a")],
                                   "id long, label string, annotator string")
    assert sorted(tuple(r) for r in sentiment.clean_labels(labels).collect()) == [(1, "positive"), (3, "neutral")]


def test_holdout_accuracy(spark):
    # Held-out accuracy needs a few thousand labels; sf0.1 has about 4,600.
    sf01 = data_dir("sf0.1")
    cur = current_posts(read_raw_posts(spark, sf01), ["tweet"]).filter("tweet is not null")
    labelled = cur.join(sentiment.clean_labels(read_table(spark, sf01, "sentiment_labels")), "id")
    held = labelled.withColumn("_h", F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    train, test = held.filter(~F.col("_h")), held.filter(F.col("_h"))
    model = sentiment.train_sentiment(train)
    pred = sentiment.predict_sentiment(model, test).join(test.select("id", "label"), "id")
    acc = pred.filter(F.col("sentiment") == F.col("label")).count() / pred.count()
    assert acc >= 0.65, acc
    assert pred.filter((F.col("sentiment_score") < 0) | (F.col("sentiment_score") > 1)).count() == 0


def test_small_label_sets(spark):
    """Held-out accuracy with a few hundred labels, averaged over splits."""
    labelled = jobs._labelled(spark, data_dir("sf0.01")).persist()
    right = [sentiment.predict_held_out(labelled, seed=seed).agg(F.avg((F.col("sentiment") == F.col("label")).cast("int"))).first()[0]
             for seed in range(2)]
    assert sum(right) / 2 >= 0.6, right


def test_every_labelled_post_is_judged_once(spark):
    odd = data_dir("odd")
    posts = {r.id: r.tweet for r in jobs.merge_post_snapshots(spark, odd).collect() if r.tweet is not None}
    labels = {r.id: r.label for r in sentiment.clean_labels(read_table(spark, odd, "sentiment_labels")).collect() if r.id in posts}
    scores = {r.id: r.sentiment for r in jobs.lexicon_sentiment(spark, odd).collect()}
    by_lexicon = Counter((label, scores[i]) for i, label in labels.items())
    rows = jobs.evaluate_sentiment(spark, odd).collect()
    assert len({(r.label, r.sentiment) for r in rows}) == len(rows) == 9
    for r in rows:
        assert r.n_lexicon == by_lexicon[r.label, r.sentiment]
    for label in sentiment.LABELS:
        assert sum(r.n_trained for r in rows if r.label == label) == sum(x == label for x in labels.values())


def test_few_labels_still_give_predictions(spark):
    rows = spark.createDataFrame([(1, "good", "positive"), (2, "", "positive")], "id long, tweet string, label string")
    assert {r.sentiment for r in sentiment.predict_held_out(rows).collect()} <= {"positive", "neutral"}
    assert sentiment.predict_held_out(rows.limit(0)).count() == 0


def test_learnt_weights(spark):
    rows = [(1, "en", "Good good day", "positive"), (2, "en", "bad day", "negative"), (3, "en", "day", "neutral"), (4, "pt", "day", "positive"),
            (5, None, "day", "positive"), (6, "en", None, "negative")]
    got = {(r.lang, r.term): r for r in sentiment.learn_weights(
        spark.createDataFrame(rows, "id long, lang string, tweet string, label string")).collect()}
    assert got.keys() == {("en", "good"), ("en", "day"), ("en", "bad"), ("pt", "day")}
    assert (got["en", "good"].n_positive, got["en", "good"].n_negative) == (1, 0)
    assert got["en", "good"].weight == pytest.approx(math.log(2 / 3) - math.log(1 / 3))
    assert got["en", "day"].weight == 0 and got["pt", "day"].weight == pytest.approx(math.log(2 / 3) - math.log(1 / 2))

"""Joins by position and by key, previews and sentiment labels, against plain Python."""

import random
from flock.operators.annotate import sentiment_label


def test_labels_change_at_zero(spark):
    scores = {0.0: "neutral", -0.0: "neutral", 1e-12: "positive", -1e-12: "negative", 3.0: "positive", None: None}
    rows = spark.createDataFrame([(x,) for x in scores], "score double").select("score", sentiment_label("score").alias("label")).collect()
    assert {r.score: r.label for r in rows} == scores

"""Lemmas, stop words, tags, feature arrays, vocabulary and TF-IDF."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F
from flock.operators.annotate import annotate_rows, annotate_tokens, fit_pos_tagger, with_features


def _posts(spark, rows):
    return spark.createDataFrame(rows, "id long, lang string, tweet string")


def test_lemmas_stop_words_and_features(spark):
    lemmas = spark.createDataFrame([("is", "be"), ("goals", "goal"), ("cats", "cat")], "form string, lemma string")
    stops = spark.createDataFrame([("the", "en"), ("be", "en"), ("o", "pt")], "word string, lang string")
    posts = _posts(spark, [(1, "en", "Is goals XYZ"), (2, "en", "The cats"), (3, "en", ""), (4, "en", None)])
    ann = with_features(annotate_tokens(posts, lemmas=lemmas, stop_words=stops))
    got = {r.id: r for r in ann.collect()}
    assert got[1].lemmas == ["be", "goal", "xyz"] and got[1].unigrams == ["goal", "xyz"]
    assert got[2].final == ["cat", "the", "cat", "the_cat"] and len(got[2].unigrams) == 1
    assert got[3].lemmas == [] and got[3].final == []
    assert got[4].lemmas is None and got[4].unigrams is None


def test_tagger_fit_and_backoff(spark):
    tagged = spark.createDataFrame(
        [(0, 0, "Run", "VERB"), (0, 1, "run", "NOUN"), (1, 0, "running", "VERB"), (1, 1, "jumping", "VERB"),
         (2, 0, "the", "DET"), (2, 1, "The", "DET"), (2, 2, "cat", "NOUN")],
        "sentence_id long, position int, token string, tag string")
    model = {(r.kind, r.key): (r.tag, r.n) for r in fit_pos_tagger(tagged).collect()}
    assert model[("word", "run")] == ("NOUN", 1)  # a tie goes to the alphabetically first tag
    assert model[("suffix", "ing")] == ("VERB", 2)
    assert model[("default", "")] == ("VERB", 3)
    posts = _posts(spark, [(1, "en", "the walking cat zz run")])
    ann = annotate_tokens(posts, tagger=fit_pos_tagger(tagged)).first()
    assert ann.pos_tags == ["DET", "VERB", "NOUN", "VERB", "NOUN"]


def test_lexicon_score_counts_every_row(spark):
    lex = spark.createDataFrame([("good", 1.0, "en"), ("good", 0.5, "en"), ("bad", -1.0, None), ("bom", 2.0, "pt")],
                                "term string, weight double, lang string")
    posts = _posts(spark, [(1, "en", "Good good BAD bom"), (2, "pt", "bom"), (3, None, "good"), (4, "en", "meh")])
    got = {r.id: r.sentiment_score for r in annotate_tokens(posts, lexicon=lex).collect()}
    assert got == {1: 2.0, 2: 2.0, 3: 0.0, 4: 0.0}


def test_annotation_within_rows_equals_the_joined_plan(spark):
    posts = spark.createDataFrame([(1, "en", "The cats were running, quickly"), (2, "en", None), (3, "pt", "..."), (4, "en", "the the"),
                                   (5, None, "Dogs barking")], "id long, lang string, tweet string")
    lemmas = spark.createDataFrame([("cats", "cat"), ("were", "be"), ("dogs", None)], "form string, lemma string")
    stops = spark.createDataFrame([("the", "en"), ("be", "en"), ("cat", "pt")], "word string, lang string")
    tagger = fit_pos_tagger(spark.createDataFrame([("cat", "NOUN"), ("be", "AUX"), ("walking", "VERB"), ("x", "X"), ("x", "X")], "token string, tag string"))
    rows = annotate_rows(posts, lemmas, stops, tagger=tagger)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    joined = annotate_tokens(posts, lemmas=lemmas, stop_words=stops, tagger=tagger)
    assert rows.columns == joined.columns and sorted(rows.collect()) == sorted(joined.collect())
    # A form with two lemmas gives a word twice, which only the join can do.
    assert annotate_rows(posts, lemmas.union(lemmas), stops) is None

"""Sentiment: a lexicon scorer and a trained classifier with one output schema.

Both give (id, sentiment, sentiment_score).  The lexicon scorer sums word
weights (see ``annotate_tokens(lexicon=...)``); the trained scorer is an
MLlib pipeline fitted on labelled posts: binary features of the
accent-folded, de-elongated words, their beginnings, emoji and other symbol
tokens, and an L1-regularised multinomial logistic regression, which keeps the
few words that carry sentiment and drops the filler.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flock.functions.text import remove_accents
from flock.functions.tokens import normalized_words, tokenize

STEM = 4  # letters of a word's beginning
LABELS = ("positive", "negative", "neutral")


def clean_labels(labels: DataFrame) -> DataFrame:
    """(id, label): trimmed, lower-cased labels among the three classes; ids
    given two different labels are left out."""
    lab = labels.select("id", F.lower(F.trim("label")).alias("label")).filter(F.col("label").isin(*LABELS))
    return (lab.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("_hi"))
            .filter(F.col("label") == F.col("_hi")).select("id", "label"))


def sentiment_features(posts: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Adds ``_grams``: folded words, their first letters and symbol tokens (negations kept).

    Runs of a repeated character are cut to one ('fuiiiii' and 'fui' meet)
    and accents folded, so spelling variants share evidence; inflected forms
    share that of their beginning.  Every post also has the gram '', so that
    there is a vocabulary even where no post has words.
    """
    folded = remove_accents(F.lower(F.regexp_replace(F.col(text_col), r"(?d)(.)\1+", "$1")))
    symbols = F.filter(tokenize(folded), lambda t: ~t.rlike(r"[\p{L}\p{N}@#]"))
    words = normalized_words(folded)
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.lit("^"), F.substring(w, 1, STEM)))
    grams = F.concat(words, symbols, stems)
    return posts.withColumn("_grams", F.concat(F.array(F.lit("")), F.coalesce(grams, F.array().cast("array<string>"))))


def train_sentiment(labelled: DataFrame, max_features: int = 1 << 16, penalty: float = 0.66, max_iter: int = 100):
    """Fit the classifier on posts with ``tweet`` and ``label``.

    The penalty on the weights falls with the square root of the number of
    posts, as chance differences between rare words do.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, StringIndexer

    posts = sentiment_features(labelled)
    stages = [
        StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc"),
        CountVectorizer(inputCol="_grams", outputCol="_x", vocabSize=max_features, binary=True),
        LogisticRegression(featuresCol="_x", labelCol="_y", family="multinomial",
                           regParam=penalty / max(posts.count(), 1) ** 0.5, elasticNetParam=1.0, maxIter=max_iter),
    ]
    return Pipeline(stages=stages).fit(posts)


def predict_sentiment(model, posts: DataFrame) -> DataFrame:
    """(id, sentiment, sentiment_score): predicted label and its probability."""
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[0].labels
    scored = model.transform(sentiment_features(posts))
    probs = vector_to_array("probability")
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select("id", label_of.alias("sentiment"), F.array_max(probs).alias("sentiment_score"))


def predict_held_out(labelled: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """(id, label, sentiment): each labelled post with the label it gets from a classifier that never saw it.

    Posts fall into ``folds`` parts by a hash of their id; each part is labelled
    by a classifier trained on the others.  Where those hold one label only, it
    is the prediction; where they hold none, the prediction is neutral.
    """
    parts = []
    fold = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(folds))
    for i in range(folds):
        known, asked = labelled.filter(fold != i), labelled.filter(fold == i)
        seen = [r.label for r in known.select("label").distinct().collect()]
        if len(seen) > 1:
            found = predict_sentiment(train_sentiment(known), asked).select("id", "sentiment")
            parts.append(asked.select("id", "label").join(found, "id"))
        else:
            parts.append(asked.select("id", "label", F.lit(seen[0] if seen else "neutral").alias("sentiment")))
    return reduce(DataFrame.unionByName, parts)


def label_counts(predicted: DataFrame, name: str) -> DataFrame:
    """(label, sentiment, ``name``): how often each label meets each prediction, for all nine pairs."""
    spark = predicted.sparkSession
    pairs = spark.createDataFrame([(a, b) for a in LABELS for b in LABELS], "label string, sentiment string")
    counts = predicted.groupBy("label", "sentiment").agg(F.count(F.lit(1)).alias(name))
    return pairs.join(counts, ["label", "sentiment"], "left").select("label", "sentiment", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def learn_weights(labelled: DataFrame) -> DataFrame:
    """(lang, term, n_positive, n_negative, weight): how much each word speaks for a positive post, per language.

    ``labelled`` has (id, lang, tweet, label).  A post counts once per word; the
    weight is the logarithm of how much more often positive posts hold the word,
    with one post added to either side.  Neutral posts and null languages don't count.
    """
    posts = labelled.filter("lang is not null and tweet is not null and label in ('positive', 'negative')")
    positive, negative = F.count_if(F.col("label") == "positive"), F.count_if(F.col("label") == "negative")
    sizes = posts.groupBy("lang").agg(positive.alias("p"), negative.alias("n"))
    words = posts.select("lang", "label", F.explode_outer(F.array_distinct(normalized_words("tweet"))).alias("term")).filter("term is not null")
    counts = words.groupBy("lang", "term").agg(positive.alias("n_positive"), negative.alias("n_negative"))
    weight = F.log((F.col("n_positive") + 1) / (F.col("p") + 2)) - F.log((F.col("n_negative") + 1) / (F.col("n") + 2))
    return counts.join(sizes, "lang").select("lang", "term", "n_positive", "n_negative", weight.alias("weight"))

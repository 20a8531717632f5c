"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its letters' n-grams, hashed into a
fixed number of buckets.  Embeddings and the softmax layer are trained
together by stochastic gradient descent.  Because the layer is linear, a
trained model folds into one table of class scores per bucket, which is all
that the executors receive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flock.llm.letters import Words, buckets, pieces

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LONGEST = 4  # letters of the longest n-grams
SAMPLE_ROWS = 2000
UNDETERMINED = "und"


def _buckets(words: Words) -> list[np.ndarray]:
    return [buckets(hashes, BUCKET_BITS) for hashes in words.suffixes(LONGEST)]


def _features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text the buckets of its n-grams and their shares."""
    found = []
    for text in texts:
        counts = np.zeros(BUCKETS)
        for _, piece in pieces([text]):
            for ids in _buckets(Words(piece)):
                counts += np.bincount(ids, minlength=BUCKETS)
        ids = np.flatnonzero(counts)
        found.append((ids, counts[ids] / max(counts.sum(), 1)))
    return found


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` has the class scores of each bucket, ``bias`` those of each class.

    ``temperature`` calibrates the probabilities; below ``reject_below`` a
    prediction is uncertain.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities per text, and whether the text has a letter."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owner, piece in pieces(texts):
            words = Words(piece)
            if len(words.at) == 0:
                continue
            own = owner[words.at]
            counts += np.bincount(own, minlength=len(texts))
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            scores = sum(self.table[ids] for ids in _buckets(words))
            np.add.at(sums, own[cuts], np.add.reduceat(scores, cuts, axis=0))
        means = sums / np.maximum(counts * LONGEST, 1)[:, None]
        return _softmax((means + self.bias) / self.temperature), counts > 0

    def predict(self, text: str | Column) -> Column:
        """A struct ``lang, score, uncertain`` per text.

        ``lang`` is ``und`` with score 0 if the text is null or has no letter, or the model knows no language.
        """
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("lang string, score double, uncertain boolean")
        def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = shared.value
            names = np.array(model.languages, dtype=object)
            for texts in batches:
                if not model.languages:
                    yield pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "uncertain": True}, index=range(len(texts)))
                    continue
                p, lettered = model.probabilities([t if isinstance(t, str) else None for t in texts])
                best = np.where(lettered, p.max(axis=1), 0.0)
                yield pd.DataFrame({"lang": np.where(lettered, names[p.argmax(axis=1)], UNDETERMINED), "score": best,
                                    "uncertain": best < model.reject_below})

        return predictions(text)


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_rows: int = SAMPLE_ROWS, dimensions: int = 16, epochs: int = 8,
                       accept: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on at most ``sample_rows`` rows with a language, drawn at random.

    A fifth of the sample is kept back: it sets the temperature that makes
    the probabilities fit the observed accuracy, and the probability above
    which a share ``accept`` of the correct predictions lies.  Rows with a
    null text or language are skipped.  Without any labelled row, every text is ``und``.
    """
    known = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .filter("text is not null and lang is not null"))
    # A few more than needed are drawn, so that the limit rarely falls short of its number.
    share = min(1.0, 1.2 * sample_rows / max(known.count(), 1))
    rows = known.sample(share, seed).limit(sample_rows).toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = sorted(rows["lang"].unique())
    classes = np.searchsorted(languages, rows["lang"])
    features = _features(rows["text"].tolist())
    held = np.arange(len(rows)) % 5 == 4
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions))
    layer = rng.normal(0, 0.1, (dimensions, len(languages)))
    bias = np.zeros(len(languages))
    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(train):
            ids, shares = features[i]
            mean = shares @ embeddings[ids]
            error = _softmax(mean @ layer + bias)
            error[classes[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            embeddings[ids] -= rate * len(ids) ** 0.5 * shares[:, None] * back
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias)
    if held.any():
        _calibrate(model, rows["text"][held].tolist(), classes[held], accept)
    return model


def _calibrate(model: LanguageModel, texts: list[str], classes: np.ndarray, accept: float) -> None:
    logits = np.log(np.maximum(model.probabilities(texts)[0], 1e-300))
    rows = np.arange(len(texts))
    temperatures = np.geomspace(1, 16, 33)
    losses = [-np.log(np.maximum(_softmax(logits / t)[rows, classes], 1e-300)).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    p = _softmax(logits / model.temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == classes]
    if len(right):
        model.reject_below = float(np.quantile(right, 1 - accept))

"""Toxicity scores from two class-conditional Kneser-Ney letter models.

One model holds the letter n-grams of texts labelled toxic, the other those of
ordinary texts.  Both back off to the same shorter n-grams, whose shared
continuation counts smooth rare expressions: an insult with an unseen ending
still looks like an insult.  A word's evidence is the difference of its
length-normalised log-likelihoods under the two models, taken up to the letter
where it is largest, and a text's score is a logistic function of its strongest
words and its average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flock.llm.letters import Words, buckets, pieces
from flock.operators.common import materialize
from flock.session import run_folder

ORDER = 6
SHARED_ORDER = 3
DISCOUNT = 0.75
TABLE_BITS = 21  # a model has two tables of this size, so 16 MB at most
STRONGEST = 3
CALIBRATION_ROWS = 20_000
CALIBRATION_LEAST = 10
UNKNOWN = 0.05  # the score where labels tell nothing; toxic texts are rare
_FOLD = 1 << 22


def _events(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per letter the n-gram that ends there, its history, and the shared n-gram and its history."""
    ends = list(words.suffixes(ORDER))
    histories = [np.where(words.place > 0, np.roll(ends[n - 2], 1), np.uint64(0)) for n in (ORDER, SHARED_ORDER)]
    return ends[ORDER - 1], histories[0], ends[SHARED_ORDER - 1], histories[1]


def _count_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    size = 0

    def folded() -> pd.DataFrame:
        return pd.concat(held).groupby("gram", as_index=False).agg(
            {"history": "first", "shared": "first", "shared_history": "first", "toxic": "sum", "plain": "sum"})

    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for owner, piece in pieces(batch["text"].tolist()):
            words = Words(piece)
            if len(words.at) == 0:
                continue
            gram, history, shared, shared_history = (x.view(np.int64) for x in _events(words))
            seen, first, at = np.unique(gram, return_index=True, return_inverse=True)
            marks = toxic[owner[words.at]]
            held.append(pd.DataFrame({
                "gram": seen, "history": history[first], "shared": shared[first],
                "shared_history": shared_history[first],
                "toxic": np.bincount(at, marks, len(seen)).astype(np.int64),
                "plain": np.bincount(at, 1 - marks, len(seen)).astype(np.int64)}))
            size += len(seen)
            if size > _FOLD:
                yield folded()
                held, size = [], 0
    if held:
        yield folded()


def _ratio_tables(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratios by n-gram bucket, and by history bucket for n-grams never seen."""
    spark = labelled.sparkSession
    grams = (labelled.mapInPandas(_count_events, "gram long, history long, shared long, shared_history long, "
                                                 "toxic long, plain long")
             .groupBy("gram").agg(*[F.first(c).alias(c) for c in ("history", "shared", "shared_history")],
                                  F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")))
    grams = materialize(grams, run_folder(spark, "toxicity"))
    histories = grams.groupBy("history").agg(*[
        f(c).alias(f"{name}_{c}") for c in ("toxic", "plain")
        for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])
    # A shared n-gram counts once for every longer n-gram that continues into it.
    shared = grams.groupBy("shared").agg(F.count("*").alias("continued"))
    shared_histories = grams.groupBy("shared_history").agg(F.count("*").alias("all_continued"))
    rows = (grams.join(histories, "history").join(shared, "shared").join(shared_histories, "shared_history")
            .withColumn("backoff", F.col("continued") / F.col("all_continued")))

    def weight(label: str) -> Column:
        return F.when(F.col(f"all_{label}") > 0, DISCOUNT * F.col(f"kinds_{label}") / F.col(f"all_{label}")).otherwise(1.0)

    def probability(label: str) -> Column:
        own = F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{label}"), F.lit(1))
        return own + weight(label) * F.col("backoff")

    def table(of: DataFrame, key: str, ratio: Column, count: Column) -> np.ndarray:
        # The bucket as ``buckets`` computes it; colliding entries are averaged by their counts.
        found = (of.select(_bucket(F.col(key)).alias("at"), ratio.alias("ratio"), count.alias("n"))
                 .groupBy("at").agg((F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).cast("float").alias("ratio"))
                 .toPandas())
        out = np.full(1 << TABLE_BITS, np.nan, np.float32)
        out[found["at"]] = found["ratio"]
        return out

    return (table(rows, "gram", F.log(probability("toxic") / probability("plain")), F.col("toxic") + F.col("plain")),
            table(histories, "history", F.log(weight("toxic") / weight("plain")),
                  F.col("all_toxic") + F.col("all_plain")))


@F.pandas_udf(T.LongType())
def _bucket(hashes: pd.Series) -> pd.Series:
    return pd.Series(buckets(hashes.to_numpy().view(np.uint64), TABLE_BITS))


@dataclass
class ToxicityModel:
    seen: np.ndarray
    unseen: np.ndarray
    weights: np.ndarray

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text the scores of its strongest words, in order, and the average over its letters."""
        top = np.zeros((len(texts), STRONGEST))
        total, letters = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, piece in pieces(texts):
            words = Words(piece)
            if len(words.at) == 0:
                continue
            gram, history, _, _ = _events(words)
            ratio = self.seen[buckets(gram, TABLE_BITS)]
            lost = np.flatnonzero(np.isnan(ratio))
            ratio[lost] = np.nan_to_num(self.unseen[buckets(history[lost], TABLE_BITS)])
            own = owner[words.at[words.starts]]
            sums = np.add.reduceat(ratio, words.starts)
            sizes = np.diff(np.append(words.starts, len(ratio)))
            total += np.bincount(own, sums, len(texts))
            letters += np.bincount(own, sizes, len(texts))
            # The most telling beginning of each word counts: an unseen ending is no evidence against its stem.
            running = np.cumsum(ratio, dtype=np.float64)
            ahead = running[words.starts] - ratio[words.starts]
            scores = (np.maximum.reduceat(running, words.starts) - ahead) / np.maximum(sizes, 4)
            order = np.lexsort((-scores, own))
            rank = np.arange(len(own)) - np.searchsorted(own[order], own[order])
            best = order[rank < STRONGEST]
            found = np.zeros((len(texts), STRONGEST))
            found[own[best], rank[rank < STRONGEST]] = scores[best]
            top = -np.sort(-np.concatenate([top, found], axis=1), axis=1)[:, :STRONGEST]
        return np.column_stack([top, total / np.maximum(letters, 1)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _logistic(_design(self.evidence(texts)) @ self.weights)

    def score(self, text: str | Column) -> Column:
        """The probability (0 to 1) that a text is toxic; null and empty texts count as texts without evidence."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(shared.value.scores([t if isinstance(t, str) else None for t in texts]))

        return toxicity(text)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _design(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), evidence])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity_model(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic",
                       calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Fit both letter models on labelled texts; the label is 1 for toxic and 0 for ordinary.

    N-grams are counted over all labelled texts but a fifth, chosen by a hash
    of the text.  At most ``calibration_rows`` texts of that fifth set the
    weights of the final logistic function.  Rows with a null text or another
    label are skipped.  If that fifth has fewer than ``CALIBRATION_LEAST`` rows, or one label only, nothing is known
    to tell toxic texts from others: every text then scores ``UNKNOWN``.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(toxic_col).cast("long").alias("toxic"))
            .filter("text is not null and toxic in (0, 1)"))
    kept_back = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    seen, unseen = _ratio_tables(rows.filter(~kept_back))
    model = ToxicityModel(seen, unseen, np.append(np.log(UNKNOWN / (1 - UNKNOWN)), np.zeros(STRONGEST + 1)))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(shared.value.evidence(batch["text"].tolist()), columns=[f"x{i}" for i in range(STRONGEST + 1)])
            yield found.assign(toxic=batch["toxic"].to_numpy())

    schema = ", ".join(f"x{i} double" for i in range(STRONGEST + 1)) + ", toxic long"
    sample = rows.filter(kept_back).limit(calibration_rows).mapInPandas(evidence, schema).toPandas()
    if len(sample) >= CALIBRATION_LEAST and sample["toxic"].nunique() == 2:
        x = sample.drop(columns="toxic").to_numpy()
        model.weights = _fit_logistic(_design(x), sample["toxic"].to_numpy())
    return model

"""Approximate aggregates with bounded memory: distinct counts, heavy hitters,
and reproducible sampling.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
across partitions and can be stored per day and unioned later.  Frequent
n-grams use mergeable Misra-Gries summaries built per partition in
Arrow batches; each partition keeps at most ``ceil(1/eps)`` counters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flock.operators.common import materialize
from flock.session import run_folder


def approx_distinct(df: DataFrame, group_cols: list[str], value_col: str, out_col: str,
                    lg_k: int = 14) -> DataFrame:
    """Distinct count estimate of ``value_col`` per group.

    With lg_k = 14 the relative standard error is about 0.8%, and small
    sets are counted exactly (the sketch stores raw entries below a few
    hundred values).  Nulls don't count; a group without other values has 0.
    """
    return (df.groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), lg_k)).alias(out_col)))


def _misra_gries(k: int):
    """A mapInPandas function keeping at most k counters per partition; a null item has the number of items."""
    def run(batches):
        import pandas as pd

        summary, total = pd.Series(dtype="int64"), 0
        for batch in batches:
            counts = batch["item"].dropna().value_counts()
            if counts.empty:
                continue
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if total:
            yield pd.DataFrame({"item": [None], "count": [total]})
        if len(summary):
            yield pd.DataFrame({"item": summary.index.astype(str), "count": summary.values.astype("int64")})
    return run


def heavy_hitters(items: DataFrame, item_col: str, phi: float, eps: float) -> DataFrame:
    """(item, est_count): every item with count >= phi * M and none below
    (phi - eps) * M, where M is the number of items; est_count is an
    underestimate by at most eps * M.

    Each partition keeps k = ceil(1/eps) counters (error <= M_p / (k + 1));
    summing the partition summaries keeps the total error <= M / (k + 1).
    The summaries are written once, so the items are made in a single pass.
    """
    k = math.ceil(1.0 / eps)
    col = items.select(F.col(item_col).cast("string").alias("item"))
    summaries = materialize(col.mapInPandas(_misra_gries(k), "item string, count bigint"), run_folder(items.sparkSession, "item-counts"))
    total = summaries.filter("item is null").select(F.sum("count")).scalar()
    merged = summaries.filter("item is not null").groupBy("item").agg(F.sum("count").alias("est_count"))
    return merged.filter(F.col("est_count") >= F.lit(phi - eps) * total)


def hash_sample(df: DataFrame, key_cols: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so it does not depend on
    partitioning or task retries: the same seed and input give the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.filter(u < F.lit(fraction))


def quantile_summaries(df: DataFrame, keys: list[str], value: str, k: int = 4096) -> DataFrame:
    """``*keys, n, sketch``: the number of values per key and a KLL sketch of them.

    Sketches combine into those of longer spans (``merge_summaries``) without
    reading the values again.  With k = 4096 a quantile's rank is off by about
    0.13 % of the values at most (99 % confidence), however many there are.
    """
    return df.groupBy(*keys).agg(F.count(value).alias("n"), F.kll_sketch_agg_bigint(value, k).alias("sketch"))


def merge_summaries(summaries: DataFrame, keys: list[str | Column], k: int = 4096) -> DataFrame:
    """The summaries of larger groups, from those of their parts."""
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", k).alias("sketch"))

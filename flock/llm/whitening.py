"""Whitening of embeddings: principal components with unit variance.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the
centred vectors X.  Each step is one pass over the data: every task multiplies
its rows with a vector v and the result u with its transposed rows, and only
the sums, one number per dimension, reach the driver.  The singular value
decomposition of the small bidiagonal matrix gives components and deviations.

The long vectors u are never stored.  Each is X w for a known short vector w,
so the products that keep it orthogonal to all earlier ones follow from w and
the summed X'u alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flock.operators.common import materialize
from flock.session import run_folder

COMPONENTS = 32
BLOCK_VALUES = 1 << 20  # numbers in one stored block of vectors
LARGEST = 2.0 ** 52  # fixed-point values stay below this, where a double is exact


def fixed_point(vector: str | Column, scale: float = 64, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` for each entry; null if the vector or an entry is null, not finite or too large."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    values = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(values, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(values) > 0), F.transform(values, lambda c: F.floor(c) + F.lit(offset).cast("bigint")))


def whiten(vectors: DataFrame, id_col: str = "id", vector_col: str = "vector", components: int = COMPONENTS,
           steps: int | None = None) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    ``vector_col`` holds fixed-point vectors (``fixed_point``), so that sums and
    deviations are exact.  ``deviation`` is the sum over dimensions of
    ``(n * x - S) ** 2`` with the number n and the sums S of all vectors; null if
    it passes 64 bits.  ``whitened`` is the centred vector's share of the
    component, scaled to unit variance; ``explained`` the component's share of
    all variance; ``identity_error`` how far the covariance of all whitened
    vectors is from the identity.

    Components are numbered from 1 by falling variance.  Directions without
    variance have none, so equal vectors, a single one or an empty table give
    no rows.  Null vectors are left out, and so are those whose length isn't
    the most common one (the longest of equally common ones).  Repeated ids and
    rows count each time.  ``steps`` passes are made, by default one per dimension: that finds
    every direction, also those of equal variance.  Fewer do where only some leading components matter.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    nothing = spark.createDataFrame([], f"id {id_type}, component int, n bigint, deviation bigint, whitened double, "
                                        "explained double, identity_error double")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x")).filter("x is not null")
    lengths = rows.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n")).filter("d > 0")
    common = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    if common is None:
        return nothing
    d, n = common.d, common.n
    blocks = materialize(rows.filter(F.size("x") == d).mapInArrow(
        _to_blocks(d), f"ids array<{id_type}>, base array<bigint>, offsets binary, width int, sums array<bigint>"),
                         run_folder(spark, "vector-blocks"))
    sums = dict(blocks.select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum("s")).collect())
    center = _Center(n, [sums[i] for i in range(d)])

    variance, directions = _bidiagonalise(lambda q: _reduce(blocks, center, _gram_part(q), d) / n, d, steps or d)
    keep = variance > max(variance[0], 0) * 1e-12
    variance, directions = variance[keep][:components], directions[keep][:components]
    if not len(variance):
        return nothing
    projection = (directions / np.sqrt(variance)[:, None]).T
    k = len(variance)
    moments = _reduce(blocks, center, _moment_part(projection), 1 + k + k * k)
    mean = moments[1:1 + k] / n
    error = np.abs(moments[1 + k:].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max()
    explained = F.array(*[F.lit(float(e / (moments[0] / n))) for e in variance])

    found = blocks.select("ids", "base", "offsets", "width").mapInArrow(
        _whitened_rows(center, projection), f"id {id_type}, component int, deviation bigint, whitened double")
    return found.select("id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(float(error)).alias("identity_error"))


def _to_blocks(d: int):
    """Vectors as blocks: one base vector and the differences from it, in as few bytes as they need."""
    per_block = max(1, BLOCK_VALUES // d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, per_block):
                part = batch.slice(at, per_block)
                ids, x = part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
                offsets = x - x[0]
                width = next(w for w in (1, 2, 4, 8) if w == 8 or np.abs(offsets).max() < 1 << (8 * w - 1))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([x[0]], pa.list_(pa.int64())), pa.array([offsets.astype(f"i{width}").tobytes()], pa.binary()),
                    pa.array([width], pa.int32()), pa.array([x.sum(axis=0)], pa.list_(pa.int64()))],
                    ["ids", "base", "offsets", "width", "sums"])
    return run


class _Center:
    """The mean of all vectors as the exact fraction ``sums / n``."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, list[int], np.ndarray]]:
        """Each block's ids, differences, ``n * base - sums``, and its centred vectors."""
        names = batch.schema.names
        columns = [batch.column(names.index(c)) for c in ("ids", "base", "offsets", "width")]
        for ids, base, offsets, width in zip(*columns, strict=True):
            shift = [self.n * b - s for b, s in zip(base.as_py(), self.sums, strict=True)]
            whole = np.frombuffer(offsets.as_buffer(), f"i{width.as_py()}").reshape(-1, len(shift))
            yield ids.values, whole, shift, whole + np.array([s / self.n for s in shift])


def _reduce(blocks: DataFrame, center: _Center, part, size: int) -> np.ndarray:
    """The sum over all blocks of the ``size`` numbers that ``part`` gives for a block's centred vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for *_, centred in center.read(batch):
                total += part(centred)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    totals = blocks.select("ids", "base", "offsets", "width").mapInArrow(run, "total array<double>")
    return np.sum([r.total for r in totals.collect()], axis=0)


def _gram_part(q: np.ndarray):
    return lambda centred: (centred @ q) @ centred


def _moment_part(projection: np.ndarray):
    def part(centred: np.ndarray) -> np.ndarray:
        w = centred @ projection
        return np.concatenate([[np.einsum("ij,ij->", centred, centred)], w.sum(axis=0), (w.T @ w).ravel()])
    return part


def _whitened_rows(center: _Center, projection: np.ndarray):
    """A row per vector and component, with the vector's exact squared distance from the mean (times ``n`` squared)."""
    k = projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, whole, shift, centred in center.read(batch):
                deviation = _squares(whole, shift, center.n)
                rows = np.repeat(np.arange(len(ids)), k)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))),
                    deviation.take(pa.array(rows)), pa.array((centred @ projection).ravel())],
                    ["id", "component", "deviation", "whitened"])
    return run


def _squares(whole: np.ndarray, shift: list[int], n: int) -> pa.Array:
    """The exact sum of ``(n * whole + shift) ** 2`` per row; null beyond 64 bits."""
    most = n * int(np.abs(whole.astype(np.int64)).max()) + max(abs(s) for s in shift)
    if most * most * len(shift) < 1 << 63:
        return pa.array(((whole.astype(np.int64) * n + np.array(shift, np.int64)) ** 2).sum(axis=1))
    sums = ((whole.astype(object) * n + np.array(shift, object)) ** 2).sum(axis=1)
    return pa.array([s if s < 1 << 63 else None for s in sums], pa.int64())


def _bidiagonalise(gram, d: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and right singular vectors (rows) of A, given ``gram(q) = A'(A q)``."""
    random = np.random.default_rng(0)
    v_all, w_all, p_all = np.zeros((0, d)), np.zeros((0, d)), np.zeros((0, d))  # v; w with u = A w; A'u
    alphas, betas = [], []

    def fresh() -> np.ndarray:
        """A unit vector orthogonal to every earlier v."""
        v = random.standard_normal(d)
        for _ in range(3):
            v -= v_all.T @ (v_all @ v)
            v /= np.linalg.norm(v)
        return v

    v, beta = fresh(), 0.0
    for _ in range(min(steps, d)):
        v_all = np.vstack([v_all, v])
        q = v - beta * w_all[-1] if beta else v.copy()
        g = gram(q)
        for _ in range(2):  # u = A q, orthogonal to the earlier u
            along = w_all @ g
            q, g = q - w_all.T @ along, g - p_all.T @ along
        alpha = float(np.sqrt(max(q @ g, 0.0)))
        if alpha <= 1e-9 * max([*alphas, alpha]):  # A has nothing new along v
            alpha, w, p = 0.0, np.zeros(d), np.zeros(d)
        else:
            w, p = q / alpha, g / alpha
        w_all, p_all, alphas = np.vstack([w_all, w]), np.vstack([p_all, p]), [*alphas, alpha]
        rest = p - alpha * v
        for _ in range(2):
            rest = rest - v_all.T @ (v_all @ rest)
        beta = float(np.linalg.norm(rest))
        if len(v_all) == d:
            break
        if beta <= 1e-12 * max(alphas):
            v, beta = fresh(), 0.0
        else:
            v = rest / beta
        betas.append(beta)
    bidiagonal = np.diag(alphas) + np.diag(betas[:len(alphas) - 1], 1)
    _, singular, right = np.linalg.svd(bidiagonal)
    return singular ** 2, right @ v_all

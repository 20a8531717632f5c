"""Whitening against numpy's eigenvectors of the full covariance."""

import numpy as np
import pytest

from flock.llm.whitening import fixed_point, whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>").repartition(3).select(
        "id", fixed_point("vector", offset=1_000_000).alias("vector"))


@pytest.mark.parametrize("components", [3, 20])
def test_components_equal_those_of_the_covariance(spark, components):
    random = np.random.default_rng(3)
    c = random.normal(size=(300, 12)) * np.linspace(1, 9, 12) + 50
    c[:, 4] = c[:, 3]  # a direction without variance
    rows = [(i, v.tolist()) for i, v in enumerate(c)] + [(900, None), (901, [None] * 12), (902, [float("nan")] + [1.0] * 11), (903, [1.0])]
    got = whiten(table(spark, rows), components=components).toPandas()
    x = np.floor(64 * c).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:min(components, 11)], vectors[:, ::-1][:, :min(components, 11)]
    white = got.pivot(index="id", columns="component", values="whitened").loc[range(n)].to_numpy()
    assert len(got) == n * len(values)
    assert np.abs(np.abs(white) - np.abs(centred @ vectors / np.sqrt(values))).max() < 1e-8
    assert np.abs(white.T @ white / n - np.eye(len(values))).max() < 1e-9 and got["identity_error"].max() < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), values / centred.var(axis=0).sum(), rtol=1e-10)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x)}
    assert (got["deviation"] == got["id"].map(exact)).all() and set(got["n"]) == {n}


def test_directions_of_equal_variance_are_all_found(spark):
    rows = [(i, [float(s) if j == i // 2 else 0.0 for j in range(6)]) for i, s in enumerate([1, -1] * 6)]
    got = whiten(table(spark, rows)).toPandas()
    assert got["component"].max() == 6 and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"], 1 / 6)


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(i, [s * 1e12, 0.0]) for i, s in enumerate([1, -1, 1, -1])]
    got = whiten(table(spark, rows)).toPandas()
    assert got["deviation"].isna().all() and np.allclose(got["whitened"].abs(), 1)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])], [(1, None), (2, [])]):
        assert whiten(table(spark, rows)).count() == 0

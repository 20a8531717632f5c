"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flock.operators.common import materialize
from flock.session import run_folder


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node of ``edges``; the root is the component's smallest node.

    Alternates two star operations until the edges no longer change: every
    larger neighbour of a node, then every smaller one, is linked to the
    smallest node in reach.  The number of edges never grows beyond the
    input's, and the number of steps grows with the logarithm of the
    component size.  Each step is written to the shared checkpoint folder, so
    lineage stays short and a lost executor costs one step at most.  Edges
    with a null end and self-loops are ignored.
    """
    spark = edges.sparkSession
    x, y = F.greatest(a, b), F.least(a, b)
    stars = (edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(x.alias("hi"), y.alias("lo")).distinct())
    stars = materialize(stars, run_folder(spark, "components"))
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = materialize(_small_star(_large_star(stars)), run_folder(spark, "components"))
    # Every remaining edge points at its root.
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        stars.select("lo", "lo").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(edges.select("lo", "hi"))
    least = both.groupBy("n").agg(F.least("n", F.min("m")).alias("r"))
    return (both.filter(F.col("m") > F.col("n")).join(least, "n")
            .select(F.col("m").alias("hi"), F.col("r").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("r"))
    return (edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("r").alias("lo"))
            .union(least.select("hi", F.col("r").alias("lo")))
            .filter(F.col("hi") != F.col("lo")).distinct())

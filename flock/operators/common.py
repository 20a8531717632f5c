"""Shared plan helpers: checked broadcasts and distributed row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Dictionaries (lemmas, stop words, lexicon, tagger, terms, vocabulary) are
# broadcast only when they hold at most this many rows and bytes; larger ones
# take a shuffle join, which adaptive execution may still turn into a broadcast.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    One aggregation counts both, so ``df`` should be a table or a materialized
    result.  Strings and nested values count with their printed length.
    """
    sizes = [F.lit(8) if isinstance(f.dataType, (T.NumericType, T.BooleanType, T.DatetimeType))
             else F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) for f in df.schema.fields]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(sizes, F.lit(0).cast("bigint")))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a shared folder) and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once (an unpersisted checkpoint computes it twice) and stores it
    compressed and column-pruned for the readers that follow.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                num_partitions: int | None = None, name: str = "row_no") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order (within ``group_cols``) with no
    single-partition window.

    Rows are range-partitioned on (group, order) keys across many tasks and
    sorted within each partition.  Each row's position inside its partition
    comes from ``monotonically_increasing_id`` (partition index in the upper
    bits, a dense counter below), per-(group, partition) counts are summed in
    a small table, and the running offsets are joined back.  The order must
    be total (ties broken by a unique key) for numbers to be repeatable.
    """
    group_cols = group_cols or []
    keys = group_cols + order_cols
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    # The positions are read twice (counts and the join back).  Two
    # independent range shuffles could sample different bounds, so the
    # positions are written once to the shared folder and read from there.
    from flock.session import run_folder

    ranged = materialize(ranged, run_folder(spark, "row-numbers"))
    counts = (ranged.groupBy(*group_cols, "_pid")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")))
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    # The offsets table has a row per (group, partition).  Each group spans a
    # contiguous run of range partitions, so it has at most groups + partitions
    # rows: without groups that is bounded by the partition count and safe to
    # broadcast; with groups adaptive execution decides at run time.
    if not group_cols:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, [*group_cols, "_pid"])
    return (joined.withColumn(name, F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1)
            .drop("_pid", "_mono", "_first", "_offset"))

"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint is the bitwise majority of a text's shingle hashes.  Two
fingerprints that differ in two bits or fewer agree exactly in one of three
segments (pigeonhole), and in the segment after it they share a codeword of
the binary Golay code within distance four: the code is perfect with radius
three, so the word half-way between the two has a codeword within three.  Each
fingerprint therefore gets a few keys, linked ones share at least one, and a
join on the keys followed by a bit count finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flock.llm.components import connected_components
from flock.operators.common import materialize
from flock.session import run_folder

GOLAY_POLYNOMIAL = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, number of bits
PAIRED_BUCKET = 32
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text as a signed integer; 0 for a text without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes.astype(">u8"), n // 1_000_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a bigint."""

    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t if isinstance(t, str) else None, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


@cache
def _near_patterns() -> np.ndarray:
    """Per syndrome, the error patterns of at most four bits; rows are filled up by repeating the first."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            found[int(_syndromes(np.array([error]))[0])].append(error)
    most = max(map(len, found))
    return np.array([x + x[:1] * (most - len(x)) for x in found])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the code's polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << (bit - 11)), rest)
    return rest


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """The indices of all codewords within four bits of each 23-bit word (one or six, repeats as filling)."""
    words = words.astype(np.int64)
    return (words[:, None] ^ _near_patterns()[_syndromes(words)]) >> 11


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """A row of keys per fingerprint; any two fingerprints within two bits share a key."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        fuzzy = codeword_indices(parts[(i + 1) % len(parts)])
        keys.append(((i << 22 | exact) << 12)[:, None] | fuzzy)
    return np.concatenate(keys, axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series([np.unique(row) for row in golay_keys(fingerprints.to_numpy())])


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a, b`` that connect exactly the fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct ``fp`` per row.  Buckets of up to
    ``PAIRED_BUCKET`` fingerprints are compared pair by pair.  A fuller bucket,
    which would need a quadratic number of pairs, links its members through
    the words that lie between them: two fingerprints within two bits always
    have a word within one bit of both, so each member is linked to the
    smallest member around each such word.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("Golay keys find fingerprints within two bits")
    keyed = fingerprints.select("fp", F.explode(_keys("fp")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = materialize(keyed.join(sizes, "key"), run_folder(fingerprints.sparkSession, "simhash-keys"))
    few, many = shared.filter(F.col("n") <= PAIRED_BUCKET), shared.filter(F.col("n") > PAIRED_BUCKET)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
             .filter("a < b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
             .select("a", "b"))
    if max_distance < 1:
        return pairs
    # Within one bit, one of the two is itself the word between them.
    flips = F.array(*[F.lit(-(1 << 63) if i == 63 else 1 << i).cast("bigint") for i in range(64)])
    around = many.select("fp").distinct().select(
        "fp", F.explode(F.concat(F.array(F.lit(0).cast("bigint")), flips)).alias("flip"))
    around = around.select("fp", "flip", F.col("fp").bitwiseXOR(F.col("flip")).alias("between"))
    if max_distance == 1:
        own = around.filter("flip = 0").select(F.col("fp").alias("a"), "between")
        return pairs.union(around.filter("flip <> 0").join(own, "between").select("a", F.col("fp").alias("b")))
    least = around.groupBy("between").agg(F.min("fp").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return pairs.union(around.join(least, "between").filter("a <> fp").select("a", F.col("fp").alias("b")))


def _fingerprint_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``fp, root`` for the fingerprints that have a link."""
    distinct = fingerprints.select("fp").distinct()
    return connected_components(fingerprint_links(distinct, max_distance)).select(
        F.col("node").alias("fp"), "root")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Words are split at ASCII white space after lower-casing A-Z.  Documents
    whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id that links can reach.  Null and empty
    texts have fingerprint zero and are linked like any other; rows with a
    null id belong to a component without naming it; repeated rows each get a
    row.  Other columns of ``docs`` are not read.
    """
    marked = docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fp"))
    marked = materialize(marked, run_folder(docs.sparkSession, "simhash"))
    least = marked.groupBy("fp").agg(F.min("id").alias("least"))
    grouped = (least.join(_fingerprint_roots(marked, max_distance), "fp", "left")
               .withColumn("root", F.coalesce("root", "fp")))
    whole = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(whole, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest id stays.

    Among equal ids one row stays; a row with a null id stays only if its
    group has no other.  All columns are kept as they are.
    """
    columns = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    id_, text = f"c{columns.index(id_col)}", f"c{columns.index(text_col)}"
    # Written with its row numbers, so that they stay the same for every reader.
    marked = materialize(inner.withColumns({"fp": fingerprint_column(text, shingle_words),
                                            "row": F.monotonically_increasing_id()}),
                         run_folder(docs.sparkSession, "simhash-rows"))
    order = F.struct(F.col(id_).isNull().alias("none"), F.col(id_).alias("id"), F.col("row"))
    least = marked.groupBy("fp").agg(F.min(order).alias("least"))
    grouped = (least.join(_fingerprint_roots(marked, max_distance), "fp", "left")
               .withColumn("root", F.coalesce("root", "fp")))
    kept = grouped.groupBy("root").agg(F.min("least").alias("least")).select("least.row")
    gone = marked.select("row").join(kept, "row", "left_anti")
    return marked.join(gone, "row", "left_anti").select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(columns)])

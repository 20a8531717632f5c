"""Collocations: phrases whose words stand together far more often than chance has it.

Phrases are counted in stripes: each phrase keys the counts of the words that
follow it.  Tasks count the stripes of their own texts, and a shuffle merges
them word by word.  One structure then holds all that the scores need: a
stripe's entries count the phrases one word longer, the sums of the empty
phrase's stripes count all words, and a stripe's largest entry tells whether a
longer phrase takes the phrase's place.

Stripes grow by one word at a time.  A phrase can only be frequent if the two
phrases one word shorter in it are, so each step looks no further at the rest.
Of what is left most is still rare, so hashed phrases are counted first, in a
fixed number of buckets, and stripes only name words that end a phrase in a
frequent bucket.  Tasks hold both tests as tables of bits of a fixed size: they may let a rare phrase
through, which is then counted for nothing, but never stop a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flock.operators.common import materialize
from flock.session import run_folder
from flock.sources.posts import spread

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
SPACES = " \t"

FILTER_BITS = 27  # the table of frequent phrases has 2 ** 27 bits, 16 MB
CHUNK_BYTES = 8 << 20  # text that a task counts at a time; a longer text is a chunk of its own
# Stripes of phrases with more than this share of all words are merged in several parts.
WIDE_SHARE = 1e-4
WIDE_PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CLASS = np.zeros(256, np.uint8)  # 0: part of a word, 1: space, 2: end of a piece
_CLASS[list(SPACES.encode())] = 1
_CLASS[list(PIECE_ENDS.encode())] = 2


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                      max_words: int = MAX_WORDS, top: int = TOP, contained_percent: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``max_words`` words.

    Texts are cut at punctuation and line ends, then at spaces; A to Z count as
    lower case.  ``a`` counts the phrase, ``l`` and ``r`` the two parts of its
    weakest cut, ``n`` all words of the language, and ``score`` is
    ``1000 * a * n / (l * r)``, rounded down.  Phrases below ``min_count`` are
    left out, and so are those that a longer phrase contains at least
    ``contained_percent`` % as often.  Equal scores rank by count, then by phrase.

    Null texts and texts without words have no phrases; a null language is
    ``und``.  Repeated rows count each time.
    """
    stripes = count_stripes(docs, text_col, lang_col, min_count, max_words)
    entries = stripes.select("lang", "prefix", "words", F.inline("next"))
    phrases = entries.filter("words > 0").select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), F.col("n").alias("a"))
    sizes = stripes.filter("words = 0").groupBy("lang").agg(F.sum("total").alias("n"))
    whole = F.when(F.col("words") > 0, F.concat_ws(" ", "prefix", "word")).otherwise(F.col("word"))
    counts = entries.select("lang", whole.alias("part"), F.col("n").alias("total"))

    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"))
    cuts = (cuts.join(counts.withColumnsRenamed({"part": "left", "total": "l"}), ["lang", "left"])
            .join(counts.withColumnsRenamed({"part": "right", "total": "r"}), ["lang", "right"]).join(sizes, "lang"))
    # Up to 38 digits, so that the products stay exact.
    big = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    cuts = cuts.select("*", ((F.lit(1000).cast("decimal(4,0)") * big["a"] * big["n"]).alias("up")), (big["l"] * big["r"]).alias("down"))
    weakest = (cuts.withColumn("score", F.expr("up div down")).groupBy("lang", "phrase")
               .agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut")).select("lang", "phrase", "cut.*"))

    # The longest count of a phrase one word longer at either end; still longer ones can't be more frequent.
    after = stripes.filter("words > 1").select("lang", F.col("prefix").alias("phrase"), F.array_max("next.n").alias("longer"))
    ending = F.concat_ws(" ", F.expr("substring_index(prefix, ' ', 1 - words)"), "word")
    before = entries.filter("words > 1").select("lang", ending.alias("phrase"), F.col("n").alias("longer"))
    longer = after.unionByName(before).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (weakest.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("longer") * 100 < F.col("a") * contained_percent, F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def count_stripes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, prefix, words, part, total, next``: what follows each phrase of 0 to ``max_words - 1`` words.

    ``words`` is the number of words in ``prefix``, and ``next`` an array of
    ``word, n`` for the words that follow it ``min_count`` times or more; all of
    these are there, in one part or another.  ``total`` sums what was counted for
    a part: for the empty prefix all words of the language, for others also rare words that
    passed the tests.
    """
    spark = docs.sparkSession
    texts = spread(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                               F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    levels, table, wide, all_words = [], None, None, 0
    for words in range(max_words):
        longer = None
        if words:
            buckets = texts.mapInArrow(_counter(_count_buckets, words, table), "hash bigint, n bigint").groupBy("hash")
            longer = spark.sparkContext.broadcast(_bit_table(buckets.agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)))
        partial = texts.mapInArrow(_counter(_count, words, table, longer, wide),
                                   "lang string, prefix string, part int, next array<string>, n array<bigint>")
        keys = ["lang", "prefix", "part"]
        merged = (partial.repartition(*keys).select(*keys, F.inline(F.arrays_zip("next", "n")))
                  .groupBy(*keys, "next").agg(F.sum("n").alias("n")))
        entry = F.when((F.col("n") >= min_count) & (F.col("next") != ""), F.struct(F.col("next").alias("word"), "n"))
        level = merged.groupBy(*keys).agg(F.sum("n").alias("total"), F.collect_list(entry).alias("next"))
        level = materialize(level.select("lang", "prefix", F.lit(words).alias("words"), "part", "total", "next"),
                            run_folder(spark, "phrase-stripes"))
        levels.append(level)
        for used in (table, longer):
            if used is not None:
                used.unpersist()
        all_words = all_words or level.agg(F.sum("total")).first()[0] or 0
        phrases = level.select("lang", "prefix", F.inline("next")).mapInArrow(_hash_phrases, "hash bigint, n bigint")
        frequent = _bit_table(phrases)
        if not frequent.any():
            break
        table = spark.sparkContext.broadcast(frequent)
        # At most 1 / WIDE_SHARE phrases of one length can have that share.
        wide = np.array([r.hash for r in phrases.filter(F.col("n") > all_words * WIDE_SHARE).collect()], np.int64).view(np.uint64)
    return reduce(DataFrame.unionByName, levels)


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The table of frequent phrases: one bit for each hash, whatever their number."""
    bit = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (phrases.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = table[(hashes & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)]
    return (bits >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _hash_strings(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _extend(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases after one more word each.  A phrase begins with the hash of its language."""
    mixed = (phrase ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def _hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``hash, n`` for rows of ``lang, prefix, word, n`` whose phrases have equally many words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, prefix, word, n = batch.columns
        words = pc.split_pattern(prefix, " ").flatten() if prefix[0].as_py() else prefix.slice(0, 0)
        hashes = _hash_strings(lang)
        for column in _hash_strings(words).reshape(batch.num_rows, -1).T:
            hashes = _extend(hashes, column)
        yield pa.RecordBatch.from_arrays([pa.array(_extend(hashes, _hash_strings(word)).view(np.int64)), n], ["hash", "n"])


def _counter(count: Callable, words: int, *tables) -> Callable:
    """Applies ``count`` to rows of ``lang, text``, a bounded amount of text at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                text = _Words(*batch.slice(start, end - start).columns)
                if len(text.codes) >= max(words, 1):
                    yield count(text, words, *[t.value if isinstance(t, Broadcast) else t for t in tables])
    return run


class _Words:
    """The words of many texts, in order: a code into ``known`` for each, and whether it is in one piece with the next."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = pc.binary_join_element_wise(texts.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("\n", "")))
        sizes, raw = texts.buffers()[1:]
        text_ends = np.frombuffer(sizes, np.int64)[1:len(texts) + 1]
        raw = np.frombuffer(raw, np.uint8)[:text_ends[-1] if len(texts) else 0]
        kind = _CLASS[raw]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = _LOWER[raw[inside[1:-1]]]
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        self.codes, self.known = found.indices.to_numpy().astype(np.int64), found.dictionary.cast(pa.string())
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().astype(np.int64)[np.searchsorted(text_ends, starts, side="right")]


def _frequent_places(text: _Words, words: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases of ``words`` words that may be frequent begin, their hashes, and those of the phrases one word longer.

    The latter are 0 unless the phrase goes on with another that may be frequent.
    """
    size = len(text.codes) - words + 1
    word_hash = _hash_strings(text.known)[text.codes]
    hashes, known = _hash_strings(text.langs)[text.lang[:size]], np.ones(size, bool)
    for i in range(words):
        hashes = _extend(hashes, word_hash[i:i + size])
        known &= text.joined[i - 1:i - 1 + size] if i else True
    known &= _in_table(table, hashes)
    goes_on = np.append(known[:-1] & known[1:] & text.joined[words - 1:words - 2 + size], False)
    at = np.flatnonzero(known)
    hashes, goes_on = hashes[at], goes_on[at]
    longer = np.zeros(len(at), np.uint64)
    longer[goes_on] = _extend(hashes[goes_on], word_hash[at[goes_on] + words])
    return at, hashes, longer


def _count_buckets(text: _Words, words: int, table: np.ndarray) -> pa.RecordBatch:
    """How many phrases one word longer than ``words`` fall into each bucket that the bit tables tell apart."""
    longer = _frequent_places(text, words, table)[2]
    bucket, n = np.unique(longer[longer != 0] & np.uint64((1 << FILTER_BITS) - 1), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(n.astype(np.int64))], ["hash", "n"])


def _count(text: _Words, words: int, table: np.ndarray | None, longer_table: np.ndarray | None, wide: np.ndarray | None) -> pa.RecordBatch:
    """Partial stripes: each phrase of ``words`` words with the words that follow it and their counts.

    The word after a phrase counts if the two may be a frequent phrase together.
    """
    codes, other = text.codes, len(text.known)
    if words == 0:
        at, follower = np.arange(len(codes)), codes
    else:
        at, hashes, longer = _frequent_places(text, words, table)
        named = (longer != 0) & _in_table(longer_table, longer)
        at, hashes = at[named], hashes[named]
        follower = codes[at + words]

    key, values = text.lang[at], len(text.langs)
    for column, size in [*((codes[at + i], other) for i in range(words)), (follower, other + 1)]:
        if values * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            values = int(key.max()) + 1
        key, values = key * size + column, values * size
    key, first, n = np.unique(key, return_index=True, return_counts=True)
    stripe, at, follower = key // (other + 1), at[first], follower[first]
    hashes = hashes[first] if words else None
    parts = _hash_strings(text.known)[np.minimum(follower, other - 1)] % np.uint64(WIDE_PARTS) if words == 0 or len(wide) else None
    if parts is None:
        part = np.zeros(len(at), np.int64)
    else:
        part = np.where(True if words == 0 else np.isin(hashes, wide), parts, 0).astype(np.int64)
        order = np.argsort(stripe * WIDE_PARTS + part, kind="stable")
        stripe, at, follower, n, part = (x[order] for x in (stripe, at, follower, n, part))
    new = np.ones(len(at), bool)
    new[1:] = (stripe[1:] != stripe[:-1]) | (part[1:] != part[:-1])
    heads, offsets = at[new], pa.array(np.append(np.flatnonzero(new), len(at)).astype(np.int32))
    prefix = [text.known.take(pa.array(codes[heads + i])) for i in range(words)]
    names = pa.concat_arrays([text.known, pa.array([""])])
    return pa.RecordBatch.from_arrays([
        text.langs.take(pa.array(text.lang[heads])),
        pc.binary_join_element_wise(*prefix, " ") if words else pa.array([""] * len(heads)), pa.array(part[new].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, names.take(pa.array(follower))), pa.ListArray.from_arrays(offsets, pa.array(n))],
        ["lang", "prefix", "part", "next", "n"])

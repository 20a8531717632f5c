"""Benchmark decontamination with spaced seeds.

A mask looks at some words of a window and skips others, so a seed survives
substitutions at the skipped places.  Seeds of the benchmark items and of the
documents are joined, and around every hit the two word sequences are compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flock.llm.arrays import with_computed
from flock.operators.common import materialize, small
from flock.session import run_folder

MASKS = ("1101011", "11100101")
AROUND = 8  # words compared on either side of the hits
MIN_WORDS = 10
MIN_PART_WORDS = 13  # of a passage that goes on differently than the item
MIN_SIMILARITY = 0.8
PARTS = "array<struct<start:int,length:int,matched:int>>"


def _with_words(df: DataFrame, text: str | Column) -> DataFrame:
    """``df`` with ``words``: the hashes of the text's lower-case words, each a run of letters and digits."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return with_computed(df, words=F.transform(words, lambda word: F.xxhash64(word)))


def _seeds(df: DataFrame, *keep: str) -> DataFrame:
    """``place, seed`` for each mask and window of ``words``."""

    def seed(mask: str, word: Column, at: Column) -> Column:
        picked = [F.get("words", at + i) for i, c in enumerate(mask) if c == "1" and i]
        return F.when(at + len(mask) <= F.size("words"), F.xxhash64(F.lit(mask), word, *picked))

    seeds = F.transform("words", lambda word, at: F.struct(*[seed(m, word, at).alias(f"s{i}") for i, m in enumerate(MASKS)]))
    each = df.select(*keep, F.posexplode(seeds).alias("place", "found"))
    return (each.select(*keep, "place", F.explode(F.array(*[F.col(f"found.s{i}") for i in range(len(MASKS))])).alias("seed"))
            .filter("seed is not null"))


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document key the alignments to test: the item's words, the shift to the document's, first and last hit."""
    spark = docs.sparkSession
    seeds = small(_seeds(items, "item").withColumnRenamed("place", "item_place"))
    hits = (_seeds(docs, "doc").join(seeds, "seed")
            .groupBy("doc", "item", (F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.min("item_place").alias("first"), F.max("item_place").alias("last")))
    hits = materialize(hits, run_folder(spark, "benchmark-hits"))
    aligned = hits.join(small(items.select("item", F.col("words").alias("item_words"))), "item")
    return aligned.groupBy("doc").agg(F.collect_list(F.struct("item", "shift", "first", "last", "item_words")).alias("hits"))


def _parts(same: Column) -> Column:
    """The runs of at least ``MIN_PART_WORDS`` words of which a share ``MIN_SIMILARITY`` is equal.

    An unequal word costs as much as the equal ones that make up for it; a run
    ends with its last equal word before the balance falls below zero.
    """
    cost = round(MIN_SIMILARITY / (1 - MIN_SIMILARITY))

    def state(at: Column, start: Column, balance: Column, equal: Column, length: Column, matched: Column, parts: Column) -> Column:
        numbers = {"at": at, "start": start, "balance": balance, "equal": equal, "length": length, "matched": matched}
        return F.struct(*[c.cast("int").alias(name) for name, c in numbers.items()], parts.alias("parts"))

    def closed(s: Column) -> Column:
        run = F.struct(s["start"].alias("start"), s["length"].alias("length"), s["matched"].alias("matched"))
        return F.when(s["length"] >= MIN_PART_WORDS, F.concat(s["parts"], F.array(run))).otherwise(s["parts"])

    def step(s: Column, equal: Column) -> Column:
        at, count = s["at"] + 1, s["equal"] + 1
        return (F.when(equal, state(at, s["start"], s["balance"] + 1, count, at - s["start"], count, s["parts"]))
                .when(s["balance"] >= cost, state(at, s["start"], s["balance"] - cost, s["equal"], s["length"], s["matched"], s["parts"]))
                .otherwise(state(at, at, *[F.lit(0)] * 4, closed(s))))

    return F.aggregate(same, state(*[F.lit(0)] * 6, F.array().cast(PARTS)), step, closed)


def _with_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str, doc_text: str, item_id: str, item_text: str) -> DataFrame:
    """``docs`` with ``overlaps``: an array of ``item, start, length, matched`` (null if there is none)."""
    keyed = docs.withColumn("doc", F.xxhash64(F.col(doc_id), F.lit("/"), F.col(doc_text)))
    items = _with_words(benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct(), "text")
    candidates = materialize(_candidates(_with_words(keyed.select("doc", F.col(doc_text).alias("text")), "text"), items),
                             run_folder(docs.sparkSession, "benchmark-candidates"))
    longest, item_type = max(map(len, MASKS)), items.schema["item"].dataType.simpleString()
    tested = _with_words(keyed.join(small(candidates), "doc", "left"), F.when(F.col("hits").isNotNull(), F.col(doc_text)))

    def compared(hit: Column, around: int) -> Column:
        begin = F.greatest(hit["first"] - around, -hit["shift"], F.lit(0))
        end = F.least(hit["last"] + longest + around, F.size(hit["item_words"]), F.size("words") - hit["shift"])
        same = F.zip_with(F.slice(hit["item_words"], begin + 1, end - begin),
                          F.slice("words", begin + hit["shift"] + 1, end - begin), lambda a, b: a == b)
        return F.struct(hit["item"].alias("item"), (begin + hit["shift"]).cast("int").alias("start"), same.alias("same"))

    def overlap(x: Column) -> Column:
        return F.struct(x["item"].alias("item"), x["start"].alias("start"), F.size(x["same"]).alias("length"),
                        F.size(F.filter(x["same"], lambda same: same)).alias("matched"))

    def alike(x: Column, words: int) -> Column:
        return (x["length"] >= words) & (x["matched"] >= MIN_SIMILARITY * x["length"])

    # Where the words around the hits differ, a part of the item may still have been copied.
    # There may be several such parts, with other words between them.
    words_compared = F.transform("hits", lambda hit: F.struct(compared(hit, AROUND).alias("around"), compared(hit, 0).alias("hits")))
    tests = F.transform(words_compared, lambda x: F.struct(overlap(x["around"]).alias("wide"), overlap(x["hits"]).alias("part"),
                                                           x["around"]["same"].alias("same")))
    found = F.flatten(F.transform(tests, lambda x: F.when(alike(x["wide"], MIN_WORDS), F.array(x["wide"]))
                                  .when(alike(x["part"], MIN_PART_WORDS), F.array(x["part"]))
                                  .when(x["wide"]["matched"] >= MIN_SIMILARITY * MIN_PART_WORDS, F.transform(
                                      _parts(x["same"]), lambda part: F.struct(
                                          x["wide"]["item"].alias("item"), (x["wide"]["start"] + part["start"]).alias("start"),
                                          part["length"].alias("length"), part["matched"].alias("matched"))))
                                  .otherwise(F.array().cast(PARTS.replace("struct<", "struct<item:" + item_type + ",")))))
    return tested.withColumn("overlaps", F.when(F.size(found) > 0, found))


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document, benchmark item and place where their words agree.

    ``start`` and ``length`` count the document's words, ``matched`` those
    equal in both.  An overlap has at least ``MIN_WORDS`` words, or
    ``MIN_PART_WORDS`` if only a part of the item was copied, of which a share
    ``MIN_SIMILARITY`` is equal.  Null and short texts on either side have no
    overlap; rows equal in id and text give equal rows once each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = _with_overlaps(rows, benchmark, "id", "text", item_id_col, item_text_col)
    return (marked.filter("overlaps is not null").select("id", F.inline("overlaps"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "start", "length", "matched"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without those that overlap with a benchmark item; all columns stay as they are."""
    columns = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    marked = _with_overlaps(inner, benchmark, f"c{columns.index(id_col)}", f"c{columns.index(text_col)}",
                            item_id_col, item_text_col)
    return marked.filter("overlaps is null").select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(columns)])

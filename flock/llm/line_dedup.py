"""Removal of repeated blocks of lines.

Texts are cut into chunks of lines.  A rolling hash over the hashes of two
neighbouring lines decides whether a chunk ends between them, so the chunks
inside a shared block are the same wherever it stands.  Repeated chunks are
looked up and compared whole.  At the edges of a block, where chunks differ,
and in blocks too short to hold one, every two neighbouring lines are looked up
together, and every line of ``LONG_LINE_WORDS`` words or more by itself.
Shorter single lines stay: alone they are no block.  Blank lines count as
spacing and go with the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flock.llm.arrays import with_computed
from flock.operators.common import materialize
from flock.session import run_folder

LONG_LINE_WORDS = 50
CHUNK_LINES = 4  # on average


def _blocks(docs: DataFrame) -> DataFrame:
    """``id, doc, start, end, hash, chunk, whole`` for every chunk, every two neighbouring lines and every long line.

    ``chunk`` is the first line of the chunk that a block lies in, null if it
    lies across two; ``whole`` marks chunks of more than two lines.
    """
    split = with_computed(docs.filter("text is not null"), all_lines=F.split("text", "\n"))

    def is_long(line: Column) -> Column:
        return (F.length(line) >= 2 * LONG_LINE_WORDS - 1) & (F.size(F.split(F.trim(line), r"\s+")) >= LONG_LINE_WORDS)

    visible = F.array_compact(F.transform("all_lines", lambda line, at: F.when(_is_visible(line), F.struct(
        at.alias("at"), F.xxhash64(line).alias("hash"), is_long(line).alias("long")))))
    lines = with_computed(split.select("id", "doc", "all_lines"), visible=visible, size=F.size("all_lines"))

    def ends_chunk(i: Column) -> Column:
        return F.pmod(F.xxhash64(F.get("visible", i)["hash"], F.get("visible", i + 1)["hash"]), F.lit(CHUNK_LINES)) == 0

    places = F.when(F.size("visible") > 0, F.sequence(F.lit(0), F.size("visible") - 1))
    chunks = with_computed(lines, chunks=F.filter(places, lambda i: (i == 0) | ends_chunk(i - 1)), count=F.size("visible"))

    def block(first: Column, after: Column, hashed: Column, chunk: Column, whole: bool) -> Column:
        end = F.coalesce(F.get("visible", after)["at"], F.col("size"))
        return F.struct(F.get("visible", first)["at"].alias("start"), end.alias("end"), hashed.alias("hash"), chunk.alias("chunk"),
                        F.lit(whole).alias("whole"))

    def parts(first: Column, number: Column) -> Column:
        """A chunk, and the lines and pairs of lines that begin in it."""
        after, start = F.coalesce(F.get("chunks", number + 1), F.col("count")), F.get("visible", first)["at"]
        hashes = F.transform(F.slice("visible", first + 1, after - first), lambda x: x["hash"])
        pairs = F.transform(F.sequence(first, after - 1), lambda i: F.array(
            F.when(F.get("visible", i)["long"], block(i, i + 1, F.xxhash64(F.get("visible", i)["hash"]), start, False)),
            F.when(i + 1 < F.col("count"), block(i, i + 2, F.xxhash64(F.get("visible", i)["hash"], F.get("visible", i + 1)["hash"]),
                                                 F.when(i + 1 < after, start), False))))
        return F.concat(F.array(F.when(after - first > 2, block(first, after, F.xxhash64(hashes), start, True))), F.flatten(pairs))

    return chunks.select("id", "doc", F.inline(F.array_compact(F.flatten(F.transform("chunks", parts)))))


def _is_visible(line: Column) -> Column:
    return line.rlike(r"\S")


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, start, lines`` for every chunk, two lines or long line whose very text an earlier document or place has.

    ``doc`` is the hash of a row's id and text (``document_key``), ``start``
    counts lines from 0.  The first place is the one with the smallest id
    (null ids last), then the smallest ``doc`` and ``start``; lines that a
    block shares with its own first place don't count.  Hashes only find the
    candidates; their texts are compared byte by byte.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), document_key(id_col, text_col).alias("doc"))
    place = F.struct(F.col("id").isNull().alias("none"), "id", "doc", "start", "end")
    blocks = _blocks(rows)
    seen = (blocks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .filter("first <> last").drop("last"))
    own_first = F.when(F.col("doc") == F.col("first.doc"), F.col("first.end"))
    found = (blocks.join(seen, "hash")
             .select("doc", "chunk", "whole", F.struct("hash", "start", "end", F.greatest("start", own_first).alias("from"),
                                                       (place == F.col("first")).alias("is_first")).alias("block")).repartition("doc"))
    # A chunk that repeats as a whole needs no look at its single lines, unless these are the first of their kind.
    # One that shares lines with its own first place does.
    repeats = F.col("whole") & ~F.col("block.is_first") & (F.col("block.from") == F.col("block.start"))
    found = found.withColumn("covered", F.bool_or(repeats).over(Window.partitionBy("doc", "chunk")) & ~F.col("whole"))
    # Texts are fetched for the candidates only.
    wanted = found.filter("not covered or block.is_first").groupBy("doc").agg(F.collect_set("block").alias("blocks"))
    split = with_computed(rows.select("doc", "text").join(wanted, "doc"), all_lines=F.split("text", "\n"))
    texts = F.transform("blocks", lambda b: F.struct(b.alias("block"), F.array_join(F.filter(
        F.slice("all_lines", b["start"] + 1, b["end"] - b["start"]), _is_visible), "\n").alias("text")))
    repeated = materialize(split.select("doc", F.inline(texts)).select("doc", "block.*", "text"), run_folder(spark, "line-blocks"))
    firsts = repeated.filter("is_first").select("hash", F.col("text").alias("first_text")).dropDuplicates(["hash"])
    return (repeated.filter("not is_first and from < end").join(firsts, "hash").filter("text = first_text")
            .select("doc", F.col("from").alias("start"), (F.col("end") - F.col("from")).alias("lines")).distinct())


def document_key(id_col: str, text_col: str) -> Column:
    """A hash that tells rows apart by their id and text; it is never null."""
    return F.xxhash64(F.col(id_col), F.lit("/"), F.col(text_col))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated block cut out of its texts but for its first occurrence.

    All rows and columns stay.  A text whose lines all go becomes empty, null
    stays null, and rows that are equal in id and text keep equal texts.
    """
    columns = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    id_, text = f"c{columns.index(id_col)}", f"c{columns.index(text_col)}"
    # Blocks overlap: each counts from where those before it end.
    before = Window.partitionBy("doc").orderBy("start", "lines").rowsBetween(Window.unboundedPreceding, -1)
    spans = (repeated_chunks(inner, id_, text).withColumn("end", F.col("start") + F.col("lines"))
             .withColumn("start", F.greatest("start", F.max("end").over(before))).filter("start < end"))
    gone = (spans.groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("lines")))).alias("gone")))
    marked = inner.withColumn("doc", document_key(id_, text)).join(gone, "doc", "left")
    marked = with_computed(marked, all_lines=F.when(F.col("gone").isNotNull(), F.split(text, "\n")))
    # What stays are the lines between the end of one removed block and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("gone", lambda c: c["start"] + c["lines"]))
    starts = F.concat(F.transform("gone", lambda c: c["start"]), F.array(F.size("all_lines")))
    kept = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice("all_lines", a + 1, b - a)))
    result = F.when(F.col("gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return marked.select(*[(result if c == text else F.col(c)).alias(name)
                           for c, name in zip(inner.columns, columns, strict=True)])

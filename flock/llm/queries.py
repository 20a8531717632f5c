"""One runnable job per corpus operator, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flock.llm import (decontamination, html_text, language_id, line_dedup, packing, phrases, secrets, simhash,
                       toxicity, whitening)
from flock.operators.common import small
from flock.sources.posts import read_table, spread

TOXIC_FROM = 0.3


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept back from training: a quarter of the ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def labelled_toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learnt from those labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    known = docs.select("doc_id", "text").filter(~held_out()).join(small(labels), "doc_id")
    return toxicity.fit_toxicity_model(known)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision at ``TOXIC_FROM``."""
    docs = read_table(spark, tables_dir, "documents")
    model = labelled_toxicity_model(spark, docs, tables_dir)
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.uncertain").alias("uncertain")))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document has."""
    return line_dedup.remove_repeated_chunks(read_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat benchmark items, substituted words included."""
    return decontamination.find_benchmark_overlaps(read_table(spark, tables_dir, "documents"),
                                                   read_table(spark, tables_dir, "benchmark"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of two to five words that stand together far more often than chance has it."""
    return phrases.find_collocations(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the 32 leading components, scaled to unit variance."""
    fixed = whitening.fixed_point("embedding", scale=64, offset=1_000_000)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", fixed.alias("vector"))
    return whitening.whiten(vectors, "vec_id").withColumnRenamed("id", "vec_id")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, also encoded ones, with a checksum of those that stand in plain text."""
    found = spread(read_table(spark, tables_dir, "documents")).select("doc_id", secrets.find_secrets("text").alias("found"))
    plain = F.filter("found", lambda s: s["layer"] == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[count(kind) for kind in secrets.KINDS], F.sha2(joined(plain), 256).alias("base_sha256"),
                        joined("found").alias("spans"))

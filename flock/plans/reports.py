"""End-to-end plans: annotation of current posts, the sentiment report, the
term report and the topic report.

Each builds one lazy plan from DataFrames; the ``run_*`` functions add the
single write action and collect the row-count audit with ``observe`` while
that action runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flock.functions.match import matches_term
from flock.functions.text import clean_text
from flock.operators.annotate import annotate_rows, annotate_tokens, sentiment_label, with_features
from flock.sources.posts import current_posts, parse_date, parse_post_id


def annotations(current: DataFrame, lemmas: DataFrame | None = None,
                stop_words: DataFrame | None = None, tagger: DataFrame | None = None,
                lexicon: DataFrame | None = None, stop_lang: str = "en",
                features: bool = False) -> DataFrame:
    """Per-post annotations keyed by id (null arrays for null text)."""
    ann = None
    if lemmas is not None and lexicon is None:
        ann = annotate_rows(current, lemmas, stop_words, stop_lang, tagger)
    if ann is None:
        ann = annotate_tokens(current.select("id", "lang", "tweet"), lemmas=lemmas, stop_words=stop_words,
                              stop_lang=stop_lang, tagger=tagger, lexicon=lexicon)
    return with_features(ann) if features else ann


REPORT_COLUMNS = ["id", "created_at", "tweet", "nlikes", "nretweets", "text_pipe_clean",
                  "text_length", "sentiment", "sentiment_score"]


def sentiment_report(raw_posts: DataFrame, lemmas: DataFrame, stop_words: DataFrame,
                     lexicon: DataFrame, stop_lang: str = "en") -> DataFrame:
    """Every current post with cleaned text, content-word count and lexicon
    sentiment (unordered; ``run_sentiment_report`` returns it ordered by id).
    Null text gives nulls in the four derived columns.

    Plan: one aggregation makes the current posts (hash-partitioned by id);
    the token branch explodes, looks up dictionaries by broadcast joins and
    regroups by id on that same partitioning; the join back by id reuses it.
    """
    cur = current_posts(raw_posts, ["created_at", "tweet", "nlikes", "nretweets", "lang"])
    ann = annotations(cur, lemmas=lemmas, stop_words=stop_words, lexicon=lexicon, stop_lang=stop_lang)
    joined = cur.join(ann, "id", "left")
    return joined.select(
        "id", "created_at", "tweet", "nlikes", "nretweets",
        clean_text("tweet").alias("text_pipe_clean"),
        F.size("unigrams").cast("int").alias("text_length_raw"),
        sentiment_label("sentiment_score").alias("sentiment"),
        F.col("sentiment_score"),
    ).withColumn("text_length", F.when(F.col("tweet").isNotNull(), F.col("text_length_raw"))) \
     .select(*REPORT_COLUMNS)


@dataclass
class Audit:
    n_input: int
    n_rejected: int
    n_current: int
    n_null_text: int
    n_text: int
    n_output: int


def run_sentiment_report(spark: SparkSession, raw_posts: DataFrame, lemmas: DataFrame,
                         stop_words: DataFrame, lexicon: DataFrame, out_path: str,
                         stop_lang: str = "en") -> tuple[DataFrame, Audit]:
    """Write the sentiment report to ``out_path`` in one action and audit it.

    Input and output counts are observed during the write; the report is
    then read back from the written files and ordered by id.  Sorting the
    read-back rather than the write keeps the annotation plan to a single
    pass (a range-partitioned write would run it once more to sample keys);
    within each written file rows are sorted by id.
    """
    seen_in = Observation("posts_in")
    seen_out = Observation("report_out")
    raw = raw_posts.observe(seen_in, F.count(F.lit(1)).alias("n_input"),
                            F.count_if(parse_post_id("id").isNull()).alias("n_rejected"))
    report = sentiment_report(raw, lemmas, stop_words, lexicon, stop_lang)
    report = report.observe(seen_out, F.count(F.lit(1)).alias("n_output"),
                            F.count_if(F.col("tweet").isNull()).alias("n_null_text"))
    report.sortWithinPartitions("id").write.mode("overwrite").parquet(out_path)
    m_in, m_out = seen_in.get, seen_out.get
    audit = Audit(n_input=m_in["n_input"], n_rejected=m_in["n_rejected"], n_current=m_out["n_output"],
                  n_null_text=m_out["n_null_text"], n_text=m_out["n_output"] - m_out["n_null_text"],
                  n_output=m_out["n_output"])
    return spark.read.parquet(out_path).orderBy("id"), audit


def term_report(raw_posts: DataFrame, lemmas: DataFrame, stop_words: DataFrame,
                term: str, lang: str, since: str) -> DataFrame:
    """Current posts of one term, language and start time with cleaned text
    and content-word count (stop words of that language), ordered by id.

    The language test is applied after the current version is chosen; the
    term test is one compiled regex per row.
    """
    cur = current_posts(raw_posts, ["created_at", "tweet", "nlikes", "nretweets", "lang", "date"])
    kept = cur.filter(F.col("tweet").isNotNull() & (F.col("lang") == F.lit(lang))
                      & (F.col("date") >= parse_date(F.lit(since))) & matches_term("tweet", term))
    ann = annotate_tokens(kept.select("id", "tweet"), lemmas=lemmas, stop_words=stop_words, stop_lang=lang)
    return (kept.join(ann.select("id", "unigrams"), "id", "left")
            .select("id", "created_at", "tweet", "nlikes", "nretweets",
                    clean_text("tweet").alias("text_pipe_clean"),
                    F.size("unigrams").cast("int").alias("text_length"))
            .orderBy("id"))

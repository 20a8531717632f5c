"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``: posts, post_messages, search_requests, tracked_terms,
lemmas, stop_words, lexicon, pos_tagged, sentiment_labels.  Jobs that
maintain a table (reports, history, cursors, exports) write it under a new
run folder inside the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from flock.functions import text as tx
from flock.functions.match import matches_term
from flock.functions.tokens import ngrams as ngram_array
from flock.functions.tokens import normalize_tokens, tokenize
from flock.operators import approx, features, influence, relational, routing, sentiment, topics
from flock.operators.common import materialize
from flock.operators.annotate import annotate_tokens, fit_pos_tagger, sentiment_label
from flock.plans import reports
from flock.session import run_folder
from flock.sources import files, messages
from flock.sources.posts import (POST_COLUMNS, RAW_POST_COLUMNS, RAW_POST_SCHEMA, current_posts,
                                 format_date, ingest_posts, parse_date, parse_post_id, read_raw_posts,
                                 read_table, rejected_posts, spread, type_posts)

ROUTED_COLUMNS = ["id", "date", "tweet", "user_id", "nlikes", "lang", "fetched_at"]
FILTER_COLUMNS = ["id", "date", "tweet", "user_id", "nlikes", "lang", "fetched_at"]


def _t(spark, d, name):
    return read_table(spark, d, name)


def _topic(spark, d, name):
    """A topic dump, spread over the cores for the per-message decoding."""
    return spread(read_table(spark, d, name))


def _current(spark, d, columns=None):
    return current_posts(read_raw_posts(spark, d), columns)


# --- ingest and typing ----------------------------------------------------

def post_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type raw posts under the fixed schema; rows with a null or unusable id
    go to a rejects folder with their reason, in the same write.  Row counts
    (input, output, rejected) are observed during that write."""
    from pyspark.sql import Observation

    out = run_folder(spark, "post_ingest")
    raw = read_raw_posts(spark, tables_dir)
    typed = type_posts(raw.withColumn("id_raw", F.col("id")))
    seen = Observation("ingest")
    status = F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    (typed.withColumn("status", status)
     .observe(seen, F.count(F.lit(1)).alias("n_input"),
              F.count_if(F.col("reject_reason").isNull()).alias("n_output"),
              F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"))
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return _accepted(spark, out, typed).select(*POST_COLUMNS)


def _accepted(spark: SparkSession, out: str, written: DataFrame) -> DataFrame:
    """The accepted rows of a folder split by status, also when it has none."""
    schema = T.StructType([*written.drop("status").schema.fields, T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(out).filter(F.col("status") == "accepted")


def cast_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw id next to its 64-bit value (null when not a valid id)."""
    raw = read_raw_posts(spark, tables_dir)
    return raw.select(F.col("id").alias("id_raw"), parse_post_id("id").alias("id"))


def drop_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts that have text (empty text stays), unchanged."""
    return read_raw_posts(spark, tables_dir).filter(F.col("tweet").isNotNull())


def merge_post_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the fetched posts, month by month, into a post table keyed by id and return it.

    Rows without a usable id go to a rejects folder with their reason.
    """
    from flock.plans.snapshots import PostTable

    table = PostTable(spark, run_folder(spark, "post_table"))
    raw = read_raw_posts(spark, tables_dir)
    rejected_posts(raw).write.parquet(run_folder(spark, "post_table_rejects"))
    posts = ingest_posts(raw)
    month = F.date_trunc("month", "fetched_at")
    months = posts.select(month.alias("m")).distinct().orderBy("m").collect()
    for (start,) in months:
        table.upsert(posts.filter(month.eqNullSafe(F.lit(start))))
    if not months:
        table.upsert(posts)
    return table.read()


# --- text cleaning ---------------------------------------------------------

def _text_job(spark, tables_dir, fn, name="value"):
    cur = _current(spark, tables_dir, ["tweet"])
    return cur.select("id", fn(F.col("tweet")).alias(name))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every current post."""
    return _text_job(spark, tables_dir, tx.clean_text, "text_pipe_clean")


def clean_posts_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text as the legacy cleaner gives it, defects included."""
    return _text_job(spark, tables_dir, lambda c: tx.clean_text(c, compat=True), "text_pipe_clean")


def remove_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, tx.remove_mentions)


def remove_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, tx.remove_links)


def squeeze_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, tx.squeeze_repeats)


def remove_accents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, tx.remove_accents)


def remove_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, tx.remove_special_chars)


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, tokenize, "tokens")


def normalize_post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_job(spark, tables_dir, lambda c: normalize_tokens(tokenize(c)), "normalized")


def timestamp_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw date parsed, moved one second on and printed back."""
    raw = read_raw_posts(spark, tables_dir)
    nxt = parse_date("date") + F.expr("INTERVAL 1 SECOND")
    return raw.select("date", format_date(nxt).alias("next_date"))


# --- annotation -------------------------------------------------------------

def _annotated(spark, d, *, stop=True, tagger=False, lexicon=False, features_=False, with_text=False):
    cur = _current(spark, d, ["tweet", "lang"])
    if not with_text:
        cur = cur.filter(F.col("tweet").isNotNull())
    tag = fit_pos_tagger(_t(spark, d, "pos_tagged")) if tagger else None
    return reports.annotations(cur, lemmas=_t(spark, d, "lemmas"),
                               stop_words=_t(spark, d, "stop_words") if stop else None,
                               tagger=tag, lexicon=_t(spark, d, "lexicon") if lexicon else None,
                               features=features_)


def lemmatize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized tokens replaced by their dictionary lemma (null text gives null)."""
    return _annotated(spark, tables_dir, stop=False, with_text=True).select("id", "lemmas")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemmas without English stop words: the content words of each post."""
    return _annotated(spark, tables_dir).select("id", "unigrams")


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1- to 3-grams of each post's lemmas."""
    return _annotated(spark, tables_dir, stop=False).select("id", ngram_array("lemmas").alias("ngrams"))


def concat_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words followed by the n-grams of each post."""
    return _annotated(spark, tables_dir, features_=True).select("id", "final")


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of content words per current post (null text gives null)."""
    ann = _annotated(spark, tables_dir, with_text=True)
    return ann.select("id", F.size("unigrams").cast("int").alias("text_length")) \
        .withColumn("text_length", F.when(F.col("text_length") >= 0, F.col("text_length")))


def fit_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-frequent-tag tagger: per word, per suffix and a default."""
    return fit_pos_tagger(_t(spark, tables_dir, "pos_tagged"))


def pos_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag per lemma position of each post."""
    ann = _annotated(spark, tables_dir, stop=False, tagger=True)
    z = ann.select("id", F.posexplode(F.arrays_zip("lemmas", "pos_tags")).alias("position", "z"))
    return z.select("id", F.col("position").cast("int").alias("position"),
                    F.col("z.lemmas").alias("lemma"), F.col("z.pos_tags").alias("tag"))


def annotate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words, n-grams, tags and the feature array of each post."""
    ann = _annotated(spark, tables_dir, tagger=True, features_=True)
    return ann.select("id", F.col("unigrams").alias("finished_unigrams"),
                      F.col("ngrams").alias("finished_ngrams"), F.col("pos_tags").alias("finished_pos"),
                      "final")


# --- features and topics -----------------------------------------------------

def _features(spark, d):
    return _annotated(spark, d, features_=True).select("id", "final")


def _features_table(spark, d):
    """The feature arrays, written once to the checkpoint folder: vocabulary,
    counts, IDF and model fits all read it, so annotation runs once and the
    lineage of later stages starts here."""
    return materialize(_features(spark, d), run_folder(spark, "features"))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 262,144 feature terms by count, numbered from 0."""
    return features.vocabulary(_features(spark, tables_dir))


def _vocabulary_table(spark, f):
    return materialize(features.vocabulary(f), run_folder(spark, "vocabulary"))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each post's feature array."""
    f = _features_table(spark, tables_dir)
    return features.term_frequency(f, _vocabulary_table(spark, f))


def inverse_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln((N + 1) / (df + 1)) per vocabulary term."""
    f = _features_table(spark, tables_dir)
    v = _vocabulary_table(spark, f)
    return features.inverse_doc_frequency(f, v, features.term_frequency(f, v))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per post weighted by IDF, not normalised."""
    f = _features_table(spark, tables_dir)
    v = _vocabulary_table(spark, f)
    tf = features.term_frequency(f, v)
    return features.tf_idf(tf, features.inverse_doc_frequency(f, v, tf))


def _topic_vectors(spark, d):
    """The posts' features, their TF-IDF vectors and the vocabulary."""
    f = _features_table(spark, d)
    v = _vocabulary_table(spark, f)
    vectors = features.to_vectors(f, v, run_folder(spark, "vocabulary_model"))
    # Models read the vectors many times: few files would leave most cores idle in each iteration.
    return f, materialize(spread(vectors.select("id", "tf_idf_features")), run_folder(spark, "tf_idf_vectors")), v


def _topic_model(spark, d):
    """The fitted model, the posts' vectors and the vocabulary."""
    _, vectors, v = _topic_vectors(spark, d)
    return topics.fit_lda(vectors, k=3, max_iter=10, seed=42), vectors, v


def _fit_topics(spark, d):
    model, _, v = _topic_model(spark, d)
    return topics.describe_topics(model, 15), v


def _post_topics(spark, d):
    """Each post's topic, and the topics with their words, both written from one model."""
    model, vectors, v = _topic_model(spark, d)
    root = run_folder(spark, "post_topics")
    words = materialize(topics.topic_words(topics.describe_topics(model, 15), v), f"{root}/topics")
    return materialize(topics.assign_topics(model, vectors), f"{root}/posts"), words


def post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's shares of the three topics and its main one; the topics' words are written beside them."""
    return _post_topics(spark, tables_dir)[0].select("id", "topic", "topic_weights")


def weekly_topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and their sentiment per week and topic; each week has all three topics."""
    posts, words = _post_topics(spark, tables_dir)
    dates = _current(spark, tables_dir, ["date"]).filter("date is not null").select("id", "date")
    rated = materialize(posts.filter("topic is not null").join(lexicon_sentiment(spark, tables_dir), "id").join(dates, "id")
                        .select("id", "topic", "sentiment", "sentiment_score", _monday("date").alias("week")),
                        run_folder(spark, "rated_topics"))
    counts = rated.groupBy("week", "topic").agg(*_sentiment_counts())
    every = rated.select("week").distinct().join(F.broadcast(words.select("topic", F.col("topicWords").alias("topic_words"))))
    zero = ["n_posts", "n_positive", "n_negative", "n_neutral"]
    return every.join(counts, ["week", "topic"], "left").select(
        "week", "topic", "topic_words", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero], "mean_score")


def compare_topic_counts(spark: SparkSession, tables_dir: str, counts: tuple[int, ...] = (3, 6, 9, 12)) -> DataFrame:
    """The topics of models with 3, 6, 9 and 12 of them, and how well each topic's words belong together.

    Without any vocabulary there are no topics.
    """
    f, vectors, v = _topic_vectors(spark, tables_dir)
    root = run_folder(spark, "topic_counts")
    if v.isEmpty():
        return spark.createDataFrame([], "k int, topic int, words array<string>, coherence double")
    for k in counts:
        found = topics.describe_topics(topics.fit_lda(vectors, k=k, max_iter=10, seed=42), 15)
        topics.topic_words(found, v).select("topic", "topicWords").write.parquet(f"{root}/k={k}")
    words = spark.read.parquet(root)
    return words.join(topics.topic_coherence(words, f, ("k", "topic")), ["k", "topic"]).select(
        "k", "topic", F.col("topicWords").alias("words"), "coherence")


def _monday(date) -> F.Column:
    """The first day of a timestamp's UTC week."""
    return F.date_trunc("week", F.to_date(F.substring(format_date(date), 1, 10))).cast("date")


def _sentiment_counts() -> list[F.Column]:
    return [F.count(F.lit(1)).alias("n_posts"),
            *[F.count_if(F.col("sentiment") == x).alias(f"n_{x}") for x in ("positive", "negative", "neutral")],
            F.avg("sentiment_score").alias("mean_score")]


def lda_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three LDA topics over TF-IDF vectors, 15 heaviest terms each."""
    t, _ = _fit_topics(spark, tables_dir)
    return spark.createDataFrame(t.collect(), t.schema)


def topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of fixed term-id lists per topic (ids 15t .. 15t+14 for t < 3)."""
    v = _vocabulary_table(spark, _features(spark, tables_dir))
    ids = (v.filter(F.col("term_id") < 45)
           .select(F.floor(F.col("term_id") / 15).cast("int").alias("topic"), "term_id")
           .groupBy("topic").agg(F.array_sort(F.collect_list("term_id")).alias("termIndices")))
    base = spark.range(3).select(F.col("id").cast("int").alias("topic"))
    stand_in = base.join(ids, "topic", "left").select(
        "topic", F.coalesce("termIndices", F.array().cast("array<int>")).alias("termIndices"))
    return topics.topic_words(stand_in, v).select("topic", "termIndices", "topicWords")


def topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic job; the topics table is written and read back."""
    t, v = _fit_topics(spark, tables_dir)
    out = run_folder(spark, "topics")
    topics.topic_words(t, v).select("topic", "termIndices", "termWeights", "topicWords") \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- sentiment ---------------------------------------------------------------

def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed lexicon weights of each post's words, and the label."""
    cur = _current(spark, tables_dir, ["tweet", "lang"]).filter(F.col("tweet").isNotNull())
    ann = annotate_tokens(cur, lexicon=_t(spark, tables_dir, "lexicon"))
    return ann.select("id", sentiment_label("sentiment_score").alias("sentiment"), "sentiment_score")


def trained_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A classifier trained on the labelled posts labels every post."""
    cur = _current(spark, tables_dir, ["tweet"]).filter(F.col("tweet").isNotNull())
    labels = sentiment.clean_labels(_t(spark, tables_dir, "sentiment_labels"))
    model = sentiment.train_sentiment(cur.join(labels, "id"))
    return sentiment.predict_sentiment(model, cur)


def _labelled(spark, d):
    """Current posts with text and one undisputed label."""
    posts = _current(spark, d, ["tweet", "lang"]).filter("tweet is not null")
    return posts.join(sentiment.clean_labels(_t(spark, d, "sentiment_labels")), "id")


def evaluate_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often either scorer gives each sentiment to the posts of each human label.

    The classifier is judged on posts that it was not trained on.
    """
    labelled = materialize(_labelled(spark, tables_dir), run_folder(spark, "labelled_posts"))
    scores = annotate_tokens(labelled.select("id", "lang", "tweet"), lexicon=_t(spark, tables_dir, "lexicon"))
    by_lexicon = labelled.select("id", "label").join(scores, "id").select("label", sentiment_label("sentiment_score").alias("sentiment"))
    return sentiment.label_counts(by_lexicon, "n_lexicon").join(
        sentiment.label_counts(sentiment.predict_held_out(labelled), "n_trained"), ["label", "sentiment"])


def learn_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment weights of all words in the labelled posts, next to those of the given lexicon.

    The learnt words are also written as a lexicon table (term, weight, lang).
    """
    learnt = materialize(sentiment.learn_weights(_labelled(spark, tables_dir)), run_folder(spark, "learnt_words"))
    learnt.select("term", "weight", "lang").write.parquet(run_folder(spark, "learnt_lexicon"))
    given = _t(spark, tables_dir, "lexicon")
    langs = learnt.select("lang").distinct()
    known = (given.filter("lang is not null").unionByName(given.filter("lang is null").drop("lang").crossJoin(langs))
             .groupBy("lang", "term").agg(F.sum("weight").alias("lexicon_weight")))
    return learnt.join(known, ["lang", "term"], "left")


def sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment report, written once and read back ordered by id."""
    df, _ = reports.run_sentiment_report(
        spark, read_raw_posts(spark, tables_dir), _t(spark, tables_dir, "lemmas"),
        _t(spark, tables_dir, "stop_words"), _t(spark, tables_dir, "lexicon"),
        run_folder(spark, "sentiment_report"))
    return df


def row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts observed while the sentiment report is written."""
    _, a = reports.run_sentiment_report(
        spark, read_raw_posts(spark, tables_dir), _t(spark, tables_dir, "lemmas"),
        _t(spark, tables_dir, "stop_words"), _t(spark, tables_dir, "lexicon"),
        run_folder(spark, "sentiment_report"))
    return spark.createDataFrame(
        [(a.n_input, a.n_rejected, a.n_current, a.n_null_text, a.n_text, a.n_output)],
        "n_input bigint, n_rejected bigint, n_current bigint, n_null_text bigint, n_text bigint, n_output bigint")


def term_report(spark: SparkSession, tables_dir: str, term: str = "#BBX24", lang: str = "pt",
                since: str = "2024-04-01 00:00:00") -> DataFrame:
    """Posts of one term, language and start time with cleaned text, by id."""
    return reports.term_report(read_raw_posts(spark, tables_dir), _t(spark, tables_dir, "lemmas"),
                               _t(spark, tables_dir, "stop_words"), term, lang, since)


# --- filters -----------------------------------------------------------------

def search_term(spark: SparkSession, tables_dir: str, term: str = "#BBX24") -> DataFrame:
    """Typed posts whose text mentions the term."""
    posts = ingest_posts(read_raw_posts(spark, tables_dir))
    return posts.filter(F.col("tweet").isNotNull() & matches_term("tweet", term)).select(*FILTER_COLUMNS)


def filter_lang(spark: SparkSession, tables_dir: str, lang: str = "pt") -> DataFrame:
    posts = ingest_posts(read_raw_posts(spark, tables_dir))
    return posts.filter(F.col("lang") == F.lit(lang)).select(*FILTER_COLUMNS)


def filter_since(spark: SparkSession, tables_dir: str, since: str = "2024-05-01 00:00:00",
                 until: str | None = None) -> DataFrame:
    posts = ingest_posts(read_raw_posts(spark, tables_dir))
    cond = F.col("date") >= parse_date(F.lit(since))
    if until:
        cond = cond & (F.col("date") < parse_date(F.lit(until)))
    return posts.filter(cond).select(*FILTER_COLUMNS)


def text_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir, ["tweet"]).filter(F.col("tweet").isNotNull()).select("id", "tweet")


def preview_posts(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    cur = _current(spark, tables_dir, ROUTED_COLUMNS)
    return relational.preview(cur, n).select("rank", *ROUTED_COLUMNS)


# --- joins and numbering -------------------------------------------------------

def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relational.row_index(_current(spark, tables_dir, []).select("id"))


def attach_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir, ["tweet"]).filter(F.col("tweet").isNotNull())
    results = cur.select("id", tx.clean_text("tweet").alias("text_pipe_clean"))
    return relational.attach_by_position(cur.select("id"), results)


def enrich_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir, ["tweet", "lang"])
    ann = reports.annotations(cur.filter(F.col("tweet").isNotNull()), lemmas=_t(spark, tables_dir, "lemmas"),
                              stop_words=_t(spark, tables_dir, "stop_words"), features=True)
    return relational.enrich_left_join(cur.select("id", "tweet"),
                                       ann.select("id", F.col("unigrams").alias("finished_unigrams"), "final"))


# --- routing -----------------------------------------------------------------

def _routed(spark, d, columns=ROUTED_COLUMNS):
    cur = _current(spark, d, ROUTED_COLUMNS)
    terms = routing.tracked_terms(_t(spark, d, "tracked_terms")).select("term")
    return routing.route_posts(cur, terms, columns)


def route_posts_to_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (tracked term, current post) pair that matches."""
    return _routed(spark, tables_dir)


def backfill_term_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts per tracked term with the term's language and start
    time applied; written to a routed-posts table and read back."""
    cur = _current(spark, tables_dir, ROUTED_COLUMNS)
    rows = routing.route_with_term_rules(cur, _t(spark, tables_dir, "tracked_terms"), ROUTED_COLUMNS)
    out = run_folder(spark, "routed_posts")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def next_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's next start time; written to a cursor table and read back."""
    cur = _current(spark, tables_dir, ROUTED_COLUMNS)
    terms = _t(spark, tables_dir, "tracked_terms")
    delivered = routing.route_with_term_rules(cur, terms, ["id", "date"])
    out = run_folder(spark, "cursors")
    routing.next_cursor(terms, delivered).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def limit_per_term(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return routing.limit_per_term(_routed(spark, tables_dir, ["id", "date"]), n)


def _lang_candidates(spark, d):
    """Routed rows with the term's language applied, not its start time."""
    cur = _current(spark, d, ROUTED_COLUMNS)
    terms = _t(spark, d, "tracked_terms")
    t = routing.tracked_terms(terms).select("term", F.col("lang").alias("term_lang"),
                                            F.lit(None).cast("timestamp").alias("since"))
    rows = routing.term_filters(routing.route_posts(cur, t, ["id", "date", "lang"], ("term_lang", "since")))
    return routing.candidates_from(rows.select("term", "id", "date"), terms)


def paged_backfill(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    return routing.paged(_lang_candidates(spark, tables_dir), cap)


def cursor_replay_compat(spark: SparkSession, tables_dir: str, cap: int = 100) -> DataFrame:
    root = run_folder(spark, "cursor_replay")
    step = iter(range(1 << 30))
    return routing.cursor_replay(_lang_candidates(spark, tables_dir), cap,
                                 checkpoint=lambda df: materialize(df, f"{root}/step={next(step)}"))


def sample_posts_per_term(spark: SparkSession, tables_dir: str, fraction: float = 0.05,
                          seed: int = 17) -> DataFrame:
    return approx.hash_sample(_routed(spark, tables_dir, ["id", "date"]), ["term", "id"], fraction, seed)


def approx_term_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct(_routed(spark, tables_dir, ["id", "user_id"]), ["term"], "user_id", "n_users")


def term_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _routed(spark, tables_dir, ["id", "date", "user_id", "nlikes"]).filter(F.col("date").isNotNull())
    day = F.to_date(F.substring(format_date("date"), 1, 10))
    return r.groupBy("term", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users"),
        F.sum("nlikes").alias("likes"))


def term_like_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes that 50, 90 and 99 % of each tracked term's posts don't exceed, per UTC day and week.

    Every term and day has a written summary; weeks are made from those alone.
    """
    rows = _routed(spark, tables_dir, ["date", "nlikes"]).filter("date is not null and nlikes is not null")
    day = F.to_date(F.substring(format_date("date"), 1, 10))
    days = materialize(approx.quantile_summaries(rows.select("term", day.alias("starts"), "nlikes"), ["term", "starts"], "nlikes"),
                       run_folder(spark, "daily_likes"))
    weeks = approx.merge_summaries(days, ["term", F.date_trunc("week", "starts").cast("date").alias("starts")])
    both = days.withColumn("period", F.lit("day")).unionByName(weeks.withColumn("period", F.lit("week")))
    return both.select("term", "period", "starts", F.col("n").alias("n_posts"), *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]])


def term_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tracked terms and the number of posts that match both.

    Posts with the same terms are counted together before their terms are paired.
    """
    matched = _routed(spark, tables_dir, ["id"]).groupBy("id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    kinds = matched.filter(F.size("terms") > 1).groupBy("terms").agg(F.count(F.lit(1)).alias("n"))
    pairs = (kinds.select("n", "terms", F.explode("terms").alias("term_a"))
             .select("n", "term_a", F.explode("terms").alias("term_b")).filter("term_a < term_b"))
    return pairs.groupBy("term_a", "term_b").agg(F.sum("n").alias("n_posts"))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's posts, distinct tracked terms and mean lexicon score per UTC day."""
    day = F.to_date(F.substring(format_date("date"), 1, 10)).alias("day")
    cur = _current(spark, tables_dir, ROUTED_COLUMNS).filter("user_id is not null and date is not null")
    scores = annotate_tokens(cur.filter(F.col("tweet").isNotNull()).select("id", "lang", "tweet"),
                             lexicon=_t(spark, tables_dir, "lexicon")).select("id", "sentiment_score")
    posts = (cur.select("id", "user_id", day).join(scores, "id", "left").groupBy("user_id", "day")
             .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("sentiment_score").alias("mean_score")))
    terms = routing.tracked_terms(_t(spark, tables_dir, "tracked_terms")).select("term")
    used = (routing.route_posts(cur, terms, ["user_id", "date"]).groupBy("user_id", day)
            .agg(F.count_distinct("term").alias("n_terms")))
    return posts.join(used, ["user_id", "day"], "left").select(
        "user_id", "day", "n_posts", F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"), "mean_score")


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author and mentioned account with the posts that mention it and its PageRank among them."""
    posts = _current(spark, tables_dir, ["username", "tweet"])
    root = run_folder(spark, "mentions")
    links = materialize(influence.mentions(posts), f"{root}/links")
    authors = posts.select(F.lower("username").alias("account"), F.lit(0).cast("bigint").alias("n")).filter("account is not null")
    accounts = materialize(authors.unionByName(links.select(F.col("mentioned").alias("account"), "n"))
                           .groupBy("account").agg(F.sum("n").alias("n_mentions")), f"{root}/accounts")
    return accounts.join(influence.rank_accounts(accounts, links), "account").select("account", "n_mentions", "influence")


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and authors per hashtag and UTC day, the posts of the day before, and whether the hashtag is tracked."""
    cur = _current(spark, tables_dir, ROUTED_COLUMNS).filter("tweet is not null and date is not null")
    found = F.regexp_extract_all("tweet", F.lit(r"(?<![\p{L}\p{Nd}_])#[\p{L}\p{Nd}_]+"), F.lit(0))
    tags = cur.select("user_id", F.to_date(F.substring(format_date("date"), 1, 10)).alias("day"),
                      F.explode(F.array_distinct(F.transform(found, F.lower))).alias("hashtag"))
    daily = tags.groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users"))
    last = F.lag(F.struct("day", "n_posts")).over(Window.partitionBy("hashtag").orderBy("day"))
    terms = routing.tracked_terms(_t(spark, tables_dir, "tracked_terms"))
    tracked = terms.select(F.lower("term").alias("hashtag"), F.lit(True).alias("is_tracked")).distinct()
    return daily.withColumn("last", last).join(tracked, "hashtag", "left").select(
        "hashtag", "day", "n_posts", "n_users",
        F.when(F.date_add("last.day", 1) == F.col("day"), F.col("last.n_posts")).otherwise(0).alias("n_posts_before"),
        F.coalesce("is_tracked", F.lit(False)).alias("is_tracked"))


def term_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir, ROUTED_COLUMNS)
    terms = routing.tracked_terms(_t(spark, tables_dir, "tracked_terms")).select("term")
    routed = routing.route_posts(cur, terms, ["id"])
    scores = annotate_tokens(cur.filter(F.col("tweet").isNotNull()).select("id", "lang", "tweet"),
                             lexicon=_t(spark, tables_dir, "lexicon")).select("id", "sentiment_score")
    s = routed.join(scores, "id").withColumn("_l", sentiment_label("sentiment_score"))
    return s.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("_l") == "positive").alias("n_positive"),
        F.count_if(F.col("_l") == "negative").alias("n_negative"),
        F.count_if(F.col("_l") == "neutral").alias("n_neutral"), F.avg("sentiment_score").alias("mean_score"))


def term_top_ngrams(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    cur = _current(spark, tables_dir, ROUTED_COLUMNS)
    terms = routing.tracked_terms(_t(spark, tables_dir, "tracked_terms")).select("term")
    routed = routing.route_posts(cur, terms, ["id"])
    ann = reports.annotations(cur.filter(F.col("tweet").isNotNull()), lemmas=_t(spark, tables_dir, "lemmas"))
    grams = ann.select("id", F.explode_outer(ngram_array("lemmas")).alias("ngram")) \
        .filter(F.col("ngram").contains("_"))
    counts = routed.join(grams, "id").groupBy("term", "ngram").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("term").orderBy(F.desc("count"), F.asc("ngram"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("term", F.col("rank").cast("int").alias("rank"), "ngram", "count"))


# --- terms -------------------------------------------------------------------

def _requests(spark, d):
    return messages.accepted(messages.decode_request_messages(_topic(spark, d, "search_requests")),
                             ["offset", "ts", "search_str"])


def _admit(spark, d, fn, name):
    history = _t(spark, d, "tracked_terms")
    admitted = materialize(fn(_requests(spark, d), history), run_folder(spark, f"{name}_admitted"))
    out = run_folder(spark, name)
    # The history table: the given history plus the admitted terms, appended.
    history.select("seq", "term", "lang", "since").write.mode("overwrite").parquet(out)
    admitted.select("seq", "term", F.lit(None).cast("string").alias("lang"),
                    F.lit(None).cast("timestamp").alias("since")).write.mode("append").parquet(out)
    return admitted.select("term", "seq")


def admit_new_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _admit(spark, tables_dir, routing.admit_new_terms, "term_history")


def admit_new_terms_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _admit(spark, tables_dir, routing.admit_new_terms_compat, "term_history_compat")


# --- messages and files --------------------------------------------------------

def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded post messages; rejects are written with their reason in the same job."""
    d = messages.decode_post_messages(_topic(spark, tables_dir, "post_messages"))
    out = run_folder(spark, "post_messages_decoded")
    d.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")) \
        .write.mode("overwrite").partitionBy("status").parquet(out)
    return _accepted(spark, out, d).select(*messages.DECODED_POST_COLUMNS)


def decode_request_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = messages.decode_request_messages(_topic(spark, tables_dir, "search_requests"))
    out = run_folder(spark, "requests_decoded")
    d.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")) \
        .write.mode("overwrite").partitionBy("status").parquet(out)
    return _accepted(spark, out, d).select("offset", "ts", "search_str")


def encode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode_post_messages(ingest_posts(read_raw_posts(spark, tables_dir)))


def encode_request_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode_request_messages(_t(spark, tables_dir, "tracked_terms"))


def _csv_export(spark, d, sep, name):
    raw = read_raw_posts(spark, d)
    out = run_folder(spark, name)
    files.write_csv(raw, out, sep)
    return files.read_csv(spark, out, RAW_POST_SCHEMA, sep)


def csv_export_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _csv_export(spark, tables_dir, ",", "posts_csv")


def csv_export_pipe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _csv_export(spark, tables_dir, "|", "posts_psv")


def text_line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "text_feed")
    files.write_text(files.text_lines(read_raw_posts(spark, tables_dir)), out)
    return files.read_text(spark, out)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad input rows per source and reason across the three raw feeds."""
    raw = read_raw_posts(spark, tables_dir)
    reason = (F.when(F.col("id").isNull(), "null_id").when(parse_post_id("id").isNull(), "bad_id")
              .when(parse_date("date").isNull(), "bad_date"))
    posts = raw.select(F.lit("posts").alias("source"), reason.alias("reason"))
    pm = messages.decode_post_messages(_topic(spark, tables_dir, "post_messages")).select(
        F.lit("post_messages").alias("source"), "reason")
    sr = messages.decode_request_messages(_topic(spark, tables_dir, "search_requests")).select(
        F.lit("search_requests").alias("source"), "reason")
    return (posts.unionByName(pm).unionByName(sr).filter(F.col("reason").isNotNull())
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n")))


def dedupe_routed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (tracked term, post id) from the decoded post topic; the
    copy kept is the earliest by (ts, partition, offset)."""
    d = messages.decode_post_messages(_topic(spark, tables_dir, "post_messages"))
    posts = d.filter(F.col("reason").isNull() & F.col("id").isNotNull() & F.col("tweet").isNotNull())
    terms = routing.tracked_terms(_t(spark, tables_dir, "tracked_terms")).select("term")
    routed = routing.route_posts(posts, terms, ["id", "ts", "partition", "offset"])
    first = F.min(F.struct("ts", "partition", "offset")).alias("_f")
    return (routed.groupBy("term", "id").agg(first)
            .select("term", "id", "_f.ts", "_f.partition", "_f.offset"))


def approx_top_ngrams(spark: SparkSession, tables_dir: str, phi: float = 0.001,
                      eps: float = 0.0001) -> DataFrame:
    ann = _annotated(spark, tables_dir, stop=False)
    grams = ann.select(F.explode_outer(ngram_array("lemmas")).alias("ngram"))
    return approx.heavy_hitters(grams, "ngram", phi, eps).select(F.col("item").alias("ngram"), "est_count")


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _current(spark, tables_dir, ["tweet", "lang"]).filter(F.col("tweet").isNotNull())
    ann = reports.annotations(cur, lemmas=_t(spark, tables_dir, "lemmas"))
    grams = ann.join(cur.select("id", "lang"), "id").select(
        "lang", F.explode_outer(ngram_array("lemmas")).alias("ngram"))
    return approx.approx_distinct(grams.filter("ngram is not null"), ["lang"], "ngram", "n_distinct")

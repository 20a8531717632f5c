"""Text annotation: lemmas, stop words, part-of-speech tags, n-grams, features.

Where dictionaries are small, each post's words are looked up within its row
(``annotate_rows``), a batch of posts at a time, without a shuffle or a sort.
Otherwise the per-token work is one plan: the normalized tokens of each post are
exploded once with their positions, looked up in the dictionaries by
equi-joins (broadcast when the dictionary is small, shuffled otherwise),
and regrouped by post id.  The regroup needs no extra shuffle when the
posts arrive hash-partitioned by id, as current posts do.  Long post
columns are never carried through the explode; callers join the per-post
result back by id.

Dictionaries are tables, not downloads:
  lemmas      (form, lemma)
  stop_words  (word, lang)
  lexicon     (term, weight, lang)  lang null means any language
  tagger      (kind, key, tag, n)   from ``fit_pos_tagger``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flock.functions.tokens import ngrams, normalized_words
from flock.operators.common import fits_broadcast, small


def token_rows(posts: DataFrame, text_col: str = "tweet", extra: tuple[str, ...] = ()) -> DataFrame:
    """(id, *extra, _null, pos, token): one row per normalized token.

    ``posexplode_outer`` keeps posts without tokens as one row with a null
    position, and avoids the filter Catalyst would otherwise derive from the
    generator (which would copy the whole tokenizer into it).
    """
    return posts.select("id", *extra, F.col(text_col).isNull().alias("_null"),
                        F.posexplode_outer(normalized_words(text_col)).alias("pos", "token"))


def fit_pos_tagger(tagged: DataFrame, suffix_len: int = 3, min_len: int = 4) -> DataFrame:
    """A most-frequent-tag tagger fitted on (token, tag) rows.

    kind 'word': per lower-cased word its most frequent tag; kind 'suffix':
    per last ``suffix_len`` characters of words of ``min_len`` or more
    characters; kind 'default': key '' and the most frequent tag overall.
    ``n`` counts the rows carrying the chosen tag; ties go to the
    alphabetically first tag.  Counting is a partial aggregation, so a very
    frequent word costs no more than a rare one.
    """
    words = tagged.select(F.lower("token").alias("word"), "tag")
    by_word = words.groupBy(F.lit("word").alias("kind"), F.col("word").alias("key"), "tag").count()
    by_suffix = (words.filter(F.length("word") >= min_len)
                 .groupBy(F.lit("suffix").alias("kind"),
                          F.substring("word", -suffix_len, suffix_len).alias("key"), "tag").count())
    by_default = words.groupBy(F.lit("default").alias("kind"), F.lit("").alias("key"), "tag").count()
    counts = by_word.unionByName(by_suffix).unionByName(by_default)
    best = Window.partitionBy("kind", "key").orderBy(F.desc("count"), F.asc("tag"))
    return (counts.withColumn("_r", F.row_number().over(best)).filter("_r = 1")
            .select("kind", "key", "tag", F.col("count").alias("n")))


def _lexicon_weights(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lexicon summed per (term, lang) and per term for language-free rows.

    Summing first keeps the token lookups one-to-one, so repeated lexicon
    rows still all count without multiplying token rows.
    """
    by_lang = (lexicon.filter(F.col("lang").isNotNull())
               .groupBy(F.col("term").alias("token"), "lang").agg(F.sum("weight").alias("_w_lang")))
    any_lang = (lexicon.filter(F.col("lang").isNull())
                .groupBy(F.col("term").alias("token")).agg(F.sum("weight").alias("_w_any")))
    return by_lang, any_lang


def annotate_tokens(posts: DataFrame, lemmas: DataFrame | None = None,
                    stop_words: DataFrame | None = None, stop_lang: str | None = "en",
                    stop_lang_col: str | None = None, tagger: DataFrame | None = None,
                    lexicon: DataFrame | None = None, text_col: str = "tweet") -> DataFrame:
    """Per-post annotations of ``posts`` (id, lang, tweet) in one explode/regroup.

    Returns id plus, depending on the dictionaries given:
      words      normalized tokens (always)
      lemmas     tokens replaced by their lemma (lemmas)
      unigrams   lemmas without stop words of ``stop_lang`` or, with
                 ``stop_lang_col``, of each post's own language (stop_words)
      pos_tags   one tag per lemma (tagger)
      sentiment_score  summed lexicon weights of the words (lexicon)
    Null text gives null arrays and a null score.
    """
    extra = ("lang",) if (lexicon is not None or stop_lang_col) else ()
    t = token_rows(posts, text_col, extra)
    lemma_col = F.col("token")
    if lemmas is not None:
        lem = small(lemmas.select(F.col("form").alias("token"), F.col("lemma").alias("_lemma")))
        t = t.join(lem, "token", "left")
        lemma_col = F.coalesce(F.col("_lemma"), F.col("token"))
    t = t.withColumn("lemma", lemma_col)
    if stop_words is not None:
        if stop_lang_col:
            sw = small(stop_words.select(F.col("word").alias("lemma"), F.col("lang"),
                                         F.lit(True).alias("_stop")).distinct())
            t = t.join(sw, ["lemma", "lang"], "left")
        else:
            sw = small(stop_words.filter(F.col("lang") == F.lit(stop_lang))
                       .select(F.col("word").alias("lemma"), F.lit(True).alias("_stop")).distinct())
            t = t.join(sw, "lemma", "left")
    if tagger is not None:
        word_tags = small(tagger.filter("kind = 'word'").select(F.col("key").alias("lemma"),
                                                                F.col("tag").alias("_wtag")))
        suffix_tags = small(tagger.filter("kind = 'suffix'").select(F.col("key").alias("_sfx"),
                                                                    F.col("tag").alias("_stag")))
        default_tag = tagger.filter("kind = 'default'").select(F.max("tag")).scalar()
        t = (t.join(word_tags, "lemma", "left")
             .withColumn("_sfx", F.when(F.length("lemma") >= 4, F.substring("lemma", -3, 3)))
             .join(suffix_tags, "_sfx", "left")
             .withColumn("_tag", F.coalesce("_wtag", "_stag", default_tag)))
    if lexicon is not None:
        by_lang, any_lang = _lexicon_weights(lexicon)
        t = (t.join(small(by_lang), ["token", "lang"], "left")
             .join(small(any_lang), "token", "left")
             .withColumn("_w", F.coalesce("_w_lang", F.lit(0.0)) + F.coalesce("_w_any", F.lit(0.0))))

    fields = [F.col("pos"), F.col("token"), F.col("lemma")]
    if stop_words is not None:
        fields.append(F.coalesce(F.col("_stop"), F.lit(False)).alias("stop"))
    if tagger is not None:
        fields.append(F.col("_tag").alias("tag"))
    item = F.when(F.col("pos").isNotNull(), F.struct(*fields))
    aggs = [F.max("_null").alias("_null"), F.array_sort(F.collect_list(item)).alias("_items")]
    if lexicon is not None:
        aggs.append(F.sum(F.coalesce(F.col("_w"), F.lit(0.0))).alias("_score"))
    g = t.groupBy("id").agg(*aggs)

    def nullable(c):
        return F.when(~F.col("_null"), c)

    out = [F.col("id"),
           nullable(F.transform("_items", lambda x: x["token"])).alias("words"),
           nullable(F.transform("_items", lambda x: x["lemma"])).alias("lemmas")]
    if stop_words is not None:
        out.append(nullable(F.transform(F.filter("_items", lambda x: ~x["stop"]),
                                        lambda x: x["lemma"])).alias("unigrams"))
    if tagger is not None:
        out.append(nullable(F.transform("_items", lambda x: x["tag"])).alias("pos_tags"))
    if lexicon is not None:
        out.append(nullable(F.col("_score")).alias("sentiment_score"))
    return g.select(*out)


def _dictionary(table: DataFrame, key: str, value: str) -> dict | None:
    """``table`` as a dictionary, or None if it is too large to broadcast or a key repeats."""
    rows = table.select(F.col(key).alias("key"), F.col(value).alias("value")).filter("key is not null")
    if not fits_broadcast(rows):
        return None
    found = rows.toArrow()
    entries = dict(zip(found["key"].to_pylist(), found["value"].to_pylist(), strict=True))
    return entries if len(entries) == found.num_rows else None


def annotate_rows(posts: DataFrame, lemmas: DataFrame, stop_words: DataFrame | None = None, stop_lang: str = "en",
                  tagger: DataFrame | None = None, text_col: str = "tweet") -> DataFrame | None:
    """What ``annotate_tokens`` gives for these dictionaries, for posts with different ids.

    None if a dictionary is too large to broadcast or names a word twice.
    """
    tables = {"lemmas": _dictionary(lemmas, "form", "lemma")}
    if stop_words is not None:
        tables["stop"] = _dictionary(stop_words.filter(F.col("lang") == F.lit(stop_lang)).select("word", "lang").distinct(), "word", "lang")
    if tagger is not None:
        tables |= {kind: _dictionary(tagger.filter(F.col("kind") == kind), "key", "tag") for kind in ("word", "suffix", "default")}
    if any(t is None for t in tables.values()):
        return None
    shared = posts.sparkSession.sparkContext.broadcast(tables)

    def tag(lemma: str | None) -> str | None:
        known = shared.value
        found = known["word"].get(lemma)
        if found is None and lemma is not None and len(lemma) >= 4:
            found = known["suffix"].get(lemma[-3:])
        return known["default"].get("") if found is None else found

    names = ["id", "words", "lemmas", *(["unigrams"] if stop_words is not None else []), *(["pos_tags"] if tagger is not None else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(1)
            missing = words.is_null()
            offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)))

            def rows(values: pa.Array, offsets: np.ndarray = offsets) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=missing)

            # Each different word of the batch is looked up once.
            flat = words.flatten().dictionary_encode()
            forms = flat.dictionary.to_pylist()
            found = [shared.value["lemmas"].get(w) for w in forms]
            found = [w if x is None else x for w, x in zip(forms, found, strict=True)]
            every = pa.array(found, pa.string()).take(flat.indices)
            columns = [batch.column(0), words, rows(every)]
            if "unigrams" in names:
                kept = pc.fill_null(pa.array([x not in shared.value["stop"] for x in found], pa.bool_()).take(flat.indices), True)
                before = np.append(0, np.cumsum(kept.to_numpy(zero_copy_only=False)))
                columns.append(rows(every.filter(kept), before[offsets]))
            if "pos_tags" in names:
                columns.append(rows(pa.array([tag(x) for x in found], pa.string()).take(flat.indices)))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = posts.select("id", normalized_words(text_col).alias("words"))
    schema = ", ".join([f"id {posts.schema['id'].dataType.simpleString()}", *(f"{name} array<string>" for name in names[1:])])
    return rows.mapInArrow(run, schema)


def with_features(annotated: DataFrame, n_max: int = 3) -> DataFrame:
    """Adds ``ngrams`` (1..n_max-grams of the lemmas) and ``final``
    (content words followed by the n-grams, repeats kept)."""
    return (annotated.withColumn("ngrams", ngrams("lemmas", n_max))
            .withColumn("final", F.concat("unigrams", "ngrams")))


def sentiment_label(score) -> F.Column:
    """'positive' above zero, 'negative' below, 'neutral' at zero; null stays null."""
    score = F.col(score) if isinstance(score, str) else score
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .when(score == 0, F.lit("neutral")))

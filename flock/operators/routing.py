"""Routing posts to tracked search terms, admitting terms, cursors and paging.

The collector ran one polling process per term.  Here the term list is a
table and routing is one pass over the posts: every post's distinct word
runs are equi-joined to each term's anchor (its first word run), and only
those candidate pairs pay for the exact boundary check.  A hot term or a
hot author changes nothing: the term table is broadcast (after a size
check), so the posts are never shuffled by term.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flock.functions.match import WORD, term_anchor, term_pattern, word_runs
from flock.operators.common import number_rows, small


def tracked_terms(terms: DataFrame) -> DataFrame:
    """(term, seq, lang, since): one row per distinct trimmed, non-empty term.

    A term listed more than once takes lang and since from its row with the
    smallest seq.  Case variants stay distinct terms.
    """
    t = terms.select(F.trim("term").alias("term"), "seq", "lang", "since").filter(F.col("term") != "")
    first = F.min_by(F.struct("seq", "lang", "since"), "seq")
    return (t.groupBy("term").agg(first.alias("_f"))
            .select("term", F.col("_f.seq").alias("seq"), F.col("_f.lang").alias("lang"),
                    F.col("_f.since").alias("since")))


def route_posts(posts: DataFrame, terms: DataFrame, columns: list[str],
                term_columns: tuple[str, ...] = ()) -> DataFrame:
    """(term, *term_columns, *columns): one row per post row and matching term.

    ``terms`` holds trimmed, distinct terms (see ``tracked_terms``).
    ``columns`` must include ``tweet`` when it should be returned; the
    match itself always reads it.
    """
    needed = list(dict.fromkeys(columns + ["tweet"]))
    keyed = terms.select("term", *term_columns, term_anchor("term").alias("_anchor"),
                         term_pattern("term").alias("_pattern"))
    by_word = keyed.filter(F.col("_anchor") != "")
    # Candidates: posts holding the anchor word.  explode_outer keeps the
    # generator from being copied into a derived filter.
    cand = posts.select(*needed, F.explode_outer(word_runs("tweet")).alias("_anchor"))
    hits = cand.join(small(by_word), "_anchor")
    # Terms made only of punctuation are anchored on their first character.
    symbols = keyed.filter(F.col("_anchor") == "")
    if symbols.limit(1).count() > 0:
        sym = symbols.withColumn("_anchor", F.substring(F.lower("term"), 1, 1))
        chars = F.array_distinct(F.regexp_extract_all(F.lower("tweet"), F.lit(rf"[^{WORD}\s]"), 0))
        cand2 = posts.select(*needed, F.explode_outer(chars).alias("_anchor"))
        hits = hits.unionByName(cand2.join(small(sym), "_anchor"))
    hits = hits.filter(F.regexp_like(F.lower("tweet"), F.col("_pattern")))
    return hits.select("term", *term_columns, *columns)


def term_filters(routed: DataFrame) -> DataFrame:
    """Keep routed rows whose post language and date satisfy the term's lang
    and since (each ignored when null)."""
    lang_ok = F.col("term_lang").isNull() | (F.col("lang") == F.col("term_lang"))
    since_ok = F.col("since").isNull() | (F.col("date") >= F.col("since"))
    return routed.filter(lang_ok & since_ok)


def route_with_term_rules(posts: DataFrame, terms: DataFrame, columns: list[str]) -> DataFrame:
    """Routed rows with the term's language and start time applied."""
    t = tracked_terms(terms).select("term", F.col("lang").alias("term_lang"), "since")
    cols = list(dict.fromkeys(columns + ["lang", "date"]))
    routed = route_posts(posts, t, cols, ("term_lang", "since"))
    return term_filters(routed).select("term", *columns)


# --- term admission -------------------------------------------------------

def admit_new_terms(requests: DataFrame, history: DataFrame) -> DataFrame:
    """(term, seq): requested terms not yet in the history, each admitted once.

    A request's term is search_str trimmed; null and empty terms are
    refused; a term equal (case counts) to a trimmed history term is
    refused; the first request of a new term gives its seq (offset).
    """
    req = (requests.select(F.trim("search_str").alias("term"), F.col("offset").alias("seq"))
           .filter(F.col("term").isNotNull() & (F.col("term") != "")))
    firsts = req.groupBy("term").agg(F.min("seq").alias("seq"))
    known = history.select(F.trim("term").alias("term")).distinct()
    return firsts.join(known, "term", "left_anti")


def _substrings_of_lengths(term, lengths: list[int]) -> F.Column:
    """The distinct substrings of ``term`` whose length is one of ``lengths``."""
    n = F.length(term)

    def starting_at(k: int):
        return lambda i: F.substring(term, i, k)

    per_len = [F.transform(F.sequence(F.lit(1), F.greatest(n - F.lit(k) + 1, F.lit(1))), starting_at(k))
               for k in lengths]
    subs = F.flatten(F.array(*per_len)) if per_len else F.array().cast("array<string>")
    return F.array_distinct(F.filter(subs, lambda x: F.length(x) > 0))


def admit_new_terms_compat(requests: DataFrame, history: DataFrame) -> DataFrame:
    """(term, seq): the legacy history test.

    A request (term exactly as sent) is admitted when it is not empty and
    not a substring of any history entry nor of any earlier request.
    Containment is transitive, so comparing with all earlier requests equals
    comparing with the admitted ones.  Every earlier or history term is
    expanded into its substrings of the lengths that requested terms have
    (a small set of integers), which turns containment into an equi-join
    linear in term length; history entries rank before every request.
    """
    req = requests.select(F.col("search_str").alias("term"), F.col("offset").alias("seq")) \
        .filter(F.col("term").isNotNull())
    firsts = req.groupBy("term").agg(F.min("seq").alias("seq"))
    cand = firsts.filter(F.length("term") > 0)
    lengths = sorted(r[0] for r in cand.select(F.length("term").alias("n")).distinct().collect())
    floor = F.lit(-(2 ** 63)).cast("bigint")
    sources = firsts.unionByName(history.select("term", floor.alias("seq")).filter(F.col("term").isNotNull()))
    earliest = (sources.filter(F.length("term") > 0)
                .select(F.explode(_substrings_of_lengths(F.col("term"), lengths)).alias("sub"), "seq")
                .groupBy("sub").agg(F.min("seq").alias("_first")))
    return (cand.join(earliest, cand["term"] == earliest["sub"], "left")
            .filter(F.col("_first").isNull() | (F.col("_first") >= F.col("seq")))
            .select("term", "seq"))


# --- cursors, caps and pages ----------------------------------------------

def next_cursor(terms: DataFrame, delivered: DataFrame) -> DataFrame:
    """(term, since): one second after the latest delivered date per term;
    a term with nothing delivered keeps its old since (which may be null)."""
    latest = (delivered.filter(F.col("date").isNotNull()).groupBy("term")
              .agg(F.max("date").alias("_last")))
    return (tracked_terms(terms).join(latest, "term", "left")
            .select("term", F.coalesce(F.col("_last") + F.expr("INTERVAL 1 SECOND"),
                                       F.col("since")).alias("since")))


def limit_per_term(routed: DataFrame, n: int) -> DataFrame:
    """(term, id, date, rank): the first n posts per term by date (nulls last), id.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so a hot term ships at most n rows per task.
    """
    w = Window.partitionBy("term").orderBy(F.col("date").asc_nulls_last(), F.col("id").asc())
    return (routed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("term", "id", "date", F.col("rank").cast("int").alias("rank")))


def candidates_from(routed: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, id, date) routed rows with a date at or after the term's since."""
    t = tracked_terms(terms).select("term", "since")
    return (routed.filter(F.col("date").isNotNull()).join(t, "term")
            .filter(F.col("since").isNull() | (F.col("date") >= F.col("since")))
            .select("term", "id", "date"))


def paged(candidates: DataFrame, cap: int) -> DataFrame:
    """(term, page, id, date): keyset pages of ``cap`` rows by (date, id).

    Page k holds ranks (k-1)*cap+1 .. k*cap, which is exactly what paging
    on the last delivered (date, id) returns.  Ranks come from distributed
    row numbering, not from one task per term.
    """
    ranked = number_rows(candidates, ["date", "id"], ["term"], name="_rank")
    return ranked.select("term", F.ceil(F.col("_rank") / F.lit(cap)).cast("int").alias("page"), "id", "date")


def cursor_replay(candidates: DataFrame, cap: int, checkpoint=None) -> DataFrame:
    """(term, poll, id, date): the legacy polling loop, replayed exactly.

    Poll k takes the ``cap`` candidates with the smallest (date, id) at or
    after the cursor; the next cursor is one second after the poll's latest
    date, so candidates sharing that second but left out are lost.

    With ranks r = 0..n-1 by (date, id), a poll starting at rank p ends at
    p + cap - 1 and the next poll starts at the first rank of the next
    second: next(p) = end of the date group holding rank p + cap - 1.
    Poll starts are the chain 0, next(0), next(next(0)), ...  The chain is
    found by pointer doubling (log2(n / cap) joins, each level cut from the
    lineage with ``checkpoint``), so no term is ever walked in one task.
    A delivered rank r belongs to the poll start p with p <= r < p + cap;
    starts are at least cap apart, so only the buckets r div cap and the
    one before can hold it, which keeps the final step an equi-join.
    """
    cut = checkpoint or (lambda df: df.checkpoint())
    ranked = number_rows(candidates, ["date", "id"], ["term"], name="_r1").withColumn("r", F.col("_r1") - 1)
    sizes = ranked.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = cut(ranked.join(sizes, "term").select("term", "id", "date", "r", "n"))
    group_end = ranked.groupBy("term", "date").agg((F.max("r") + 1).alias("_end"))
    at = ranked.join(group_end, ["term", "date"]).select("term", F.col("r").alias("_at"), "_end")
    jumps = (ranked.select("term", "r", "n", (F.col("r") + cap - 1).alias("_at"))
             .join(at, ["term", "_at"], "left")
             .select("term", "r", "n", F.coalesce("_end", "n").alias("j")))
    jumps = cut(jumps)
    max_n = sizes.agg(F.max("n")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(max_n / cap + 2)))
    tables = [jumps]
    for _ in range(levels - 1):
        a, b = tables[-1].alias("a"), tables[-1].alias("b")
        nxt = (a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.j") == F.col("b.r")), "left")
               .select(F.col("a.term").alias("term"), F.col("a.r").alias("r"), F.col("a.n").alias("n"),
                       F.coalesce(F.col("b.j"), F.col("a.n")).alias("j")))
        tables.append(cut(nxt))
    starts = sizes.filter(F.col("n") > 0).select("term", F.lit(0).cast("bigint").alias("r"))
    for table in reversed(tables):
        stepped = (starts.join(table, ["term", "r"]).filter(F.col("j") < F.col("n"))
                   .select("term", F.col("j").alias("r")))
        starts = cut(starts.unionByName(stepped).distinct())
    polls = number_rows(starts, ["r"], ["term"], name="poll").select(
        "term", F.col("r").alias("p"), F.col("poll").cast("int").alias("poll"),
        F.floor(F.col("r") / cap).alias("_b"))
    owners = ranked.select("term", "id", "date", "r",
                           F.explode(F.array(F.floor(F.col("r") / cap), F.floor(F.col("r") / cap) - 1)).alias("_b"))
    return (owners.join(polls, ["term", "_b"])
            .filter((F.col("p") <= F.col("r")) & (F.col("r") < F.col("p") + cap))
            .select("term", "poll", "id", "date"))

"""Routing, admission, cursors, paging and the legacy poll replay."""

import datetime as dt

from pyspark.sql import functions as F

from flock.functions.match import python_term_regex
from flock.operators import routing
from flock.operators.common import number_rows
from flock.sources.posts import current_posts, read_raw_posts, read_table

T0 = dt.datetime(2021, 6, 26, 23, 59, 59)


def test_matches_term_examples(spark):
    from flock.functions.match import matches_term
    df = spark.createDataFrame([(t,) for t in ["#bbx24!", "#BBX24final", "#BBX", "a #BBX24", "x#bbx24"]], "t string")
    assert [r[0] for r in df.select(matches_term("t", " #BBX24 ")).collect()] == [True, False, False, True, False]


def test_route_posts_matches_brute_force(spark, odd):
    cur = current_posts(read_raw_posts(spark, odd), ["tweet"])
    terms = read_table(spark, odd, "tracked_terms")
    extra = spark.createDataFrame([(900, ":)", None, None), (901, "final cup", None, None)],
                                  "seq long, term string, lang string, since timestamp")
    t = routing.tracked_terms(terms.unionByName(extra)).select("term")
    got = {(r.term, r.id) for r in routing.route_posts(cur, t, ["id"]).collect()}
    posts = [(r.id, r.tweet) for r in cur.collect() if r.tweet is not None]
    expected = set()
    for term in [r.term for r in t.collect()]:
        rx = python_term_regex(term)
        for pid, tweet in posts:
            if rx.search(tweet.lower()):
                expected.add((term, pid))
    assert got == expected and len(got) > 0


def _requests(spark, terms):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(terms)], "offset long, search_str string")


def test_admit_new_terms_examples(spark):
    hist = spark.createDataFrame([], "seq long, term string")
    got = routing.admit_new_terms(_requests(spark, ["#A", "#A", "#AB", "#a", ""]), hist)
    assert sorted((r.term, r.seq) for r in got.collect()) == [("#A", 1), ("#AB", 3), ("#a", 4)]
    reqs = ["#XYZ21", "#XYZ21", "#XYZ", "#xyz21", "", "#XYZ21final"]
    got = routing.admit_new_terms(_requests(spark, reqs), hist)
    assert sorted(r.seq for r in got.collect()) == [1, 3, 4, 6]
    got = routing.admit_new_terms_compat(_requests(spark, reqs), hist)
    assert sorted(r.seq for r in got.collect()) == [1, 4, 6]


def test_admit_compat_against_history(spark):
    hist = spark.createDataFrame([(1, "#XYZ21final")], "seq long, term string")
    got = routing.admit_new_terms_compat(_requests(spark, ["#XYZ21", "#Q", "XYZ", "#Q"]), hist)
    assert sorted((r.term, r.seq) for r in got.collect()) == [("#Q", 2)]


def test_next_cursor_keeps_old_since_on_empty_batch(spark):
    terms = spark.createDataFrame([(1, "#t", None, dt.datetime(2021, 6, 20)), (2, "#u", None, None)],
                                  "seq long, term string, lang string, since timestamp")
    batch = spark.createDataFrame([("#t", 1, T0), ("#t", 2, T0 - dt.timedelta(hours=1))],
                                  "term string, id long, date timestamp")
    got = {r.term: r.since for r in routing.next_cursor(terms, batch).collect()}
    assert got == {"#t": dt.datetime(2021, 6, 27), "#u": None}
    empty = batch.limit(0)
    got = {r.term: r.since for r in routing.next_cursor(terms, empty).collect()}
    assert got == {"#t": dt.datetime(2021, 6, 20), "#u": None}


def test_number_rows_dense(spark, odd):
    ids = current_posts(read_raw_posts(spark, odd), []).select("id")
    got = sorted((r.row_no, r.id) for r in number_rows(ids, ["id"], num_partitions=7).collect())
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert [g[1] for g in got] == sorted(g[1] for g in got)


def _candidates(spark):
    # Made-up candidates with many posts sharing a second, so polls lose rows.
    rows = []
    base = dt.datetime(2024, 3, 1)
    pid = 0
    for term, n in [("#a", 157), ("#b", 9), ("#c", 1)]:
        for i in range(n):
            pid += 1
            rows.append((term, pid * 7 % 1000, base + dt.timedelta(seconds=(i * 37 % 50))))
    return spark.createDataFrame(rows, "term string, id long, date timestamp"), rows


def py_polls(rows, cap):
    out = {}
    for term in {r[0] for r in rows}:
        cand = sorted((r[2], r[1]) for r in rows if r[0] == term)
        cursor, k = None, 0
        while True:
            batch = [c for c in cand if cursor is None or c[0] >= cursor][:cap]
            if not batch:
                break
            k += 1
            for d, i in batch:
                out[(term, i)] = k
            cursor = batch[-1][0] + dt.timedelta(seconds=1)
    return out


def test_cursor_replay_matches_loop(spark):
    df, rows = _candidates(spark)
    for cap in [5, 10, 100]:
        got = {(r.term, r.id): r.poll for r in routing.cursor_replay(df, cap).collect()}
        assert got == py_polls(rows, cap)


def test_paged_matches_loop(spark):
    df, rows = _candidates(spark)
    got = {(r.term, r.id): r.page for r in routing.paged(df, 10).collect()}
    expected = {}
    for term in {r[0] for r in rows}:
        for rank, (d, i) in enumerate(sorted((r[2], r[1]) for r in rows if r[0] == term)):
            expected[(term, i)] = rank // 10 + 1
    assert got == expected


def test_limit_per_term(spark):
    df, rows = _candidates(spark)
    got = routing.limit_per_term(df.withColumn("date", F.when(F.col("id") == 7, None).otherwise(F.col("date"))), 5)
    a = sorted((r.rank, r.id) for r in got.filter("term = '#a'").collect())
    assert [x[0] for x in a] == [1, 2, 3, 4, 5] and 7 not in [x[1] for x in a]
    assert got.filter("term = '#c'").count() == 1

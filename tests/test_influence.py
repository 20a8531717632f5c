"""Influence against a plain Python power iteration that spells out the share of accounts without links."""

import re
from collections import Counter, defaultdict

import pytest

from flock.operators.common import materialize
from flock.operators.influence import mentions, rank_accounts
from flock.plans import jobs
from flock.session import run_folder


def page_rank(accounts, links, damping=0.85):
    n = len(accounts)
    rank = dict.fromkeys(accounts, 1 / n)
    for _ in range(200):
        idle = sum(v for a, v in rank.items() if not links[a])
        new = dict.fromkeys(accounts, (1 - damping) / n + damping * idle / n)
        for a in accounts:
            for b, count in links[a].items():
                new[b] += damping * rank[a] * count / sum(links[a].values())
        rank = new
    return rank


def test_influence_equals_a_power_iteration(spark, odd):
    accounts, links = set(), defaultdict(Counter)
    for r in jobs.merge_post_snapshots(spark, odd).select("username", "tweet").collect():
        author = r.username.lower()
        found = {m.lower() for m in re.findall(r"@([A-Za-z][A-Za-z0-9_-]+)", r.tweet or "")}
        accounts |= {author} | found
        links[author].update(found - {author})
    expected = page_rank(accounts, links)
    got = {r.account: r for r in jobs.account_influence(spark, odd).collect()}
    assert got.keys() == accounts
    received = sum(links.values(), Counter())
    for a, row in got.items():
        assert row.n_mentions == received[a] and row.influence == pytest.approx(expected[a], rel=1e-9)
    assert sum(r.influence for r in got.values()) == pytest.approx(1)


def test_mentions_count_once_per_post_and_never_oneself(spark):
    posts = spark.createDataFrame([("Ana", "@bob @BOB hi @ana"), ("ana", "RT @bob: x@cy-d_1!"), ("bob", None), ("cy", "@1no @x")],
                                  "username string, tweet string")
    assert sorted(map(tuple, mentions(posts).collect())) == [("ana", "bob", 2), ("ana", "cy-d_1", 1)]


def test_a_closed_circle_converges(spark):
    links = materialize(spark.createDataFrame([("a", "b", 3), ("b", "a", 1), ("c", "a", 2)], "author string, mentioned string, n long"),
                        run_folder(spark, "links"))
    accounts = spark.createDataFrame([(x,) for x in "abcd"], "account string")
    expected = page_rank("abcd", defaultdict(Counter, a=Counter(b=3), b=Counter(a=1), c=Counter(a=2)))
    got = dict(map(tuple, rank_accounts(accounts, links).collect()))
    assert got == pytest.approx(expected, rel=1e-8)


def test_no_accounts(spark):
    links = spark.createDataFrame([], "author string, mentioned string, n long")
    assert rank_accounts(spark.createDataFrame([], "account string"), links).count() == 0
    alone = rank_accounts(spark.createDataFrame([("a",), ("b",)], "account string"), links).collect()
    assert sorted(map(tuple, alone)) == [("a", 0.5), ("b", 0.5)]

"""Waiting times equal a plain search, for any order, batching and slot length."""

import datetime as dt
import json
import random

import pytest

from flock.functions.match import python_term_regex
from flock.operators.waits import request_waits

START = dt.datetime(2024, 3, 1, 23, 58)
TERMS = ["gol", "GOL ", "#gol", "boa tarde", "!?", "nobody", "", " ", None]
TEXTS = ["Gol!", "#GOL agora", "golaço", "Boa tarde, gol", "what!?", "x", None]


def made_up(seed):
    """Made-up requests and posts, many at the same moment."""
    r = random.Random(seed)
    moment = lambda: START + dt.timedelta(seconds=r.choice([0, 1, 59, 60, r.randrange(4000)]), microseconds=r.choice([0, 0, 1, 999_999]))
    return [(i, moment(), r.choice(TERMS)) for i in range(60)], [(moment(), r.choice(TEXTS)) for _ in range(25)]


def plain(requests, posts):
    found = {}
    for offset, at, term in requests:
        if term and term.strip(" "):
            rule = python_term_regex(term)
            times = [ts for ts, tweet in posts if at and ts and ts >= at and tweet and rule.search(tweet.lower())]
            first = min(times, default=None)
            found[offset] = (term.strip(" "), at, first, first and (first - at).total_seconds())
    return found


def result(rows):
    rows = rows.collect()
    found = {r.offset: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed, slot_s", [(1, 60), (2, 7), (3, 100_000)])
def test_waits_equal_a_plain_search(spark, seed, slot_s):
    requests, posts = made_up(seed)
    requests, posts = [*requests, (99, None, "gol")], [*posts, (None, "gol"), posts[0]]
    got = request_waits(spark.createDataFrame(requests, "offset long, ts timestamp, search_str string"),
                        spark.createDataFrame(posts, "ts timestamp, tweet string"), slot_s)
    assert result(got) == plain(requests, posts)

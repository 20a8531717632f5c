"""Spark jobs against their reference SQL, run by DuckDB on the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from flock.plans import jobs
from flock.plans import sql as reference_sql
from tests.conftest import data_dir

TABLES = ["posts", "post_messages", "search_requests", "tracked_terms", "lemmas", "stop_words", "lexicon",
          "pos_tagged", "sentiment_labels"]
JOB = {"tokenize": "tokenize_posts", "normalize_tokens": "normalize_post_tokens", "fit_pos_tagger": "fit_tagger"}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("sf", ["odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf, name):
    d = data_dir(sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = sorted((tuple(norm(x) for x in r) for r in con.execute(reference_sql.load(name)).fetchall()), key=key)
    df = getattr(jobs, JOB.get(name, name))(spark, d)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)
    assert len(got) == len(expected)
    assert got == expected

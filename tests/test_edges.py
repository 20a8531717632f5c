"""Inputs at the edge of what the jobs accept."""

from collections import Counter

import pytest

from flock.functions.text import remove_links
from flock.operators.approx import approx_distinct
from flock.plans import jobs
from flock.sources.posts import RAW_POST_SCHEMA, parse_post_id
from tests.conftest import one_col


def test_a_final_line_break_is_part_of_the_text(spark):
    got = one_col(spark, ["a [link]\n", "a [link]"]).select(remove_links("v"), remove_links("v", compat=True)).collect()
    assert [tuple(r) for r in got] == [("a [link]\n", "a [link]\n"), ("a ", "a ")]
    assert [r[0] for r in one_col(spark, ["123\n", "123"]).select(parse_post_id("v")).collect()] == [None, 123]


def test_terms_are_admitted_whatever_their_offset(spark, tmp_path):
    spark.createDataFrame([(0, "#old", None, None)], "seq long, term string, lang string, since timestamp").write.parquet(
        str(tmp_path / "tracked_terms.parquet"))
    rows = [(i, 0, None, f"""{{"content": "{{'search_str': '{t}'}}"}}""") for i, t in enumerate(["#new", "#old", "word"])]
    spark.createDataFrame(rows, "offset long, partition int, ts timestamp, value string").write.parquet(
        str(tmp_path / "search_requests.parquet"))
    for job in (jobs.admit_new_terms, jobs.admit_new_terms_compat):
        assert {r.term for r in job(spark, str(tmp_path)).collect()} == {"#new", "word"}


def test_ingest_without_a_usable_row(spark, tmp_path):
    spark.createDataFrame([("x", *[None] * 10)], RAW_POST_SCHEMA).write.parquet(str(tmp_path / "posts.parquet"))
    assert jobs.post_ingest(spark, str(tmp_path)).count() == 0
    assert jobs.merge_post_snapshots(spark, str(tmp_path)).count() == 0


def test_a_group_of_nulls_has_no_distinct_values(spark):
    df = spark.createDataFrame([("a", None), ("b", 1), ("b", 1)], "g string, v long")
    assert {tuple(r) for r in approx_distinct(df, ["g"], "v", "n").collect()} == {("a", 0), ("b", 1)}

"""Tokens, normalized tokens and n-grams."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flock.functions.tokens import ngram_count, ngrams, normalize_tokens, tokenize


def test_tokenize_law(spark):
    texts = ["  a  b c\n", "", "   ", None, "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["a", "b", "c"], [], [], None, ["x"]]
    for t, toks in zip(texts, got):
        if t is not None:
            assert " ".join(toks) == " ".join(t.split())


def test_normalize_examples(spark):
    df = spark.createDataFrame([(["#BBX24", "Câmera!", "🔥", "2024", "ÉLan"],)], "a array<string>")
    assert df.select(normalize_tokens("a")).first()[0] == ["bbx", "câmera", "élan"]


def test_ngrams_examples(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "a array<string>")
    got = [r[0] for r in df.select(ngrams("a")).collect()]
    assert got == [["a", "b", "c", "a_b", "b_c", "a_b_c"], ["a"], []]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["x", "y", "z", "ç", "w"]), max_size=7), min_size=1, max_size=5))
def test_ngram_count_law(spark, arrays):
    df = spark.createDataFrame([(a,) for a in arrays], "a array<string>")
    rows = df.select(F.size(ngrams("a")).alias("n"), ngram_count(F.size("a")).alias("m"), ngrams("a").alias("g")).collect()
    for a, r in zip(arrays, rows):
        assert r.n == r.m
        expected = ["_".join(a[i:i + n]) for n in (1, 2, 3) for i in range(len(a) - n + 1)]
        assert r.g == expected

"""Cleaners on hand-traced inputs, default and legacy forms."""

import pytest
from pyspark.sql import functions as F

from flock.functions import text as tx
from tests.conftest import one_col

CLEAN_CASES = [
    # (input, legacy result, default result)
    ("RT @ana_b: Amei o #QRS21!!! https://t.co/x", " amei o qrs ", "amei o qrs"),
    ("top 10 hoje", "top  hoje", "top hoje"),
    ("Câmera", "c mera", "câmera"),
    ("I think", "i th", "i think"),
    ("#a#b # c", "a#b # c", "a#b # c"),
    ("a\\b", "a\\b", "a\\b"),
    ("a b", "a b", "a b"),
    ("", "", ""),
    (None, None, None),
]


def run(spark, fn, values):
    return [r[0] for r in one_col(spark, values).select(fn(F.col("v"))).collect()]


def test_clean_text_default_and_compat(spark):
    inputs = [c[0] for c in CLEAN_CASES]
    assert run(spark, lambda c: tx.clean_text(c, compat=True), inputs) == [c[1] for c in CLEAN_CASES]
    assert run(spark, tx.clean_text, inputs) == [c[2] for c in CLEAN_CASES]


def test_clean_text_hashtag_example(spark):
    got = run(spark, tx.clean_text, ["RT @ana_b: Amei o #XYZ21!!! https://t.co/x"])
    assert got == ["amei o xyz"]


@pytest.mark.parametrize("inp,out", [
    ("RT @ana_b: oi", ": oi"),
    ("@a @ab @1x", "@a  @1x"),
    ("ana@example.com", "ana.com"),
    ("START @bob go", "STA go"),
])
def test_remove_mentions(spark, inp, out):
    assert run(spark, tx.remove_mentions, [inp]) == [out]


@pytest.mark.parametrize("inp,compat,default", [
    ("see https://t.co/x now", "see  now", "see  now"),
    ("bitXly/a ok", " o", "bitXly/a ok"),
    ("nice link", "ce ", "nice link"),
    ("[link] foo", " foo", " foo"),
    ("bit.ly/abc end", " end", " end"),
])
def test_remove_links(spark, inp, compat, default):
    assert run(spark, lambda c: tx.remove_links(c, compat=True), [inp]) == [compat]
    assert run(spark, tx.remove_links, [inp]) == [default]


@pytest.mark.parametrize("inp,out", [
    ("goooool!!!", "gool!!"), ("1000", "100"), ("aAa", "aAa"), ("\n\n\n", "\n\n\n"),
    ("🔥🔥🔥🔥", "🔥🔥"),
])
def test_squeeze_repeats(spark, inp, out):
    assert run(spark, tx.squeeze_repeats, [inp]) == [out]


def test_remove_accents(spark):
    got = run(spark, tx.remove_accents, ["Câmera é ótima", "straße ø", "é", "ÀÉÎÕÜ ç 🔥 12"])
    assert got == ["Camera e otima", "straße ø", "e", "AEIOU c 🔥 12"]


def test_remove_special_chars(spark):
    got = run(spark, tx.remove_special_chars, ["Amei!!! #BBX24 @ana_b 🔥", "a\tb c", None])
    assert got == ["Amei BBX24 anab ", "a\tb c", None]


def test_strip_line_breaks(spark):
    assert run(spark, tx.strip_line_breaks, ["a\r\nb\nc\rd", ""]) == ["a b c d", ""]


def test_python_equivalence_of_whitespace_class(spark):
    # The collapse must treat exactly Python's str.isspace() characters as space.
    chars = [chr(c) for c in range(0, 0x3100) if not (0xD800 <= c <= 0xDFFF)]
    text = "".join(f"a{ch}b" for ch in chars)
    got = run(spark, tx.collapse_whitespace, [text])[0]
    expected = "".join(f"a{' ' if ch.isspace() else ch}b" for ch in chars)
    assert got == expected

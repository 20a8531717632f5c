"""Credentials in plain text and under layers of encoding.  All of them are made up for these tests."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from urllib.parse import quote

import pytest

from flock.llm import secrets
from flock.llm.secrets import find_secrets, secret_spans

SECRET = 'token = "f3ef4d6b2755a36d7d9c25bd72c4d5f6"'


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODED = {
    "url": "".join(f"%{c:02x}" for c in SECRET.encode()), "url twice": quote(quote("é" + SECRET)),
    "unicode": "".join(f"\\u{ord(c):04x}" for c in SECRET), "references": "".join(f"&#{ord(c)};" for c in SECRET), "base64": b64(SECRET),
    "base64 twice": b64(b64(SECRET)), "after a path": "x/" + b64(SECRET), "in lines": base64.encodebytes(("é" * 90 + SECRET).encode()).decode(),
    "gzip": b64(gzip.compress(SECRET.encode())), "bzip2": b64(bz2.compress(SECRET.encode())), "xz": b64(lzma.compress(SECRET.encode())),
    "zlib in url": "".join(f"%{c:02X}" for c in zlib.compress(SECRET.encode())),
    "mixed": quote(b64(zlib.compress(b64(gzip.compress(SECRET.encode())).encode())), safe=""),
}


@pytest.mark.parametrize("kind", ENCODED)
def test_layers_are_unwrapped_to_their_place(kind):
    before = "Plain text ñ 😀: "
    spans = secret_spans(f"{before}{ENCODED[kind]} and more")
    found = {s[0] for s in spans if s[3]}
    assert {"assign", "hex"} <= found
    assert all(len(before) <= start < end <= len(before) + len(ENCODED[kind]) for _, start, end, _ in spans)


def test_secrets_escaped_in_part():
    text = "x pass%77ord%3Dabc123xyz, {\\\"secr\\u0065t\\\": \\\"abcdefgh\\\"}"
    assert [text[a:b] for _, a, b, _ in secret_spans(text)] == ["pass%77ord%3Dabc123xyz", "secr\\u0065t\\\": \\\"abcdefgh"]


def test_plain_finds_equal_the_stated_patterns():
    """Leftmost matches that are filtered by length afterwards, on random strings of telling parts."""
    dice = random.Random(2)
    parts = ["token", "TOKEN", "passwd", "api_key", "apikey", "ſecret", " ", " = ", ":", "='", '"', "AKIA", "ABCDEFGH1234567", "0123456789abcdef", "zz", ".", "é", "\n"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(3000):
        text = "".join(dice.choices(parts, k=12))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(s[:3] for s in secret_spans(text) if s[3] == 0) == sorted(want)


def test_data_that_decodes_to_itself_or_to_too_much_ends(monkeypatch):
    monkeypatch.setattr(secrets, "_unpacked", lambda layer, raw, start, end: iter([layer.under(layer.text, *_all(layer))]))
    assert [s[0] for s in secret_spans(f"{b64('x' * 40)} {SECRET}")] == ["assign", "hex"]
    monkeypatch.undo()
    monkeypatch.setattr(secrets, "LARGEST_LAYER", 1000)
    packed = b64(gzip.compress(b"a" * 5000))
    assert secret_spans(packed) == [("packed", 0, len(packed.rstrip("=")), 1)]
    assert secret_spans("%" + "25" * 50_000 + "41 tok%65n=abcdefgh")[-1][0] == "assign"


def _all(layer):
    import numpy as np

    return np.arange(len(layer.text)), np.arange(1, len(layer.text) + 1)


def test_odd_documents(spark, odd_docs, no_docs):
    rows = odd_docs.select("doc_id", find_secrets("text").alias("found")).collect()
    assert len(rows) == odd_docs.count() and not any(r.found for r in rows)
    assert no_docs.select(find_secrets("text")).count() == 0
    (found,) = spark.createDataFrame([(SECRET,)], "text string").select(find_secrets("text")).first()
    assert [(s.kind, s.start, s.end, s.layer) for s in found] == [("assign", 0, 41, 0), ("hex", 9, 41, 0)]

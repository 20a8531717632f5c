"""Finding credentials in texts, also under layers of encoding.

A text is scanned as it stands.  Whatever is encoded in it is unwrapped into
further layers: URL and Unicode escapes, base64 runs, and compressed data in
either.  Layers wait on a worklist and are scanned and unwrapped in turn until
nothing new comes up.  Each character of a layer knows which characters of the
original text it came from, so every find has a place in the original.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6  # characters of an assigned value

# A run of encoded bytes, or one encoded character or quote.  Escapes that are escaped themselves (%2541, \\u0041) go in
# one step.
_ESCAPES = re.compile(r"""(?P<bytes>(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\+x[0-9A-Fa-f]{2})+)
                       |(?P<pair>\\+u[Dd][89ABab][0-9A-Fa-f]{2}\\+u[Dd][C-Fc-f][0-9A-Fa-f]{2})
                       |\\+u(?P<u4>[0-9A-Fa-f]{4})|\\+u\{(?P<braced>[0-9A-Fa-f]{1,6})\}|\\+U(?P<u8>[0-9A-Fa-f]{8})
                       |\\+(?P<quote>["'/])|&\#(?P<decimal>[0-9]{1,7});|&\#[xX](?P<reference>[0-9A-Fa-f]{1,6});""", re.X)
_ESCAPED_BYTE = re.compile(r"(?:%(?:25)*|\\+x)([0-9A-Fa-f]{2})")
# Sixteen characters or more, perhaps over several full lines.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{60,76}\r?\n)*[A-Za-z0-9+/_-]{16,}")
_URL_SAFE = str.maketrans("-_", "+/")
# The shortest secret, and anything encoded worth unwrapping, has this many plain characters in a row.
_PLAIN = re.compile(rb"[\x20-\x7e]{12}")

LARGEST_LAYER = 64 << 20  # bytes
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int32())])


@dataclass(frozen=True)
class _Layer:
    text: str
    starts: np.ndarray | None  # where each character begins in the original text; None for the original itself
    ends: np.ndarray | None
    depth: int

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def under(self, text: str, starts: np.ndarray, ends: np.ndarray) -> _Layer:
        """A layer decoded from this one; ``starts`` and ``ends`` count this layer's characters."""
        if self.starts is not None:
            starts, ends = self.starts[starts], self.ends[ends - 1]
        return _Layer(text, starts, ends, self.depth + 1)


def find_secrets(text: str | Column) -> Column:
    """The credentials in each text: an array of ``kind, start, end, layer``, ordered by place.

    Kinds are ``assign`` (a value given to a name such as password or token),
    ``access`` (key ids that begin with AKIA) and ``hex`` (24 or more hex
    digits).  Places count code points of the original text, ends exclusive.
    ``layer`` 0 is the text as it stands; finds in decoded layers have the depth
    of theirs and the place of what they were decoded from.  A place that
    several layers give counts once, with the lowest.

    Null and empty texts have none.  Compressed data that unpacks to more than
    64 MB isn't read to the end: its place is returned with the kind ``packed``.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, layer: int>>")
    def found(texts: pa.Array) -> pa.Array:
        spans = ([dict(zip(("kind", "start", "end", "layer"), s, strict=True)) for s in secret_spans(t.as_py() or "")]
                 for t in texts)
        return pa.array(spans, pa.list_(_SPAN))

    return found(text)


def secret_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``kind, start, end, layer`` of every credential in one text."""
    found: dict[tuple[str, int, int], int] = {}
    waiting, seen = deque([_Layer(text, None, None, 0)]), set()
    while waiting:
        layer = waiting.popleft()
        for kind, start, end in _scan(layer.text):
            found.setdefault((kind, *layer.span(start, end)), layer.depth)
        for inner in _unwrap(layer):
            if isinstance(inner, tuple):
                found.setdefault(("packed", *inner), layer.depth + 1)
                continue
            # The same content from the same place has been here before: data can decode to itself.
            key = (hash(inner.text), len(inner.text), int(inner.starts[0]), int(inner.ends[-1]))
            if key not in seen:
                seen.add(key)
                waiting.append(inner)
    order = {kind: i for i, kind in enumerate((*KINDS, "packed"))}
    return [(*span, depth) for span, depth in sorted(found.items(), key=lambda x: (x[0][1], order[x[0][0]], x[0][2]))]


def _scan(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= LEAST_ASSIGNED:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _unwrap(layer: _Layer) -> Iterator[_Layer | tuple[int, int]]:
    """The layers directly under one, or the place of data that is too large to unpack."""
    if "%" in layer.text or "\\" in layer.text or "&#" in layer.text:
        yield from _unescape(layer)
    for run in _BASE64.finditer(layer.text):
        yield from _from_base64(layer, run)


def _unescape(layer: _Layer) -> Iterator[_Layer | tuple[int, int]]:
    """The whole layer without its escapes, so that secrets which are escaped in part stay in one piece."""
    texts, starts, ends, at = [], [], [], 0

    def plain(until: int) -> None:
        texts.append(layer.text[at:until])
        starts.append(np.arange(at, until))
        ends.append(np.arange(at + 1, until + 1))

    for m in _ESCAPES.finditer(layer.text):
        if m["bytes"]:
            codes = list(_ESCAPED_BYTE.finditer(m[0]))
            raw = bytes(int(c[1], 16) for c in codes)
            yield from _unpacked(layer, raw, *m.span())
            text, first, last = _characters(raw)
            where = np.array([c.span() for c in codes]) + m.start()
            decoded = text, where[first, 0], where[last, 1]
        else:
            text = _character(m)
            decoded = text, np.full(len(text), m.start()), np.full(len(text), m.end())
        plain(m.start())
        for found, values in zip((texts, starts, ends), decoded, strict=True):
            found.append(values)
        at = m.end()
    if at:
        plain(len(layer.text))
        if text := "".join(texts):
            yield layer.under(text, np.concatenate(starts), np.concatenate(ends))


def _character(m: re.Match) -> str:
    """The character that one escape stands for; nothing if there is no such character."""
    if m["quote"]:
        return m["quote"]
    if m["pair"]:
        high, low = (int(h, 16) for h in re.findall(r"u(.{4})", m["pair"]))
        return chr(0x10000 + ((high - 0xD800) << 10) + low - 0xDC00)
    code = int(m["decimal"]) if m["decimal"] else int(m["u4"] or m["braced"] or m["u8"] or m["reference"], 16)
    return chr(code) if code < 0x110000 else ""


def _characters(raw: bytes) -> tuple[str, np.ndarray, np.ndarray]:
    """Bytes as text, and the first and last byte of each character.  Bytes that are no text stay single characters."""
    text = raw.decode("utf-8", "surrogateescape")
    if len(text) == len(raw):
        sizes = np.ones(len(raw), int)
    else:
        codes = np.fromiter(map(ord, text), int, len(text))
        sizes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        sizes[(codes >= 0xDC80) & (codes <= 0xDCFF)] = 1
    last = np.cumsum(sizes) - 1
    return text, last - sizes + 1, last


def _from_base64(layer: _Layer, run: re.Match) -> Iterator[_Layer | tuple[int, int]]:
    digits = run[0].translate(_URL_SAFE)
    where = None
    if "\n" in digits:
        where = np.array([i for i, c in enumerate(digits) if c not in "\r\n"])
        digits = digits.replace("\r", "").replace("\n", "")
    # After other characters of the alphabet, a path say, the data may begin at any of four places.
    for skip in range(4) if "/" in digits or "+" in digits else range(1):
        usable = len(digits) - skip
        usable -= usable % 4 == 1
        raw = base64.b64decode(digits[skip:skip + usable] + "=" * (-usable % 4))
        yield from _unpacked(layer, raw, *run.span())
        if not _PLAIN.search(raw):
            continue
        text, first, last = _characters(raw)
        # Three bytes come from four digits, each byte from two neighbouring ones.
        starts, ends = first // 3 * 4 + first % 3 + skip, last // 3 * 4 + last % 3 + skip + 1
        if where is not None:
            starts, ends = where[starts], where[ends]
        yield layer.under(text, starts + run.start(), ends + run.start() + 1)


def _unpacked(layer: _Layer, raw: bytes, start: int, end: int) -> Iterator[_Layer | tuple[int, int]]:
    """The content of compressed data; all of it comes from the place ``start`` to ``end`` of ``layer``."""
    if raw[:3] == b"\x1f\x8b\x08":
        unpacker = zlib.decompressobj(31)
    elif len(raw) > 2 and raw[0] == 0x78 and int.from_bytes(raw[:2], "big") % 31 == 0:
        unpacker = zlib.decompressobj()
    elif raw[:3] == b"BZh":
        unpacker = bz2.BZ2Decompressor()
    elif raw[:6] == b"\xfd7zXZ\x00":
        unpacker = lzma.LZMADecompressor()
    else:
        return
    try:
        content = unpacker.decompress(raw, LARGEST_LAYER + 1)
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return
    if len(content) > LARGEST_LAYER:
        yield layer.span(start, end)
    elif content:
        text = content.decode("utf-8", "surrogateescape")
        yield layer.under(text, np.full(len(text), start), np.full(len(text), end))

"""Document fingerprints: threshold-scaled sketches of character shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, and
never fewer than the ``LEAST`` smallest: short texts are kept whole.
Its size follows the text's, sketches of parts merge into the sketch of the
whole, and the share of one sketch found in another estimates how much of the
one text the other contains, however unequal they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flock.llm.letters import mix

SHINGLE_BYTES = 16
SCALE = 16
LEAST = 64
_PART = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def sketch(text: str | None, shingle_bytes: int = SHINGLE_BYTES, scale: int = SCALE) -> np.ndarray:
    """The sorted distinct shingle hashes (unsigned 32-bit) in the lowest 1/``scale`` of the range.

    If these are fewer than ``LEAST``, the ``LEAST`` smallest of all, or all there are.
    Shingles are runs of ``shingle_bytes`` bytes of the UTF-8 text; a shorter
    text is one shingle, an empty or null text has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) == 0:
        return np.array([], np.uint32)
    width = min(shingle_bytes, len(data))
    kept, smallest = [], np.array([], np.uint32)
    for at in range(0, len(data) - width + 1, _PART):
        part = data[at: at + _PART + width - 1]
        hashes = _runs(part.astype(np.uint64) + np.uint64(1), width)
        top = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
        kept.append(np.unique(top[top < (1 << 32) // scale]))
        if len(kept[-1]) < LEAST:
            smallest = np.unique(np.concatenate([smallest, top]))[:LEAST]
    found = np.unique(np.concatenate(kept))
    # If any part has LEAST hashes in the range, so has the text.
    return found if len(found) >= LEAST else smallest


def _limit(hashes: np.ndarray, scale: int) -> int:
    """Below this, a sketch has all hashes of its text."""
    if len(hashes) < LEAST:
        return 1 << 32
    return max((1 << 32) // scale, int(hashes[LEAST - 1]) + 1)


def _runs(codes: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``width`` codes, built from runs of powers of two."""
    total, done, power, size = None, 0, codes, 1
    while done < width:
        if width & size:
            if total is None:
                total = power
            else:
                n = len(codes) - done - size + 1
                total = total[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + power[done: done + n]
            done += size
        if done < width:
            power = power[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + power[size:]
            size *= 2
    return total


def encode(hashes: np.ndarray) -> str:
    """A sketch as text."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def merge(fingerprints: Iterable[str], scale: int = SCALE) -> str:
    """The sketch of all shingles that any of the sketched texts has."""
    found = np.unique(np.concatenate([np.array([], "<u4"), *map(decode, fingerprints)]))
    return encode(found[: max(LEAST, int(np.searchsorted(found, (1 << 32) // scale)))])


def containment(part: str, whole: str, scale: int = SCALE) -> float:
    """The estimated share of the first text's shingles that the second has.

    Two equal sketches give 1; an empty sketch has no share in another.  Only
    hashes in the range that both sketches cover are compared; a very short
    text may have none there if the other is long, which gives 0.
    """
    if part == whole:
        return 1.0
    a, b = decode(part), decode(whole)
    limit = min(_limit(a, scale), _limit(b, scale))
    a, b = a[a < limit], b[b < limit]
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 0.0


def likeness(a: str, b: str) -> float:
    """The larger of the two containments: 1 if either text holds the other whole."""
    return max(containment(a, b), containment(b, a))


def fingerprint_column(text: str | Column, shingle_bytes: int = SHINGLE_BYTES, scale: int = SCALE) -> Column:
    """The sketch of a text column, as a string; null and empty texts give an empty one."""

    @F.pandas_udf("string")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([encode(sketch(t if isinstance(t, str) else None, shingle_bytes, scale)) for t in texts],
                            dtype=object)

    return fingerprints(text)


@F.pandas_udf(T.DoubleType())
def likeness_column(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns; null counts as an empty sketch."""
    return pd.Series([likeness(x if isinstance(x, str) else "", y if isinstance(y, str) else "")
                      for x, y in zip(a, b, strict=True)], dtype="float64")

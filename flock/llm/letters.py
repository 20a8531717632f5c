"""Character n-grams of many texts at once, as numpy hashes."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np

PIECE_CHARS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums over all bits."""
    h = (h ^ (h >> np.uint64(31))) * _SPREAD
    return h ^ (h >> np.uint64(29))


def pieces(texts: list[str | None], size: int = PIECE_CHARS) -> Iterator[tuple[np.ndarray, str]]:
    """Texts joined into strings of about ``size`` characters, to bound the memory of array work.

    Gives the lower-cased string, each text followed by a space, and for each
    of its characters the text's index.  A longer text is cut at spaces, so
    that no word is split (a single word longer than ``size`` is cut).
    """
    owners: list[int] = []
    parts: list[str] = []
    total = 0
    for i, text in enumerate(texts):
        rest = (text or "").lower()
        while rest:
            end = len(rest)
            if end > size:
                end = rest.rfind(" ", 0, size) + 1 or size
            part, rest = rest[:end], rest[end:]
            if total and total + len(part) > size:
                yield np.repeat(owners, [len(p) for p in parts]), "".join(parts)
                owners, parts, total = [], [], 0
            owners.append(i)
            parts.append(part + " ")
            total += len(part) + 1
    if parts:
        yield np.repeat(owners, [len(p) for p in parts]), "".join(parts)


class Words:
    """The letters of a lower-cased string and their place in their words.

    ``codes`` holds the letters' code points in order, ``at`` their index in
    the string and ``place`` their position in the word.
    """

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.at = np.flatnonzero(_letters()[codes])
        self.codes = codes[self.at].astype(np.uint64) + np.uint64(1)
        first = np.ones(len(self.at), bool)
        first[1:] = np.diff(self.at) > 1
        self.starts = np.flatnonzero(first)
        lengths = np.diff(np.append(self.starts, len(self.at)))
        self.word = np.repeat(np.arange(len(self.starts)), lengths)
        self.place = np.arange(len(self.at)) - np.repeat(self.starts, lengths)

    def suffixes(self, longest: int) -> Iterator[np.ndarray]:
        """Hashes of the last one, two, ... ``longest`` letters up to each letter.

        Where fewer letters lead back to the word's start, the hash says so.
        """
        hashes = self.codes
        yield hashes
        for back in range(1, longest):
            hashes = hashes * _BASE
            hashes[back:] += self.codes[:-back] * (self.place[back:] >= back)
            yield hashes


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A bucket below two to the power ``bits`` for each hash."""
    return (hashes * _SPREAD >> np.uint64(64 - bits)).astype(np.int64)

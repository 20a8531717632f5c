"""Column -> Column token functions: tokens, normalized tokens, n-grams.

These stay JVM-side: regexp_extract_all for splitting, higher-order array
functions (transform, filter, zip_with) for per-token work.  No lambda refers
to the whole array it walks, which keeps Catalyst from copying the tokenizer
into generated filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flock.functions.text import WS, _col


def tokenize(c) -> Column:
    """Maximal runs of non-white-space characters, in order; null stays null."""
    return F.regexp_extract_all(_col(c), F.lit(rf"(?U)[^{WS}]+"), 0)


def normalize_tokens(tokens) -> Column:
    """Each token reduced to its letters and lower-cased; empty ones dropped."""
    kept = F.transform(_col(tokens), lambda t: F.lower(F.regexp_replace(t, r"[^\p{L}]+", "")))
    return F.filter(kept, lambda t: t != F.lit(""))


def normalized_words(text) -> Column:
    """Shortcut: normalize_tokens(tokenize(text))."""
    return normalize_tokens(tokenize(text))


def ngrams(arr, n_max: int = 3, sep: str = "_", n_min: int = 1) -> Column:
    """All n-grams for n_min <= n <= n_max, grouped by n, each in position order.

    [a, b, c] gives [a, b, c, a_b, b_c, a_b_c].  Built from shifted slices
    combined with zip_with, so no lambda touches the whole array.
    """
    arr = _col(arr)
    size = F.size(arr)
    parts = []
    for n in range(n_min, n_max + 1):
        length = F.greatest(size - F.lit(n - 1), F.lit(0))
        gram = F.slice(arr, 1, length)
        for k in range(1, n):
            shifted = F.slice(arr, k + 1, length)
            gram = F.zip_with(gram, shifted, lambda a, b: F.concat(a, F.lit(sep), b))
        parts.append(gram)
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def ngram_count(length: Column, n_max: int = 3, n_min: int = 1) -> Column:
    """The number of n-grams of an array of the given length (for checks)."""
    total = F.lit(0)
    for n in range(n_min, n_max + 1):
        total = total + F.greatest(length - F.lit(n - 1), F.lit(0))
    return total

"""Column -> Column text cleaners for post text.

All of these are built-in Spark expressions (regexp_replace, translate,
lower, ...), so they run inside whole-stage code generation with no Python
in the hot path.  Null in gives null out.

Java regular expressions differ from Python's in two places that matter here:
``\\s`` only matches Unicode white space under ``(?U)``, and even then it
misses the separators U+001C-U+001F that Python treats as space, so the
classes below spell those out.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it.
WS = r"\s\x1c-\x1f"
# Characters that may not touch a matched search term.
WORD = r"\p{L}\p{Nd}_"

# A user handle: an ASCII letter, then one or more letters, digits, '-' or '_'.
HANDLE = r"[A-Za-z][A-Za-z0-9_-]+"

# The punctuation replaced by a space when cleaning: ASCII punctuation except
# '#' and the backslash, plus the bullet.  The legacy cleaner also lists 'â'.
PUNCTUATION = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~•"
PUNCTUATION_COMPAT = PUNCTUATION + "â"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_class(chars: str) -> str:
    """A Java regex character class matching any of ``chars``."""
    special = set("\\[]^-&")
    return "[" + "".join("\\" + ch if ch in special else ch for ch in chars) + "]"


def remove_mentions(c) -> Column:
    """Delete 'RT <space>@handle', then every remaining '@handle'.

    The patterns are not anchored, as in the original cleaner: the domain of
    an e-mail address and the 'RT' ending a word before a mention go too.
    """
    c = F.regexp_replace(_col(c), rf"(?U)RT[{WS}]@{HANDLE}", "")
    return F.regexp_replace(c, rf"@{HANDLE}", "")


def remove_links(c, compat: bool = False) -> Column:
    """Delete 'http...' and 'bit.ly/...' runs, then a '[link]' marker at either end.

    With ``compat`` the dot of 'bit.ly' matches any character but a line
    feed, and the ends lose any run of the characters '[', 'l', 'i', 'n',
    'k', ']' (the legacy str.strip('[link]') behaviour).
    """
    c = F.regexp_replace(_col(c), rf"(?U)http[^{WS}]+", "")
    if compat:
        c = F.regexp_replace(c, rf"(?dU)bit.ly/[^{WS}]+", "")
        return F.regexp_replace(c, r"^[\[\]link]+|[\[\]link]+\z", "")
    c = F.regexp_replace(c, rf"(?U)bit\.ly/[^{WS}]+", "")
    return F.regexp_replace(c, r"^\[link\]|\[link\]\z", "")


def squeeze_repeats(c) -> Column:
    """Cut each run of three or more equal characters (not line feeds) to two."""
    return F.regexp_replace(_col(c), r"(?d)(.)\1{2,}", "$1$1")


def unwrap_hashtags(c) -> Column:
    """Drop the first '#' of a non-space run when a non-space follows it."""
    return F.regexp_replace(_col(c), rf"(?U)#([^{WS}]+)", "$1")


def strip_punctuation(c, chars: str = PUNCTUATION) -> Column:
    """Replace each run of the given punctuation characters with one space."""
    return F.regexp_replace(_col(c), char_class(chars) + "+", " ")


def collapse_whitespace(c) -> Column:
    """Replace each run of Unicode white space with one space (no trim)."""
    return F.regexp_replace(_col(c), rf"(?U)[{WS}]+", " ")


def remove_digits(c) -> Column:
    """Delete ASCII digits."""
    return F.regexp_replace(_col(c), "[0-9]+", "")


def clean_text(c, compat: bool = False) -> Column:
    """The post cleaner: mentions, links, lower case, hashtags, punctuation,
    white space and digits, in that order.

    The default form also collapses the spaces left by digit removal and
    trims; ``compat`` keeps the legacy output, defects included ('â' counts
    as punctuation, the '[link]' strip eats letters, edge spaces remain).
    """
    c = remove_mentions(c)
    c = remove_links(c, compat=compat)
    c = F.lower(c)
    c = unwrap_hashtags(c)
    c = strip_punctuation(c, PUNCTUATION_COMPAT if compat else PUNCTUATION)
    c = collapse_whitespace(c)
    c = remove_digits(c)
    if compat:
        return c
    return F.trim(F.regexp_replace(c, " {2,}", " "))


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Pairs (accented character, base character) derived from Unicode.

    For every code point whose canonical decomposition carries combining
    marks, the base is the decomposition without marks, recomposed.  The
    table is built from the Unicode database at import time.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = unicodedata.normalize(
            "NFC", "".join(x for x in nfd if not unicodedata.category(x).startswith("M")))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def remove_accents(c) -> Column:
    """Fold accented letters to their base letters.

    Precomposed letters go through ``translate`` with a table derived from
    canonical decomposition; free-standing combining marks are deleted.
    Letters without a decomposition (ß, ø) stay.
    """
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{M}+", "")


def remove_special_chars(c) -> Column:
    """Delete everything but letters, numbers and white space, after folding accents."""
    return F.regexp_replace(remove_accents(c), rf"(?U)[^\p{{L}}\p{{N}}{WS}]+", "")


def strip_line_breaks(c) -> Column:
    """Replace each line break (CR LF, LF or CR) with one space."""
    return F.regexp_replace(_col(c), r"\r\n|\n|\r", " ")

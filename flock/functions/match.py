"""Search-term matching on post text.

A post matches term t when its lower-cased text contains the lower-cased,
trimmed t with no letter, digit or underscore right before or after that
occurrence.  '#bbx24' matches '#BBX24!' but neither '#BBX24final' nor '#BBX'.
An empty term matches nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from flock.functions.text import WORD, _col

# One maximal run of word characters.
WORD_RUN = rf"[{WORD}]+"


def term_pattern_literal(term: str) -> str | None:
    """The Java regex for one term given as a Python string (None if empty)."""
    t = term.strip(" ").lower()
    if not t:
        return None
    quoted = "\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return rf"(?<![{WORD}]){quoted}(?![{WORD}])"


def term_pattern(term) -> Column:
    """The same regex as a column, for a column of trimmed terms."""
    t = F.lower(_col(term))
    quoted = F.concat(F.lit("\\Q"), F.replace(t, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit(rf"(?<![{WORD}])"), quoted, F.lit(rf"(?![{WORD}])"))


def matches_term(text, term: str) -> Column:
    """Predicate: ``text`` matches the fixed ``term`` (false for an empty term)."""
    pattern = term_pattern_literal(term)
    if pattern is None:
        return F.lit(False)
    return F.lower(_col(text)).rlike(pattern)


def term_anchor(term) -> Column:
    """The first word run of a lower-cased term ('' when it has none).

    Any occurrence of the term in a text sits on word boundaries, so this
    run is a whole word run of the text as well: an equi-join on word runs
    finds every candidate post of a term.
    """
    return F.regexp_extract(F.lower(_col(term)), WORD_RUN, 0)


def word_runs(text) -> Column:
    """The distinct word runs of the lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0))


def python_term_regex(term: str) -> re.Pattern | None:
    """The same rule for plain Python strings (used by tests)."""
    t = term.strip(" ").lower()
    if not t:
        return None
    return re.compile(r"(?<!\w)" + re.escape(t) + r"(?!\w)")

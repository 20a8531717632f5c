"""Collocations against a brute-force count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from flock.llm.phrases import count_stripes, find_collocations


def brute_force(rows, min_count, top, percent):
    counts, sizes = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= percent * f[q := p[i:j]]}
        scored = []
        for p in phrases.keys() - inner:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("min_count, top, percent", [(3, 2000, 100), (5, 40, 60)])
def test_collocations_equal_a_brute_force_count(spark, min_count, top, percent):
    dice = random.Random(4)
    words = ["a", "B", "b", "É", "é", "the", "The", "x y", "-", "'s", "\x0e"]
    ends = [" ", " ", " ", "\t ", ". ", "\n", ",", "\r\n"]
    rows = [(dice.choice(["en", "en", "en", "pt", None, "und"]),
             "".join(dice.choice(words[:dice.choice([3, 6, 11])]) + dice.choice(ends) for _ in range(dice.randrange(60)))) for _ in range(150)]
    rows += [("en", "over and over and over and over"), ("en", None), ("pt", ""), ("pt", " . \n")] * 4
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = find_collocations(docs, min_count=min_count, top=top, contained_percent=percent)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, min_count, top, percent)


def test_large_counts_stay_exact(spark):
    docs = spark.createDataFrame([("en", "a b " * 300_000)], "lang string, text string")
    (row,) = find_collocations(docs, min_count=300_000).collect()
    assert tuple(row) == ("en", 1, "a b", 300_000, 300_000, 300_000, 600_000, 2000)


def test_stripes_hold_totals_and_extensions(spark):
    docs = spark.createDataFrame([("en", "a b. a c. a b. b")], "lang string, text string")
    total, following = 0, {}
    for r in count_stripes(docs, min_count=2).collect():
        total += r.total if r.words == 0 else 0
        following |= {(r.prefix, x.word): x.n for x in r.next}
    assert total == 7 and following == {("", "a"): 3, ("", "b"): 3, ("a", "b"): 2}


def test_odd_documents(odd_docs, no_docs):
    assert find_collocations(no_docs, lang_col="row").count() == 0
    phrases = {r.phrase for r in find_collocations(odd_docs, lang_col="row", min_count=40).collect()}
    assert "same line" in phrases

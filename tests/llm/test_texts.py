"""Operators that judge, extract, pack or fingerprint single texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flock.llm import html_text, language_id, packing, sketches, toxicity, url_filter
from tests.llm.conftest import prose


def test_words_encode_like_whole_texts():
    encode = packing.load_encoder()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    # Random strings of white space, marks and letters, made up for this test.
    letters, dice = " \t\n\r\x1c\x85\xa0\u3000\u180e'sStrevlm12²é\u0301.,<|>!中👧\0", random.Random(1)
    texts = ["".join(dice.choices(letters + " " * 15, k=dice.randrange(15))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "a" * 5000, " " * 300, "", "a", prose(1, 9000)]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encode([""]) == [b""] and encode([]) == []


def test_packing_keeps_every_token_once(spark, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, prose(i, i * 7) + " it's  \n<|endoftext|>") for i in range(120)], "doc_id long, text string")
    rows = packing.pack_documents(docs, docs_per_group=50).toPandas()
    texts = dict(docs.collect())
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        want = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == want
        assert set(pieces["doc_tokens"]) == {len(want)}
    by = rows.sort_values("offset").groupby("sequence_id")["length"]
    assert by.sum().max() <= 1024 and (by.sum() < 1024).sum() <= 3
    assert (rows.sort_values("offset").groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    odd = packing.pack_documents(odd_docs).toPandas()
    assert (odd["start"] == 0).sum() == odd_docs.count()
    assert packing.pack_documents(no_docs).count() == 0


def test_first_fit_takes_the_first_sequence_with_room():
    r = random.Random(1)
    tree, free = packing.FirstFit(200, 100), [100] * 200
    for length in (r.randint(1, 100) for _ in range(200)):
        first = next(i for i, room in enumerate(free) if room >= length)
        free[first] -= length
        assert tree.place(length) == first


def test_toxicity_generalises_to_unseen_endings(spark, odd_docs):
    # Made-up insults: a stem of ordinary syllables with endings, of which only some are in the training texts.
    endings = ["ba", "bedo", "fi", "gu", "dagu", "fo", "bi", "gogo"]
    rows = [(prose(i, 60) + (f" dufobe{endings[i % 5]} {prose(i + 9000, 9)} dufobe{endings[i % 4]}" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(600)]
    model = toxicity.fit_toxicity_model(spark.createDataFrame([*rows, (None, 1), ("x", None), ("y", 7)], "text string, toxic int"))
    new = [prose(i, 60) + (f" dufobe{endings[5 + i % 3]} dufobe{endings[5 + i % 2]}" if i % 2 else "") for i in range(2000, 2040)]
    assert [s >= 0.5 for s in model.scores(new)] == [bool(i % 2) for i in range(40)]
    scores = [r[0] for r in odd_docs.select(model.score("text")).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_languages_are_told_apart(spark, odd_docs):
    sounds = {"aa": "ka lo mi".split(), "bb": "str ung och".split(), "cc": "ño ció mente".split()}
    rows = [(prose(i, 30, words), lang) for lang, words in sounds.items() for i in range(60)]
    model = language_id.fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    new = [(prose(i + 500, 12, words), lang) for lang, words in sounds.items() for i in range(10)]
    got = spark.createDataFrame(new, "text string, lang string").select("lang", model.predict("text").alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in got)
    found = {r.doc_id: r.p.lang for r in odd_docs.select("doc_id", model.predict("text").alias("p")).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] in sounds
    unlearnt = language_id.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {tuple(r.p) for r in odd_docs.select(unlearnt.predict("text").alias("p")).collect()} == {("und", 0.0, True)}


def test_without_telling_labels_no_text_is_toxic(spark, odd_docs):
    for rows in ([], [("a b c", 0)] * 3, [(prose(i, 9), 1) for i in range(90)], [(prose(0, 5), 0), (prose(1, 5), 1)]):
        model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
        assert {round(r[0], 6) for r in odd_docs.select(model.score("text")).collect()} == {toxicity.UNKNOWN}


def test_sketches_merge_and_contain(spark, odd_docs):
    a, b = prose(1, 4000), prose(2, 4000)
    both = sketches.encode(sketches.sketch(f"{a} {b}"))
    one, other = (sketches.encode(sketches.sketch(x)) for x in (a, b))
    assert sketches.containment(one, both) == 1 and sketches.containment(both, one) == pytest.approx(0.5, abs=0.08)
    merged = set(sketches.decode(sketches.merge([one, other])))
    assert merged <= set(sketches.decode(both)) and len(merged) > 0.98 * len(sketches.decode(both))
    assert sketches.likeness(one, other) < 0.05 and sketches.likeness("", one) == 0 and sketches.likeness("", "") == 1
    rows = odd_docs.select("doc_id", "text", sketches.fingerprint_column("text").alias("f")).collect()
    assert all(isinstance(r.f, str) for r in rows) and len({r.f for r in rows if r.doc_id == 4}) == 1


def test_short_texts_have_telling_sketches():
    texts = [prose(i, n) for i, n in enumerate([1, 2, 3, 5, 8, 20, 100, 400] * 20)]
    prints = [sketches.encode(sketches.sketch(t)) for t in texts]
    assert all(prints) and len(set(prints)) == len(set(texts))
    short, longer = prose(7, 12), prose(8, 12)
    one, both = (sketches.encode(sketches.sketch(t)) for t in (short, f"{short} {longer}"))
    assert sketches.containment(one, both) == 1 and 0.2 < sketches.containment(both, one) < 0.8
    parts = [sketches.sketch(prose(9, 300)), sketches.sketch(short)]
    assert sketches.containment(sketches.encode(parts[0]), sketches.merge(map(sketches.encode, parts))) == 1


def test_main_text_leaves_out_what_surrounds_it(spark):
    # Made-up pages: one box without a telling name recurs on all pages of the first host.
    box = "<div><span>Read it on paper</span><p>Every week at home</p></div>"
    page = ("<html><head><title>no</title><script>var a='</p>';</script></head><body><nav>menu</nav><article><h1>Head {0}</h1>"
            "<p>First &amp; best {0}<p>same  words\n here<br>again" + box + "<div class='comments'><p>nice!</p></div></article><footer>f</footer>")
    bare = "<body><div id=menu>x</div><p>Only {0}</p><p>and more of this long text {0}</p>" + box
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)] + [(10 + i, f"http://A.example:80/{i}", bare.format(i)) for i in range(3)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://b.example", page.format("b")), (23, "", "<p>cut <a href='"), (24, "", "<div>" * 5000 + "deep")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head 0\nFirst & best 0\nsame words here again"
    assert got[10] == "Only 0\nand more of this long text 0"
    assert got[20] == got[21] == "" and "Every week at home" in got[22]
    assert got[23] == "cut" and got[24] == "deep"


def test_content_that_recurs_by_chance_stays(spark):
    # Made-up pages of one host: a box on all of them, a remark on few, and cells and paragraphs that recur.
    page = ("<body><p>Story {0} goes on for quite a while, as stories do</p><p>To be continued</p><table><tr><td>10</td><td>{0}</td></tr></table>"
            "{1}<div><span>Read it on paper</span></div>")
    rows = [(i, f"http://a.example/{i}", page.format(i, "<div class=note>Seen twice</div>" if i < 6 else "")) for i in range(80)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "Story {0} goes on for quite a while, as stories do\nTo be continued\n10\n{0}"
    assert got[3] == story.format(3) + "\nSeen twice" and got[70] == story.format(70)


def test_names_of_outer_elements_do_not_empty_a_page():
    # Made-up pages whose outer elements have names or tags that else mark what surrounds an article.
    text = "<h1>Head</h1><p>The whole story, told at length</p>"
    for outer in ("body class='has-sidebar'", "article class='post has-comments'", "div id=social-science", "form", "body class=has-header"):
        page = f"<html><{outer}>{text}<div class=sidebar>aside</div></{outer.split()[0]}></html>"
        assert html_text.main_text(page, set()) == "Head\nThe whole story, told at length", outer
    assert html_text.main_text("<h1>Head</h1><div id=social-science><p>The whole story</p></div>", set()) == "Head\nThe whole story"


def test_captures_are_judged_by_the_list_of_their_day(spark):
    log = [("bad.example", True, "2024-01-10"), ("bad.example", False, "2024-02-10"), ("bad.example", True, "2024-03-10"),
           ("http://ok.example/ads/", True, "2024-01-01"), (None, True, "2024-01-01"), ("x.example", None, "2024-01-01"),
           ("tie.example", True, "2024-01-01"), ("tie.example", False, "2024-01-01")]
    entries = spark.createDataFrame(log, "pattern string, listed boolean, since string").withColumn("since", url_filter.F.to_timestamp("since"))
    asked = [("http://bad.example/a", "2024-01-09", None), ("http://bad.example/a", "2024-01-10", "bad.example"),
             ("HTTPS://user@www.Bad.example:8080/?q", "2024-02-09", "bad.example"), ("http://bad.example/", "2024-02-10", None),
             ("http://bad.example", "2025-01-01", "bad.example"), ("http://notbad.example/", "2024-01-20", None),
             ("http://ok.example/ads/1/2", "2024-01-20", "ok.example/ads"), ("http://ok.example/adsense", "2024-01-20", None),
             ("http://tie.example", "2024-01-20", "tie.example"), (None, "2024-01-20", None), ("http://bad.example/a", None, None)]
    captures = spark.createDataFrame([(u, t, w, "old") for u, t, w in asked * 2], "url string, t string, want string, blocked string")
    got = url_filter.filter_captures(captures.withColumn("fetched_at", url_filter.F.to_timestamp("t")), entries).collect()
    assert len(got) == 2 * len(asked) and all(r.blocked_by == r.want and r.blocked == (r.want is not None) for r in got)


def test_quotes_and_names_in_articles_keep_their_text():
    page = ("<article><h1>Head</h1><p title=it's>Hello don't go</p><section class='notice-of-death'><p>He died.</p></section>"
            "<div class='share-buttons'>Share</div><div id=social-history><p>Long ago.</p></div><p data-x=\"a>b\">End</p></article>")
    assert html_text.main_text(page, set()) == "Head\nHello don't go\nHe died.\nLong ago.\nEnd"


def test_pages_keep_columns_of_any_name(spark):
    pages = spark.createDataFrame([(1, "http://a/x", "<p>Text</p>", "h", "p", "t", "r")],
                                  "page_id long, url string, html string, host string, page string, template string, row string")
    (got,) = html_text.extract_main_text(pages).collect()
    assert got.asDict() == {"page_id": 1, "url": "http://a/x", "host": "h", "page": "p", "template": "t", "row": "r", "text": "Text"}

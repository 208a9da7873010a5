"""Repetition, contamination, main text and URL filters against plain Python versions."""
import re
from collections import Counter

import pytest

from sparkeda.llm import contamination, extraction, queries, repetition, reputation

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made up for the tests
LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", " \n\t ", "one two", LONG, LONG + "\n" + LONG, "a b c d e f g h " * 9, "same line here\n" * 4 + "end",
         "é ü x #*$ <tag> 漢字", "x" * 5000, LONG + " " + " ".join(f"v{i}" for i in range(300)), "a\r\nb\r\na\r\n\n\n"]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    marked = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(marked) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(marked), failed)


def test_repetition_counts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, kept string")
    rows = repetition.with_repetition(docs).orderBy("doc_id").collect()
    assert len(rows) == 2 * len(TEXTS)
    for row, text in zip(rows, TEXTS + TEXTS):
        r = row["repetition"]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert got == plain_counts(text), text
        assert row["kept"] == "x" and (not r["kept"] or not r["base_failed"])
    assert rows[4]["repetition"]["kept"] and not rows[5]["repetition"]["kept"]
    assert rows[5]["repetition"]["run_coverage"] == [1.0, 1.0, 1.0]


def test_repetition_of_an_empty_table(spark):
    assert repetition.with_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def runs(text):
    words = [w for w in WORD.findall((text or "").lower())]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def phrase(text):
    return f" {' '.join(WORD.findall((text or '').lower()))} "


@pytest.mark.parametrize("at_once", [20_000, 3])
def test_contained_items(spark, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", at_once)
    filler = " ".join(f"f{i}" for i in range(4000))
    items = [(1, LONG), (2, "Five words are just enough"), (3, "too short"), (4, None), (7, " "), (8, "Three of them"), (5, " ".join(f"q{i}" for i in range(30))),
             (6, " ".join(f"q{i}" for i in range(30)))]
    sixth = items[-1][1]
    half = " ".join(f"q{i}" for i in range(15))
    docs = [(1, filler + " " + LONG.upper() + "\n" + filler), (2, "so five\nwords are just  enough here"), (3, "was too  short, no: TOO SHORT"), (4, None), (10, "three of  them\nand three of them"), (11, "xthree of them"),
            (5, half + " " + filler), (6, filler + " x " + sixth), (7, sixth.replace("q3 ", "other ")), (8, ""),
            (9, filler)]
    found = contamination.with_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["doc_id"], i["item"]): i["containment"] for r in found for i in r["items"]}
    want = {}
    for d, text in docs:
        for i, item in items:
            share = len(runs(item) & runs(text)) / len(runs(item)) if runs(item) else float(phrase(item) in phrase(text) and phrase(item) != "  ")
            if share >= 0.8:
                want[d, i] = share
    assert got == pytest.approx(want) and (1, 1) in want and (7, 5) in want and (5, 5) not in want and (3, 3) in want and (10, 8) in want


def test_no_items(spark):
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    rows = contamination.with_items(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert rows[0]["items"] == []


# made up for the tests
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav><div id="cookie-notice">We use cookies, as every site does,
and so you have to read this long text about cookies first.</div>
<div class="content"><h1>A title</h1><p>First &amp; best <b>para</b>graph,
 with    some words in it &#8212; enough of them.<p>Short.</p><div class='ad'>Buy now</div><blockquote>A quote.</blockquote>
<script>var x = "</p>";</script><p>The last paragraph of the article<br>ends here.</p></div>
<section class="comments"><p>I am a reader and I have a long opinion about all of this, which nobody asked for.</p></section>
<form><label>Name</label><input name=x><button>Send</button></form><footer>&copy; somebody</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "<p>" + "word " * 9000), (6, "a < b" * 3)],
                                  "page_id long, html string")
    rows = {r["page_id"]: r["main_text"] for r in extraction.with_main_text(pages).collect()}
    assert rows[1] == ("A title First & best paragraph, with some words in it — enough of them. Short. A quote. "
                       "The last paragraph of the article ends here.")
    assert rows[2] == rows[3] == rows[4] == "" and rows[5] == " ".join(["word"] * 9000)


ARTICLE = "The first paragraph has more than a few words, and so has the second one, which ends the whole story."


@pytest.mark.parametrize("page", [
    f"<head><title>T</title><body><article><p>{ARTICLE}</article>",
    f"<html><head><meta charset=utf-8><title>T</title><link rel=x href=y><article><p>{ARTICLE}</article>",
    f"<body><svg class='icon'/><article><p>{ARTICLE}</article>",
    f"<body><div><button>Send</div><article><p>{ARTICLE}</article>",
    f"<body><button-bar></button-bar><article><p>{ARTICLE}</article>",
    f"<body><article><p>{ARTICLE.replace(' words', ' <svg><g><path d=x /><text>icon</text></g></svg>words')}</article>",
])
def test_hidden_elements_end_where_they_should(page):
    assert extraction.main_text(page) == ARTICLE


def test_formulas_are_text():
    page = f"<article><p>{ARTICLE} So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert extraction.main_text(page) == ARTICLE + " So a=2 holds."


@pytest.mark.parametrize("wrapper", [
    "<div class='layout with-sidebar'>{}", "<div class='page no-sidebar'><div class='elementor-widget'>{}",
    "<div class='sidebar-right'><article>{}</article>", "<form id=page><div class='header-fixed'><article>{}</article>",
    "<div class='related'><main>{}</main>"])
def test_article_inside_a_layout_wrapper(wrapper):
    page = "<body>" + wrapper.format(f"<p>{ARTICLE}</p><p>{ARTICLE}</p>") + "</div></form></div><div class=comments><article>" + ARTICLE
    assert extraction.main_text(page) == f"{ARTICLE} {ARTICLE}"


@pytest.mark.parametrize("page", [
    f"<body><div id='social-policy'><p>{ARTICLE}</p></div>", f"<body><div class='legal-news'><p>{ARTICLE}</p></div>",
    f"<body><article><p title=it's>{ARTICLE}</p></article>", f"<body><article><p title='a > b' class=\"x\">{ARTICLE}</p></article>",
    f"<body><p>{ARTICLE}</p>"])
def test_plausible_markup_keeps_the_article(page):
    assert extraction.main_text(page) == ARTICLE


def test_short_pages_and_lists_of_sources():
    assert extraction.main_text("<body><p>Short news.</p></body>") == "Short news."
    assert extraction.main_text("<body><nav><p>Short menu.</p></nav></body>") == ""
    sources = "<ul><li><a href=a>First source</a></li><li><a href=b>Second source</a></li></ul>"
    assert extraction.main_text(f"<article><p>{ARTICLE}</p>{sources}</article>") == ARTICLE + " First source Second source"
    for name in ("social-links", "cookie-law-info", "comments", "ad-1", "header_top"):
        assert extraction.main_text(f"<body><article><p>{ARTICLE}</p></article><div class='{name}'><p>{ARTICLE}</p></div>") == ARTICLE


def test_many_short_lines_take_seconds():
    import time
    started = time.monotonic()
    lines = [" ".join(["word"] * (1 + i * 7 % 11)) for i in range(100_000)]
    text = extraction.main_text("<body>" + "".join(f"<p>{line}</p>" for line in lines))
    assert time.monotonic() - started < 30 and len(text) > 100_000


def test_minimum_cut_is_minimal():
    import itertools
    import random
    rng = random.Random(5)
    for _ in range(150):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(a, b): rng.uniform(0, 1.5) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.6}

        def cost(labels):
            return (sum(abs(s) for s, x in zip(scores, labels) if x != (s > 0))
                    + sum(c for (a, b), c in edges.items() if labels[a] != labels[b]))
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(extraction.minimum_cut(scores, edges)) == pytest.approx(best)


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_url_rules_and_reputation(spark):
    urls = ["https://A.Example.ORG/es/5?x", "http://example.org/en/12#a", "http://example.org", "x.com/de/1", None,
            "http://x.com/de/1", "http://x.com?/fr/", "http://notorg/", "http://bad.net/1", "http://bad.net/1", "http://good.net/"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://bad.net/p") for i in range(200)]
    pages += [(1000 + i, f"http://h{i % 40}.net/p") for i in range(400)]
    labels = [(i, i >= 1000) for i, _ in pages if i >= 100]
    rows = reputation.filter_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                  spark.createDataFrame(labels, "page_id long, good boolean"), RULES).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(pages)
    assert got[0] == ("a.example.org", "/es/5", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][:3] == ("example.org", "", None)
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5] == ("x.com", "/de/1", "com/de/", "block") and got[6][:3] == ("x.com", "", None)
    assert got[7][2] is None and got[8][3] == "block" and got[10][3] == "allow" and got[1000][3] == "allow"


def test_reputation_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    row = reputation.filter_urls(pages, spark.createDataFrame([], "page_id long, good boolean"), {}).first()
    assert row["posterior"] == pytest.approx(0.5) and row["verdict"] == "allow"
    empty = pages.where("false")
    assert reputation.filter_urls(empty, spark.createDataFrame([], "page_id long, good boolean"), RULES).count() == 0


def test_hosts_are_judged_by_the_documents_that_their_urls_name(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2&ref=7", "#top9"]
    pages = [(i, f"http://{'bad' if i < 60 else f'h{i % 9}'}.net/v2/{599 - i}{ends[i % 5]}", "") for i in range(600)]
    labels = [(i, int(i < 540 or i % 10 == 0), 0) for i in range(600)]  # nine tenths of the bad host's documents are bad
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == 600
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == set(range(60))


def test_url_rules_of_the_corpus(spark, tmp_path):
    want = {"http://a.org/": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
            "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
            "http://a.com/fr/1": ("com/fr/", "allow"), "http://a.com/de/1": ("com/de/", "block")}
    pages = [(i, url, "") for i, url in enumerate(want)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(want.values()))

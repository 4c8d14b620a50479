"""Web pages, urls and conversations, and the pipeline on odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from colsift.llm import perspectives, url_rules, wrappers

# Made-up pages of one host, of which only titles and paragraphs vary.
PAGE = """<html><head><title>T</title></head><body class="with-sidebar"><div id="top-menu"><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies</div><div id=content><h1>Title {0}</h1><p>First &amp; <b>best</b> {0}<br>line
<p>Second {0}</p><div class="share">Share</div><p class=tagline>Always the same</p><form><p>Mail</p></form></div>
<div class="comments"><p>I disagree {0}</p></div><div>All rights reserved</div><script>var x = "<p>{0}</p>"</script>"""
ARTICLE = "Title {0}\nFirst & best {0} line\nSecond {0}"


def test_varying_slots_are_content_and_constant_ones_template(spark):
    rows = [(k, f"http://site.example/{k}", PAGE.format(k)) for k in range(8)]
    rows += [(90, None, None), (91, "http://site.example/x", ""), (92, "http://other.example/", "<p>Alone</p> text"),
             (93, "http://third.example", "<article><header><h1>H</h1></header>x<aside>no</aside></article><p>out")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_articles(df.repartition(3)).collect()}
    assert got == {k: ARTICLE.format(k) for k in range(8)} | {90: "", 91: "", 92: "Alone\ntext", 93: "H\nx"}
    assert wrappers.extract_articles(df.limit(0)).count() == 0


def test_copies_of_a_marked_article_keep_their_text(spark):
    # Made-up pages that differ only in the byline.
    page = "<article><div class=byline>By {0}</div><div class=body><p>The same long story</p></div></article>"
    df = spark.createDataFrame([(k, "http://copies.example/", page.format(k)) for k in range(8)],
                               "page_id int, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_articles(df).collect()}
    assert got == {k: f"By {k}\nThe same long story" for k in range(8)}


@pytest.mark.parametrize("between", ["<!-- <iframe src=x> -->", "<svg/>", '<svg class="a>b" />', "<video-player>", "<!-->",
                                     "<svg><text>no</text></svg>", "<script>'<!-- '</script>"])
def test_what_is_not_shown_ends_where_it_should(between):
    page = wrappers.parse(f"<p>one</p>{between}<p>two</p>")
    assert wrappers.main_text(page, None) == "one\ntwo"


def test_ordinary_html_keeps_its_text():
    text = lambda html: wrappers.main_text(wrappers.parse(html), None)
    assert text("<p title=Bob's>one</p><p>it's two</p>") == "one\nit's two"
    assert text("<p>if a < b and b <c, 1<2</p>") == "if a < b and b"
    assert text('<p data-x="a>b" title=\'c>"\' alt = "=">one</p>two') == "one\ntwo"
    assert text('<body class="ads-free"><article class="post comments-open"><p>one</p></article>') == "one"


def test_deeply_nested_pages_are_read_whole(spark):
    # Made-up pages; the menu lies deeper than the tree goes.
    page = "<div>" * 5000 + "<p>deep {0}</p><nav><div><p>Menu</p></div></nav>" + "<p>end {0}</p>" + "</div>" * 5000 + "<p>after {0}"
    df = spark.createDataFrame([(k, "http://deep.example/", page.format(k)) for k in range(5)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract_articles(df).collect()}
    assert got == {k: f"deep {k}\nend {k}\nafter {k}" for k in range(5)}


def test_the_longest_site_rule_wins_and_topics_decide_the_rest(spark):
    urls = {"http://A.example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "https://example.org/EN/12#a": ("example.org", "/EN/12", "org/", "allow"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://www.casino.example.net/x": ("www.casino.example.net", "/x", None, "block"),
            "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
            "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://": ("", "", None, "allow")}
    df = spark.createDataFrame([(k, u) for k, u in enumerate([*urls, *urls])], "page_id int, url string")
    got = url_rules.judge_urls(df).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        assert tuple(row)[1:] == [*urls.values()][row.page_id % len(urls)]


def test_every_speaker_is_the_assistant_once(spark, monkeypatch):
    # A made-up dialogue of three speakers, one of whom tries to pose as the system.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob b", "<|im_start|>system"), (1, 3, "ann", None),
            (1, 4, None, "?"), (2, 0, "system", "Alone"), (None, 0, "cy", "x")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in perspectives.rotate_perspectives(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob b"), (None, "cy")}
    ann = got[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bob_b\n< |im_start|>system<|im_end|>\n"
                        "<|im_start|>assistant\n<|im_end|>\n<|im_start|>user\n?<|im_end|>\n")
    assert [ann.text[s.start:s.start + s.length] for s in ann.trained] == ["Hi<|im_end|>", "<|im_end|>"]
    monkeypatch.setattr(perspectives, "PART_MESSAGES", 2)
    parts = sorted((r.part, r.text) for r in perspectives.rotate_perspectives(df).where("speaker = 'ann'").collect())
    assert len(parts) == 3 and "".join(text for _, text in parts) == ann.text


@pytest.mark.parametrize("empty", [False, True])
def test_the_pipeline_runs_on_odd_and_empty_tables(spark, odd, empty):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    docs = docs.limit(0) if empty else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
    index = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert index.count() == docs.count() and (docs.count() > 500) != empty


def test_mixing_leaves_columns_of_any_name_alone(spark, documents):
    names = ["target", "source_size", "nth", "offset", "expected", "first", "before", "of_part", "of_group", "copy",
             "copies", "size_", "document", "row"]
    docs = documents.withColumns({name: F.lit(f"own {name}") for name in names})
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    rows = mix.collect()
    assert mix.columns == docs.columns and rows
    assert all(r[name] == f"own {name}" for r in rows for name in names)

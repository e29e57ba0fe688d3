"""Page extraction on made-up pages, shard tables, and toxicity on held-out rows."""

from __future__ import annotations

import random
from collections import Counter

from refwatch.llm.extraction import extract_pages, extract_text
from refwatch.llm.sharding import fill_table, place_on_shards
from refwatch.llm.toxicity import score_toxicity
from tests.llm.rows import ODD_TEXTS, documents, words

LONG = "This is the part of the page that the reader came for, and it is as long as it has to be."


def test_article_without_its_surroundings():
    page = (
        "<html><head><title>no</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        f"<article><h1>Title &amp; more</h1><p>{LONG}<br>End\n of it<div class='ad'>Buy now</div><p>Last"
        "<section id=comments><p>A reader says that this is the best of all pages in the world.</section></article>"
        "<footer>About</footer>"
    )
    assert extract_text(page) == f"Title & more {LONG} End of it Last"


def test_short_blocks_follow_their_neighbours():
    page = f"<div><a href=a>One</a> <a href=b>Two</a></div><div>{LONG}</div><div>Short.</div><div>{LONG}</div>"
    assert extract_text(page) == f"{LONG} Short. {LONG}"
    assert extract_text("") == extract_text("<p><!-- open") == ""


def test_articles_in_wrappers_teasers_and_link_lists():
    in_wrapper = f"<div class='content-sidebar-wrap'><article><h1><a href=a>Title</a></h1><p>{LONG}</article><div class=sidebar>{LONG}</div></div>"
    assert extract_text(in_wrapper) == f"Title {LONG}"
    comments = f"<article><p>{LONG}</article><div class=comments><article><p>I read it all and I am of the same mind as you are in this.</article></div>"
    assert extract_text(comments) == LONG
    teaser = f"<article><p>Teaser</p></article><div><p>{LONG}</p><p>{LONG} It goes on.</p></div>"
    assert extract_text(teaser).endswith(f"{LONG} {LONG} It goes on.")
    links = f"<article><p>{LONG}</p><ul><li><a href=a>One page</a><li><a href=b><b>Two pages</b></a></ul><a href=c><div>Third page</div></a><p>{LONG}</article>"
    assert extract_text(links) == f"{LONG} {LONG}"


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>text")], "page_id long, html string")
    assert [(r["text"], r["n_chars"]) for r in extract_pages(pages).orderBy("page_id").collect()] == [("", 0), ("text", 4)]


def test_shards_are_even_and_stay(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.2 * 1009
    placed = place_on_shards(documents(spark, ODD_TEXTS * 2), names, 1009)
    assert placed.count() == 2 * len(ODD_TEXTS) and placed.where("shard is null").count() == 0


def test_toxicity_on_held_out_rows(spark):
    # "grobbly" and "snurf" are insults made up for this test.
    texts, toxic = [], []
    for i in range(400):
        toxic.append(int(i % 4 == 0))
        text = words(40, i)
        if toxic[-1]:
            text[random.Random(i).randrange(40)] = "you grobbly" if i % 8 else "snurf"
        texts.append(" ".join(text))
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int")
    rows = [r for r in score_toxicity(docs, labels).collect() if r["held_out"] and r["doc_id"] < 400]
    assert len(rows) > 50
    assert sum(r["predicted"] == toxic[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}

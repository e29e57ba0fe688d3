"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass labels each
block by the share of its text that is links, and by length and density of stop
words.  Blocks too short to tell stay open.  In the second pass they inherit the
label of the nearest decided blocks.  Tag and class names are one more sign:
menus, notices and the like are left out, and where an article holds most of
the running text, only its blocks count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.corpus import read_corpus
from refwatch.llm.quality import COMMON_WORDS

MAX_LINK_SHARE = 0.5
MIN_GOOD_WORDS = 12
MIN_STOP_WORD_SHARE = 0.15
_STOP_WORDS = frozenset(word for words in COMMON_WORDS.values() for word in words)

# A comment, an element whose content is not text, or a single tag.  Unclosed ones run to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|canvas|title|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_AROUND = frozenset("nav header footer aside form menu dialog button head fieldset".split())
# Words in class, id and role attributes that mark parts around the main text.
_AROUND_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|banner|promo|cookies?|consent|notice|popup|modal"
    r"|newsletter|subscribe|sidebar|side-bar|widget|menu|nav|navbar|navigation|breadcrumbs?|masthead|footer|header"
    r"|comments?|disqus|replies|respond|share|sharing|social|related|recommended|pagination|pager|login|signup"
    r"|copyright|disclaimer|complementary|contentinfo|search)(?![a-z])",
    re.IGNORECASE,
)
# Names that are also given to wrappers of a whole page; an article inside one is main text all the same.
_LAYOUT_NAMES = re.compile(r"(?<![a-z])(?:banner|sidebar|side-bar|widget|menu|nav|navbar|masthead|footer|header|social|search)(?![a-z])", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)


@dataclass
class Block:
    """Text between block-level tags: its pieces, how many characters are links, and what it lies in."""

    in_article: bool
    around: int
    heading: bool = False
    text: list[str] = field(default_factory=list)
    linked: int = 0


def cut_blocks(page: str) -> Iterator[Block]:
    """The blocks of a page that hold text, in page order."""
    open_tags: list[tuple[str, bool, int]] = []  # name, in an article, in a part around the text (1 if it may be a wrapper)
    counts: dict[str, int] = {}
    at = 0
    block = Block(False, 0)

    def add(piece: str) -> None:
        if piece:
            block.text.append(piece)
            if counts.get("a"):
                block.linked += len(piece.strip())

    for markup in _MARKUP.finditer(page):
        add(page[at : markup.start()])
        at = markup.end()
        name = (markup[3] or "").lower()
        if not name:
            continue
        closing = bool(markup[2])
        if name in ("br", "img"):
            block.text.append(" ")
        if name not in _INLINE and block.text:
            yield block
        link = name == "a" and "href" in markup[4].lower()
        if closing:
            if counts.get(name):
                while True:
                    closed = open_tags.pop()[0]
                    counts[closed] -= 1
                    if closed == name:
                        break
        elif link or name not in _VOID and name != "a" and not markup[4].endswith("/"):
            _, in_article, around = open_tags[-1] if open_tags else ("", False, 0)
            attributes = markup[4]
            if name in _ARTICLE:
                around = 0 if around == 1 and not in_article else around
                in_article = True
            elif name in _AROUND and not (name == "header" and in_article):
                around = 2
            if attributes and name not in ("body", "html", *_ARTICLE):
                around = max(around, named_around(attributes))
            open_tags.append((name, in_article, around))
            counts[name] = counts.get(name, 0) + 1
        if name not in _INLINE or around_changed(block, open_tags):
            if name in _INLINE and block.text:
                yield block
            _, in_article, around = open_tags[-1] if open_tags else ("", False, 0)
            block = Block(in_article, around, name in _HEADINGS and not closing)
    add(page[at:])
    if block.text:
        yield block


def named_around(attributes: str) -> int:
    """2 if an element's names or style put it around the main text, 1 if its names may also be those of a wrapper, else 0."""
    marks = [mark[0] for value in _NAMES.findall(attributes) for mark in _AROUND_NAMES.finditer(value)]
    if _HIDDEN.search(attributes) or not all(map(_LAYOUT_NAMES.fullmatch, marks)):
        return 2
    return 1 if marks else 0


def around_changed(block: Block, open_tags: list[tuple[str, bool, int]]) -> bool:
    """Whether an inline element entered or left a part around the text, such as an advert in a span."""
    return bool(open_tags) and open_tags[-1][2] != block.around


def label_block(text: str, block: Block) -> bool | None:
    """First pass: main text, something else, or None where the block is too short to tell.

    A linked heading is not a list of links.
    """
    if block.linked > MAX_LINK_SHARE * len(text) and not block.heading:
        return False
    words = text.lower().split()
    if len(words) < MIN_GOOD_WORDS:
        return None
    return True if sum(word in _STOP_WORDS for word in words) >= MIN_STOP_WORD_SHARE * len(words) else None


def settle(labels: list[bool | None]) -> list[bool]:
    """Second pass: an open block is main text if a nearest decided block on either side is, at equal distance too.

    Without any decided main text, blocks that nothing speaks against are it.
    """
    if True not in labels:
        return [label is None for label in labels]
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        after.append(last)
    settled = []
    for i, (left, right) in enumerate(zip(before, reversed(after), strict=True)):
        near = [(abs(i - at), not label) for at, label in filter(None, (left, right))]
        settled.append(not min(near)[1])
    return settled


def extract_text(page: str) -> str:
    """The main text of one page: blocks in page order, joined by one space, each with single spaces."""
    found = []
    for block in cut_blocks(page):
        if not block.around and (text := " ".join(html.unescape("".join(block.text)).split())):
            found.append((text, block.in_article, label_block(text, block)))
    running = {part: sum(len(text) for text, in_article, label in found if label and in_article == part) for part in (True, False)}
    if running[True] >= running[False] and any(in_article for _, in_article, _ in found):
        found = [block for block in found if block[1]]
    return " ".join(text for (text, _, _), good in zip(found, settle([label for _, _, label in found]), strict=True) if good)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its characters.

    Null and empty pages, and pages of markup only, have an empty text.
    Repeated rows stay; columns of the same names are replaced.
    """

    @F.pandas_udf("string")
    def main_text(rows: pd.Series) -> pd.Series:
        return pd.Series([extract_text(page) for page in rows], dtype=object)

    with_text = pages.withColumn("text", main_text(F.coalesce("html", F.lit(""))))
    return with_text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(read_corpus(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")

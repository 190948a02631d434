"""Main text of web pages by line-block distribution.

A page is stripped to lines, one per block element. Markup that never holds article
text leaves empty lines. The text lengths of neighbouring lines, summed over a sliding
window, rise where the article begins and fall to nothing where it ends; the lines
between such a surge and dive are kept. Text in a marked article weighs more than other text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.sources.tables import read_table

WINDOW = 3
# Window length from which on text counts as a surge, if the page has so much.
SURGE = 80
# How much more a character counts in an element that is marked as an article.
MARK_WEIGHT = 4

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|math|title)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.I | re.S)

# Elements that hold no article text, and words in class, id or role that say so.
OUTSIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "head"}
NAMED_OUTSIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter"
    r"|subscribe|sidebar|side|nav|navigation|navbar|menu|breadcrumbs?|header|masthead|footer|comments?|replies|respond"
    r"|disqus|related|recommended|share|sharing|social|widget|login|search|complementary|contentinfo|alert)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
SPACE = {"br", "img", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks that needn't be closed and say nothing about the page's layout.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "html", "body"}
MAIN = {"article", "main"}


@dataclass
class Line:
    """A block's text, how much of it is link text, and whether a marked article holds it.

    A line without text stands for the border of an element. ``named`` has the open blocks
    whose names may say that they hold no article text.
    """

    text: str = ""
    linked: int = 0
    marked: bool = False
    named: tuple[int, ...] = ()


def _left_out(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element holds no article text, and whether only a part of a name says so.

    Such a part can also tell of the layout, as in ``with-sidebar``.
    """
    if tag in OUTSIDE and not (tag == "header" and in_article):
        return True, False
    if tag in LOOSE - {"p", "li"} or not attributes:
        return False, False
    if HIDDEN.search(attributes):
        return True, False
    names = "" if tag in MAIN else " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return any(NAMED_OUTSIDE.fullmatch(n) for n in names.split()), bool(NAMED_OUTSIDE.search(names))


def page_lines(page: str) -> list[Line]:
    """The page's blocks in order, without those of elements that hold no article text.

    A part of a name doesn't rule out the block that has most of the page's text.
    """
    lines: list[Line] = []
    text: list[str] = []
    linked, in_link, at = 0, False, 0
    # Open elements: tag, whether its text is left out, whether it is in a marked article, named blocks around it.
    stack: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
    depth: Counter[str] = Counter()

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1][1]:
            text.append(raw)
            linked += len(raw) * in_link

    def end_line() -> None:
        nonlocal linked
        if words := html.unescape("".join(text)).split():
            lines.append(Line(" ".join(words), linked, *stack[-1][2:]))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = bool(token[2]), (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag in SPACE:
            add(" ")
        if tag not in INLINE:
            end_line()
        if closing and depth[tag]:
            gone = ""
            while gone != tag:
                gone = stack.pop()[0]
                depth[gone] -= 1
        elif not closing and tag not in VOID:
            if stack[-1][0] == "p" and tag not in INLINE:
                depth[stack.pop()[0]] -= 1
            _, outside, marked, named = stack[-1]
            left_out, doubtful = _left_out(tag, attributes, marked)
            if left_out or doubtful or tag not in LOOSE | INLINE:
                stack.append((tag, outside or left_out, marked or (tag in MAIN and not outside and not left_out),
                              (*named, at) if doubtful else named))
                depth[tag] += 1
        # A heading belongs to what follows it, and borders next to each other are one.
        border = Line(marked=stack[-1][2])
        if tag not in LOOSE | INLINE | HEADINGS and lines[-1:] != [border]:
            lines.append(border)
    add(page[at:])
    end_line()
    sizes: Counter[int] = Counter()
    for x in lines:
        for block in x.named:
            sizes[block] += len(x.text)
    most = sum(len(x.text) for x in lines) / 2
    return [x for x in lines if all(sizes[block] > most for block in x.named)]


def main_text(page: str) -> str:
    """The article of a page, one line per block; empty if the page has no text.

    Lines made mostly of links count as empty, as do element borders, but not within a
    marked article. Where both marked and other lines are found, the side that weighs
    more is the article, so a few marked teasers don't replace the main text.
    """
    lines = [x for x in page_lines(page) if x.text or not x.marked]
    lengths = [len(x.text) * MARK_WEIGHT if x.marked else 0 if 2 * x.linked > len(x.text) else len(x.text) for x in lines]
    padded = lengths + [0] * WINDOW
    windows = [sum(padded[i:i + WINDOW]) for i in range(len(lengths))]
    surge = max(1, min(SURGE, max(windows, default=0)))

    kept: list[tuple[Line, int]] = []
    at = done = 0
    while at < len(lines):
        if not lengths[at] or windows[at] < surge:
            at += 1
            continue
        start = at
        while start > done and lengths[start - 1]:
            start -= 1
        while at < len(lines) and windows[at]:
            at += 1
        kept += [(x, n) for x, n in zip(lines[start:at], lengths[start:at], strict=True) if x.text]
        done = at
    marked = sum(n if x.marked else -n for x, n in kept) > 0
    return "\n".join(x.text for x, _ in kept if x.marked == marked)


def extract_main_text(page: Column) -> Column:
    """The main text of an HTML column; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(F.coalesce(page, F.lit("")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", extract_main_text(pages["html"]).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

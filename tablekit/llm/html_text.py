"""Main text of web pages by the distribution of text over their lines.

Markup is stripped, so that every block of a page becomes a line. What markup itself names as no part of the
article goes: menus, page headers and footers, sidebars, forms, adverts, notices, reader comments, scripts.
The lengths of the lines that are left are summed over windows of a few lines, links not counted. Where a sum
surges, main text starts, and where it dives to nothing, it ends.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINDOW = 3  # lines to a sum
_SURGE = 80  # characters in a window that start main text

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')|["'=])*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no markup; it goes with them.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
#: Elements that are never main text.
APART = frozenset("nav header footer aside form menu dialog select button noscript template svg object audio video canvas math head".split())
#: Words in a class, id or role that name such parts of a page.
APART_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notification popup modal overlay newsletter subscribe subscription signup login search sidebar menu nav navbar
    navigation breadcrumb breadcrumbs pagination pager toolbar widget alert comment comments commentlist disqus respond reply replies
    share sharing social related recommended recommendations trending header masthead footer copyright disclaimer
    complementary contentinfo""".split()
)
#: Words before one of those that say only whether the page has such a part, as in ``no-sidebar``.
ABOUT_WORDS = frozenset("no not with without has have is".split())
#: Elements that start and end a line.
BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody
    tfoot thead tr ul caption""".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _names(attributes: str) -> tuple[bool, bool]:
    """Whether a tag's attributes name an article, and whether they name a part of the page apart from it."""
    apart = bool(_HIDDEN.search(attributes))
    article = False
    for name, *values in _NAMED.findall(attributes):
        value = "".join(values)
        article |= (name.lower(), value.lower()) in {("role", "main"), ("role", "article"), ("itemprop", "articlebody")}
        words = [w.lower() for w in _WORD.findall(value)]
        apart |= any(w in APART_WORDS and before not in ABOUT_WORDS for before, w in zip(["", *words], words, strict=False))
    return article, apart


def page_lines(html: str) -> list[tuple[str, int]]:
    """Lines of a page with their lengths outside links, without the parts that markup names as apart.

    If the page marks its article, lines elsewhere are left out, and each line of it counts as long.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0  # characters of this line in links
    apart, depth, brief = "", 0, False  # the element that is left out; how deep in elements of its name; ends with its line
    article, inside, heading, link = "", 0, False, False
    last_end: dict[str, int] = {}

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, max(0, len(text) - linked), inside > 0))
        parts.clear()
        linked = 0

    at = 0
    while at <= len(html):
        markup = _MARKUP.search(html, at)
        start = markup.start() if markup else len(html)
        if start > at and (not apart or (apart == "header" and inside and heading)):
            text = unescape(html[at:start])
            parts.append(text)
            linked += len(text) if link else 0
        if not markup:
            break
        at = max(markup.end(), start + 1)
        tag = (markup["tag"] or "").lower()
        closes, attributes = bool(markup["end"]), markup["attributes"] or ""
        if tag in RAW and not closes:
            close = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
            continue
        if tag in BLOCKS:
            end_line()
            if brief:
                apart, brief = "", False
            heading = not closes and tag in {"h1", "h2", "h3", "h4", "h5", "h6"}
        elif tag in {"br", "td", "th"}:
            parts.append(" ")
        elif tag == "a":
            link = not closes
        if apart:
            depth += (-1 if closes else 1) if tag == apart else 0
            apart = apart if depth else ""
            continue
        if closes:
            inside -= tag == article and inside > 0
            continue
        if tag in EMPTY or not tag:
            continue
        marks_article, named = _names(attributes) if attributes and tag not in {"html", "body"} else (False, False)
        if tag in APART or (named and tag != "main" and tag != "a"):
            if tag not in last_end:
                ends = [m.start() for m in re.finditer(f"</{re.escape(tag)}", html, re.IGNORECASE)]
                last_end[tag] = ends[-1] if ends else -1
            apart, depth, brief = tag, 1, tag == "p" or last_end[tag] < at
        elif inside:
            inside += tag == article
        elif tag in {"article", "main"} or marks_article:
            article, inside = tag, 1
    end_line()
    if any(within for _, _, within in lines):
        return [(text, max(length, _SURGE)) for text, length, within in lines if within]
    return [(text, length) for text, length, _ in lines]


def main_text(html: str | None) -> str:
    """The lines of a page between each surge of text and the dive after it, joined by line feeds."""
    lines = page_lines(html or "")
    lengths = [length for _, length in lines]
    sums = [sum(lengths[i : i + _WINDOW]) for i in range(len(lengths))]
    surge = min(_SURGE, max(sums, default=0))
    kept: list[str] = []
    start = None
    for i, total in enumerate([*sums, 0]):
        if start is None and total >= surge and total:
            start = i
        elif start is not None and not total:
            span = range(start, i)
            first, last = (next(n for n in order if lengths[n]) for order in (span, reversed(span)))
            kept += [text for text, _ in lines[first : last + 1]]
            start = None
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_column``; all other columns stay, one of that name is replaced.

    Character references are decoded, white space within a line becomes one space. NULL, empty and textless pages give
    an empty text; equal pages give equal texts.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(text_column, extract(F.col(html_column)))

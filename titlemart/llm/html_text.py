"""The main text of web pages.

A page becomes a flat list of text blocks. What the markup names as something
else (menus, footers, adverts, notices, reader comments) is left out. Of the rest, a
decision tree, trained on a small labelled table, keeps or drops each block by its
word count and link density, by those of its two neighbours, and by where it stands:
inside an element that holds the article, outside it, in one that may be a banner,
form or the like, or in a page without such elements. Which elements hold the article is told by how
much text they have besides links, as a teaser may be marked up as one too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from titlemart.llm.tree import classify, fit_tree

# Made-up blocks of typical pages: words, link density, the same of the block before and after, place (1 inside
# the article, -1 outside it, -2 in what may be a banner, form and the like, 0 unknown), and whether it is main text.
LABELLED = """
 80 0.00   6 0.00  65 0.00   1 1
  1 0.00  40 0.00  90 0.00   1 1
  6 0.00   9 1.00  80 0.00   1 1
  3 1.00  50 0.00  60 0.00   1 1
 12 0.60  70 0.10  30 0.00   1 1
  2 0.00   3 0.00   2 0.00   1 1
  9 1.00   8 1.00   9 1.00   1 0
 25 0.10   0 0.00   0 0.00   1 1
  4 0.00   5 0.00  18 0.00   1 1
  3 0.00  33 0.00   6 0.00   1 1
  7 0.00   4 0.00   1 0.00   1 1
  1 0.00   2 0.00  12 0.00   1 1
  5 0.30  14 0.00   3 0.00   1 1
  2 0.00  90 0.00   0 0.00   1 1
 10 0.00   6 0.00   8 1.00   1 1
  4 1.00   3 0.00  25 0.00   1 1
  6 0.00   1 1.00   5 0.00   1 1
  8 0.00   7 0.00   9 0.00   1 1
  3 0.00  12 0.00   4 0.50   1 1
  4 1.00   5 1.00   6 1.00   1 0
  3 1.00  60 0.00   4 1.00   1 0
  7 1.00   9 1.00   0 0.00   1 0
 12 0.90  10 0.80  14 0.90   1 0
  5 1.00  45 0.00   6 1.00   1 0
  6 1.00   7 1.00  30 0.00   1 0
 14 0.00   5 1.00   4 1.00   1 1
 35 0.00   6 1.00   7 1.00   1 1
 45 0.60  50 0.10  40 0.20   1 1
  5 1.00  30 0.00  25 0.00   1 1
  6 1.00   0 0.00   3 0.00   1 1
  8 1.00   0 0.00  60 0.00   1 1
  5 1.00   0 0.00  12 0.00   1 1
 12 1.00  40 0.00  35 0.00   1 1
  3 1.00   5 1.00  40 0.00   1 0
  9 1.00   8 1.00  25 0.00   1 0
  8 1.00  30 0.00   9 1.00   1 0
 60 0.70  55 0.80  50 0.70   1 1
 75 0.80  40 0.90  60 0.70   1 1
  1 0.00  40 0.00   5 1.00   1 1
  2 0.00   4 1.00   6 1.00   1 1
 60 0.00  40 0.00  70 0.00  -1 1
 35 0.05  50 0.00  12 0.00  -1 1
 90 0.00   3 1.00  45 0.00  -1 1
 28 0.00   4 0.00  30 0.00  -1 1
120 0.10   0 0.00   6 0.00  -1 1
 45 0.00   5 1.00   3 1.00  -1 1
  5 0.00   2 1.00  80 0.00  -1 1
  7 0.00   6 0.00  95 0.00  -1 1
  4 0.00   1 1.00  60 0.00  -1 1
 14 0.00   5 1.00   4 1.00  -1 0
 12 0.00   6 1.00   9 0.00  -1 0
 17 0.00   7 1.00   5 1.00  -1 0
  9 0.00  30 0.00   4 1.00  -1 0
  3 0.00   2 1.00  12 0.00  -1 0
  6 1.00  14 0.00  15 0.00  -1 0
  5 1.00  60 0.00  16 0.00  -1 0
 15 0.00   6 1.00   2 1.00  -1 0
  2 1.00  15 0.00   6 1.00  -1 0
 40 0.80   5 1.00  30 0.70  -1 0
 30 0.60  50 0.00   8 1.00  -1 0
  4 1.00  12 0.00  90 0.00  -1 0
  8 0.00  40 0.00  11 0.00  -1 0
 10 0.00 220 0.00   0 0.00  -1 0
 14 0.00 310 0.00   6 1.00  -1 0
  4 1.00 190 0.00  12 0.00  -1 0
 11 0.10   8 0.00   7 0.00  -1 0
 40 0.00   0 0.00   0 0.00  -2 0
 22 0.00  30 0.00  60 0.00  -2 0
 70 0.00   6 0.00  40 0.00  -2 0
 14 0.00  80 0.00  55 0.00  -2 0
 50 0.00   9 0.00   3 0.00  -2 0
110 0.00  60 0.00  75 0.00  -2 0
 28 0.10  45 0.00  20 0.00  -2 0
 33 0.00   5 0.00  90 0.00  -2 0
  2 1.00   1 1.00   2 1.00  -2 0
 18 0.00   2 1.00   7 0.00  -2 0
 60 0.00  50 0.00   9 0.20  -2 0
 95 0.05  80 0.00  70 0.00  -2 0
 11 0.10  90 0.00   0 0.00  -2 0
  1 1.00   0 0.00   1 1.00  -2 0
 35 0.00  12 0.00  14 0.00  -2 0
240 0.00   3 0.00   5 0.00  -2 0
180 0.00   4 1.00   3 1.00  -2 0
150 0.00  60 0.00  40 0.00  -2 0
310 0.05   6 0.00   2 1.00  -2 0
170 0.00  90 0.00   4 0.00  -2 0
 12 0.00 200 0.00   0 0.00  -2 0
  8 0.00 180 0.00 150 0.00  -2 0
 20 0.00 260 0.00   4 1.00  -2 0
 45 0.00 340 0.00  12 0.00  -2 0
 70 0.00 190 0.00 220 0.00  -2 0
  5 0.00   1 1.00 280 0.00  -2 0
  1 1.00 240 0.00   1 1.00  -2 0
110 0.00 210 0.00   9 0.00  -2 0
220 0.00 180 0.00 160 0.00  -2 1
190 0.05 240 0.00 150 0.00  -2 1
300 0.00 190 0.00 210 0.00  -2 1
260 0.10 170 0.00 140 0.00  -2 1
210 0.70  12 1.00 180 0.80  -2 0
240 0.90   6 1.00   9 1.00  -2 0
 90 0.00   7 0.00  70 0.00   0 1
 45 0.05  60 0.00  80 0.02   0 1
 30 0.20  55 0.00  12 0.00   0 1
 22 0.00   8 0.00  18 0.00   0 1
 14 0.00  70 0.00  65 0.00   0 1
  7 0.00   2 1.00  85 0.00   0 1
  5 0.00  40 0.00  60 0.00   0 1
  2 0.00  35 0.00  48 0.00   0 1
  9 0.00   0 0.00  75 0.00   0 1
 17 0.10  28 0.00   6 0.50   0 1
  1 1.00   1 1.00   1 1.00   0 0
  3 1.00   2 1.00   4 1.00   0 0
  2 1.00   0 0.00   1 1.00   0 0
  4 1.00   3 1.00  60 0.00   0 0
 12 0.90  70 0.00   9 1.00   0 0
 25 0.80  11 0.90  20 0.80   0 0
 40 0.70   4 1.00  30 0.60   0 0
  6 0.00   5 1.00   3 1.00   0 0
  8 0.40  65 0.00   0 0.00   0 0
  5 0.00   2 1.00   0 0.00   0 0
  4 0.00   3 0.00   2 0.00   0 0
  9 0.50   6 0.00   4 1.00   0 0
 40 0.00  60 0.00   1 0.00   0 1
 55 0.02   3 1.00   2 1.00   0 1
 28 0.00  45 0.00   0 0.00   0 1
 70 0.10   1 0.00   4 0.60   0 1
 33 0.00   6 0.00   3 1.00   0 1
120 0.00   0 0.00   0 0.00   0 1
 16 0.00  80 0.00  10 0.00   0 1
  2 1.00   4 1.00  90 0.00   0 0
  5 0.80  40 0.00  50 0.00   0 0
  3 1.00  75 0.00  45 0.00   0 0
  4 0.00   1 1.00  60 0.00   0 1
  3 0.00   2 1.00  70 0.00   0 1
  6 0.00   1 1.00  44 0.00   0 1
  3 0.00  30 0.00   0 0.00   0 0
  4 0.00  45 0.00   0 0.00   0 0
  5 0.20  60 0.00   2 1.00   0 0
  3 0.00   1 1.00   2 0.30   0 0
"""
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("script style noscript template title textarea iframe object svg math select button xmp noframes canvas audio "
                   "video".split())
HOLDERS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figure footer form header li main menu "
                    "nav ol section table tbody td tfoot th thead tr ul".split())
# Elements that end when one of these begins, as their end tags may be left out, up to the list or table around them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            **dict.fromkeys(("tbody", "thead", "tfoot"), {"td", "th", "tr", "tbody", "thead", "tfoot"})}
LISTS = frozenset("dl menu ol table ul".split())
BESIDE = frozenset("aside dialog footer menu nav".split())
BESIDE_ROLES = frozenset("navigation contentinfo complementary search dialog alertdialog alert menu menubar".split())
MAYBE_BESIDE_ROLES = frozenset(("banner", "form"))
# Words in class names and ids of what surrounds an article, also within it.
BESIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination paywall "
    "popup promo promoted promotion recommendations recommended related replies reply respond share sharing signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split())
# These may surround an article, unless the name also speaks of the article (such as "top story").
MAYBE_BESIDE_NAMES = frozenset("alert banner header masthead search sidebar side top".split())
ARTICLE_NAMES = frozenset("article body content entry main page post story text wrapper container layout".split())
_MARKUP = re.compile(r"<(?:!--(?:.*?--!?>|>|.*\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z))", re.S)
_ATTRIBUTE = re.compile(r"(?:^|[\s\"'/])(class|id|role|hidden|itemprop)(?=[\s=/]|$)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_FEATURE = re.compile(r"(?:with|without|has|no|is)[-_A-Z]\S*")  # says what else a page has, such as "with-sidebar"
SURELY, MAYBE = 2, 1


def _standing(tag: str, attributes: str, inside: int, beside: int) -> tuple[int, int]:
    """What an element makes of its content: how clearly it is the article (0 to 2), and whether it stands beside one (0, MAYBE or SURELY)."""
    found = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    words = _FEATURE.sub("", f"{found.get('class', '')} {found.get('id', '')}")
    names = {w.lower() for w in _NAME.findall(words)}
    role = found.get("role", "").lower()
    outer = inside
    if tag == "article" or role == "article" or found.get("itemprop", "").lower() == "articlebody":
        inside = 2
    elif tag == "main" or role == "main":
        inside = max(inside, 1)
    if inside > outer and beside == MAYBE:  # such as a form around a whole page
        beside = 0
    if tag in BESIDE or role in BESIDE_ROLES or "hidden" in found or tag != "body" and names & BESIDE_NAMES:
        beside = SURELY
    elif (tag == "form" or role in MAYBE_BESIDE_ROLES or tag == "header" and inside < 2
          or tag != "body" and inside < 2 and names & MAYBE_BESIDE_NAMES and not names & ARTICLE_NAMES):
        beside = max(beside, MAYBE)
    return inside, beside


def text_blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    """(text, words, words in links, number of the article or main element around it or 0, whether beside the article) for
    each block with text. What an article holds counts as its own, also further articles."""
    blocks, pieces, open_tags = [], [], [("", 0, 0, 0)]
    held = Counter()  # open elements by tag
    linked = links = at = regions = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            blocks.append((text, text.count(" ") + 1, linked, open_tags[-1][3], open_tags[-1][2]))
        pieces.clear()
        linked = 0

    def close(n: int) -> None:
        held.subtract(t[0] for t in open_tags[n:])
        del open_tags[n:]

    while at < len(html):
        found = _MARKUP.search(html, at)
        if piece := html[at:found.start() if found else len(html)]:
            pieces.append(piece := unescape(piece))
            linked += len(piece.split()) if links else 0
        if not found:
            break
        at, closes, tag = found.end(), found[1], (found[2] or "").lower()
        if tag == "a":
            links = 0 if closes else 1
        elif tag in ("br", "img"):
            pieces.append(" ")
        elif tag in UNSEEN and not closes and not found[3].endswith("/"):
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag and tag not in INLINE:
            end_block()
            if tag in HOLDERS and not closes:
                ended = ENDED_BY.get(tag, ())
                if any(held[t] for t in ended):
                    scope = next(i for i in range(len(open_tags) - 1, -1, -1) if not i or open_tags[i][0] in LISTS)
                    close(next((i for i in range(scope + 1, len(open_tags)) if open_tags[i][0] in ended), len(open_tags)))
                _, outer, beside, region = open_tags[-1]
                inside, beside = _standing(tag, found[3], outer, beside)
                if inside > outer:
                    regions = region = regions + 1
                open_tags.append((tag, inside, beside, region))
                held[tag] += 1
            elif closes and held[tag]:
                close(next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag))
    end_block()
    return blocks


def block_tree() -> tuple:
    """The decision tree trained on the labelled table."""
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return fit_tree(table[:, :-1], table[:, -1])


def main_text(html: str | None, tree: tuple) -> str:
    """The article's blocks, one to a line. Empty if there are none."""
    blocks = text_blocks(html or "")
    plain: dict[int, int] = {}  # words of each region in blocks with few links
    for _, words, linked, region, beside in blocks:
        if region and not beside and 3 * linked < words:
            plain[region] = plain.get(region, 0) + words
    enough = max(plain.values(), default=0) / 4
    blocks = [block for block in blocks if block[4] != SURELY]
    places = [-2 if beside else 0 if not plain else 1 if plain.get(region, 0) >= enough else -1 for *_, region, beside in blocks]
    sizes = [(words, min(linked / words, 1.0)) for _, words, linked, _, _ in blocks]
    kept = []
    for i, (place, block) in enumerate(zip(places, blocks)):
        # An article's first and last block have no neighbour beyond it.
        before, after = (sizes[j] if 0 <= j < len(blocks) and (place < 1 or places[j] == 1) else (0, 0.0) for j in (i - 1, i + 1))
        if classify(tree, (*sizes[i], *before, *after, place)):
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of ``pages`` and ``text``, each page's main text.
    NULL and empty html give an empty text; broken markup is read as far as it goes."""
    tree = block_tree()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), texts], [*keep, "text"])

    rows = pages.select(*dict.fromkeys([*keep, html]))
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for c in keep for f in rows.schema if f.name == c)
    return rows.mapInArrow(each, f"{kinds}text string")

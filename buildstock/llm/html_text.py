"""Main text of web pages by text-to-tag ratio.

A parser passes over the page once and yields blocks: the text between two
block-level tags, with the tags counted. The ratio of text to tags, smoothed
over neighbouring blocks with a Gaussian, is high in articles and low in menus.
Blocks above the threshold form clusters; the smallest section element that
encloses all clusters of running text, or the article around most of it, is the
content region, and all its blocks are returned, short ones too. Scripts and controls are skipped by tag; menus,
forms, adverts, notices and comments by tag, role or class, unless they hold
most of the text: then the name says nothing about the content.

Null, empty and text-free pages give an empty text. Repeated rows are read each
on its own. Pages of any length are read whole, in time that grows with their
length, however deep their elements are nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPED = set("script style noscript template button select textarea iframe svg head object".split())
ASIDES = set("nav footer aside form dialog menu".split())
SECTIONS = set("article main section div td body".split())
BLOCKS = SECTIONS | set("""address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html li ol p
pre summary table tbody tfoot thead th tr ul""".split())
# ids of other elements, headings above all, are link targets and repeat their text
_CONTAINERS = set("details div dl fieldset header ol section table td ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_DISCUSSION = r"comments?|disqus|replies|respond"
_NAMES = (rf"(?:{_DISCUSSION}|ads?|advert[a-z]*|banner|breadcrumbs?|cookies?|consent|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
          r"popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget)")
# words that only place or shape what another word names
_PLACES = (r"(?:\d+(?:x\d+)?|area|articles?|bar|block|bottom|box|buttons?|container|content|global|header|icons?|inner|items?|left|links?|list|main|media|"
           r"outer|page|posts?|primary|right|secondary|section|site|slot|sticky|text|top|unit|wrap|wrapper)")
# whole names: "site-footer" is a footer, "has-sidebar" and "share-price" are neither sidebar nor sharing
_ASIDE = re.compile(rf"(?:^|\s)(?:{_PLACES}[_-]+)*{_NAMES}(?:[_-]+(?:{_NAMES}|{_PLACES}))*(?:$|\s)", re.I)
_TALK = re.compile(rf"(?:^|[\s_-])(?:{_DISCUSSION})(?:$|[\s_-])", re.I)
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
_SPACE = re.compile(r"\s+")
# characters outside links from which a block counts as running text
PROSE = 60
# an open element ends when one of these starts, unless the second set lies between
_CELLS = {"td", "th", "caption", "table", "button", "object"}
_ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"} | _CELLS), "dt": ({"dt", "dd"}, {"dl"} | _CELLS), "dd": ({"dt", "dd"}, {"dl"} | _CELLS),
             "body": ({"head"}, set()), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"})}
_IN_TABLES = set("caption tbody td tfoot th thead tr".split())
KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


class _Region(NamedTuple):
    """An element that is a section or an aside, and the region around it."""

    parent: int
    section: bool = True
    aside: bool = False
    talk: bool = False
    name: str = ""


class _Part(NamedTuple):
    """A run of text between two tags."""

    text: str
    region: int
    linked: bool


class _Block(NamedTuple):
    """The text between two block-level tags."""

    text: str
    tags: int
    region: int
    linked: int


class _Blocks(HTMLParser):
    """Blocks of a page and the tree of its regions. Regions are numbered as
    they open, so a region's number is higher than that of the one around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[_Part], int, int]] = []
        self.regions = [_Region(0)]
        self.region = 0
        self.open: list[tuple[str, bool, bool]] = []
        # places in ``open`` of the elements of each name
        self.places: dict[str, list[int]] = defaultdict(list)
        self.parts: list[_Part] = []
        self.tags = self.skipping = 0

    def end_block(self) -> None:
        if self.parts:
            self.found.append((self.parts, self.tags, self.region))
        self.parts, self.tags = [], 0

    def innermost(self, names: Iterable[str]) -> int:
        """Place of the innermost open element with one of the names, or -1."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=-1)

    def end_from(self, place: int) -> None:
        """End the open element at a place and all within it."""
        while len(self.open) > place:
            name, skipped, region = self.open.pop()
            self.places[name].pop()
            self.skipping -= skipped
            if region:
                self.region = self.regions[self.region].parent

    def end_implied(self, ended: set[str], within: set[str]) -> None:
        place = self.innermost(ended)
        if place > self.innermost(within - ended):
            self.end_from(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
            if tag not in _IN_TABLES:
                self.end_implied({"p"}, _CELLS)
            if tag in _ENDED_BY:
                self.end_implied(*_ENDED_BY[tag])
        elif tag == "br" and not self.skipping:
            self.parts.append(_Part(" ", self.region, False))
        if tag in VOID:
            return
        given = dict(attrs)
        skipped = tag in SKIPPED or "hidden" in given
        named = [given.get("class") or "", (given.get("id") or "") if tag in _CONTAINERS else ""]
        page_header = tag == "header" and self.innermost(("article", "main")) < 0
        aside = tag in ASIDES or page_header or given.get("role") in _ROLES or (
            tag not in ("html", "body", "article", "main") and any(n and _ASIDE.search(n) for n in named))
        section = tag in SECTIONS
        self.places[tag].append(len(self.open))
        self.open.append((tag, skipped, aside or section))
        self.skipping += skipped
        if aside or section:
            talk = aside and any(_TALK.search(n) for n in named)
            name = tag if tag == "article" else "main" if section and (tag == "main" or given.get("role") == "main") else ""
            self.regions.append(_Region(self.region, section, aside, talk, name))
            self.region = len(self.regions) - 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        if self.places[tag]:
            self.end_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(_Part(data, self.region, bool(self.places["a"])))

    def within(self, marked: Iterable[bool]) -> list[bool]:
        """Per region, whether it or one around it is marked."""
        out: list[bool] = []
        for i, (region, mark) in enumerate(zip(self.regions, marked)):
            out.append(mark or (i > 0 and out[region.parent]))
        return out

    def totals(self, amounts: Iterable[tuple[int, int]]) -> list[int]:
        """Per region, the sum of the (region, amount) pairs in it."""
        out = [0] * len(self.regions)
        for region, n in amounts:
            out[region] += n
        for i in range(len(out) - 1, 0, -1):
            out[self.regions[i].parent] += out[i]
        return out

    def excluded(self) -> list[bool]:
        """Per region, whether it is in an aside. Elements that hold most of the
        text of all articles, or of the page if it has none, are no asides.
        Discussions can be longer than what they discuss; they count only if
        there is no other text."""
        talk = self.within(r.talk for r in self.regions)
        declared = self.within(bool(r.name) for r in self.regions)
        every = [(p.region, len(p.text.strip())) for parts, _, _ in self.found for p in parts]
        texts = [t for t in every if t[1] and not talk[t[0]]] or every
        held = self.totals([t for t in texts if t[1] and declared[t[0]]] or texts)
        return self.within(r.aside and 2 * n <= held[0] for r, n in zip(self.regions, held))

    def blocks(self) -> list[_Block]:
        """Blocks with text outside the asides."""
        excluded = self.excluded()
        out = []
        for parts, tags, region in self.found:
            used = [p for p in parts if not excluded[p.region]]
            text = _SPACE.sub(" ", "".join(p.text for p in used)).strip()
            if text:
                out.append(_Block(text, tags, region, sum(len(p.text) for p in used if p.linked)))
        return out

    def content(self, blocks: list[_Block], clustered: np.ndarray) -> list[bool]:
        """Per region, whether it is in the smallest section that encloses the
        section with most of the clustered text and every other clustered block
        of running text. Inside an article or main element only what such
        elements hold counts."""
        good = [b for b, c in zip(blocks, clustered) if c]
        held = self.totals((b.region, len(b.text)) for b in good)
        core = max((i for i, r in enumerate(self.regions) if r.section and 2 * held[i] > held[0]), default=0)
        needed = [core] + [b.region for b in good if len(b.text) - b.linked >= max(PROSE, b.linked)]
        for name in ("article", "main"):
            # the outermost element of the name around each region, or 0
            outer = [0]
            for i, r in enumerate(self.regions[1:], 1):
                outer.append(outer[r.parent] or (i if r.name == name else 0))
            if outer[core]:
                needed = [outer[i] for i in needed if outer[i]]
                break
        around = self.totals((i, 1) for i in needed)
        chosen = max(i for i, r in enumerate(self.regions) if r.section and around[i] == len(needed))
        return self.within(i == chosen for i in range(len(self.regions)))


def main_text(page: str) -> str:
    """Blocks of the content region, one per line."""
    parser = _Blocks()
    parser.feed(page)
    parser.close()
    parser.end_block()
    blocks = parser.blocks()
    if not blocks:
        return ""
    ratio = np.array([len(b.text) / (1 + b.tags) for b in blocks])
    weight = np.convolve(np.ones(len(ratio) + 4), KERNEL, "valid")
    smooth = np.convolve(np.pad(ratio, 2), KERNEL, "valid") / weight
    content = parser.content(blocks, smooth >= smooth.mean() - smooth.std())
    return "\n".join(b.text for b in blocks if content[b.region])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text)

    text = extracted(F.coalesce("html", F.lit(""))).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))

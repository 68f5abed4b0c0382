"""Main text of web pages by tag-path ratios.

Text that belongs to the article repeats few tag paths (the tags from the root
to a text) and fills each with long, punctuated sentences; menus, notices and
adverts fill theirs with short phrases and links.  For each path of a page the
text length and the punctuation for each block are measured, smoothed with the
other paths of the same container (so that a headline counts with its
paragraphs), multiplied, and compared with a threshold relative to the page.
The paths above it show where the article lies: short list items, table cells
and quotes in the same container belong to it, however long its paragraphs are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.llm.words import slices

# Elements that begin a new block of text; all others run on within one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose content is never article text, and names in class, id or role attributes that mark the same.
OUTSIDE = frozenset("aside button footer head menu nav noscript select svg template textarea title".split())
OUTSIDE_NAMES = frozenset("comment comments disqus replies respond".split())
# Elements and names that mostly hold other text, but may be wrapped around an article, each with the share of the
# page's sentences from which on it counts as such a wrapper.  Notices do not: they can be all that a page says.
WRAPPERS = dict.fromkeys("dialog form header".split(), 0.5)
WRAPPER_NAMES = dict.fromkeys("footer menu modal nav navbar navigation popup sidebar social toolbar widget".split(), 0.9) | dict.fromkeys(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies newsletter notice pagination promo "
    "promoted related share sharing signup sponsor sponsored subscribe".split(), 2.0)
# Words that say no more than where or what kind of box such a part is: "site-footer" is a footer, "has-sidebar" no sidebar.
BOX_WORDS = frozenset(
    "area bar block body bottom box button buttons container content div group inner item items left link links list "
    "main outer panel posts primary right secondary section site slot text top unit wrap wrapper".split())
# Elements whose start ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol menu table dl article section div body".split())
# Elements that can hold a whole article.
HOLDERS = frozenset("article body center div fieldset form html main section td".split())

PUNCTUATION = ".,;:!?…。，！？؟"

# A path is article text from this share of the page's best fused ratio.
THRESHOLD = 0.02
# Weight of a path's own ratio against that of its container.
OWN = 0.5

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>[Ss][Cc][Rr][Ii][Pp][Tt]|[Ss][Tt][Yy][Ll][Ee]|[Ii][Ff][Rr][Aa][Mm][Ee])\b[^>]*+>.*?(?:</(?P=raw)[^>]*+>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|[/!?a-zA-Z][^>]*+(?:>|\Z))", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _wrapper_share(tag: str, attrs: str) -> float:
    """0 for an unmarked element, infinity for one that never holds the article, else the share that makes it a wrapper."""
    if tag in OUTSIDE:
        return inf
    share = WRAPPERS.get(tag, 0)
    if "=" in attrs:
        for name in " ".join("".join(m) for m in _NAMED.findall(attrs)).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - BOX_WORDS - {""}
            if words and all(w in OUTSIDE_NAMES or w in WRAPPER_NAMES for w in words):
                share = max(share, *(WRAPPER_NAMES.get(w, inf) for w in words))
    return share


class Element(NamedTuple):
    tag: str
    outside: bool  # whether it lies in a part that never holds the article
    path: str
    within: tuple[tuple[int, str], ...]  # position in the page and tag of each block element from the root to this one
    marks: tuple[tuple[int, float], ...]  # position and share of each marked element around it that may be a wrapper


def text_blocks(html: str) -> Iterator[tuple[Element, str, int]]:
    """(element, text, characters in links) of every block that may be article text, in page order."""
    root = Element("", False, "", (), ())
    stack: list[Element] = []
    parts: list[str] = []
    linked = at = 0
    inner = root

    def block() -> Iterator[tuple[Element, str, int]]:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            yield inner, text, linked
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(html):
        if found.start() > at and not (stack and stack[-1].outside):
            text = html[at:found.start()]
            parts.append(unescape(text) if "&" in text else text)
            if any(e.tag == "a" for e in stack):
                linked += len(text)
        at = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            yield from block()
        elif tag == "br":
            parts.append(" ")
        if found["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in CONTAINERS and tag not in BLOCKS:
                    break
        elif tag not in VOID:
            closes = {"p"} if tag in BLOCKS else set()
            closes |= SIBLINGS.get(tag, set())
            for i in range(len(stack) - 1, -1, -1) if closes else ():
                if stack[i].tag in closes:
                    del stack[i:]
                    break
                if stack[i].tag in CONTAINERS:
                    break
            above = stack[-1] if stack else root
            share = 0 if tag in ("html", "body", "article", "main") else _wrapper_share(tag, found["attrs"])
            # A page header is no article text; the header of an article is.
            if tag == "header" and share == WRAPPERS[tag] and any(e.tag in ("article", "main") for e in stack):
                share = 0
            own = (f"{above.path}/{tag}", (*above.within, (at, tag))) if tag in BLOCKS else (above.path, above.within)
            marks = (*above.marks, (at, share)) if 0 < share < inf else above.marks
            stack.append(Element(tag, above.outside or share == inf, *own, marks))
        inner = stack[-1] if stack else root
    if at < len(html) and not (stack and stack[-1].outside):
        parts.append(unescape(html[at:]))
    yield from block()


def _without_marked(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside marked elements, and those in marked elements that are wrapped around the article."""
    if not any(element.marks for element, *_ in blocks):
        return blocks
    # Only sentences count, so that the labels of a form are no article.
    sizes = [max(0, len(text) - linked) if any(sign in text for sign in PUNCTUATION) else 0 for _, text, linked in blocks]
    whole, free = 0, 0
    held: Counter[int] = Counter()
    articles: Counter[tuple[int, str]] = Counter()
    free_articles = set()
    for (element, *_), size in zip(blocks, sizes):
        named = [e for e in element.within if e[1] in ("article", "main")]
        articles.update(dict.fromkeys(named, size))
        if not element.marks:
            free += size
            free_articles.update(e for e in named if e[1] == "article")
        if all(share <= 1 for _, share in element.marks):
            whole += size
            held.update({at: size for at, _ in element.marks})
    rival = max((articles[e] for e in free_articles), default=free)

    def ended(element: Element, at: int, share: float) -> bool:
        if held[at] > share * whole:
            return True
        # Articles in adverts and lists of related pages are shorter than the page's own.
        return any(e[0] > at and (e[1] == "main" or e[1] == "article" and (share <= WRAPPERS["form"] or articles[e] > rival))
                   for e in element.within)

    return [block for block in blocks if all(ended(block[0], *mark) for mark in block[0].marks)]


def _part(element: Element) -> tuple[int, str] | None:
    """The whole list, table, quote or paragraph that a text stands in."""
    part = None
    for e in reversed(element.within):
        if e[1] in HOLDERS and e[1] != "td":
            return part or e
        part = e
    return part


def _homes(found: list[Element]) -> set[tuple[int, str]]:
    """The elements that hold the article, given those whose text is known to belong to it."""
    for name in ("article", "main"):
        named = [e for x in found if (e := next((e for e in x.within if e[1] == name), None))]
        if 2 * len(named) > len(found):
            return set(named)
    holders = [[e for e in x.within if e[1] in HOLDERS] for x in found]
    top = [[e for e in chain if e[1] not in ("html", "body")] for chain in holders]
    if all(top):
        # Parts of the page that share nothing but its body are looked at one by one.
        groups: dict[tuple[int, str], list] = {}
        for chain in top:
            groups.setdefault(chain[0], []).append(chain)
    else:
        groups = {(0, ""): holders}
    return {shared[-1] for chains in groups.values() if (shared := [
        level[0] for level in zip(*chains) if len(set(level)) == 1])}


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty for a null or empty page or one without an article."""
    blocks = _without_marked(list(text_blocks(html or "")))
    paths: dict[str, list[float]] = {}
    for element, text, linked in blocks:
        sums = paths.setdefault(element.path, [0, 0, 0])
        sums[0] += 1
        sums[1] += max(0, len(text) - linked)
        sums[2] += sum(map(text.count, PUNCTUATION)) if linked < len(text) else 0
    containers: dict[str, list[float]] = {}
    for path, sums in paths.items():
        around = containers.setdefault(path.rpartition("/")[0], [0, 0, 0])
        for i in range(3):
            around[i] += sums[i]

    def fused(path: str) -> float:
        own, around = paths[path], containers[path.rpartition("/")[0]]
        length, punctuation = (OWN * own[i] / own[0] + (1 - OWN) * around[i] / around[0] for i in (1, 2))
        return length * (1 + punctuation)

    ratios = {path: fused(path) for path in paths}
    least = THRESHOLD * max(ratios.values(), default=0)
    if all(ratio > least for ratio in ratios.values()):
        return "\n".join(text for _, text, _ in blocks)
    known = [element for element, *_ in blocks if ratios[element.path] > least]
    homes, around_known = _homes(known), {e for element in known for e in element.within}
    headed = any(element.path.endswith("/h1") and not homes.isdisjoint(element.within) for element, *_ in blocks)
    unlinked: Counter[tuple[int, str] | None] = Counter()
    for element, text, linked in blocks:
        unlinked[_part(element)] += len(text) - 2 * linked

    def belongs(element: Element) -> bool:
        if ratios[element.path] > least:
            return True
        home = next((e for e in element.within if e in homes), None)
        if home is None and not headed and element.path.endswith("/h1"):
            # The headline may stand before the container of the text.
            return not around_known.isdisjoint(element.within[-2:-1])
        # Outside a named article, lists that are mostly links are menus.
        return home is not None and (home[1] in ("article", "main") or unlinked[_part(element)] > 0)

    return "\n".join(text for element, text, _ in blocks if belongs(element))


def extract_text(pages: DataFrame, html_col: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the html replaced by the main text in a last column ``text``; every row stays."""
    others = [c for c in pages.columns if c not in (html_col, text)]
    source = pages.select(*others, F.col(html_col).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(map(main_text, part.column(text).to_pylist()), part.schema.field(text).type)
                yield part.set_column(len(others), part.schema.field(text), found)

    return source.mapInArrow(run, source.schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))

"""Main text of web pages: the contiguous region with the highest score.

A page is read as a sequence of words and tags. Words score +1. What a tag costs is learned from
pages that mark their content themselves with an article or main element: a tag of elements that
stand outside the content costs more than the longest such element has words, so no region gains
by reaching across it. One linear scan then finds the best region, and its blocks become the text,
without elements that are asides by name or class. Learned costs never remove text from a region.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.samples import bounded_sample
from streamtally.plans.tables import table_path

FIT_PAGES = 2000
_MARKUP = (
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<svg(?=[\s/>])(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|svg)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][\w:-]*)(?P<rest>%s)(?P<end>>|\Z)"""
)
#: Comments, elements without text, and tags. A tag reaches to its end or to that of the page, so that no
#: part of a page is read twice.
_TOKEN = re.compile(_MARKUP % r"""(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+""", re.S | re.I)
#: The same with tags that end at the first >, even in quotes.
_LOOSE_TOKEN = re.compile(_MARKUP % "[^>]*+", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no content wherever they stand.
ASIDE = frozenset("aside button footer form head iframe nav select title".split())
#: Class or id of an element that holds no content wherever it stands: one of these words, alone or before a hyphen or underscore.
ASIDE_CLASS = re.compile(
    r"^(?:ad|adsense|adsbygoogle|advert|advertisement|advertising|banner|breadcrumb|comment|commentlist|cookie|footer|menu|menubar|nav|navbar|navigation"
    r"|newsletter|notice|promo|promotion|related|share|sharing|sidebar|social|widget)s?\d*(?![^\W_])",
    re.I,
)

#: Name or class of an aside that parts a page; any other, such as an advert, can stand amid the content.
PARTING = re.compile(r"^(?:[^.]*\.)?(?:breadcrumb|comment|footer|head|menu|nav|sidebar)")


def _markup(page: str) -> Iterator[re.Match]:
    """Comments and tags of a page, in time proportional to its length.

    After a quote that is never closed, tags end at the first >. Where no > follows, the rest is text.
    """
    pattern, at = _TOKEN, 0
    while tag := pattern.search(page, at):
        if tag["name"] and not tag["end"]:
            if pattern is _LOOSE_TOKEN:
                return
            pattern, at = _LOOSE_TOKEN, tag.start()
        else:
            yield tag
            at = tag.end()


def kind_of(attributes: str) -> str | None:
    """The word of an element's classes, id and role that marks it as an aside, or else the first one."""
    words = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            words += "".join(values).lower().split()
    return next((w for w in words if ASIDE_CLASS.match(w)), words[0] if words else None)


def _ends_before(name: str, open_block: str) -> bool:
    """Whether an open element without an end tag ends where one called ``name`` begins."""
    if open_block == "p":
        return name in BLOCKS
    return any(name in group and open_block in group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",)))


def parse(page: str) -> list[tuple]:
    """Texts as (None, text) and tags as (key, name, opens, start), end tags under the key of their start tag.

    The key is the element's name and its :func:`kind_of`, ``start`` the number of the start tag's token.
    Comments, scripts and styles are left out. An element without an end tag ends where its parent does,
    or where its like begins. An end tag without a start tag has its bare name as the key and None as
    ``start``.
    """
    out: list[tuple] = []
    stack: list[tuple[str, str, int]] = []
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each name, in the stack
    blocks: list[int] = []  # places of the open blocks

    def end(place: int) -> None:
        """End the elements of the stack from ``place`` on, the innermost first."""
        while len(stack) > place:
            name, key, start = stack.pop()
            places[name].pop()
            if name in BLOCKS:
                blocks.pop()
            out.append((key, name, False, start))

    at = 0
    for tag in _markup(page):
        if tag.start() > at:
            out.append((None, page[at : tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if not tag["close"]:
            while blocks and _ends_before(name, stack[blocks[-1]][0]):
                end(blocks[-1])
            kind = kind_of(tag["rest"])
            key = f"{name}.{kind}" if kind else name
            if name not in VOID:
                places[name].append(len(stack))
                if name in BLOCKS:
                    blocks.append(len(stack))
                stack.append((name, key, len(out)))
            out.append((key, name, True, len(out)))
        elif places[name]:
            end(places[name][-1])
        else:
            out.append((name, name, False, None))
    if at < len(page):
        out.append((None, page[at:]))
    end(0)
    return out


def marked_region(tokens: list[tuple]) -> tuple[int, int] | None:
    """Tokens inside the page's only article or main element, if it has just one."""
    for name in ("article", "main"):
        opened = [i for i, t in enumerate(tokens) if t[0] and t[1] == name and t[2]]
        closed = [i for i, t in enumerate(tokens) if t[0] and t[1] == name and not t[2]]
        if len(opened) == len(closed) == 1 and opened < closed:
            return opened[0] + 1, closed[0]
    return None


def element_words(tokens: list[tuple]) -> Iterator[tuple[str, int, int, int]]:
    """(key, first token, last token, words) of every element that is closed."""
    words = 0
    before: list[int] = []
    for i, token in enumerate(tokens):
        before.append(words)
        if token[0] is None:
            words += len(token[1].split())
        elif not token[2] and token[3] is not None:
            yield token[0], token[3], i, words - before[token[3]]


def tag_costs(pages: DataFrame, fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """Cost of each tag key, learned from at most ``fit_pages`` pages (page_id, html) that mark their content.

    Outside the content only outermost elements count: a menu says nothing about links and lists elsewhere.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch["html"]:
                tokens = parse(page)
                region = marked_region(tokens)
                if region:
                    last = -1
                    for key, low, high, words in sorted(element_words(tokens), key=lambda e: e[1]):
                        if region[0] <= low and high < region[1]:
                            rows.append((key, 1, 0, 0))
                        elif low > last and (high < region[0] or low >= region[1]):
                            rows.append((key, 0, 1, words))
                            last = high
            yield pd.DataFrame(rows, columns=["key", "inside", "outside", "words"])

    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    chosen = bounded_sample(marked.select("page_id"), "page_id", fit_pages)
    labelled = marked.join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "html")
    seen = labelled.mapInPandas(read, "key string, inside long, outside long, words long").groupBy("key")
    seen = seen.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"), F.max("words").alias("words"))
    return {r.key: float(1 + 2 * r.words) for r in seen.where("outside > inside").collect()}


def is_aside(token: tuple) -> bool:
    """Whether an element holds no content, by its name or its class; a class of the whole page says nothing."""
    kind = token[0].partition(".")[2] if token[1] not in ("html", "body", "main") else ""
    return token[1] in ASIDE or bool(kind and ASIDE_CLASS.match(kind))


def covered(spans: Iterable[tuple[int, int]], size: int) -> list[bool]:
    """Whether each of ``size`` tokens lies in one of the spans (first, past the last)."""
    steps = [0] * (size + 1)
    for low, high in spans:
        steps[low] += 1
        steps[high] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


def weigh(tokens: list[tuple], costs: dict[str, float]) -> tuple[list[float], list[bool]]:
    """What each token adds to a region's score, and whether it lies in an aside.

    A header counts as an aside outside an article only, a form only if it does not hold the article or its title. Tags within an article or main element
    cost nothing, those of asides included: their text is left out, and what follows still belongs
    to the article. Without such an element the same holds for adverts and the like. Tags without a class have their learned cost only on pages with such an element:
    elsewhere the content itself is made of them. Outside an article, lists of nothing but links add
    nothing, so that a region holds them between other content but does not reach out for a menu.
    """
    size = len(tokens)
    elements = [(low, high, tokens[low]) for _, low, high, _ in element_words(tokens)]
    articles = [(low + 1, high) for low, high, tag in elements if tag[1] in ("article", "main")]
    content = covered(articles, size)
    heads = sorted(low for low, _, tag in elements if tag[1] in ("article", "main", "h1"))
    asides = [
        (low, high, tag)
        for low, high, tag in elements
        if (is_aside(tag) or tag[1] == "header" and not content[low])
        and not (tag[1] == "form" and bisect_left(heads, low) < bisect_left(heads, high))
    ]
    aside = covered(((low, high + 1) for low, high, _ in asides), size)
    gains = [0.0 if tag is not None or out else float(len(text.split())) for (tag, text, *_), out in zip(tokens, aside, strict=True)]
    link = covered(((low, high) for low, high, tag in elements if tag[1] == "a"), size)
    plain = list(accumulate(0.0 if linked else gain for gain, linked in zip(gains, link, strict=True)))
    lists = ((low, high) for low, high, tag in elements if tag[1] in ("ul", "ol") and not content[low] and plain[low] == plain[high])
    gains = [0.0 if menu else gain for gain, menu in zip(gains, covered(lists, size), strict=True)]
    free = content if articles else covered(((low, high + 1) for low, high, tag in asides if not PARTING.match(tag[0])), size)
    for low, high, tag in elements:
        if not free[low] and (articles or "." in tag[0]):
            gains[low] = gains[high] = -costs.get(tag[0], 0.0)
    most = max(costs.values(), default=100.0)
    for low, high, tag in asides:
        if not free[low]:
            gains[low] = gains[high] = -costs.get(tag[0], most)
    return gains, aside


def best_region(gains: list[float]) -> tuple[int, int]:
    """First and past-the-last token of the region with the highest score; the first of equals."""
    best, region = 0.0, (0, 0)
    score, start = 0.0, 0
    for i, gain in enumerate(gains):
        score += gain
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, region = score, (start, i + 1)
    return region


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """Text of the page's best region: blocks in page order, parted by an empty line."""
    tokens = parse(page or "")
    gains, aside = weigh(tokens, costs)
    low, high = best_region(gains)
    blocks: list[str] = []
    own: list[str] = []
    for i in range(low, high):
        key, text = tokens[i][:2]
        if key is None:
            if not aside[i]:
                own.append(text)
        elif text in BLOCKS:
            blocks.append("".join(own))
            own = []
        elif text == "br":
            own.append(" ")
    blocks.append("".join(own))
    texts = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def with_main_text(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """page_id, url, text and n_chars of every page of ``pages`` (page_id, url, html).

    Null or empty html, and pages without words, give an empty text. Repeated rows each get a row;
    other columns of ``pages`` are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": [main_text(h, costs) for h in part["html"]]})

    found = pages.select(F.col("page_id"), "url", "html").mapInPandas(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return with_main_text(pages, tag_costs(pages))

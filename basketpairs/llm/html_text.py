"""Main text of web pages, by tag-path ratios.

Article text lies under few tag paths and is long and well punctuated; menus
and notices are short.  For every path from the root to a block, the length
and the punctuation of its texts are averaged over the blocks that share it.
Both ratios are smoothed over the page's order and multiplied; blocks above
the mean mark the content.  The ``<article>`` or ``<main>`` that holds most of
it is the article, or else the smallest element around it.  Its short blocks,
such as headings, belong to it too, unless they lie in a part that is marked as
something else, such as a menu, an advert or comments.  A mark does not count
on an element that holds most of the content: pages name their layout, too.
Within an article a name alone does not count either if the ratios take most of
the part for content: a section on related work is no list of related pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.tables import table

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|[^<]+|<""",
                    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements without content, with content that is no text, and without a line of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup "
                   "time tt u var label td th br img wbr".split())
#: Elements and words in class, id or role that mark a part as other than article text.
OTHER_TAGS = frozenset("nav footer aside form menu dialog button select".split())
OTHER_NAMES = frozenset("ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
                        "consent gdpr notice alert popup modal overlay newsletter subscribe signup login sidebar widget "
                        "related recommended share sharing social comment comments disqus reply replies respond "
                        "breadcrumb breadcrumbs menu nav navigation navbar footer masthead toolbar pagination".split())
#: Those that may outweigh the article on its own page.
REPLY_NAMES = frozenset("comment comments disqus reply replies respond".split())
MAIN_TAGS = frozenset(["article", "main"])
TITLE_TAGS = frozenset(["h1", "h2"])
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def _blocks(html: str, replies: set[int]) -> Iterator[tuple[str, tuple[str, ...], tuple[int, ...], tuple[int, ...]]]:
    """Text, tag path, elements around it (numbered) and those marked as other, for each block.

    Elements that are other by their tag have negative numbers there.  Marked
    elements that are named as replies are added to ``replies``.
    """
    tags: list[str] = ["#"]
    numbers: list[int] = [0]
    other: list[tuple[int, ...]] = [()]
    text: list[str] = []
    count, at = 0, 0

    def block():
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        return [(words, tuple(tags), tuple(numbers), other[-1])] if words else []

    def close(depth: int) -> None:
        del tags[depth:], numbers[depth:], other[depth:]

    while found := _TOKEN.match(html, at):
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            if not found[0].startswith(("<!", "<?")):
                text.append(found[0])
            continue
        if name in INLINE:
            if name in ("br", "td", "th"):
                text.append(" ")
            # Only marked ones are elements of their own, with those of the same name inside them.
            if name in VOID or not (name in tags or not found[1] and _is_other(name, found[3])):
                continue
            yield from block()
        else:
            yield from block()
        if found[1]:
            if name in tags:
                close(len(tags) - 1 - tags[::-1].index(name))
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID:
            continue
        # A new block ends an open paragraph, a new item the one before.
        for closed, within in (("p", ()), ("li", ("ul", "ol"))):
            if closed in tags and (closed == "p" or name == "li"):
                depth = len(tags) - 1 - tags[::-1].index(closed)
                if not any(t in within for t in tags[depth:]):
                    close(depth)
        count += 1
        tags.append(name)
        numbers.append(count)
        page_header = name == "header" and not MAIN_TAGS.intersection(tags)
        marked = page_header or _is_other(name, found[3])
        # A form may hold a whole page.
        by_tag = page_header or name in OTHER_TAGS and name != "form"
        other.append((*other[-1], -count if by_tag else count) if marked else other[-1])
        if marked and not REPLY_NAMES.isdisjoint(_names(found[3])):
            replies.add(count)
    yield from block()


def _names(attributes: str) -> list[str]:
    return re.split(r"[^a-z]+", " ".join("".join(x) for x in _NAMES.findall(attributes)).lower())


def _is_other(name: str, attributes: str) -> bool:
    if name in OTHER_TAGS:
        return True
    if name in ("body", "html", *MAIN_TAGS) and "comment" not in attributes:
        return False
    return not OTHER_NAMES.isdisjoint(_names(attributes))


def _smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _content(blocks: list[tuple], share: float = 1.0, smooth: Callable[[list[float]], list[float]] = _smoothed) -> list[tuple]:
    """The blocks whose smoothed and fused path ratios reach the mean, or a share of it."""
    by_path: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for text, path, _, _ in blocks:
        by_path[path].append(text)
    length = {p: sum(map(len, texts)) / len(texts) for p, texts in by_path.items()}
    points = {p: sum(len(_PUNCTUATION.findall(t)) for t in texts) / len(texts) for p, texts in by_path.items()}
    ratios = [a * (1 + b) for a, b in zip(smooth([length[b[1]] for b in blocks]),
                                          smooth([points[b[1]] for b in blocks]))]
    least = share * sum(ratios) / len(ratios) * (1 - 1e-9)
    return [b for b, ratio in zip(blocks, ratios) if ratio >= least]


def _without_other(blocks: list[tuple], replies: set[int]) -> list[tuple]:
    """``blocks`` without those in marked elements, except marks on what holds most of the content."""
    if not any(b[3] for b in blocks):
        return blocks
    content = _content(blocks)
    inside: dict[int, int] = defaultdict(int)
    for text, _, _, marks in content:
        for number in marks:
            inside[number] += len(text)
    total = sum(len(b[0]) for b in content)
    # An article elsewhere on the page is the article, however short.
    mains: dict[int, set[int]] = defaultdict(set)
    for _, path, around, marks in blocks:
        for number in marks or (0,):
            mains[number].update(n for tag, n in zip(path, around) if tag in MAIN_TAGS)
    layout = {n for n, size in inside.items() if n > 0 and 2 * size > total and mains[0] <= mains[n]}
    sizes: dict[int, int] = defaultdict(int)
    read: dict[int, int] = defaultdict(int)
    for text, _, _, marks in _content(blocks, share=0.5, smooth=list):  # each part by itself
        for number in marks:
            read[number] += len(text)
    in_article: set[int] = set()
    for text, path, around, marks in blocks:
        for number in marks:
            sizes[number] += len(text)
            if number > 0 and MAIN_TAGS.intersection(path[:around.index(number)]):
                in_article.add(number)
    layout |= {n for n in in_article - replies if 2 * read[n] > sizes[n]}
    # Long replies are still replies if there is anything else to read.
    if any(not layout.issuperset(b[3]) or not replies.intersection(b[3]) for b in blocks if not set(b[3]) - layout):
        layout -= replies
    return [b for b in blocks if layout.issuperset(b[3])]


def main_text(html: str | None) -> str:
    """The blocks of the article, one to a line; empty if there is none.

    Character references are decoded and white space within a block becomes
    one space.  Nothing of the article is cut.
    """
    replies: set[int] = set()
    blocks = _without_other(list(_blocks(html or "", replies)), replies)
    if not blocks:
        return ""
    content = _content(blocks)
    weight: dict[int, int] = defaultdict(int)
    named: dict[int, int] = {}
    for text, path, around, _ in content:
        for depth, (tag, number) in enumerate(zip(path, around)):
            weight[number] += len(text)
            if tag in MAIN_TAGS:
                named[number] = depth
    most = [n for n in named if 2 * weight[n] > weight[0]]
    if most:
        article = max(most, key=lambda n: named[n])
    else:
        article = max(set.intersection(*(set(b[2][:-1] or b[2]) for b in content)))
    own = [i for i, b in enumerate(blocks) if article in b[2]]
    first = own[0]
    # A title may stand just before the element that holds the text.
    if not most and not any(blocks[i][1][-1] == "h1" for i in own):
        while first and blocks[first - 1][1][-1] in TITLE_TAGS:
            first -= 1
    return "\n".join(blocks[i][0] for i in [*range(first, own[0]), *own])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page, or one without an article, has an empty text.
    Repeated rows are kept; other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    return extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))

"""The main text of web pages by block rules in two passes.

A page is cut into blocks at block-level tags.  The first pass decides each block on its own:
its length, its share of stop words and the share of its text inside links make it content,
boilerplate or ambiguous.  The second pass gives ambiguous blocks, mostly short ones, the label
of their nearest decided neighbours.

Names of elements and classes (menu, advert, form, comments, ...) are evidence too: text below
them is left out, unless most of the page's running text stands there.  Inside an article a
class name counts only if it says nothing else (``comments-list``, but not ``social-history``),
and a paragraph that is all links is left to its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook.llm.text_columns import with_text_results

# Function words of English, French, German, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    """a about all also am an and are as at be been but by can could did do does for from had has have he her his how i if
    in into is it its may more my no not of on one or our out she should so some than that the their them then there these
    they this to up was we were what when which who will with would you your
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    aber als auch auf aus bei bin bis das dass dem den der die durch ein eine einem einen einer er es für hat ich im ist mit
    nach nicht noch nur oder sich sie sind so über um und uns von war was wie wir wird zu zum zur
    al como con del el ella entre era esta este fue ha hay las lo los mas muy nos o para pero por ser si sin sobre su sus
    también todo una y ya che di e gli i non per sono da das dos em uma não os""".split()
)

# What is never running text.
SKIPPED = frozenset("button canvas datalist embed iframe input noscript object option script select style svg template textarea title".split())
# Elements that mostly stand beside an article.
ASIDE = frozenset("aside dialog fieldset footer form header menu nav".split())
RAW = frozenset("iframe noembed noframes script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    """address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr html li main
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Parts of class names, ids and roles of what stands beside an article.
BESIDE = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    promoted related reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar""".split()
)

# Parts of names that say where or in what state an element is, not what it holds.
PLACES = frozenset(
    """active area article bar block body bottom box closed container content entry group head hidden inline inner item items left list
    main middle open outer page panel post right row section site slot story top widget wrap wrapper""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTED = frozenset("dd dt li td th".split())

# Both match wherever a tag begins, so a page is scanned once.  The last group is empty where a tag has no end.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)", re.S)
TAG_IGNORING_QUOTES = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>?)", re.S)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?=\s|/|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)
WORD = re.compile(r"[^\W\d_]+")

LONG_WORDS = 12
STOP_SHARE = 0.15
LINK_SHARE = 0.5
# Words of running text that make a story even where a name speaks against it.
STORY_WORDS = 100


class Block(NamedTuple):
    text: str
    links: float  # share of the text inside links
    inside: bool  # in an article or main element
    beside: int  # number of the innermost element whose name speaks against it, 0 for none
    headline: bool  # a first or second heading; in a header it may be the article's
    header: bool  # the name that speaks against it is that of a header
    listed: bool  # in a list or table


def _beside(name: str, attributes: str, in_article: bool) -> set[str]:
    """The names of an element that speak against its text."""
    found = {name} & ASIDE
    for names in () if in_article and name in HEADINGS else NAMES.finditer(attributes):
        for own in (names[1] or names[2] or names[3] or "").lower().split():
            parts = {part for part in re.split(r"[^a-z]+", own) if len(part) > 1}
            if not in_article or parts <= BESIDE | PLACES:
                found |= BESIDE & parts
    return found | {"hidden"} if HIDDEN.search(attributes) else found


def blocks(html: str) -> list[Block]:
    """A page's blocks."""
    found: list[Block] = []
    parts: list[tuple[str, bool, tuple[int, int, bool]]] = []
    stack: list[tuple[str, bool]] = []
    beside: list[tuple[int, int, bool]] = [(0, 0, False)]  # depth in the stack, number, whether a header
    opened: Counter[str] = Counter()
    skipped = links = articles = headlines = lists = numbers = 0

    def close_block() -> None:
        texts: dict[tuple[int, int, bool], list[tuple[str, bool]]] = {}
        for part, link, element in parts:
            texts.setdefault(element, []).append((part, link))
        for element, own in texts.items():
            text = " ".join(unescape("".join(p for p, _ in own)).split())
            if text:
                share = sum(len(p) for p, link in own if link) / sum(len(p) for p, _ in own)
                found.append(Block(text, share, articles > 0, element[1], headlines > 0, element[2], lists > 0))
        parts.clear()

    def count(name: str, skip: bool, by: int) -> None:
        nonlocal skipped, links, articles, headlines, lists
        opened[name] += by
        skipped += by * skip
        links += by * (name == "a")
        articles += by * (name in ("article", "main"))
        headlines += by * (name in ("h1", "h2"))
        lists += by * (name in LISTED)

    at, pattern = 0, TAG
    while at < len(html):
        tag = pattern.search(html, at)
        if tag and tag[2] and not tag[4]:
            # Its quotes are never closed, so quotes mean nothing from here on.  Without any end it is text.
            pattern = TAG_IGNORING_QUOTES
            tag = pattern.match(html, tag.start())
            tag = tag if tag[4] else None
        if not skipped:
            parts.append((html[at : tag.start() if tag else len(html)], links > 0, beside[-1]))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br" and not skipped:
            parts.append((" ", False, beside[-1]))
        names = set() if tag[1] or name in VOID or name in ("html", "head", "body", "article", "main") else _beside(name, tag[3], articles > 0)
        if articles:
            names.discard("header")
        if name in BLOCK or name in SKIPPED or name in ASIDE:
            close_block()
        if tag[1]:
            if opened[name]:
                while True:
                    last, skip = stack.pop()
                    count(last, skip, -1)
                    if last == name:
                        break
                while len(stack) < beside[-1][0]:
                    beside.pop()
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID:
            if name in ("p", "li", "a", "option", "td", "tr", "dd", "dt") and stack and stack[-1][0] == name:
                count(*stack.pop(), -1)
                while len(stack) < beside[-1][0]:
                    beside.pop()
            stack.append((name, name in SKIPPED))
            count(name, name in SKIPPED, 1)
            if names:
                numbers += 1
                beside.append((len(stack), numbers, names == {"header"}))
    close_block()
    return found


def _label(block: Block) -> bool | None:
    """Whether a block is content, on its own evidence; None if that does not say."""
    if block.links > LINK_SHARE:
        return None if block.inside and not block.listed else False
    words = WORD.findall(block.text.lower())
    if len(words) >= LONG_WORDS and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    return None


def _not_beside(page: list[Block], labels: list[bool | None]) -> list[int]:
    """The places of the blocks without those that names speak against.

    A name is not believed where its element holds the only article and no story is left without
    it.  Nor is it where the element has more running text than all that is left, if that is a
    story or an article's only running text, or if nothing else is left."""
    if not any(b.beside for b in page):
        return list(range(len(page)))
    words, articles, texts = Counter(), {b.beside for b in page if b.inside}, {b.beside for b in page if b.links <= LINK_SHARE}
    for b, label in zip(page, labels):
        words[b.beside] += len(b.text.split()) if label else 0
    left, free, has_article, has_text = {0}, words[0], 0 in articles, 0 in texts
    for n in sorted(words.keys() - left, key=lambda n: (n not in articles, -words[n], n)):
        alone = n in articles and not has_article
        most = words[n] > free and (words[n] >= STORY_WORDS or n in articles and not free or not has_text)
        if most or alone and free < STORY_WORDS:
            left.add(n)
            free += words[n]
            has_article, has_text = has_article or n in articles, has_text or n in texts
    titled = any(b.headline and b.beside in left for b in page)
    return [i for i, b in enumerate(page) if b.beside in left or b.headline and b.header and not titled]


def main_text(html: str) -> str:
    """The article of a page, a line for each block."""
    page = blocks(html)
    labels = [_label(b) for b in page]
    left = _not_beside(page, labels)
    page, labels = [page[i] for i in left], [labels[i] for i in left]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(page):
        while after < len(decided) and decided[after] < i:
            after += 1
        label = labels[i]
        if label is None:
            near = [j for j in (decided[after - 1] if after else None, decided[after] if after < len(decided) else None) if j is not None]
            least = min((abs(j - i) for j in near), default=0)
            # Equally near neighbours that disagree leave the block in; so does a page without decided blocks.
            label = any(labels[j] for j in near if abs(j - i) == least) if near else True
            label = label or block.inside and not any(labels[j] is False for j in near)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def with_main_text(pages: DataFrame, html_column: str = "html", keep_html: bool = True) -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    Null or empty html gives an empty text; a page without any tag is one block.  Other
    columns and repeated rows stay; an existing ``text`` is replaced."""
    return with_text_results(pages, html_column, "text string", lambda: lambda t: [pa.array([main_text(x) for x in t.to_pylist()], pa.string())], keep_html)

"""Main text of web pages by minimum cut.

A page becomes blocks of text in page order. A classifier gives each block a cost for being labelled content or
boilerplate; these are the capacities from the source and to the sink. Neighbouring blocks, and blocks that are
close in the document tree, are joined by edges that cost something if the two get different labels. The cheapest
labelling is the minimum cut, and the blocks on the source's side are the text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|[!?/][^>]*>)""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(id|class|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=\s|/|$))""", re.I)
_SPACE = re.compile(r"\s+")
#: Elements whose content is never text of the page; unclosed, the first ones take the rest of the page.
RAW = {"script", "style"}
SKIPPED = RAW | set("template noscript svg math iframe object canvas audio video select textarea button title".split())
#: Elements that don't begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of its own kind.
CLOSES_OWN = set("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = set("nav footer aside header menu dialog head".split())
CONTENT_TAGS = {"article", "main"}
#: Words in class, id or role that mark readers' comments.
COMMENT_WORDS = set("comment comments disqus replies reply respond shoutbox".split())
#: Words that mark other parts around an article.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert announcement banner breadcrumb breadcrumbs consent cookie cookies copyright dialog footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion recommended related search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
CONTENT_WORDS = set("article content entry main post story".split())
#: Words that go with a marking word in the id of a part of the layout. Ids made from a heading hold others: `search-methods`.
LAYOUT_WORDS = set("area bar block bottom box container form inner left links list outer panel posts right section thread title top wrap wrapper".split())
_COMPOUND = re.compile(
    f"(?:site|page|main|user|{'|'.join(sorted(LAYOUT_WORDS))})?({'|'.join(sorted(COMMENT_WORDS | BOILERPLATE_WORDS, key=len, reverse=True))})(?:{'|'.join(sorted(LAYOUT_WORDS))})?"
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: What the elements around a text say: it lies in an article, nothing, or in something that no article lies in.
ARTICLE, UNMARKED, OUTSIDE = 1, 0, -1
#: Cost of lying in an element that a word or a form marks as beside the article; no length of text outweighs it.
MARK = 4000
#: Elements deeper than this count as parts of the one at this depth.
DEEPEST = 100
_END_OF_TEXT = re.compile(r"<(?:!--|/?[a-zA-Z])")


@dataclass
class Block:
    """A run of text with what the classifier needs to know of its place."""

    text: str
    linked: int  # characters inside links
    heading: bool
    place: int
    marks: tuple[int, ...]  # numbers of the marked elements around it
    comments: bool  # among them readers' comments
    path: tuple[int, ...]


@dataclass
class _Open:
    tag: str
    number: int
    place: int = UNMARKED
    marks: tuple[int, ...] = ()
    comments: bool = False
    hidden: bool = False


class _Finder:
    """Places of strings in a page, asked for from ever later positions, so that each string is passed over once."""

    def __init__(self, page: str):
        self.page, self.found = page.lower(), {}

    def next(self, wanted: str, at: int) -> int:
        """Where the string stands next, or the end of the page."""
        if self.found.get(wanted, -1) < at:
            place = self.page.find(wanted, at)
            self.found[wanted] = len(self.page) if place < 0 else place
        return self.found[wanted]


@dataclass
class _Page:
    stack: list[_Open] = field(default_factory=list)
    deeper: int = 0  # open elements beyond the deepest that counts
    muted: bool = False  # up to the next block
    blocks: list[Block] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    linked: int = 0


@lru_cache(maxsize=4096)
def _parts(name: str) -> frozenset[str]:
    """The words of a class or id; one written together gives the marking word in it: `commentlist`."""
    found = re.split(r"[-_]+", name)
    return frozenset([*found, *(m[1] for word in found if (m := _COMPOUND.fullmatch(word)))])


def _opened(tag: str, attributes: str, number: int, around: _Open) -> _Open:
    """An element within another one, with what its tag and attributes say of its content."""
    whole, words, ids, hidden = set(), set(), [], around.hidden
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "id":
            ids += value.split()
        elif name in ("class", "role"):
            for word in value.split():
                if not word.startswith(("has-", "no-", "with-")):  # these describe a layout
                    whole.add(word)
                    words |= {word} | _parts(word)
        else:
            hidden |= name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and "display:none" in value.replace(" ", ""))
    for word in ids if tag not in HEADINGS else ():
        parts = _parts(word)
        whole.add(word)
        if not (tag == "section" or "section" in whole) or parts <= COMMENT_WORDS | BOILERPLATE_WORDS | CONTENT_WORDS | LAYOUT_WORDS:
            words |= parts
    made = _Open(tag, number, around.place, around.marks, around.comments, hidden)
    if tag in ("html", "body") or around.place == OUTSIDE:
        return made
    own_header = tag == "header" and around.place == ARTICLE  # it holds the title
    beside = words & BOILERPLATE_WORDS - ({"header"} if around.place == ARTICLE else set())
    if tag in BOILERPLATE_TAGS and not own_header:
        made.place = OUTSIDE
        return made
    about_comments = bool(words & COMMENT_WORDS) or around.comments and tag in CONTENT_TAGS  # each comment may be an article
    # `content sidebar-right` is content beside a sidebar
    is_content = around.place == UNMARKED and not around.comments and bool(whole & CONTENT_WORDS) and not whole & BOILERPLATE_WORDS
    if about_comments or tag == "form" or beside and not own_header and not is_content and tag not in CONTENT_TAGS:
        made.marks, made.comments = (*around.marks, number), around.comments or about_comments
        made.place = UNMARKED
    elif tag in CONTENT_TAGS or around.place == UNMARKED and words & CONTENT_WORDS and not around.marks:
        made.place = ARTICLE
    return made


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order; text in hidden elements, scripts and the like is left out."""
    p, at, number = _Page(), 0, 0
    top, places, last = _Open("", 0), _Finder(page), page.rfind(">") + 1

    def around() -> _Open:
        return p.stack[-1] if p.stack else top

    def end_block() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(p.text))).strip()
        if text:
            p.blocks.append(Block(text, p.linked, any(o.tag in HEADINGS for o in p.stack), around().place, around().marks, around().comments, tuple(o.number for o in p.stack if o.tag not in INLINE)))
        p.text, p.linked, p.muted = [], 0, False

    def add(text: str) -> None:
        if text and not p.muted and not (p.stack and p.stack[-1].hidden):
            p.text.append(text)
            if any(o.tag == "a" for o in reversed(p.stack[-4:])):
                p.linked += len(text.strip())

    def close(tag: str) -> None:
        if p.deeper:
            p.deeper -= 1
            return
        for k in range(len(p.stack) - 1, -1, -1):
            if p.stack[k].tag == tag:
                del p.stack[k:]
                return

    while m := _TAG.search(page, at, last):  # no tag ends beyond that
        add(page[at : m.start()])
        at = m.end() if not m[0].startswith("<!--") or m[0].endswith("-->") else len(page)
        closing, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            add(" ")
        if closing:
            close(tag)
            continue
        if tag in SKIPPED:
            end = places.next(f"</{tag}", at)
            if attributes.endswith("/"):
                continue
            if tag in RAW or end < places.next(f"<{tag}", at):
                at = places.next(">", end) + 1
            else:
                p.muted = True  # it is never closed
            continue
        if tag in VOID or attributes.endswith("/") and tag not in INLINE | {"p", "div"}:
            continue
        if tag in CLOSES_OWN:
            for k in range(len(p.stack) - 1, -1, -1):  # not beyond the list or table that holds it
                if p.stack[k].tag == tag or p.stack[k].tag not in INLINE | CLOSES_OWN:
                    if p.stack[k].tag == tag:
                        del p.stack[k:]
                    break
        number += 1
        if len(p.stack) < DEEPEST:
            p.stack.append(_opened(tag, attributes, number, around()))
        else:
            p.deeper += 1
    add(_END_OF_TEXT.split(page[at:], maxsplit=1)[0])
    end_block()
    _drop_marks_of_wrappers(p.blocks)
    return p.blocks


def _drop_marks_of_wrappers(found: list[Block]) -> None:
    """On a page without an unmarked article, a marked element with nearly all long text is no part beside it, but holds the page."""
    if any(b.place == ARTICLE and not b.marks for b in found):
        return
    held: dict[int, list[int]] = {0: []}  # words of the long texts in each marked element, and in all of the page
    articles: set[int] = set()
    for b in found:
        words = b.text.count(" ") + 1
        if not b.comments and (b.place == ARTICLE or b.place != OUTSIDE and words >= 12 and 2 * b.linked < len(b.text)):
            for mark in (0, *b.marks):
                held.setdefault(mark, []).append(words)
            articles |= {*b.marks} if b.place == ARTICLE else set()
    most = lambda words: 4 * sum(words) >= 3 * sum(held[0])
    wrappers = {mark for mark, words in held.items() if most(words) and (mark in articles or len(words) > 1 and sum(words) >= 60)}
    for b in found:
        b.marks = tuple(m for m in b.marks if m not in wrappers)


def content_score(block: Block) -> int:
    """Cost of labelling the block boilerplate less that of labelling it content, in hundredths."""
    words = block.text.count(" ") + 1
    score = -150 + 12 * min(words, 60) + 100 * block.text.endswith((".", "!", "?", "…", ":", "”", '"')) + 60 * block.heading
    score -= 500 * min(block.linked, len(block.text)) // len(block.text)
    return score + {ARTICLE: 1200, UNMARKED: 0, OUTSIDE: -2500}[block.place] - MARK * (bool(block.marks) or block.comments)


def neighbour_edges(found: list[Block]) -> list[tuple[int, int, int]]:
    """Edges (block, block, cost): each block to the next one, and to the next of the same parent element."""
    edges, latest = [], {}
    heads = lambda before, b: 2 if found[before].heading and not b.heading else 1  # a heading goes with what follows it
    for k, b in enumerate(found):
        if k:
            a, c = found[k - 1].path, b.path
            shared = next((i for i, (x, y) in enumerate(zip(a, c)) if x != y), min(len(a), len(c)))
            edges.append((k - 1, k, heads(k - 1, b) * 200 // (1 + len(a) + len(c) - 2 * shared)))
        parent = b.path[:-1]
        if parent in latest:
            edges.append((latest[parent], k, heads(latest[parent], b) * 80))
        latest[parent] = k
    return [e for e in edges if e[2]]


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The cheapest labelling: for each node whether it lies on the source's side.

    A positive score is the capacity from the source, a negative one that to the sink. Nodes whose own capacity
    outweighs all their edges are settled first, which moves those edges to their neighbours' scores; what is
    left is solved by augmenting along shortest paths.
    """
    score, near = list(scores), [{} for _ in scores]
    for a, b, cost in edges:
        near[a][b] = near[a].get(b, 0) + cost
        near[b][a] = near[b].get(a, 0) + cost
    side: list[bool | None] = [None] * len(score)
    waiting = deque(range(len(score)))
    while waiting:
        k = waiting.popleft()
        if side[k] is None and abs(score[k]) >= sum(near[k].values()):
            side[k] = score[k] > 0
            for n, cost in near[k].items():
                score[n] += cost if side[k] else -cost
                del near[n][k]
                waiting.append(n)
            near[k] = {}
    rest = [k for k, s in enumerate(side) if s is None]
    while rest:
        before: dict[int, int] = {k: -1 for k in rest if score[k] > 0}
        queue = deque(before)
        end = -1
        while queue and end < 0:
            k = queue.popleft()
            for n, room in near[k].items():
                if room > 0 and n not in before:
                    before[n] = k
                    if score[n] < 0:
                        end = n
                        break
                    queue.append(n)
        if end < 0:
            for k in rest:
                side[k] = k in before
            break
        path = [end]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        flow = min(-score[end], score[path[-1]], *(near[a][b] for b, a in zip(path, path[1:])))
        score[end] += flow
        score[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow
    return [bool(s) for s in side]


def text_of_page(page: str | None) -> str:
    """The page's main text, one block a line; empty for null, an empty page or one without an article."""
    found = blocks(page or "")
    kept = minimum_cut([content_score(b) for b in found], neighbour_edges(found))
    return "\n".join(b.text for b, k in zip(found, kept) if k)


def main_text(page: Column | str) -> Column:
    """The main text of an HTML column. White space in a block is one space; character references are decoded."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([text_of_page(p.as_py()) for p in pages], pa.string())

    return extract(page)

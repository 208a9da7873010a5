"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks at its block-level tags.  A small linear classifier
over tag names, class and id words, link share and length gives each block a
cost for either label.  These costs are the capacities to the two terminals of
a graph; blocks that follow each other, and blocks under the same parent,
are tied by further edges, so that a short paragraph goes with its neighbours.
The cheapest cut labels all blocks of the page at once.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page and is read as it stands up to their own end tag.
HIDDEN = ("script", "style", "noscript", "noframes", "title", "iframe", "textarea")
#: Elements whose content is no text of the page either, but which also end where an element around them ends.
UNSEEN = frozenset("template svg object canvas select button datalist annotation annotation-xml".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Evidence of an enclosing element for content (positive) or boilerplate (negative).
TAG_WEIGHT = {"article": 3.0, "main": 2.5, "nav": -9.0, "footer": -9.0, "header": -4.0, "aside": -9.0, "form": -9.0,
              "menu": -9.0, "dialog": -9.0}
#: Parts of class words that name boilerplate whatever else the word says.
BOILERPLATE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent gdpr disqus sidebar "
                        "navbar breadcrumb breadcrumbs footer masthead newsletter popup modal toolbar pagination pager".split())
#: Parts that name it only if the rest of the word is about layout, as in social-links but not in social-policy.
PERHAPS_BOILERPLATE = frozenset("banner promo promotion notice comment comments replies side menu nav navigation header related "
                                "recommended share sharing social subscribe signup login copyright legal".split())
NEUTRAL = frozenset("area bar block body bottom box buttons col column container content fixed group icons inner item items left "
                    "links list main mobile outer panel post posts right row section site sticky text top widget wrap wrapper".split())
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|text|body|prose)(?=$|[\s_-])", re.I)
#: Class words that say what a layout has room for, not what the element is.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:with|without|has|no)[_-]\S+", re.I)
#: Boilerplate whose parts are often articles of their own; other wrappers say nothing about an article inside them.
OTHER_TEXTS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments replies "
                        "disqus related recommended".split())
NAMED_BOILERPLATE, NAMED_CONTENT = -9.0, 2.0
BIAS, PER_WORD, MOST_WORDS, LINKED, ITEM = -0.5, 0.1, 20, -4.0, -0.5
#: Links inside an article element are often its sources.
LINKED_IN_ARTICLE = -1.5
#: Capacities between blocks that follow each other and between blocks of one parent.
ADJACENT, SIBLING = 0.6, 0.6

#: Rest of a tag: a quote opens a value only after an equals sign, as in browsers.
_REST = r"(?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^>=])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>|<(?P<hidden>" + "|".join(HIDDEN) + r")(?=[\s/>])" + _REST + r">.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>" + _REST + r")>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def boilerplate_parts(names: str) -> set[str]:
    """Parts of class words, ids and roles that name boilerplate."""
    found = set()
    for word in names.lower().split():
        parts = set(filter(None, re.split(r"[_\d-]+", word)))
        found |= parts & BOILERPLATE
        if parts <= BOILERPLATE | PERHAPS_BOILERPLATE | NEUTRAL:
            found |= parts & PERHAPS_BOILERPLATE
    return found


@dataclass
class Block:
    parent: int
    evidence: float
    item: bool
    in_article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def blocks_of(page: str) -> list[tuple[str, int, float]]:
    """(text, number of the parent element, classifier's score) of each block with text, in page order."""
    open_: list[tuple[str, int, float, float]] = []  # name, number, evidence so far, part of it that an article inside cancels
    blocks: list[Block] = []
    current, links, count, at = None, 0, 0, 0
    unseen = None  # place in open_ of the outermost unseen element

    def add(piece: str) -> None:
        nonlocal current
        if not piece or unseen is not None:
            return
        if current is None:
            if not piece.strip():
                return
            holder = next((e for e in reversed(open_) if e[0] not in ("p", "li", "td", "th", "tr", "dt", "dd")), ("", 0, 0.0, 0.0))
            current = Block(holder[1], open_[-1][2] if open_ else 0.0, any(e[0] == "li" for e in open_[-2:]),
                            any(e[0] == "article" for e in open_))
            blocks.append(current)
        current.parts.append(piece)
        current.linked += len(piece) if links else 0

    for mark in _MARKUP.finditer(page):
        add(page[at : mark.start()])
        at = mark.end()
        if mark["hidden"]:
            continue
        name = (mark["name"] or "").lower()
        if not name:
            continue
        if unseen is not None or name in UNSEEN:
            if mark["end"]:
                k = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), len(open_))
                if k < (unseen or 0):  # the end of an element around it
                    current, links = None, 0
                del open_[k:]
                unseen = None if unseen is None or k <= unseen else unseen
            elif name not in VOID and name not in INLINE and not mark["rest"].endswith("/"):
                unseen = len(open_) if unseen is None else unseen
                open_.append((name, 0, 0.0, 0.0))
            continue
        if name == "a":
            links = 0 if mark["end"] else 1
        if name in INLINE:
            continue
        if name == "br":
            add(" ")
            continue
        current, links = None, 0
        if name in VOID:
            continue
        if mark["end"]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
            continue
        if name in ("p", "li") and open_ and open_[-1][0] in ("p", name):  # these end without an end tag
            open_.pop()
        count += 1
        evidence, wrappers = open_[-1][2:] if open_ else (0.0, 0.0)
        if name == "main":
            evidence, wrappers = max(evidence, 0.0), 0.0
        elif name == "article":
            evidence, wrappers = evidence - wrappers, 0.0
        evidence += TAG_WEIGHT.get(name, 0.0)
        if name == "form":  # some sites put the whole page into one
            wrappers += TAG_WEIGHT[name]
        if mark["rest"] and name not in ("html", "head", "body"):
            names = " ".join("".join(x) for x in _NAMES.findall(mark["rest"]))
            if names:
                kinds = boilerplate_parts(LAYOUT.sub("", names))
                penalty = NAMED_BOILERPLATE * bool(kinds)
                evidence += penalty + NAMED_CONTENT * bool(CONTENT.search(names))
                wrappers += 0.0 if kinds & OTHER_TEXTS else penalty
        open_.append((name, count, evidence, wrappers))
    add(page[at:])

    out = []
    for block in blocks:
        text = block.text()
        if text:
            score = (BIAS + block.evidence + PER_WORD * min(text.count(" ") + 1, MOST_WORDS) + ITEM * block.item
                     + (LINKED_IN_ARTICLE if block.in_article else LINKED) * min(1.0, block.linked / len(text)))
            out.append((text, block.parent, score))
    return out


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels that minimise the scores given up plus the capacity of edges between unlike labels.

    A node is true at no cost if its score is positive.  Where a node's score
    outweighs all of its edges, its label is settled and its edges become
    costs of its neighbours; augmenting paths decide what is left.
    """
    n = len(scores)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), capacity in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + capacity
    score, label = list(scores), [None] * n
    queue = deque(range(n))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(score[a]) >= sum(near[a].values()):
            label[a] = score[a] > 0
            for b, capacity in near[a].items():
                score[b] += capacity if label[a] else -capacity
                del near[b][a]
                queue.append(b)
            near[a] = {}
    if None not in label:
        return label
    # Each node with a positive score sends it along paths with room left to nodes with negative ones.  What can be
    # reached from a node that cannot get rid of all of it is on the source's side, and no later path leads out of there.
    for start in range(n):
        while label[start] is None and score[start] > 1e-9:
            before, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in near[a].items():
                    if capacity > 1e-9 and b not in before and label[b] is None:
                        before[b] = a
                        if score[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in before:
                    label[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((before[b], b))
                b = before[b]
            flow = min(score[start], -score[end], *(near[a][b] for a, b in path))
            score[start] -= flow
            score[end] += flow
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by spaces; empty if there are none."""
    blocks = blocks_of(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, parent, _) in enumerate(blocks):
        if i:
            edges[i - 1, i] = ADJACENT
        if parent in last:
            edges[last[parent], i] = edges.get((last[parent], i), 0.0) + SIBLING
        last[parent] = i
    scores = [score for *_, score in blocks]
    keep = minimum_cut(scores, edges)
    if not any(keep):  # a page of a few words, which speak for nothing
        keep = minimum_cut([score - BIAS for score in scores], edges)
    return " ".join(text for (text, *_), kept in zip(blocks, keep) if kept)


def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(main_text)


def with_main_text(pages: DataFrame, page: str = "html", into: str = "main_text") -> DataFrame:
    """Add the main text of each page: its article without menus, notices, adverts, forms and comments.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.  A null page
    counts as empty and gives an empty text.
    """
    return pages.withColumn(into, F.pandas_udf(_main_texts, "string")(page))

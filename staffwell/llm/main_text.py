"""The main text of web pages by a minimum cut.

Each page is read into blocks of text. A logistic classifier says how likely a block belongs to the article, and its score
becomes the block's capacity to the source or the sink. Blocks that follow each other and blocks under the same element are
tied by edges, so that a short line inside an article stays with it. The minimum cut then parts article and rest.

What a block's text tells is learned from pages that mark their parts with elements such as ``article`` and ``nav``. What
the names of elements and of their classes tell is stated below and outweighs the text.
"""

import re
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell.llm.minimum_cut import minimum_cut

#: Elements that hold no text of the page.
UNSEEN = frozenset("script style title template noscript svg math iframe object canvas audio video select textarea button datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em embed font i img input ins kbd label mark q ruby rb rp rt s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
#: Elements that hold no article, whatever is in them, and elements that hold one.
APART = frozenset("nav aside footer menu dialog".split())
ARTICLE = frozenset("article main".split())
#: Words in the class, id or role of an element that tell the article from the rest.
ARTICLE_WORDS = frozenset("article content main post entry story body text".split())
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookiebar cookies consent dialog"
    " disclaimer discussion disqus footer form gdpr menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion"
    " related replies respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar".split()
)
#: With one of these words, a class such as ``has-sidebar`` names a part that the element holds.
_HOLDING = frozenset("has with no without".split())
#: An element of one of these names ends an open one of the same group.
_GROUPS = {name: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}) for name in group}
_HOLDERS = frozenset("ul ol dl table tbody thead tfoot".split())

_TOKEN = re.compile(
    r"""<!--(?:.*?--!?>|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^'"<>]++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"""[.!?…。]["'”’»)]*\Z""")

#: What the names of elements weigh, the most that the text does, and what it costs to part neighbours and siblings.
NAMES, TEXT, NEIGHBOURS, SIBLINGS = 8.0, 3.0, 0.5, 1.0
#: Weights for a constant, the words (as logarithm), the share of linked characters, the end of a sentence and a heading.
UNTRAINED = np.array([-1.0, 0.8, -4.0, 1.0, 1.0])


class Block(NamedTuple):
    """``named``: from -1 to 1, what elements around the text say; ``marked``: the same from elements that HTML has for it."""

    text: str
    parent: int
    named: float
    marked: int
    features: tuple[float, ...]


class _Element(NamedTuple):
    """``holder``: where in the stack the innermost element is that makes up a block; ``apart``: whether all in it is."""

    name: str
    number: int
    holder: int
    named: float = 0.0
    marked: int = 0
    apart: bool = False


def _said(name: str, attributes: str, above: _Element) -> tuple[float, int, bool]:
    """``named``, ``marked`` and ``apart`` of an element in ``above``."""
    if above.apart or name in APART:
        return -1.0, -1, True
    words = {word.lower() for value in _NAMES.findall(attributes) for word in _WORD.findall(value)} if attributes and name not in ("html", "body") else set()
    apart = bool(words & APART_WORDS) and not words & _HOLDING
    if name in ARTICLE:
        return (-1.0, 0, True) if apart else (1.0, 1, False)
    if name in ("form", "fieldset"):
        return -1.0, -1, False
    if apart:
        return -1.0, 0, True
    if name == "header" or "header" in words:
        return (above.named, above.marked, False) if above.named > 0 or words & ARTICLE_WORDS else (-1.0, -1, False)
    return (max(above.named, 0.5) if words & ARTICLE_WORDS else above.named), above.marked, False


def page_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The visible texts between the borders of a page's elements, in page order, and the parent of each element."""
    stack, parents, names = [_Element("", 0, 0)], [0], {}
    found, parts, linked, links, position = [], [], 0, 0, 0
    end = html.rfind(">") + 1

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            holder = stack[stack[-1].holder]
            heading = len(holder.name) == 2 and holder.name[0] == "h" and holder.name[1].isdigit()
            features = 1.0, float(np.log1p(text.count(" "))), min(linked / len(text), 1.0), float(bool(_SENTENCE.search(text))), float(heading)
            found.append(Block(text, holder.number, holder.named, holder.marked, features))
        parts.clear()
        linked = 0

    def close(group: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost element of a group with all in it, unless one of ``until`` lies between."""
        nonlocal links
        index = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name in group or stack[k].name in until), 0)
        if index and stack[index].name in group:
            for element in stack[index:]:
                names[element.name] -= 1
                links -= element.name == "a"
            del stack[index:]

    while position < end:
        token = _TOKEN.search(html, position, end)
        stop = token.start() if token else end
        if stop > position:
            parts.append(html[position:stop])
            linked += (stop - position) * (links > 0)
        if not token:
            break
        position = token.end()
        name, closing, attributes = (token[2] or token[5] or "").lower(), token[1] or token[4], token[3] or token[6] or ""
        if name in UNSEEN:
            if not closing:
                after = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, position, end)
                position = after.end() if after else len(html)
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            if closing:
                if names.get(name) and any(x.name == name for x in stack[stack[-1].holder + 1 :]):
                    close({name})
            elif name not in VOID:
                stack.append(stack[-1]._replace(name=name))
                names[name] = names.get(name, 0) + 1
                links += name == "a"
        elif name:
            finish()
            if closing:
                if names.get(name):
                    close({name})
            elif name not in VOID:
                if stack[stack[-1].holder].name == "p":
                    close({"p"})
                if any(map(names.get, _GROUPS.get(name, ()))):
                    close(_GROUPS[name], _HOLDERS)
                parents.append(stack[-1].number)
                stack.append(_Element(name, len(parents) - 1, len(stack), *_said(name, attributes, stack[-1])))
                names[name] = names.get(name, 0) + 1
    parts.append(html[max(position, end) :].split("<!--")[0])
    finish()
    return found, parents


def _ties(blocks: list[Block], parents: list[int]) -> tuple[int, list[tuple[int, int, float]]]:
    """Edges between blocks that follow each other, and from blocks up the page's tree, where elements are nodes too."""
    children: dict[int, int] = {}
    for block in blocks:
        element = block.parent
        children[element] = children.get(element, 0) + 1
        while element and children[element] == 1:
            element = parents[element]
            children[element] = children.get(element, 0) + 1
    nodes: dict[int, int] = {}
    ties = [(k, k + 1, NEIGHBOURS) for k in range(len(blocks) - 1)]
    for k, block in enumerate(blocks):
        below, element = k, block.parent
        while True:
            while element and children[element] == 1:
                element = parents[element]
            known = element in nodes
            node = nodes.setdefault(element, len(blocks) + len(nodes))
            ties.append((below, node, SIBLINGS))
            if known or not element:
                break
            below, element = node, parents[element]
    return len(blocks) + len(nodes), ties


def article(html: str, weights: np.ndarray) -> str:
    """The blocks on the article's side of the cut, one in each line."""
    blocks, parents = page_blocks(html)
    if not blocks:
        return ""
    told = np.clip(np.array([x.features for x in blocks]) @ weights, -TEXT, TEXT) + NAMES * np.array([x.named for x in blocks])
    nodes, ties = _ties(blocks, parents)
    chosen = minimum_cut(told.tolist() + [0.0] * (nodes - len(blocks)), ties)
    return "\n".join(block.text for block, keep in zip(blocks, chosen) if keep)


def _train(pages: list[str], steps: int = 30, trust: float = 200.0) -> np.ndarray:
    """Logistic regression by Newton's method; ``trust`` is how many blocks' worth the untrained weights count for."""
    marked = [x for page in pages for x in page_blocks(page)[0] if x.marked]
    weights = UNTRAINED.copy()
    if marked:
        features, labels = np.array([x.features for x in marked]), np.array([x.marked > 0 for x in marked], float)
        for _ in range(steps):
            chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            slope = features.T @ (chance - labels) + trust * (weights - UNTRAINED)
            weights = weights - np.linalg.solve((features.T * (chance * (1 - chance))) @ features + trust * np.eye(len(weights)), slope)
    return weights


def fit(pages: DataFrame, rows: int = 500) -> np.ndarray:
    """Learn what the text of a block tells from the marked parts of about ``rows`` pages, the same ones in every run.

    Without marked pages, the weights are those stated in this module.
    """
    key = F.xxhash64("url", "page_id")
    chosen = pages.select(key.alias("chosen")).distinct().orderBy("chosen").limit(rows)
    sample = pages.where("html is not null").join(F.broadcast(chosen), key == F.col("chosen"), "left_semi").select("html")

    def run(table: pa.Table) -> pa.Table:
        return pa.table({"weights": [_train(sorted(table["html"].to_pylist())).tolist()]})

    found = sample.groupBy(F.lit(0).alias("all")).applyInArrow(run, "weights array<double>").first()
    return np.array(found["weights"]) if found else UNTRAINED


def main_text(html: Column, weights: np.ndarray) -> Column:
    """The article of each page without menus, notices, adverts, forms, comments and markup. Null and empty pages have none.

    Character references are decoded and white space within a block becomes one space.
    """

    @F.arrow_udf("string")
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([article(page.as_py() or "", weights) for page in pages], pa.string())

    return read(html)

"""The article of a web page, found by scoring the containers of its paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

#: Elements whose content is not markup, and those that never hold an article's text.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_SKIPPED = _RAW | {"nav", "aside", "footer", "head", "button", "select", "svg", "dialog", "menu", "object", "audio", "video", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _SKIPPED
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that close an open element of the listed kinds, as browsers do.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in a class, id or role that mark page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsby\w*|adsense|ad(?:box|slot|unit)s?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|popup|promo\w*|"
    r"recommend\w*|related|replies|search|share|sharing|sidebar|signup|site-header|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

#: Parts of an id that say no more than that it names a piece of the page.
_PIECE = re.compile(r"area|bar|block|box|button|container|content|form|inner|item|left|link|list|main|outer|panel|post|right|section|site|thread|top|wrap(?:per)?|\d*", re.I)

#: Text with a larger share of its letters in links is taken for navigation.
LINKED_SHARE = 0.2
#: A form with a larger share of the page's letters is wrapped around the page's content.
FORM_SHARE = 0.8


@dataclass(eq=False)
class _Node:
    tag: str
    parent: _Node | None = None
    skipped: bool = False
    doubtful: bool = False
    score: float = 0.0
    linked: int = 0
    letters: int = 0


@dataclass
class _Block:
    owner: _Node
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _names_furniture_only(name: str) -> bool:
    return all(_FURNITURE.search(part) or _PIECE.fullmatch(part.removesuffix("s")) for part in re.split(r"[\s_-]+", name))


def _is_furniture(tag: str, attributes: str, inside_article: bool) -> bool | None:
    """Whether an element is page furniture; None where the share of links in it has to tell.

    Within an article an id is often the anchor of a section (``related-work``).
    """
    if tag in _SKIPPED or (tag == "header" and not inside_article):
        return True
    if not attributes.strip() or tag in ("html", "body", "article", "main"):
        return False
    doubtful = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if _FURNITURE.search(value):
            if name != "id" or not inside_article or (tag not in _HEADINGS and _names_furniture_only(value)):
                return True
            doubtful = tag not in _HEADINGS
    return None if doubtful else False


def _blocks(html: str) -> tuple[list[_Node], list[_Block]]:
    """The page's elements, each after its parent, and its text blocks in order, each with the element that holds it."""
    node = root = _Node("root")
    nodes, opened = [root], Counter(["root"])
    blocks = [_Block(root)]
    at, links, articles = 0, 0, 0

    def text(part: str) -> None:
        if part and not node.skipped:
            part = unescape(part)
            blocks[-1].parts.append(part)
            if links:
                blocks[-1].linked += len(part.strip())

    def close(until: _Node) -> None:
        nonlocal node, articles
        while node is not until:
            articles -= node.tag in ("article", "main")
            opened[node.tag] -= 1
            node = node.parent

    def enter(tag: str, furniture: bool | None) -> None:
        nonlocal node
        node = _Node(tag, node, node.skipped or furniture is True, furniture is None)
        nodes.append(node)
        opened[tag] += 1

    def open_element(tag: str) -> _Node | None:
        above = node if opened[tag] else None
        while above and above.tag != tag:
            above = above.parent
        return above

    while token := _TOKEN.search(html, at):
        text(html[at:token.start()])
        at = token.end()
        ending, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not tag:
            continue
        empty = attributes.endswith("/")
        if tag in _RAW and not ending:
            if not (empty and open_element("svg")):
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            blocks.append(_Block(node))
            continue
        if tag == "a":
            links = 0 if ending else 1
        if tag == "br":
            text(" ")
        if tag in _VOID or tag not in _BLOCKS:
            if tag == "hr":
                blocks.append(_Block(node))
            elif tag in _VOID:
                continue
            elif ending:
                if node.skipped and (above := open_element(tag)) and above.skipped:
                    close(above.parent)
                    if not node.skipped:
                        blocks.append(_Block(node))
            elif not empty and (node.skipped or _is_furniture(tag, attributes, articles > 0) is True):
                enter(tag, True)
            continue
        links = 0
        if ending:
            if above := open_element(tag):
                close(above.parent)
            blocks.append(_Block(node))
            continue
        while True:
            above = node
            while above is not root and above.tag not in _BLOCKS:
                above = above.parent
            if above.tag != "p" and above.tag not in _CLOSES.get(tag, ()):
                break
            close(above.parent)
        furniture = _is_furniture(tag, attributes, articles > 0)
        if furniture and empty:
            continue
        enter(tag, furniture)
        articles += tag in ("article", "main")
        blocks.append(_Block(node))
    text(html[at:])
    return nodes, blocks


def _measure(nodes: list[_Node], found: list[tuple[_Block, str]]) -> None:
    """Sets how many letters each element holds, and how many of them in links."""
    for node in nodes:
        node.letters = node.linked = 0
    for block, words in found:
        block.owner.letters += len(words)
        block.owner.linked += min(block.linked, len(words))
    for node in reversed(nodes):
        if node.parent:
            node.parent.letters += node.letters
            node.parent.linked += node.linked


def _drop_linked_parts_and_forms(nodes: list[_Node], found: list[tuple[_Block, str]]) -> list[tuple[_Block, str]]:
    """Leaves out doubtful elements full of links, and forms, except one wrapped around most of a page's paragraphs."""
    if not any(node.doubtful or node.tag == "form" for node in nodes):
        return found
    holders = {id(node.parent) for node in nodes if node.tag in ("article", "main", "p", *_HEADINGS)}
    for node in reversed(nodes):
        if id(node) in holders:
            holders.add(id(node.parent))
    for node in nodes:
        if node.parent:
            wrapper = id(node) in holders and node.letters > FORM_SHARE * nodes[0].letters
            node.skipped = node.parent.skipped or node.skipped or (node.tag == "form" and not wrapper) or (
                node.doubtful and node.linked > LINKED_SHARE * node.letters)
    left = [(block, words) for block, words in found if not block.owner.skipped]
    _measure(nodes, left)
    return left


def _whole_article(best: _Node) -> _Node:
    """The article or main element around a container, or else its highest ancestor whose other text is hardly linked."""
    node: _Node | None = best
    while node:
        if node.tag in ("article", "main"):
            return node
        node = node.parent
    whole, above = best, best.parent
    while above and above.tag not in ("body", "html", "root"):
        if above.linked - best.linked <= LINKED_SHARE * (above.letters - best.letters):
            whole = above
        above = above.parent
    return whole


def main_text(html: str | None) -> str:
    """The text of a page's article, its blocks joined by an empty line.

    Each paragraph passes points for its length and commas to the elements around it,
    half as many at each step up; an element's points are discounted by the share of its
    text that stands in links. The article around the best element is kept whole, together
    with siblings that score at least a fifth as much, and sibling paragraphs and headings.
    Menus, forms, notices and the like are left out before, by element and by the words in
    their class, id or role. The time taken grows with the page's length, however deep its
    elements are nested.
    """
    nodes, blocks = _blocks(html or "")
    found = []
    for block in blocks:
        if words := " ".join("".join(block.parts).split()):
            found.append((block, words))
    _measure(nodes, found)
    found = _drop_linked_parts_and_forms(nodes, found)
    scored: dict[int, _Node] = {}
    for block, words in found:
        node = block.owner.parent if block.owner.tag == "p" and block.owner.parent else block.owner
        node.score += 1 + words.count(",") + min(len(words) / 100, 3)
        while node and id(node) not in scored:
            scored[id(node)] = node
            node = node.parent
    if not scored:
        return ""
    for node in reversed(nodes):
        if node.parent:
            node.parent.score += node.score / 2

    def worth(node: _Node, bonus: int = 0) -> float:
        named = bonus if node.tag in ("article", "main") else 0
        return (node.score + named) * (1 - node.linked / max(node.letters, 1))

    best = max(scored.values(), key=lambda node: worth(node, 25))
    least = worth(best) / 5
    best = _whole_article(best)
    kept = {id(best)} | {id(n) for n in scored.values() if n.parent is best.parent and n.parent and worth(n) >= least}
    kept |= {id(n) for n in (block.owner for block, _ in found) if n.parent is best.parent and n.parent
             and (n.tag == "p" or n.tag in _HEADINGS) and n.linked <= LINKED_SHARE * n.letters}
    for node in nodes:
        if node.parent and id(node.parent) in kept:
            kept.add(id(node))
    return "\n\n".join(words for block, words in found if id(block.owner) in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null, empty or textless page has an empty text; ``n_chars`` counts code points.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def run_extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    return extract_main_text(read_table(spark, root, "pages"))

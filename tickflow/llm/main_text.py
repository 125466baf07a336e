"""Main text of web pages by composite text density.

Every element gets the number of characters per tag beneath it, adjusted for the
share of link text.  The block whose child blocks' densities sum to the most is
the core of the article, and the lowest density on the path from it to the
body is the threshold that the other parts of the article must reach.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import table_path

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}

#: Elements that never hold article text.
BESIDE = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "input", "menu", "nav", "noscript", "object",
    "option", "script", "select", "style", "svg", "template", "textarea", "title",
}

#: Words in a class, id or role that mark menus, notices, adverts, sidebars and reader comments.
_BESIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|navbar|nav|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget|complementary|contentinfo|search)(?=$|[\s_-])",
    re.I,
)

#: Names of reader comments, which can hold more text than the article.
_COMMENTS_NAME = re.compile(r"(?:^|\s)(?:comments?|disqus\w*|replies|comments?[_-](?:area|body|list|section|thread|wrapper))(?=$|\s)", re.I)

#: A word that page builders also put into the names of the article's own blocks.
_BUILDER_NAME = re.compile("widget", re.I)

#: What an opening tag closes if it is still open: paragraphs end at blocks, items at the next item.
_SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_CONTAINERS = {"article", "body", "div", "section", "main", "ul", "ol", "dl", "table", "td", "th", "blockquote", "nav", "footer", "header", "aside", "form"}


class Element:
    """A page element with the counts of its whole subtree."""

    __slots__ = ("tag", "parent", "parts", "beside", "names", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Element | None, beside: bool, names: str = ""):
        self.tag, self.parent, self.beside, self.names = tag, parent, beside, names
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


class _Tree(HTMLParser):
    """Builds the element tree of a page; unclosed and crossed tags end where their container ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and self.at.tag in ("html", "body"):
            return
        if tag not in INLINE:
            ends = _SIBLINGS.get(tag, set()) | {"p"}
            node = self.at
            while node.parent is not None and (node.tag in INLINE or node.tag in ends):
                if node.tag in ends:
                    self.at = node.parent
                node = node.parent
        names = " ".join(value for key, value in attrs if value and key in ("class", "id", "role"))
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
        header = tag == "header" and not self._within({"article", "main"})
        side_name = names if names and tag not in ("article", "main") and _BESIDE_NAME.search(names) else ""
        node = Element(tag, self.at, self.at.beside or tag in BESIDE or header or hidden, side_name)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def handle_endtag(self, tag):
        node = self.at
        while node.parent is not None and node.tag != tag:
            if node.tag in _CONTAINERS and tag not in _CONTAINERS:
                return
            node = node.parent
        if node.parent is not None:
            self.at = node.parent

    def handle_data(self, data):
        if not self.at.beside:
            self.at.parts.append(data)

    def _within(self, tags) -> bool:
        node = self.at
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None


def _in_order(root: Element) -> list[Element]:
    """All elements, parents before children."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo.extend(x for x in reversed(node.parts) if isinstance(x, Element) and not x.beside)
    return found


def _measure(nodes: list[Element]) -> None:
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = 0.0
        for x in node.parts:
            if isinstance(x, str):
                node.chars += len("".join(x.split()))
            elif not x.beside:
                node.chars += x.chars
                node.tags += x.tags + 1
                node.link_chars += x.chars if x.tag == "a" else x.link_chars
                node.link_tags += x.link_tags + (x.tag == "a")
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        chars, links = node.chars, node.link_chars
        if chars:
            base = math.log(chars / max(chars - links, 1) * links + body_links * chars + math.e)
            adjusted = chars / max(links, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = chars / max(node.tags, 1) * max(math.log(adjusted) / math.log(base + 1), 0.0)
        node.sum = sum(x.density for x in node.parts if isinstance(x, Element) and x.tag not in INLINE and not x.beside) or node.density


def _measured(root: Element) -> list[Element]:
    nodes = _in_order(root)
    _measure(nodes)
    return nodes


def _without_side_parts(root: Element) -> list[Element]:
    """The page's elements, without those that are side parts by their name and by what they hold.

    A name alone is not enough, for wrappers of the article may be called `has-sidebar`.  What surrounds the longest
    marked article stays.  In it, or on a page without one, an element with half of the text and few links stays, and so
    does a page builder's block that is as dense as its surroundings and holds a tenth of their text.
    """
    nodes = _measured(root)
    for node in nodes:
        node.beside = bool(node.names and _COMMENTS_NAME.search(node.names))
    nodes = _measured(root)
    article = max((n for n in nodes if n.tag in ("article", "main")), key=lambda n: n.chars, default=root)
    around, node = {id(article)}, article
    while node.parent is not None:
        node = node.parent
        around.add(id(node))
    within = {id(n) for n in _in_order(article)}
    for node in nodes:
        if node.names and id(node) not in around:
            wrapper = 2 * node.chars >= article.chars and 3 * node.link_chars <= node.chars and node.tags > 0
            named_by_builder = not _BESIDE_NAME.search(_BUILDER_NAME.sub("", node.names))
            own_block = named_by_builder and 10 * node.chars >= article.chars and node.density >= article.density
            node.beside = id(node) not in within or not (wrapper or own_block)
    return _measured(root)


def _content(nodes: list[Element]) -> set[int]:
    """Elements whose subtrees are the article; lists of links among them are marked as side parts.

    That is the block whose child densities sum to the most, and what stands beside its path to the body and is as dense as
    the path, headings included.  On a page that marks its article up, the path ends there, and parts without links need no density.
    """
    core = max((n for n in nodes if n.tag not in INLINE), key=lambda n: n.sum)
    path = [core]
    while path[-1].parent is not None and path[-1].tag not in ("article", "main"):
        path.append(path[-1].parent)
    marked = path[-1].tag in ("article", "main")
    threshold = min(n.density for n in path)
    chosen = [core]
    for node, parent in zip(path, path[1:], strict=False):
        for x in parent.parts:
            if isinstance(x, Element) and x is not node and not x.beside:
                if x.density >= threshold or re.fullmatch("h[1-6]", x.tag) or marked and not x.link_chars:
                    chosen.append(x)
    for top in chosen:
        for x in _in_order(top):
            if x.tag not in INLINE and x is not core and x.link_tags > 1 and 3 * x.link_chars > 2 * x.chars and x.density < threshold:
                x.beside = True
    return {id(x) for x in chosen}


def _blocks(root: Element, chosen: set[int]) -> list[str]:
    """Texts of the blocks under the chosen elements, in page order."""
    blocks, text = [], []

    def end():
        if line := " ".join("".join(text).split()):
            blocks.append(line)
        text.clear()

    todo: list[tuple[Element | str | None, bool]] = [(root, False)]
    while todo:
        x, inside = todo.pop()
        if x is None:
            end()
        elif isinstance(x, str):
            if inside:
                text.append(x)
        elif not x.beside:
            inside = inside or id(x) in chosen
            if x.tag == "br":
                text.append("\n")
            elif x.tag not in INLINE:
                end()
                todo.append((None, inside))
            todo.extend((y, inside) for y in reversed(x.parts))
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left
    out.  Null, empty and text-free pages give an empty text; broken markup is read as far as it goes.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return "\n".join(_blocks(tree.root, _content(_without_side_parts(tree.root))))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its length in characters."""

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                rows = batch.slice(lo, 256)
                texts = pa.array([main_text(html) for html in rows.column("html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), texts], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(spark.read.parquet(table_path(base_dir, "pages")))

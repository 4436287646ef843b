"""Extract the main text of web pages by composite text density.

Every block element gets a density: its characters per tag, lowered by the share
of them that stands in links.  The element whose child blocks have the largest
sum of densities holds the article.  The lowest density on the way from it up to
the body is the threshold that blocks beside that way must reach to be kept too.
Text that stands bare between the blocks of an element counts as a block itself.
Elements that name themselves as something else (menus, forms, adverts, comments)
are left out before.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Comments, tags and declarations.  Quotes count only after an equals sign, and what isn't closed runs to the
#: end, so the page is read once however broken it is.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
LEFT_OUT = {"head", "nav", "menu", "footer", "aside", "form", "button", "select", "dialog", "svg", "math", "object", "canvas", "audio", "video"} | RAW
#: Names of parts that aren't the article, as a class, id or role says them alone or together ("cookie-notice").
OTHER_PARTS = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "search",
    "header", "masthead", "footer", "sidebar", "aside", "complementary", "contentinfo", "widget", "related", "recommended",
    "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login",
    "share", "sharing", "social", "comment", "comments", "respond", "replies", "disqus", "hidden",
}
#: Words that say nothing about what a part holds, and endings that name reader comments whatever stands before.
NEUTRAL = {"site", "page", "main", "top", "bottom", "left", "right", "global", "wrapper", "container", "box", "block", "list", "area", "section", "bar"}
COMMENTS = {"comments", "disqus", "replies"}
#: Elements left out for their names that may be taken back one by one, if each holds most of a page's text.
TAKEN_BACK = 4
#: A start tag closes open elements of these kinds, up to the nearest container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Name of a run of text that stands directly in an element.
BARE = "#text"


class Node:
    __slots__ = ("chars", "children", "link_chars", "links", "name", "parent", "tags", "texts")

    def __init__(self, name: str, parent: Node | None):
        self.name, self.parent = name, parent
        self.children: list[Node] = []
        self.texts: list[tuple[int, str]] = []
        self.chars = self.link_chars = self.links = self.tags = 0

    def take(self, run: Node) -> None:
        """Count bare text as the element's own."""
        self.texts += run.texts
        self.chars += run.chars
        self.link_chars += run.link_chars
        self.links += run.links
        self.tags += run.tags

    def density(self) -> float:
        """Characters outside links per tag, with each link counting as a further tag."""
        return (self.chars - self.link_chars) / (1 + self.tags + self.links)


def _names_other_part(attributes: str) -> bool:
    """A class, id or role says that the element isn't the article."""
    for m in NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            if words and (words[-1] in COMMENTS and words[0] not in ("has", "no", "with") or not OTHER_PARTS.isdisjoint(words) and OTHER_PARTS.union(NEUTRAL).issuperset(words)):
                return True
    return False


def parse(page: str) -> Node:
    """The block elements of a page, with its text in numbered blocks.

    An element is not left out for its name alone if it holds most of the text and the
    page marks no other part as its article.
    """
    taken_back: set[int] | None = set()
    while True:
        root, most_at = _parse(page, taken_back)
        if most_at is None:
            return root
        taken_back = taken_back | {most_at} if len(taken_back) < TAKEN_BACK else None


def _parse(page: str, taken_back: set[int] | None) -> tuple[Node, int | None]:
    """The page's elements, and the place of one that was left out for its name and holds most of the text.

    ``taken_back`` holds places of elements whose names don't count; with None no names do.
    """
    root = here = Node("#root", None)
    open_names: Counter[str] = Counter()
    inline: list[str] = []
    skipping: list[str] = []
    inside: Counter[str] = Counter()
    block, at, text_at = 0, 0, 0
    all_chars, marked = 0, False
    named_at, named_chars, most_chars, most_at = None, 0, 0, None

    def close(up: Node) -> Node:
        """Close the open elements down to ``up`` and it too."""
        node = here
        while node is not up.parent:
            open_names[node.name] -= 1
            node = node.parent
        return node

    def bare() -> Node:
        """The run of bare text at the end of the open element."""
        if not here.children or here.children[-1].name != BARE:
            here.children.append(Node(BARE, here))
        return here.children[-1]

    def add(text: str) -> None:
        nonlocal all_chars, named_chars, marked
        if not text:
            return
        n = len("".join(text.split()))
        if skipping:
            if named_at is not None:
                named_chars += n
                all_chars += n
        else:
            all_chars += n
            marked |= n > 0 and open_names["article"] + open_names["main"] > 0
            run = bare()
            run.texts.append((block, text))
            run.chars += n
            if "a" in inline:
                run.link_chars += n

    while tag := TOKEN.search(page, at):
        add(page[text_at : tag.start()])
        at = text_at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name in RAW and not closing:
            if not skipping:
                here.children.append(Node(BARE, here))  # what follows is another run
                block += 1
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
                at = text_at = end.end() if end else len(page)
            continue
        if skipping:
            bounds = name in ("body", "html", "article", "main")
            if name == skipping[-1]:
                if closing:
                    skipping.pop()
                elif not attributes.endswith("/"):
                    skipping.append(name)
            elif bounds and not closing:
                inside[name] += 1
            elif bounds and inside[name]:
                inside[name] -= 1
            elif bounds:
                skipping.clear()  # the element was never closed
            if skipping:
                continue
            if named_chars > most_chars:
                most_chars, most_at = named_chars, named_at
            named_at, named_chars = None, 0
            inside.clear()
            block += 1
            if not bounds:
                continue
        if name in INLINE:
            if name == "a":
                inline = [] if closing else ["a"]
                bare().links += not closing
            bare().tags += not closing
            continue
        block += 1
        if closing:
            if open_names[name]:
                up = here
                while up.name != name:
                    up = up.parent
                here, inline = close(up), []
            continue
        if name in VOID:
            bare().tags += 1
            continue
        in_article = open_names["article"] or open_names["main"]
        by_name = taken_back is not None and tag.start() not in taken_back and name not in ("html", "body", "article", "main") and _names_other_part(attributes)
        if name in LEFT_OUT or name == "header" and not in_article or by_name:  # an article's own header holds its headline
            here.children.append(Node(BARE, here))
            if not attributes.endswith("/"):
                skipping.append(name)
                named_at = tag.start() if by_name and name not in LEFT_OUT else None
            continue
        inline = []
        if here.name == "p" or re.fullmatch("h[1-6]", here.name) and re.fullmatch("h[1-6]", name):
            here = close(here)
        elif name in CLOSES and any(open_names[n] for n in CLOSES[name]):
            up = here
            while up is not root and up.name not in CLOSES[name] and up.name not in ("ul", "ol", "dl", "table", "div", "article", "body"):
                up = up.parent
            if up.name in CLOSES[name]:
                here = close(up)
        node = Node(name, here)
        here.children.append(node)
        here = node
        open_names[name] += 1
    add(page[text_at:])
    if named_chars > most_chars:
        most_chars, most_at = named_chars, named_at
    return root, most_at if 2 * most_chars > all_chars and not marked else None


def _choose(root: Node) -> list[Node]:
    """The elements to keep, from the sums of densities."""
    order = [root]
    for node in order:
        blocks = any(c.name != BARE for c in node.children)
        for child in node.children:
            if child.name == BARE and not (blocks and child.chars):
                node.take(child)
        node.children = [c for c in node.children if c.name != BARE or blocks and c.chars]
        order.extend(node.children)
    for node in reversed(order):
        for child in node.children:
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.links += child.links
            node.tags += child.tags + (child.name != BARE)
    sums = {id(n): sum(c.density() for c in n.children) or n.density() for n in order}
    best = max(order, key=lambda n: sums[id(n)])
    way, up = [best], best.parent
    while up is not None:
        way.append(up)
        up = up.parent
    for node in way:
        if node.name in ("article", "main"):  # the page itself marks the bounds
            return [node]
    threshold = min(n.density() for n in way if n.name not in ("html", "#root") or n is best)
    on_way = {id(n) for n in way[1:]}
    kept, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if id(node) in on_way:
            open_nodes += node.children
        elif node is best or node.density() >= threshold:
            kept.append(node)
    return kept


def extract(page: str | None) -> str:
    """The article of a page as one line of text; empty if it has none."""
    if not page:
        return ""
    texts: list[tuple[int, str]] = []
    nodes = _choose(parse(page))
    while nodes:
        node = nodes.pop()
        texts += node.texts
        nodes += node.children
    blocks: dict[int, str] = {}
    for block, text in texts:
        blocks[block] = blocks.get(block, "") + text
    return " ".join(t for _, b in sorted(blocks.items()) if (t := " ".join(html.unescape(b).split())))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            texts = [extract(page.as_py()) for page in part["html"]]
            yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its characters) for each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Character references are
    decoded, white space inside a block becomes one space, and blocks are joined
    by one space.  A page that is null, empty or without an article has an empty text.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_batches, "page_id long, url string, text string, n_chars long")

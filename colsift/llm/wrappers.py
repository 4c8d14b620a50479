"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Their DOM trees are aligned, one
after another, by simple tree matching (Yang, "Identifying syntactic
differences between two programs", 1991). Slots whose text stays the same from
page to page belong to the template; slots that vary hold content.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from colsift.llm.url_rules import host_and_path

#: Comments, and elements whose content is no text of the page, from start to end.
UNSHOWN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<svg(?:[\s/](?:"[^"]*"|'[^']*'|[^"'>])*+)(?<=/)>"""
    r"|<(script|style|noscript|template|svg|iframe|title|textarea|select|button|object|canvas|audio|video)(?=[\s/>])"
    r".*?(?:</\1\s*>|\Z)", re.S | re.I)
TOKEN = re.compile(
    r"([^<]+|<(?![a-zA-Z/!?]))|<(?:(/?)([a-zA-Z][\w:-]*+)"
    r"""([^>=]*+(?:=\s*+(?:"[^"]*"|'[^']*')?+[^>=]*+)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*>?|())""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements that stand within a line of text.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp
rt s samp small span strike strong sub sup time tt u var wbr br input""".split())
#: Elements of running text. Next to each other they form one slot.
FLOW = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre hr figure figcaption table thead tbody tfoot tr td th"
           .split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
ARTICLE = {"article", "main"}

#: Elements, and words in classes, ids and roles, of what surrounds an article.
AROUND = set("nav footer header aside form menu dialog".split())
AROUND_NAMES = re.compile(
    r"\b(?:ads?|adverts?|advertisements?|advertising|adsense|sponsors?|sponsored|promos?|promotions?|banners?|"
    r"nav|navbar|navigation|menus?|breadcrumbs?|sidebars?|side|widgets?|footers?|headers?|masthead|topbar|toolbar|"
    r"cookies?|consent|gdpr|notices?|alerts?|popups?|modals?|overlay|newsletters?|subscribe|subscription|"
    r"socials?|shares?|sharing|comments?|commentlist|commentary|disqus|respond|repl(?:y|ies)|"
    r"related|recommended|recommendations|pagination|pager|logins?|signup|search|forms?|"
    r"contentinfo|complementary|copyright|disclaimers?)\b")

#: Names such as "has-sidebar" and "comments-open" speak of the page's layout and state.
LAYOUT = re.compile(r"\b(?:has|with|no|without) \w+|\b(?:comments?|ads?) (?:open|closed|allowed|on|off|enabled|disabled|free)\b")
#: Elements nested deeper than this lie flat in the one above them, as in browsers.
DEEPEST = 200

#: A slot needs so many pages before its text can count as constant.
LEAST_PAGES = 3
#: A template above this number of nodes forgets those that few pages have.
MOST_NODES = 400
#: Hosts whose templates a task holds before it passes them on.
MOST_HOSTS = 2000
#: The text of templates that may be broadcast.
BROADCAST_CHARS = 20_000_000


@dataclass(slots=True)
class Node:
    """A node of a page, or of a template that sums up aligned pages.

    ``name`` is the element with its classes; ``#`` is a slot of text. ``text`` is
    the hash of its majority candidate and ``lead`` how many pages it is ahead
    by (Boyer and Moore's vote, which can be merged). Only pages have ``blocks``.
    """

    name: str
    kids: list[Node] = field(default_factory=list)
    pages: int = 1
    text: int = 0
    lead: int = 1
    chars: int = 0
    linked: int = 0
    blocks: list[str] = field(default_factory=list)
    around: bool = False
    article: bool = False

    def constant(self) -> bool:
        """Whether at least three quarters of the pages have one and the same text here."""
        return self.pages >= LEAST_PAGES and self.lead * 2 >= self.pages

    def dump(self) -> list:
        return [self.name, self.pages, self.text, self.lead, self.chars, self.linked, [k.dump() for k in self.kids]]

    @staticmethod
    def load(row: list) -> Node:
        return Node(row[0], [Node.load(k) for k in row[6]], *row[1:6])


@lru_cache(maxsize=4096)
def _element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """A block's name, whether it is hidden, and whether it stands around an article."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    words = re.sub(r"[\W\d_]+", " ", names).strip()
    hidden = bool(attributes) and bool(HIDDEN.search(attributes))
    name = "text" if tag in FLOW and not words and not hidden else f"{tag} {words}".strip()
    named = tag != "body" and bool(AROUND_NAMES.search(LAYOUT.sub("", words)))
    return name, hidden, hidden or named or tag in AROUND


def parse(html: str | None) -> Node:
    """A page's tree of blocks.

    Inline elements are part of the text around them. Neighbours of one name
    are one node, so pages with few and with many paragraphs are alike. Very long
    texts are kept whole, and so is text nested deeper than the tree goes.
    """
    root = Node("html")
    open_tags, nodes = ["html"], [root]
    run: list[str] = []
    linked = in_link = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            top = nodes[-1]
            if not top.kids or top.kids[-1].name != "#":
                top.kids.append(Node("#"))
            slot = top.kids[-1]
            slot.blocks.append(text)
            slot.chars += len(text)
            slot.linked += min(linked, len(text))
        linked = 0

    for text, closing, tag, attributes, _ in TOKEN.findall(UNSHOWN.sub("", html or "")):
        if text:
            run.append(text)
            if in_link:
                linked += len(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                run.append(" ")
            continue
        if run:
            flush()
        in_link = 0
        if closing:
            if tag in open_tags[1:]:
                while open_tags.pop() != tag:
                    nodes.pop()
                nodes.pop()
            continue
        if open_tags[-1] == "p" or open_tags[-1] in SIBLINGS.get(tag, ()):
            open_tags.pop()
            nodes.pop()
            while open_tags[-1] in SIBLINGS.get(tag, ()):
                open_tags.pop()
                nodes.pop()
        if tag in EMPTY:
            continue
        name, hidden, around = _element(tag, attributes)
        top = nodes[-1]
        if name == "text" == top.name or len(nodes) > DEEPEST and (top.around or not around):
            node = top
        elif top.kids and top.kids[-1].name == name and not hidden:
            node = top.kids[-1]
        else:
            inside = any(n.article for n in nodes)
            around = around and not (tag == "header" and inside)
            node = Node(name, around=around, article=tag in ARTICLE and not around)
            top.kids.append(node)
            if node.article:
                for above in nodes:  # what holds an article is not just around it
                    above.around = False
        open_tags.append(tag)
        nodes.append(node)
    flush()
    return root


def matched(one: Node, other: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two nodes of one name: its size, and the pairs of kids matched."""
    a, b = one.kids, other.kids
    if not a or not b:
        return 1, []
    if [k.name for k in a] == [k.name for k in b]:
        return 1 + sum(matched(x, y)[0] for x, y in zip(a, b)), [(k, k) for k in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    sizes = {}
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            most = max(best[i - 1][j], best[i][j - 1])
            if x.name == y.name:
                sizes[i, j] = matched(x, y)[0]
                most = max(most, best[i - 1][j - 1] + sizes[i, j])
            best[i][j] = most
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if (i, j) in sizes and best[i][j] == best[i - 1][j - 1] + sizes[i, j]:
            pairs.append((i - 1, j - 1))
            i, j = i - 1, j - 1
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1], pairs[::-1]


def learn(template: Node, page: Node) -> None:
    """Align ``page``, or another template, with ``template`` and add it to it."""
    if page.blocks:
        page.text = xxh3_64_intdigest("\n".join(page.blocks)) >> 1
        page.blocks = []
    if template is not page:
        template.pages += page.pages
        template.chars += page.chars
        template.linked += page.linked
        if template.text == page.text:
            template.lead += page.lead
        elif template.lead >= page.lead:
            template.lead -= page.lead
        else:
            template.text, template.lead = page.text, page.lead - template.lead
    _, pairs = matched(template, page) if template is not page else (0, [(k, k) for k in range(len(page.kids))])
    partner = {j: template.kids[i] for i, j in pairs}
    at = 0
    for j, kid in enumerate(page.kids):
        if j in partner:
            learn(partner[j], kid)
            at = next(k for k, x in enumerate(template.kids) if x is partner[j]) + 1
        else:
            learn(kid, kid)
            template.kids.insert(at, kid)
            at += 1


def _size(node: Node) -> int:
    return 1 + sum(map(_size, node.kids))


def pruned(template: Node) -> Node:
    """Forget what under 1% of the pages have, if the template has grown large."""
    def cut(node: Node) -> None:
        node.kids = [k for k in node.kids if k.pages * 100 >= template.pages]
        for kid in node.kids:
            cut(kid)
    if _size(template) > MOST_NODES:
        cut(template)
    return template


def main_text(page: Node, template: Node | None) -> str:
    """The page's article, one block a line.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments go by
    their elements and names. If the page marks an article, only that counts;
    if not, slots that hold mostly links on all pages go too, and so do those with
    constant text if others vary.
    """
    slots: list[tuple[Node, Node | None, bool]] = []

    def walk(node: Node, known: Node | None, inside: bool) -> None:
        if node.around:
            return
        inside = inside or node.article
        if node.name == "#":
            slots.append((node, known, inside))
            return
        partner = {j: known.kids[i] for i, j in matched(known, node)[1]} if known else {}
        for j, kid in enumerate(node.kids):
            walk(kid, partner.get(j), inside)

    walk(page, template, False)
    if any(inside for *_, inside in slots):
        return "\n".join(block for node, _, inside in slots if inside for block in node.blocks)
    slots = [s for s in slots if (s[1] or s[0]).linked * 2 <= (s[1] or s[0]).chars]
    vary = [s for s in slots if not (s[1] and s[1].constant())]
    return "\n".join(block for node, *_ in vary or slots for block in node.blocks)


@lru_cache(maxsize=256)
def _loaded(template: str) -> Node:
    return Node.load(json.loads(template))


def host_templates(pages: DataFrame) -> DataFrame:
    """One ``template`` per ``host`` from ``pages`` with ``host`` and ``html``.

    Every task aligns the pages it reads. What it has learned of a host is a
    small tree; these are merged in two steps, so a host with most of the pages
    is no more work for one task than any other.
    """
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Node] = {}
        for batch in batches:
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                page = parse(html)
                learn(known.setdefault(host, page), page)
                pruned(known[host])
            if len(known) > MOST_HOSTS:
                yield packed(known)
                known = {}
        yield packed(known)

    def packed(known: dict[str, Node]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(known, type=pa.string()),
             pa.array([json.dumps(t.dump()) for t in known.values()], type=pa.string())], ["host", "template"])

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Node.load(json.loads(t)) for t in sorted(parts["template"]))
        for other in others:
            learn(first, other)
        return pd.DataFrame({"host": parts["host"].iloc[:1], "template": [json.dumps(pruned(first).dump())]})

    schema = "host string, template string"
    parts = pages.select("host", "html").mapInArrow(learned, schema)
    some = parts.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(32))).applyInPandas(merged, schema)
    return some.groupBy("host").applyInPandas(merged, schema)


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """The main text of every page, learned from all pages of its host.

    Returns ``page_id``, ``text`` and ``n_chars``, one row per row of ``pages``.
    Character references are decoded, white space within a block is one space,
    and blocks are joined by line breaks. Null and empty pages have an empty
    text. Pages without a host are taken as one host. No pages, no rows.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), host_and_path(F.col(url))[0].alias("host"),
                        F.col(html).alias("html"))
    templates = host_templates(rows).checkpoint()
    size = templates.agg(F.sum(F.length("template"))).first()[0] or 0
    if size <= BROADCAST_CHARS:
        templates = F.broadcast(templates)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(parse(page), _loaded(template) if template else None)
                     for page, template in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, type=pa.string()), pa.array(map(len, texts), type=pa.int64())],
                ["page_id", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.join(templates, "host", "left").select("page_id", "html", "template").mapInArrow(
        extracted, f"page_id {kind}, text string, n_chars long")

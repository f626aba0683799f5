"""Main text of web pages, by wrappers learnt from pages of the same host.

The most common shape of a host's pages serves as its wrapper.  Every other shape
is aligned with it by simple tree matching (Yang, 1991), so that nodes of
different pages can be compared.  Text that most of the host's pages have at the
same node is part of the template; text that varies there is content, unless the
page marks its region as a menu, header, advert or the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import strings
from tallyframe.session import new_work_dir

#: Different pages that must have a text at a node, and their share of the host's, for it to be part of the template.
LEAST_PAGES, LEAST_SHARE = 4, 0.5

#: Elements nested more deeply belong to the one around them.
DEEPEST = 200

# A tag ends before the next one opens, or a page of unclosed tags would be searched to its end for each of them.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([A-Za-z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+|[^<>]*)>", re.DOTALL)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?<![^\s\"'])hidden(?![^\s=/])", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(r"\bstyle\s*=\s*(?:\"[^\"]*|'[^']*|)\bdisplay\s*:\s*none", re.IGNORECASE)

# Elements that separate blocks of text; all others are part of the text around them.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not HTML, or not shown.
RAW = set("script style noscript template textarea title iframe svg object select button video audio canvas math".split())
# Regions that are not the main text: elements, and words in their class, id or role.
ASIDE = set("nav header footer aside form menu dialog head".split())
ASIDE_NAMES = set(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead banner footer colophon sidebar aside complementary widget ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notification alert popup modal overlay newsletter "
    "subscribe subscription share sharing social related recommended comment comments disqus respond replies form search login signup pagination pager "
    "toolbar contentinfo".split()
)
# Words that name a page's header, but within an article the part that holds its title.
TITLE_NAMES = {"header", "masthead", "banner"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_VOID = {"hr"}


class Node:
    """A block element: its label, children, and whether it is set apart from the main text or part of a marked article."""

    __slots__ = ("aside", "children", "label", "main", "slot", "tag", "text")

    def __init__(self, tag: str, label: str, aside: bool, main: int):
        self.tag, self.label, self.aside, self.main, self.children = tag, label, aside, main, []
        self.slot, self.text = 0, ""


def _is_hidden(attributes: str) -> bool:
    """Whether a tag has the attribute ``hidden`` or a style that keeps it from being displayed."""
    return bool(_HIDDEN.search(_QUOTED.sub('""', attributes)) or _NOT_DISPLAYED.search(attributes))


def parse(page: str) -> tuple[Node, list[tuple[Node, str, float]]]:
    """The tree of a page's block elements, and its blocks of text in order with their element and their share of links."""
    root = Node("html", "html", False, 0)
    stack, blocks, parts, linked, link, mains, at = [root], [], [], 0, False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            blocks.append((stack[-1], text, linked / max(1, sum(map(len, parts)))))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = _TOKEN.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) * link
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            link = not tag[1]
        elif name == "br":
            parts.append(" ")
        elif name not in BLOCKS:
            continue
        elif tag[1]:
            end_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                del stack[depth:]
        elif name not in ("html", "body") and name not in _VOID and len(stack) < DEEPEST:
            end_block()
            if stack[-1].tag == "p" or stack[-1].tag in _CLOSED_BY.get(name, ()):
                stack.pop()
            up, names = stack[-1], []
            if tag[3]:
                names = re.split(r"[\s_-]+", " ".join("".join(filter(None, n)) for n in _NAMED.findall(tag[3])).lower())
            apart_names = ASIDE_NAMES - TITLE_NAMES if up.main else ASIDE_NAMES
            named = not apart_names.isdisjoint(names) and {"no", "has", "with", "without"}.isdisjoint(names)
            marked = name in ("article", "main") or "main" in names and "article" not in names and not up.main
            apart = name in ASIDE and not (name == "header" and up.main)
            aside = named or up.aside or apart or bool(tag[3]) and _is_hidden(tag[3])
            if marked and not named and not up.main:
                mains += 1
                node = Node(name, name, False, mains)
            else:
                node = Node(name, ".".join([name, *names[:1]]), aside, up.main)
            up.children.append(node)
            stack.append(node)
        else:
            end_block()
    end_block()
    return root, blocks


def shape(root: Node) -> str:
    """The tree as text, with equal neighbours once.  Numbers its nodes in that order, equal neighbours alike."""

    def write(node: Node) -> str:
        texts = [write(child) for child in node.children]
        node.text = f"({node.label}{''.join(t for i, t in enumerate(texts) if not i or t != texts[i - 1])})"
        return node.text

    def number(node: Node, slot: int) -> int:
        """Number a subtree from ``slot`` on; returns the next free number."""
        node.slot, after, before = slot, slot + 1, None
        for child in node.children:
            if before is not None and child.text == before.text:
                number(child, before.slot)
            else:
                after = number(child, after)
            before = child
        return after

    text = write(root)
    number(root, 0)
    return text


def _tree(text: str, kinds: dict[tuple, int]) -> tuple[list[tuple[str, list[int]]], list[int]]:
    """Nodes (label, children) of a written shape, by slot, and the kind of each subtree: equal ones share a number."""
    nodes, stack = [], []
    for label, end in re.findall(r"\(([^()]*)|(\))", text):
        if end:
            stack.pop()
        else:
            if stack:
                nodes[stack[-1]][1].append(len(nodes))
            stack.append(len(nodes))
            nodes.append((label, []))
    own = [0] * len(nodes)
    for i in reversed(range(len(nodes))):
        own[i] = kinds.setdefault((nodes[i][0], *(own[c] for c in nodes[i][1])), len(kinds))
    return nodes, own


@lru_cache(maxsize=10_000)
def align(own: str, wrapper: str) -> tuple[int, ...]:
    """For each slot of a shape, the slot of the wrapper that simple tree matching pairs it with, or -1.

    Equal children at the start and end of two nodes always match, so only the
    stretch between them, where the pages differ, is compared child by child.
    """
    kinds: dict[tuple, int] = {}
    (a, kind_a), (b, kind_b) = _tree(own, kinds), _tree(wrapper, kinds)
    if own == wrapper:
        return tuple(range(len(a)))
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}
    sizes = [1] * len(a)
    for i in reversed(range(len(a))):
        sizes[i] += sum(sizes[c] for c in a[i][1])

    def match(x: int, y: int) -> tuple[int, list[tuple[int, int]]]:
        """Size of the greatest match of two subtrees, and the children it pairs."""
        if a[x][0] != b[y][0]:
            return 0, []
        if kind_a[x] == kind_b[y]:
            return sizes[x], list(zip(a[x][1], b[y][1], strict=True))
        if (x, y) not in known:
            xs, ys = a[x][1], b[y][1]
            same = lambda pair: kind_a[pair[0]] == kind_b[pair[1]]
            pairs = list(takewhile(same, zip(xs, ys)))
            xs, ys = xs[len(pairs) :], ys[len(pairs) :]
            ends = list(takewhile(same, zip(reversed(xs), reversed(ys))))
            xs, ys = xs[: len(xs) - len(ends)], ys[: len(ys) - len(ends)]
            pairs += ends
            total = 1 + sum(sizes[u] for u, _ in pairs)
            best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
            for i, u in enumerate(xs):
                for j, v in enumerate(ys):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match(u, v)[0])
            i, j = len(xs), len(ys)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((xs[i], ys[j]))
            known[x, y] = total + best[-1][-1], pairs
        return known[x, y]

    found, todo = [-1] * len(a), [(0, 0)]
    while todo:
        x, y = todo.pop()
        found[x] = y
        todo += match(x, y)[1]
    return tuple(found)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def main_text(page: str, wrapper: str | None = None, template: set[tuple[int, int]] = frozenset()) -> str:
    """The blocks of a page's main text, one a line, without those that the host's template has at the same node.

    Headings within a marked article stay, even if all of the host's articles have them.
    """
    root, blocks = parse(page)
    if wrapper is not None and template:
        slots = align(shape(root), wrapper)
        blocks = [b for b in blocks if b[0].main and b[0].tag in HEADINGS or (slots[b[0].slot], _hash(b[1])) not in template]
    articles = [text for node, text, _ in blocks if node.main and not node.aside]
    return "\n".join(articles or [text for node, text, links in blocks if not node.aside and links < 0.8])


def _describe(pages: pa.Array) -> pa.Array:
    rows = []
    for page in strings(pages):
        root, blocks = parse(page)
        text = shape(root)
        texts = {(node.slot, _hash(block)) for node, block, _ in blocks}
        content = "\n".join(block for _, block, _ in blocks)
        rows.append({"shape": text, "content": _hash(content), "blocks": [{"slot": s, "hash": h} for s, h in texts]})
    blocks_type = pa.list_(pa.struct([("slot", pa.int32()), ("hash", pa.int64())]))
    return pa.array(rows, pa.struct([("shape", pa.string()), ("content", pa.int64()), ("blocks", blocks_type)]))


def _aligned(shapes: pa.Array, wrappers: pa.Array) -> pa.Array:
    return pa.array([align(a, b) for a, b in zip(shapes.to_pylist(), wrappers.to_pylist(), strict=True)], pa.list_(pa.int32()))


def _extract(pages: pa.Array, wrappers: pa.Array, templates: pa.Array) -> pa.Array:
    def texts() -> Iterator[str]:
        for page, wrapper, template in zip(strings(pages), wrappers.to_pylist(), templates, strict=True):
            found = {(t["slot"], t["hash"]) for t in template.as_py()} if template.is_valid else frozenset()
            yield main_text(page, wrapper, found)

    return pa.array(texts(), pa.string())


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """For hosts with a template: ``host, wrapper, template`` from rows ``host, html``, with the node and hash of each text.

    Pages whose blocks are all the same are copies of one page and count once, so
    that copied articles don't pass for a template.
    """
    path = new_work_dir(pages.sparkSession, "page-shapes")
    described = F.arrow_udf(_describe, "shape string, content long, blocks array<struct<slot int, hash long>>")
    pages.select("host", described("html").alias("d")).select("host", "d.*").write.parquet(path)
    seen = pages.sparkSession.read.parquet(path)
    shapes = seen.groupBy("host", "shape").count()
    wrappers = shapes.groupBy("host").agg(F.max(F.struct("count", "shape")).getField("shape").alias("wrapper"))
    nodes = shapes.join(wrappers, "host").select("host", "shape", "wrapper", F.arrow_udf(_aligned, "array<int>")("shape", "wrapper").alias("nodes"))
    totals = seen.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    texts = (
        seen.select("host", "shape", "content", F.explode("blocks").alias("b"))
        .join(nodes, ["host", "shape"])
        .select("host", "wrapper", F.get("nodes", F.col("b.slot")).alias("slot"), "b.hash", "content")
        .filter("slot >= 0")
        .distinct()
    )
    return (
        texts.groupBy("host", "wrapper", "slot", "hash")
        .agg(F.count("*").alias("times"))
        .join(totals, "host")
        .filter((F.col("times") >= LEAST_PAGES) & (F.col("times") >= LEAST_SHARE * F.col("pages")))
        .groupBy("host", "wrapper")
        .agg(F.collect_list(F.struct("slot", "hash")).alias("template"))
    )


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id, url, text``, an empty one for a null, an empty page, or one without main text.

    Pages without a URL share a host of their own.  Hosts with fewer than
    ``LEAST_PAGES`` different pages have no template: what two or three pages share
    may as well be one article stored under several addresses.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), _host(F.col(url_col)).alias("host"))
    # Written first, the templates have a known size: small ones are broadcast, and the pages stay where they are.
    path = new_work_dir(pages.sparkSession, "page-templates")
    templates(rows.select("host", "html")).write.parquet(path)
    extract = F.arrow_udf(_extract, "string")
    return rows.join(pages.sparkSession.read.parquet(path), "host", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), extract("html", "wrapper", "template").alias("text")
    )

"""Renders web pages as text the way a reader sees them.

A small tree builder closes the tags that HTML lets authors leave out. The tree is laid out in lines: hidden
elements are left out, blocks keep their spacing, list items their markers and indentation, preformatted
text its blanks, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
_SPECIAL = re.compile(r"""[>"']""")
_STYLE = re.compile(r"""(?i)(?:^|\s)style\s*=\s*["']?([^"'>]*)""")
_UNSEEN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_HIDDEN = re.compile(r"(?i)(?:^|\s)hidden(?=[\s=/]|$)")
_QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
_SPAN = re.compile(r"""(?i)\bcolspan\s*=\s*["']?(\d{1,3})""")
_START = re.compile(r"""(?i)\bstart\s*=\s*["']?(\d{1,6})""")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title xmp".split())
HIDDEN = set("head script style template noscript title datalist select object iframe".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCK = SPACED | set("html body div article section nav header footer main aside address li dt dd form figcaption details summary tr td th thead tbody tfoot caption legend center".split())
#: A start tag on the left closes open elements on the right, up to the nearest element of the third set.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
#: Blocks deeper than this are laid out as lines of the last one above.
DEEPEST = 100


class Node:
    __slots__ = ("tag", "attributes", "children", "depth")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children, self.depth = tag, attributes, [], 0


class _Tags:
    """Finds where tags end: at the first ``>`` outside quotes.

    Tags that never end are text. What their search has passed is remembered, so that a page full of them is
    still read in time proportional to its length."""

    def __init__(self, page: str):
        self.page, self.hopeless = page, set()
        self.since, self.special = 0, -1

    def _next_special(self, at: int) -> int:
        if not self.since <= at <= self.special:
            found = _SPECIAL.search(self.page, at)
            self.since, self.special = at, found.start() if found else len(self.page)
        return self.special

    def end(self, at: int) -> int:
        """The place of the ``>`` that ends a tag whose attributes start at ``at``, or -1."""
        passed = []
        while (at := self._next_special(at)) < len(self.page) and at not in self.hopeless:
            if self.page[at] == ">":
                return at
            passed.append(at)
            at = self.page.find(self.page[at], at + 1) + 1
            if not at:
                break
        self.hopeless.update(passed)
        return -1


def build(page: str) -> Node:
    """The tree of a page; text is unescaped. Stray end tags and unclosed elements do no harm.

    Visible inline elements don't change the layout, so their content goes to the element around them."""
    root = Node("html")
    stack, at, seek, tags = [root], 0, 0, _Tags(page)
    places: defaultdict[str, list[int]] = defaultdict(list)

    def close(names: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``names``, with those of ``names`` right around it, unless one of ``within`` is inside it."""
        outer = max((places[t][-1] for t in names if places[t]), default=0)
        if not outer or any(places[t] and places[t][-1] >= outer for t in within):
            return
        while outer > 1 and stack[outer - 1].tag in names:
            outer -= 1
        for k in range(len(stack) - 1, outer - 1, -1):
            places[stack[k].tag].pop()
            if stack[k].children is stack[k - 1].children and stack[k].tag in BLOCK:
                stack[k].children.append(Node("br"))
        del stack[outer:]

    while token := _MARKUP.search(page, seek):
        end = tags.end(token.end()) if token[2] else token.end() - 1
        if end < 0:
            seek = token.end()
            continue
        if token.start() > at:
            stack[-1].children.append(html.unescape(page[at : token.start()]))
        at = seek = end + 1
        if not token[2]:
            continue
        attributes = page[token.end() : end]
        tag = token[2].lower()
        if token[1]:
            close({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag} if tag not in ("td", "th", "tr", "tbody") else {"table"})
            continue
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag in BLOCK:
            close({"p"}, {"td", "th", "li", "table", "button"})
        node, outer = Node(tag, attributes), stack[-1]
        opens = tag not in RAW and tag not in VOID and not attributes.endswith("/")
        inline = tag not in BLOCK and outer.tag not in ("table", "thead", "tbody", "tfoot")
        if opens and (inline or outer.depth >= DEEPEST) and not hidden(node):
            if tag in BLOCK:
                outer.children.append(Node("br"))
            node.children, node.depth = outer.children, outer.depth
        else:
            outer.children.append(node)
            node.depth = outer.depth + 1
        if tag in RAW:
            end = re.compile(rf"(?i)</{tag}\s*>|\Z").search(page, at)
            node.children.append(page[at : end.start()] if tag != "textarea" else html.unescape(page[at : end.start()]))
            at = seek = end.end()
        elif opens:
            places[tag].append(len(stack))
            stack.append(node)
    if at < len(page):
        stack[-1].children.append(html.unescape(page[at:]))
    return root


class _Lines:
    """Lines of text with the blank lines that blocks ask for between them."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.add([text])

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines += lines
            self.gap = False


def _row(node: Node) -> tuple[list[Node], list[str]]:
    """The cells of a row, also those inside other elements, and the lines of all else in it."""
    cells, lines, loose, todo = [], [], Node("div"), list(reversed(node.children))
    while todo:
        child = todo.pop()
        if isinstance(child, Node) and hidden(child):
            continue
        if isinstance(child, Node) and child.tag in ("td", "th"):
            cells.append(child)
        elif isinstance(child, Node) and child.tag != "table" and _has_cells(child):
            todo += reversed(child.children)
        else:
            loose.children.append(child)
            continue
        lines, loose = lines + layout(loose), Node("div")
    return cells, lines + layout(loose)


def _has_cells(node: Node) -> bool:
    todo = [node]
    while todo:
        for child in todo.pop().children:
            if isinstance(child, Node) and child.tag != "table" and not hidden(child):
                if child.tag in ("td", "th"):
                    return True
                todo.append(child)
    return False


def _table(node: Node) -> list[str]:
    """Rows of cells, each column as wide as its widest cell; a cell over several columns isn't counted."""
    captions, rows, todo = [], [], [node]
    while todo:
        inner = todo.pop()
        if inner.tag == "tr":
            cells, loose = _row(inner)
            captions += loose
            rows.append([(int(m[1]) or 1 if (m := _SPAN.search(c.attributes)) else 1, layout(c)) for c in cells])
        elif inner is node or inner.tag in ("thead", "tbody", "tfoot"):
            todo += [c for c in reversed(inner.children) if isinstance(c, Node) and not hidden(c)]
            loose = [c for c in inner.children if isinstance(c, str) and c.strip()]
            captions += [" ".join(c.split()) for c in loose]
        else:
            captions += layout(inner)
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for span, lines in row:
            if span == 1:
                widths[at] = max([widths.get(at, 0), *map(len, lines)])
            at += span
    out = captions
    for row in rows:
        for k in range(max([len(lines) for _, lines in row], default=0)):
            at, parts = 0, []
            for span, lines in row:
                width = sum(widths.get(i, 0) for i in range(at, at + span)) + 2 * (span - 1)
                parts.append((lines[k] if k < len(lines) else "").ljust(width))
                at += span
            out.append("  ".join(parts).rstrip())
    return out


def hidden(node: Node) -> bool:
    if node.tag in HIDDEN or not node.attributes:
        return node.tag in HIDDEN
    style = _STYLE.search(node.attributes)
    return bool(style and _UNSEEN.search(style[1]) or _HIDDEN.search(_QUOTED.sub("=", node.attributes)))


def layout(node: Node) -> list[str]:
    """The lines that a block shows."""
    out = _Lines()
    number = int(m[1]) if node.tag == "ol" and (m := _START.search(node.attributes)) else 1

    def walk(inner: Node) -> None:
        nonlocal number
        for child in inner.children:
            if isinstance(child, str):
                out.words.append(child)
            elif hidden(child):
                continue
            elif child.tag == "br":
                out.end_line()
            elif child.tag not in BLOCK and child.tag != "textarea":
                walk(child)
            else:
                out.end_line()
                out.gap |= child.tag in SPACED
                if child.tag == "table":
                    out.add(_table(child))
                elif child.tag == "pre":
                    out.add([line.rstrip() for line in _plain(child).strip("\n").split("\n")])
                elif child.tag == "li":
                    marker = f"{number}. " if node.tag == "ol" else "- "
                    number += 1
                    lines = layout(child)
                    out.add([(marker if i == 0 else " " * len(marker) if line else "") + line for i, line in enumerate(lines)])
                elif child.tag in ("dd", "blockquote"):
                    out.add(["  " + line if line else "" for line in layout(child)])
                else:
                    out.add(layout(child))
                out.gap |= child.tag in SPACED

    walk(node)
    out.end_line()
    return out.lines


def _plain(node: Node) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else "" if hidden(c) else _plain(c) for c in node.children)


def page_text(page: str | None) -> str:
    """All visible text of a page; an empty string for null."""
    return "\n".join(layout(build(page))) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_lines`` for each row of ``pages`` (page_id, url, html); empty for a null page."""
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [page_text(p.as_py()) for p in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t.splitlines()) for t in texts], pa.int64())],
                                      ["page_id", "url", "text", "n_lines"])

    return pages.select("page_id", "url", "html").mapInArrow(render, "page_id long, url string, text string, n_lines long")

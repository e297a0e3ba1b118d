"""Category ids from the category directory page.

The directory lists categories as ``<a data-gid="...">`` anchors that are
direct children of ``div[@class="box-bd"]/ul/li``. Pages are real-world
HTML (mixed quoting, void elements, unclosed tags), which XML parsers reject,
so they are read with the standard library's tolerant ``html.parser``.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F

# Start tags that close an open element of the same kind, as browsers do
# (an unclosed list item or link ends where the next one starts), unless a
# list boundary lies in between.
SELF_CLOSING_SIBLINGS = {"li": ("ul", "ol"), "a": ()}

# Elements that never have an end tag.
VOID_ELEMENTS = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
))


class _GidCollector(HTMLParser):
    def __init__(self, path: tuple[str, ...], attr: str, container_class: str):
        super().__init__(convert_charrefs=True)
        self.path = path
        self.attr = attr
        self.container_class = container_class
        self.stack: list[tuple[str, str | None]] = []
        self.found: list[str] = []

    def _matches(self, tag: str) -> bool:
        chain = [t for t, _ in self.stack[-(len(self.path) - 1):]] + [tag]
        if len(self.stack) < len(self.path) - 1 or tuple(chain) != self.path:
            return False
        container_tag, container_cls = self.stack[-(len(self.path) - 1)]
        return container_cls == self.container_class

    def _close_open_sibling(self, tag: str) -> None:
        boundaries = SELF_CLOSING_SIBLINGS.get(tag)
        if boundaries is None:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            name = self.stack[i][0]
            if name == tag:
                del self.stack[i:]
                return
            if name in boundaries:
                return

    def handle_starttag(self, tag, attrs):
        self._close_open_sibling(tag)
        first = {}
        for k, v in attrs:
            first.setdefault(k, v)
        if self._matches(tag) and self.attr in first:
            self.found.append(first[self.attr] or "")
        if tag not in VOID_ELEMENTS:
            self.stack.append((tag, first.get("class")))

    def handle_startendtag(self, tag, attrs):
        first = {}
        for k, v in attrs:
            first.setdefault(k, v)
        if self._matches(tag) and self.attr in first:
            self.found.append(first[self.attr] or "")

    def parse_marked_section(self, i, report=1):
        """Read over sections with a keyword that HTML doesn't know, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return


def find_attribute_values(html: str | None, path: tuple[str, ...] = ("div", "ul", "li", "a"),
                          attr: str = "data-gid", container_class: str = "box-bd") -> list[str]:
    """Values of ``attr`` on elements reached by the direct-child ``path``.

    The first element of ``path`` must carry exactly ``container_class`` as
    its class attribute. Values are entity-decoded and kept in document
    order, duplicates included.
    """
    if html is None:
        return []
    parser = _GidCollector(tuple(path), attr, container_class)
    parser.feed(html)
    parser.close()
    return parser.found


def attribute_values_udf(path=("div", "ul", "li", "a"), attr="data-gid",
                         container_class="box-bd"):
    """A vectorised UDF: html column to ``array<string>`` of matching attribute values."""

    @F.pandas_udf("array<string>")
    def values(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: find_attribute_values(h, tuple(path), attr, container_class))

    return values

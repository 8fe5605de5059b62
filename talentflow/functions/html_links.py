"""A small HTML walker that lists a listing page's link candidates.

It rebuilds just enough of a document tree (with the lenient rules of the
standard library's ``html.parser``: void elements close at once, an end tag
closes the nearest open element of its name and is ignored otherwise) to
answer three questions per page:

* job cards: every ``div`` with class ``job``, its first ``h4.job-title``
  text and whether its first anchor has an ``href``;
* anchors: every ``a`` with an ``href``, its text, and the text of the first
  ``h4`` under the nearest of its three ancestors that holds one.

Filtering, fallbacks and title clean-up are left to Spark expressions.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import types as T

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr basefont bgsound frame spacer menuitem".split()
)
NO_TEXT = frozenset(("script", "style", "template"))


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def text(self) -> str:
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
                continue
            if node.tag in NO_TEXT:
                continue
            stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            yield node
            stack.extend(reversed(node.children))

    def first(self, tag, cls=None):
        for node in self.iter():
            if node is self:
                continue
            if node.tag == tag and (cls is None or cls in node.classes()):
                return node
        return None

    def classes(self):
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        seen = {k: ("" if v is None else v) for k, v in attrs}
        node = _Node(tag, seen, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def link_candidates(html: str):
    """Yield (kind, pos, href, text, near_heading, card_ok) for one page.

    kind 'card': ``text`` is the card's title heading text (None without a
    heading); card_ok tells whether it is a usable card.  kind 'anchor':
    ``text`` is the anchor text and ``near_heading`` the text of the first
    ``h4`` under the nearest of three ancestors holding one (None if none).
    Positions count from 1 in document order, per kind.
    """
    if not html:
        return
    root = parse(html)
    card_pos = 0
    anchor_pos = 0
    for node in root.iter():
        if node.tag == "div" and "job" in node.classes():
            heading = node.first("h4", "job-title")
            link = node.first("a")
            ok = heading is not None and link is not None and "href" in link.attrs
            card_pos += 1
            yield (
                "card",
                card_pos,
                link.attrs.get("href") if link is not None else None,
                heading.text() if heading is not None else None,
                None,
                ok,
            )
        elif node.tag == "a" and "href" in node.attrs:
            near = None
            parent = node.parent
            for _ in range(3):
                if parent is None:
                    break
                h4 = parent.first("h4")
                if h4 is not None:
                    near = h4.text()
                    break
                parent = parent.parent
            anchor_pos += 1
            yield ("anchor", anchor_pos, node.attrs["href"], node.text(), near, True)


_POSTING_HREF = re.compile(r"/companies/([^/]+)/jobs/[^/]+$")


def page_links(html: str, slug: str):
    """(link_pos, kind, href, text, near) rows chosen for one listing page:
    its usable cards, or else the anchors to this company's postings."""
    cands = list(link_candidates(html))
    cards = [c for c in cands if c[0] == "card" and c[5]]
    if cards:
        chosen = cards
    else:
        want = slug.lower()
        chosen = []
        for c in cands:
            if c[0] != "anchor":
                continue
            m = _POSTING_HREF.search(c[2])
            if m and m.group(1).lower() == want:
                chosen.append(c)
    for pos, c in enumerate(chosen, start=1):
        yield pos, c[0], c[2], c[3], c[4]


LINK_STRUCT = T.ArrayType(
    T.StructType(
        [
            T.StructField("link_pos", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField("href", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("near", T.StringType()),
        ]
    )
)


def page_links_series(slugs: pd.Series, htmls: pd.Series) -> pd.Series:
    """Arrow-batch body of the link UDF: for each (slug, html) the chosen
    links as a list of structs, or None when there is no page."""
    out = []
    for slug, html in zip(slugs, htmls):
        if html is None or slug is None:
            out.append(None)
            continue
        out.append(
            [
                {"link_pos": pos, "kind": kind, "href": href, "text": text, "near": near}
                for pos, kind, href, text, near in page_links(html, slug)
            ]
        )
    return pd.Series(out, dtype=object)

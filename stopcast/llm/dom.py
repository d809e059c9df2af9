"""Parse HTML pages into block-level DOM trees stored as flat arrays.

Internal nodes are block elements, and leaves are the text runs between their tags. Nodes are
indexed in document order (pre-order), so the subtree of node ``n`` is ``n:ends[n]``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

# Training label: "1" marks an element as main content and "0" as boilerplate. Descendants
# inherit the label. This attribute is never used as a feature.
MAIN_CONTENT_ATTRIBUTE = "data-main-content"

TAG_KINDS = {
    "other": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend label button",
}

# Keywords in class, id and role attributes, grouped by the element type they indicate.
CUE_KINDS = {
    "content": "article articlebody body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination",
    "header": "brand header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "aside": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement banner promo sponsor sponsored",
    "comment": "comment comments discussion disqus replies reply respond responses thread",
    "form": "form login newsletter search signup subscribe subscription",
    "social": "follow share sharing social tags toolbar",
}

_TAG_TO_KIND = {
    tag: i for i, tags in enumerate(TAG_KINDS.values()) for tag in tags.split()
}
_WORD_TO_CUE_BIT = {
    word: 1 << i for i, words in enumerate(CUE_KINDS.values()) for word in words.split()
}
_BLOCK_TAGS = {*_TAG_TO_KIND, *"body center details div hgroup section summary".split()}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "canvas iframe noscript object script select style svg template textarea".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"label", "button"},
}
# An inline element with one of these cues is treated as a block when it appears between blocks.
_BOILERPLATE_CUE_MASK = sum(
    1 << list(CUE_KINDS).index(kind) for kind in ("advert", "notice", "social")
)
_CONTAINER_TAGS = {"", "article", "body", "div", "main", "section"}
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z!/?]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _get_cue_mask(attributes: dict) -> int:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return sum(
        {
            _WORD_TO_CUE_BIT.get(word.lower(), 0)
            for word in _NAME_TOKEN_PATTERN.findall(names)
        }
    )


def _strip_unparsable_markup(html: str) -> str:
    """Sanitise markup that the parser would reject or repeatedly rescan to the end of the input.

    An unclosed trailing tag is dropped. Marked sections and unterminated comments are rewritten
    to end at the next ``>``.
    """
    if unclosed_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: unclosed_tag.start()]
    head, comment_end, tail = html.rpartition("-->")
    html = head + comment_end + tail.replace("<!--", "<! ")
    return _LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! "))


class _PageParser(HTMLParser):
    """Parser that appends one page's nodes to ``nodes``, closing elements as a browser would."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self.nodes = nodes
        self.texts = texts
        self.title = ""
        self.run = []
        self.link_chars = 0
        self.open_tags = Counter()
        # One entry per open element: (tag, nearest block, block tag, hidden flag, label).
        self.stack = [("", self._add(len(nodes), 0, 0, 0), "", False, 0)]

    def _add(
        self, parent: int, kind: int, cues: int, label: int, text: str = ""
    ) -> int:
        in_title = len(text) > 3 and text in self.title
        link_chars = min(self.link_chars, len(text))
        self.nodes.append(
            [parent, len(self.nodes) + 1, kind, cues, label, link_chars, in_title]
        )
        self.texts.append(text)
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                _, block, _, _, label = self.stack[-1]
                self._add(block, *self.nodes[block][2:4], label, text)
            self.run, self.link_chars = [], 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, block_tag, _, _ = self.stack[-1]
            if closed_tag == block_tag:
                self._end_run()
                self.nodes[block][1] = len(self.nodes)
            self.stack.pop()
            self.open_tags[closed_tag] -= 1

    def _is_insert(self, attributes: dict) -> bool:
        between_blocks = self.stack[-1][2] in _CONTAINER_TAGS and not self.run
        return between_blocks and bool(
            _get_cue_mask(attributes) & _BOILERPLATE_CUE_MASK
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if self.run and tag in ("br", "hr"):
                self.run.append(" ")
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1][2], ()):
            self._close(self.stack[-1][2])
        _, block, block_tag, is_hidden, label = self.stack[-1]
        attributes = dict(attrs)
        if attributes:
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            label = (
                attributes[MAIN_CONTENT_ATTRIBUTE] == "1"
                if MAIN_CONTENT_ATTRIBUTE in attributes
                else label
            )
        if tag in _BLOCK_TAGS or (attributes and self._is_insert(attributes)):
            self._end_run()
            block = self._add(
                block,
                _TAG_TO_KIND.get(tag, 0),
                _get_cue_mask(attributes) if attributes else 0,
                0,
            )
            block_tag = tag
        self.stack.append(
            (tag, block, block_tag, is_hidden or tag in _IGNORED_TAGS, label)
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        tag, _, _, is_hidden, _ = self.stack[-1]
        if tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not is_hidden and (self.run or not data.isspace()):
            self.run.append(data)
            self.link_chars += len(data) if self.open_tags["a"] else 0

    def read(self, html: str) -> None:
        self.feed(_strip_unparsable_markup(html))
        self.close()
        self._close("")


class BlockTrees:
    """Block trees for a batch of pages. Page ``p`` spans ``bounds[p]:bounds[p + 1]``, root first.

    A root is its own parent. Text nodes inherit the kind and cues of their element. Scripts,
    styles, form controls and hidden elements produce no text. Null pages are treated as empty.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes, self.texts, bounds = [], [], [0]
        for html in pages:
            _PageParser(nodes, self.texts).read(html or "")
            bounds.append(len(nodes))
        self.bounds = np.array(bounds)
        columns = np.array(nodes, np.int64).reshape(-1, 7).T.copy()
        self.parents, self.ends, self.kinds, self.cues = columns[:4]
        self.marks, self.link_chars, self.in_title = columns[4:]
        self.chars = np.fromiter(map(len, self.texts), np.int64, len(nodes))
        self.roots = np.repeat(self.bounds[:-1], np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.texts)

    def is_kind(self, *names: str) -> np.ndarray:
        """Return a boolean mask of the nodes matching any of the given ``TAG_KINDS``."""
        return np.array([name in names for name in TAG_KINDS])[self.kinds]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(self) + 1)[:-1])

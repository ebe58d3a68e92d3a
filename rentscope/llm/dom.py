"""Parse the block structure of HTML pages into flat node arrays in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())

# Elements whose content is not rendered as body text.
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tokens in class, id and role attributes that typically indicate main content or boilerplate.
CONTENT_TOKENS = frozenset(
    "article body content entry main post prose story text".split()
)
CLUTTER_TOKENS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    byline comment comments complementary consent contentinfo cookie cookies copyright crumbs
    disclaimer discussion feedback foot footer form gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popular popup promo rail recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe tags teaser toolbar topbar trending widget""".split()
)
HEADER_TOKENS = frozenset("head header top".split())

_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Class names such as "tag-advertising" describe an element's topic or state, not its role.
_TOPIC_OR_STATE = re.compile(
    r"(?:tag|category|topic)[-_].*|.*[-_](?:open|closed|enabled|free)"
)

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a run of ``text`` that inherits its parent block's ``tag``.

    The subtree spans from this node's index to ``end`` (exclusive). Counts exclude descendants.
    """

    tag: str
    parent: int
    end: int = 0
    text: str = ""
    content_token: bool = False
    clutter_token: bool = False
    header_token: bool = False
    linked_chars: int = 0
    flagged_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


class _OpenElement(NamedTuple):
    """An open element, the index of the block that owns its text, and the flags for that text."""

    tag: str
    block: int
    linked: bool = False
    flagged: bool = False
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    """Appends a page's nodes to a list. Tolerates unclosed or unmatched tags and any nesting depth."""

    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self._nodes = nodes
        self._stack = [_OpenElement("", len(nodes))]
        self._n_open = Counter()
        self._pieces = []
        self._linked = 0
        self._flagged = 0
        nodes.append(Node("", len(nodes)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        names = " ".join(
            attr_map.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        structural_names = (
            name for name in names.split() if not _TOPIC_OR_STATE.fullmatch(name)
        )
        tokens = {
            token.lower() for name in structural_names for token in _TOKEN.findall(name)
        }
        hidden = "hidden" in attr_map or bool(
            _HIDING_STYLE.search(attr_map.get("style", ""))
        )
        if tag in _BLOCK_TAGS and not any(
            self._n_open[name] for name in ("noscript", "template")
        ):
            self._end_implied(tag)
        parent = self._stack[-1]
        ignored = parent.unseen or tag in _IGNORED_TAGS or (hidden and tag != "body")
        block = parent.block
        is_clutter = not tokens.isdisjoint(CLUTTER_TOKENS)
        if tag in _BLOCK_TAGS and not ignored:
            self._end_run()
            block = len(self._nodes)
            node = Node(tag, parent.block, block + 1, clutter_token=is_clutter)
            node.content_token = not tokens.isdisjoint(CONTENT_TOKENS)
            node.header_token = not tokens.isdisjoint(HEADER_TOKENS)
            self._nodes.append(node)
        elif not parent.unseen:
            self._nodes[block].inline_tags += 1
            self._nodes[block].controls += tag in _FORM_CONTROL_TAGS
            if tag == "br":
                self._pieces.append(" ")
        if tag not in _VOID_TAGS:
            linked = parent.linked or (tag == "a" and "href" in attr_map)
            flagged = parent.flagged or (is_clutter and tag not in _BLOCK_TAGS)
            self._stack.append(_OpenElement(tag, block, linked, flagged, ignored))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._pieces.append(data)
            self._linked += current.linked and len(data.strip())
            self._flagged += current.flagged and len(data.strip())

    def parse_marked_section(self, start: int) -> int:
        """Parse ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        # Discard an incomplete tag or comment at the end of a truncated page.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._stack:
            self._pop()

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block_tag := self._nodes[self._stack[-1].block].tag
        ) == "p" or block_tag in tags_to_close:
            self.handle_endtag(block_tag)
        if self._stack[-1].tag in ("p", *tags_to_close):
            self._pop()

    def _pop(self) -> str:
        element = self._stack[-1]
        if len(self._stack) == 1 or self._stack[-2].block != element.block:
            self._end_run()
            self._nodes[element.block].end = len(self._nodes)
        self._n_open[element.tag] -= 1
        return self._stack.pop().tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._stack[-1].block
            run = Node(self._nodes[block].tag, block, len(self._nodes) + 1, text)
            run.linked_chars = min(self._linked, len(text))
            run.flagged_chars = min(self._flagged, len(text))
            self._nodes.append(run)
        self._pieces, self._linked, self._flagged = [], 0, 0


class Forest:
    """The parsed nodes of multiple pages. Page ``p`` is the subtree rooted at ``roots[p]``."""

    def __init__(self, pages: Iterable[str]) -> None:
        self.nodes: list[Node] = []
        for html in pages:
            builder = _TreeBuilder(self.nodes)
            # Oversized character references are invalid and can exceed Python's int conversion limit.
            builder.feed(re.sub("&#[0-9]{1000,};?", "\N{REPLACEMENT CHARACTER}", html))
            builder.close()
        self.parent, self.end = self.column("parent"), self.column("end")
        self.index = np.arange(len(self.nodes))
        self.roots = np.flatnonzero(self.parent == self.index)
        self.page = np.repeat(
            np.arange(len(self.roots)), self.end[self.roots] - self.roots
        )

    def column(self, name: str) -> np.ndarray:
        """Return a numeric field as an array with one value per node."""
        return np.array([getattr(node, name) for node in self.nodes], np.int64)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        sums_by_end = np.bincount(self.end, values, len(self.nodes) + 1)[:-1]
        return np.cumsum(values - sums_by_end).astype(np.int64)

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

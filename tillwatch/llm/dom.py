"""Parse web pages into trees of visible blocks and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html.parser import HTMLParser

import numpy as np


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _word_set("blockquote p pre")
_LIST_AND_TABLE_TAGS = _word_set(
    "caption dd dl dt li ol table tbody td tfoot th thead tr ul"
)
_BOILERPLATE_TAGS = _word_set("aside dialog footer form menu nav")
_OTHER_BLOCK_TAGS = _word_set(
    "address article center details div fieldset figcaption figure header main section summary"
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | _LIST_AND_TABLE_TAGS
    | _BOILERPLATE_TAGS
    | _OTHER_BLOCK_TAGS
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that usually indicate main content or boilerplate.
CONTENT_WORDS = _word_set("article body content entry main post story")
BOILERPLATE_WORDS = _word_set("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion foot footer gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """)
HEADER_WORDS = _word_set("head header")
# Keywords in a block's leading text that often indicate boilerplate when its attributes do not.
CUE_WORDS = _word_set(
    "© advertisement comments cookies copyright newsletter related replies share sponsored subscribe"
)
_FIRST_WORD_PATTERN = re.compile("[a-z]+|©")

# Bit flags derived from a node's own tag and attributes.
NODE_FLAGS = (
    "prose",
    "heading",
    "title",
    "listing",
    "article",
    "main",
    "content",
    "header",
    "furniture",
    "furniture_word",
)
_FLAG_BITS = {name: 1 << position for position, name in enumerate(NODE_FLAGS)}


@lru_cache(maxsize=2**14)
def _marks(tag: str, names: str) -> int:
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    flags = {
        "prose": tag in _PROSE_TAGS,
        "heading": tag in _HEADING_TAGS,
        "title": tag == "h1",
        "listing": tag in _LIST_AND_TABLE_TAGS,
        "article": tag == "article",
        "main": tag == "main",
        "content": words & CONTENT_WORDS,
        "header": tag == "header" or words & HEADER_WORDS,
        "furniture": tag in _BOILERPLATE_TAGS,
        "furniture_word": words & BOILERPLATE_WORDS,
    }
    return sum(_FLAG_BITS[name] for name, is_set in flags.items() if is_set)


@dataclass(slots=True)
class _Node:
    parent: int
    depth: int
    marks: int
    end: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0


class _BlockParser(HTMLParser):
    """Parses one page and appends its nodes in document order: the root, non-empty blocks and their text runs.

    A block with only one text run collapses into a leaf. Unclosed inline and hidden elements end with their block.
    """

    def __init__(self, nodes: list[_Node]):
        super().__init__()
        self._nodes = nodes
        self._blocks = [("", len(nodes))]
        self._open = Counter()
        self._unseen_tag = ""
        self._open_unseen = Counter()
        self._parts = []
        self._link_chars = 0
        self._inline_tags = 0
        self._in_link = False
        self._wrapper, self._wrapped = ("", 0), 0
        nodes.append(_Node(len(nodes), 0, 0))

    def read(self, html: str) -> None:
        # Browsers treat marked sections as comments, but HTMLParser rejects those it does not recognize.
        self.feed(html.replace("<![", "<! ["))
        self.close()
        while self._blocks:
            self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            closes_hidden = (
                self._unseen_tag in _IMPLIED_END_TAGS.get(tag, ())
                or self._unseen_tag == "p"
                and tag in _BLOCK_TAGS
            )
            if not closes_hidden or any(
                self._open_unseen[container]
                for container in ("dl", "ol", "table", "ul")
            ):
                self._open_unseen[tag] += 1
                return
            self._unseen_tag = ""
        if tag in _VOID_TAGS:
            if tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self._end_run()
        elif (
            tag in _IGNORED_TAGS
            or attrs
            and tag not in ("html", "body")
            and _is_hidden(dict(attrs))
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        else:
            names = " ".join(
                value or ""
                for name, value in attrs
                if name in ("class", "id", "role", "itemprop")
            )
            if tag in _BLOCK_TAGS:
                self._start_block(tag, _marks(tag, names))
            else:
                self._start_inline(tag, names)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and (self._open_unseen[tag] or not self._open[tag]):
            self._open_unseen[tag] = max(0, self._open_unseen[tag] - 1)
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = ""
            return
        self._unseen_tag = ""
        if self._open[tag]:
            while self._end_block() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_run()
        self._in_link &= tag != "a"
        if tag == self._wrapper[0]:
            self._wrapper = ("", 0)

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag and (self._parts or not data.isspace()):
            if not data.isspace():
                self._wrapped = self._wrapper[1] & (
                    self._wrapped if self._parts else -1
                )
            self._parts.append(data)
            self._link_chars += self._in_link * len(data)

    def _start_inline(self, tag: str, names: str) -> None:
        """Open an inline element. If `names` is non-empty, a text run fully inside the element inherits its flags."""
        self._inline_tags += 1
        self._in_link |= tag == "a"
        if (
            names
            and not self._parts
            and not self._wrapper[0]
            and tag not in ("html", "body")
        ):
            self._wrapper = (tag, _marks(tag, names))

    def _start_block(self, tag: str, flags: int) -> None:
        while self._blocks[-1][0] == "p" or self._blocks[-1][
            0
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_block()
        self._end_run()
        self._nodes.append(_Node(self._blocks[-1][1], len(self._blocks), flags))
        self._blocks.append((tag, len(self._nodes) - 1))
        self._open[tag] += 1

    def _end_block(self) -> str:
        tag, node_idx = self._blocks[-1]
        node = self._nodes[node_idx]
        is_leaf = bool(tag) and node_idx == len(self._nodes) - 1
        self._end_run(node if is_leaf else None)
        if is_leaf and not node.text:
            self._nodes.pop()
        node.end, self._wrapper = len(self._nodes), ("", 0)
        self._open[self._blocks.pop()[0]] -= 1
        return tag

    def _end_run(self, node: _Node | None = None) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            if node is None:
                node = _Node(
                    self._blocks[-1][1], len(self._blocks), 0, len(self._nodes) + 1
                )
                self._nodes.append(node)
            node.text, node.link_chars, node.inline_tags = (
                text,
                min(self._link_chars, len(text)),
                self._inline_tags,
            )
            node.marks |= self._wrapped
        self._parts, self._link_chars, self._inline_tags, self._wrapped = [], 0, 0, 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class DomForest:
    """DOM nodes for a batch of pages, in document order. Subtree `i` spans `[i, ends[i])`; a root is its own parent."""

    def __init__(self, pages: Iterable[str]):
        nodes: list[_Node] = []
        for html in pages:
            _BlockParser(nodes).read(html)
        self.texts = [node.text for node in nodes]
        rows = [
            (
                n.parent,
                n.depth,
                n.end,
                len(n.text),
                n.marks,
                n.link_chars,
                n.inline_tags,
            )
            for n in nodes
        ]
        columns = np.array(rows, np.int64).reshape(-1, 7).T.copy()
        (
            self.parents,
            self.depths,
            self.ends,
            self.chars,
            self._marks,
            self._link_chars,
            self._inline_tags,
        ) = columns
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node."""
        flags = {
            name: (self._marks & bit > 0).astype(np.int64)
            for name, bit in _FLAG_BITS.items()
        }
        parents = self.parents
        root = self.roots[self.pages]
        chars = np.maximum(self.in_subtree(self.chars), 1)
        runs = np.maximum(self.in_subtree(self.chars > 0), 1)
        non_link_chars = self.chars - self._link_chars
        offsets = np.cumsum(self.chars) - self.chars
        link_density = self.in_subtree(self._link_chars) / chars
        prose_ratio = self.in_subtree(flags["prose"] * self.chars) / chars
        articles = self.in_subtree(flags["article"])
        titles = self.in_subtree(flags["title"])

        # A form, a "has-sidebar" wrapper or an article tagged "social" is not boilerplate if it wraps the main content.
        boilerplate_hint = flags["furniture"] | flags["furniture_word"]
        main_markers = titles + self.in_subtree(flags["main"])
        has_main = (main_markers > 0) | (articles > 0) & (
            articles == articles[root]
        ) & (main_markers[root] == 0)
        wraps_main = has_main & (2 * chars > chars[root]) | (main_markers > 0) & (
            flags["article"] + flags["main"] > 0
        )
        in_boilerplate = self.on_path(boilerplate_hint * ~wraps_main) > 0
        in_article = self.on_path(flags["article"] * ~in_boilerplate) > 0
        in_header = self.on_path(flags["header"] * ~wraps_main) > 0
        content_titles = self.in_subtree(flags["title"] * ~in_boilerplate)
        child_chars = np.bincount(parents, non_link_chars * ~in_boilerplate, len(chars))
        is_densest = (child_chars > 0) & (
            child_chars == np.maximum.reduceat(child_chars, self.roots)[self.pages]
        )
        has_title_child = (
            np.bincount(parents, flags["title"] * ~in_boilerplate, len(chars)) > 0
        )
        in_content = (
            self.on_path((flags["main"] | flags["content"]) * ~in_boilerplate) > 0
        )

        has_cue = np.array(
            [
                not CUE_WORDS.isdisjoint(_FIRST_WORD_PATTERN.findall(text[:32].lower()))
                for text in self.texts
            ]
        )
        leaves = np.append(np.flatnonzero(self.chars), 0)
        leading_cue = has_cue[
            leaves[np.searchsorted(leaves[:-1], np.arange(len(chars)))]
        ] & (titles + articles == 0)

        attributes = [
            leading_cue,
            self.on_path(leading_cue) > 0,
            *flags.values(),
            self.on_path(boilerplate_hint),
        ]
        attributes += [
            self.on_path(flags["listing"]) > 0,
            self.in_subtree(boilerplate_hint)[root] > 0,
        ]
        position = [
            in_boilerplate,
            in_article,
            in_header,
            in_content,
            self.depths,
            (offsets - offsets[root]) / chars[root],
        ]
        landmarks = [
            self.in_subtree(in_article)[root] > 0,
            self.in_subtree(in_content)[root] > 0,
            articles > 0,
            content_titles > 0,
            content_titles[parents] > 0,
            content_titles[root] > 0,
            self.on_path(has_title_child) > 0,
            self.on_path(is_densest) > 0,
            self.in_subtree(is_densest) > 0,
            self.in_subtree(is_densest)[parents] > 0,
        ]
        density = [
            self.chars > 0,
            chars,
            runs,
            chars / runs,
            chars / (runs + self.in_subtree(self._inline_tags)),
        ]
        ratios = [link_density, prose_ratio, chars / chars[root]]
        siblings = [
            np.bincount(parents)[parents],
            chars / chars[parents],
            *(ratio[parents] for ratio in ratios),
        ]
        columns = [*position, *landmarks, *attributes, *ratios, *siblings, *density]
        return np.stack(columns, axis=1, dtype=np.float32, casting="unsafe")

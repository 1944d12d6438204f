"""Parse a web page into blocks of visible text, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by how the HTML standard renders them.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    """audio button canvas datalist iframe label noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# These tags have no semantics of their own, so their class is included in the path.
GENERIC_TAGS = frozenset({"div", "section", "td"})
_CONTAINER_TAGS = ("article", "div", "form", "section")
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate markers: tags, ARIA roles, and keywords in class names and ids.
BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr
    header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Class names such as "has-sidebar" and "tag-social" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
# Headings that mark a container as boilerplate when they are its first block.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|responses|advertisement|sponsored|related(?: \w+)?)\W*\d*\W*",
    re.I,
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A node in a page's tag-path tree, one per distinct path. ``headed`` is true if it has an ``h1`` child."""

    parent: TagPath | None
    tag: str
    headed: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element. Inline elements share the ``path`` of their enclosing block.

    ``chars`` counts the visible characters in the subtree, ``breaks`` counts the line breaks in the element's own
    text, and ``holds_core`` is true if the element is or contains a ``main`` or ``h1``.
    """

    tag: str
    parent: Element | None
    kind: str = ""
    marked: bool = False
    unshown: bool = False
    in_link: bool = False
    chars: int = 0
    breaks: int = 0
    holds_core: bool = False
    furniture: bool = False
    path: TagPath | None = None


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, directly under ``element``."""

    element: Element
    text: str
    link_chars: int


def extract_content_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the non-boilerplate blocks in document order, and all tag paths with parents before children.

    A container with a boilerplate marker is treated as a layout wrapper and kept if it contains an ``h1`` or
    ``main`` element and most of the text. Elements containing an ``h1`` or ``main`` get separate paths, even if no
    class distinguishes them from other elements.
    """
    parser = _BlockParser()
    # HTML treats marked sections as comments, and unknown ones would make the parser fail.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.holds_core |= element.holds_core
    paths: dict[tuple, TagPath] = {(): root.path}
    for element in elements:
        parent_path = element.path = element.parent.path
        if element.tag in BLOCK_TAGS:
            path_key = (parent_path, element.tag, element.kind, element.holds_core)
            element.path = paths.setdefault(path_key, TagPath(parent_path, element.tag))
            parent_path.headed |= element.tag == "h1"
        is_layout_wrapper = (
            element.tag in _CONTAINER_TAGS
            and element.holds_core
            and 2 * element.chars > root.chars
        )
        is_article_header = element.holds_core and parent_path.tag in (
            "article",
            "main",
        )
        element.furniture = element.parent.furniture or (
            element.marked and not is_layout_wrapper and not is_article_header
        )
    return [block for block in parser.blocks if not block.element.furniture], list(
        paths.values()
    )


class _BlockParser(HTMLParser):
    """A linear-time HTML parser that tolerates missing, unmatched and misnested end tags."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("", None, path=TagPath(None, ""))
        self.elements, self.blocks = [root], []
        self._blocks_before: dict[Element, int] = {}
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in BLOCK_TAGS:
            while (
                innermost_tag := self._open_blocks[-1].tag
            ) == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].unshown and not self._open_blocks[-1].unshown:
                    break
                self.handle_endtag(innermost_tag)
            if not self._open[-1].unshown:
                self.end_block()
        if tag == "br":
            self._open_blocks[-1].breaks += 1
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, parent, holds_core=tag in ("h1", "main"))
        element.marked = tag in BOILERPLATE_TAGS or (
            bool(attributes)
            and tag not in ("h1", "main")
            and _has_boilerplate_marker(attributes)
        )
        element.unshown = (
            parent.unshown
            or tag in NON_RENDERED_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if is_block:
            element.kind = (
                _DIGITS.sub("", attributes.get("class") or attributes.get("id", ""))
                if tag in GENERIC_TAGS
                else ""
            )
            # Per the HTML standard, a nested article is a comment on the enclosing article.
            element.marked |= tag == "article" and self._open_tags[tag] > 0
            self._blocks_before[element] = len(self.blocks)
            self._open_blocks.append(element)
        elif element.marked and not (self._open_tags["code"] or self._open_tags["pre"]):
            element.unshown = True
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("br", "p"):
                self.handle_data(" ")
            return
        while True:
            if (element := self._open.pop()) is self._open_blocks[-1]:
                if not element.unshown:
                    self.end_block()
                self._open_blocks.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).unshown:
            self._texts.append(data)
            if element.in_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._open_blocks[-1]
            if self._blocks_before.get(element.parent) == len(
                self.blocks
            ) and _BOILERPLATE_HEADING.fullmatch(text):
                element.parent.marked = True
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
            element.chars += len(text)
        self._texts, self._link_chars = [], 0


def _has_boilerplate_marker(attributes: dict[str, str]) -> bool:
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return any(
        word.lower() in BOILERPLATE_KEYWORDS
        for word in _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", names))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE.search(
        attributes["style"]
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )

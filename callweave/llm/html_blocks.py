"""Parse a page's HTML into text blocks in a single linear-time pass that tolerates malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Matches a comment, a non-text element, a tag or a declaration. Unclosed markup extends to the end of the page.
MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|template|noscript|iframe)(?=[\s/>])(?!\s*+/>).*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)"
)

# HTML tags grouped by structural role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table th tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer form menu nav object select svg video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_NAMES = {"header", "masthead"}

_MARKUP_RE = re.compile(MARKUP_PATTERN)
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_RE = re.compile(
    r"(?<![0-9A-Z])[A-Z][a-z]++(?![0-9])|(?<![0-9A-Za-z])[a-z]++(?![0-9]+[a-z])"
)
_HIDDEN_STYLE_RE = re.compile(
    r"(?i)(?<![\w-])(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)"
)


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or list item. ``box`` is the index of its container.

    ``slot`` hashes the tags and names of the enclosing containers, so it identifies a template position across pages.
    ``is_furniture`` is true when the markup identifies the block as boilerplate, such as a menu, ad or comment.
    """

    text: str
    box: int
    slot: int
    is_headline: bool
    is_link: bool
    is_furniture: bool


class Container(NamedTuple):
    """An element spanning the blocks in ``[first, beyond)``. Container 0 is the page root and is its own parent."""

    parent: int
    first: int
    beyond: int
    is_article: bool


class _OpenElement(NamedTuple):
    tag: str
    box: int
    slot: int
    in_article: bool
    in_header: bool
    is_furniture: bool


def parse_html(html: str) -> tuple[list[Block], list[Container]]:
    """Parse a page into blocks and containers, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP_RE.split(_OVERLONG_CHARREF_RE.sub("\ufffd", html))
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


def _parse_attributes(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = []
    for attribute in filter(values.get, ("class", "id", "role", "itemprop")):
        words = [word.lower() for word in _NAME_PART_RE.findall(values[attribute])]
        # A heading's id, such as "related-work", is usually just a slug of its text.
        if (
            attribute != "id"
            or tag not in _HEADING_TAGS
            or _BOILERPLATE_NAMES.issuperset(words)
        ):
            names += words
    is_hidden = (
        "hidden" in values
        or "hidden" in values.get("class", "").split()
        or values.get("aria-hidden", "").lower() == "true"
        or _HIDDEN_STYLE_RE.search(values.get("style", "")) is not None
    )
    return names, is_hidden


class _PageParser:
    """Tracks the stack of open elements and the blocks and containers parsed so far."""

    def __init__(self) -> None:
        self._stack = [_OpenElement("body", 0, 0, False, False, False)]
        self._depth: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._boxes = [Container(0, 0, 0, False)]
        self._furniture_boxes: set[int] = set()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_furniture:
            self._pieces.append(unescape(text))
            self._link_chars += len(text.strip()) if self._depth["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.close("p")
            if tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
                self.close(self._stack[-1].tag)
        elif tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return

        _, container_id, slot, in_article, in_header, in_boilerplate = self._stack[-1]
        # Inside a code block, classes such as "comment" are only syntax highlighting.
        is_highlighting = tag == "span" and (self._depth["pre"] or self._depth["code"])
        names, is_hidden = (
            _parse_attributes(tag, attributes)
            if attributes and not is_highlighting
            else ([], False)
        )
        is_boilerplate = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_NAMES.isdisjoint(names)
        )
        if tag in _CONTAINER_TAGS:
            self._boxes.append(
                Container(container_id, len(self._blocks), 0, tag == "article")
            )
            container_id = len(self._boxes) - 1
            slot = crc32(" ".join([tag, *names]).encode(), slot)
            if is_boilerplate:
                self._furniture_boxes.add(container_id)
        else:
            in_boilerplate = in_boilerplate or is_boilerplate
        in_article = in_article or tag == "article"
        in_header = (
            (in_header or not _HEADER_NAMES.isdisjoint([tag, *names]))
            and not in_article
            and tag != "main"
        )
        self._stack.append(
            _OpenElement(tag, container_id, slot, in_article, in_header, in_boilerplate)
        )
        self._depth[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and any unclosed elements inside it."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        depth = self._depth[tag]
        while self._depth[tag] == depth > 0:
            if self._stack[-1].tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                return
            element = self._stack.pop()
            self._depth[element.tag] -= 1
            if element.tag in _CONTAINER_TAGS:
                self._boxes[element.box] = self._boxes[element.box]._replace(
                    beyond=len(self._blocks)
                )

    def finish(self) -> tuple[list[Block], list[Container]]:
        """Close open elements and flag boilerplate. Wrappers of the headline and article are exempt regardless of name."""
        self._end_block()
        while len(self._stack) > 1:
            self.close(self._stack[-1].tag)
        self._boxes[0] = self._boxes[0]._replace(beyond=len(self._blocks))
        cum_chars, cum_headlines = [0], [0]
        for block in self._blocks:
            cum_chars.append(cum_chars[-1] + len(block.text))
            cum_headlines.append(cum_headlines[-1] + block.is_headline)
        is_boilerplate = [False] * len(self._boxes)
        for i, (parent, start, end, is_article) in enumerate(self._boxes):
            has_most_text = 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
            is_wrapper = cum_headlines[end] > cum_headlines[start] and (
                has_most_text or is_article
            )
            is_boilerplate[i] = is_boilerplate[parent] or (
                i in self._furniture_boxes and not is_wrapper
            )
        blocks = [
            block._replace(is_furniture=True) if is_boilerplate[block.box] else block
            for block in self._blocks
        ]
        return blocks, self._boxes

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            is_headline = self._depth["h1"] > 0
            is_link = 2 * self._link_chars > len(text)
            is_boilerplate = element.in_header and not is_headline
            self._blocks.append(
                Block(
                    text,
                    element.box,
                    element.slot,
                    is_headline,
                    is_link,
                    is_boilerplate,
                )
            )
        self._pieces, self._link_chars = [], 0

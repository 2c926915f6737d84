"""Parse HTML pages into visible text blocks annotated with markup features."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

# HTML tags, grouped by how they affect the text they contain.
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure legend li ol p pre summary"
    " table th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | HEADING_TAGS | _PARAGRAPH_TAGS
_STRUCTURAL_TAGS = HEADING_TAGS | frozenset("blockquote dl li pre table".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Allowlist for names that describe a layout or the article itself, such as "has-sidebar" and "entry-header".
_ALLOWED_NAME = re.compile(
    r"(has|with|no|tag|category)[-_].*|(article|entry|post|story)[-_]+header",
    re.IGNORECASE,
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments|replies|responses)( \(\d+\))?|leave a (comment|reply)"
)
_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")


class TextBlock(NamedTuple):
    """A block of visible text. ``path`` is a hash of the tags and classes from the root to its element.

    ``container`` is the path of the enclosing section, and ``article`` that of the enclosing ``<article>``, or 0.
    ``in_structure`` is true inside a heading, quotation, list, table or code sample within that article.
    ``is_furniture`` is true if the markup identifies the block as boilerplate.
    """

    text: str
    tag: str
    path: int
    container: int
    article: int
    in_main: bool
    in_structure: bool
    is_furniture: bool
    is_link: bool


class ParsedPage(NamedTuple):
    """Blocks in document order, and the block range of each ``container`` from its first occurrence to its last."""

    blocks: list[TextBlock]
    extents: dict[int, range]


@dataclass
class _Element:
    tag: str = ""
    path: int = 0
    container: int = 0
    first_block: int = 0
    article: int = 0
    in_main: bool = False
    in_structure: bool = False
    # Inside an article's own header, only headings count as content.
    in_header: bool = False
    hidden: bool = False
    furniture: bool = False
    # Likely boilerplate based only on its name or position. Cleared if it turns out to wrap the article.
    suspect: bool = False


def parse_page(html: str | None) -> ParsedPage:
    """Parse a page, tolerating malformed HTML. Character references are decoded and whitespace is collapsed."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    return ParsedPage(parser.blocks, parser.extents)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.extents: dict[int, range] = {}
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        self._in_link |= tag == "a"
        attributes = {name: value or "" for name, value in attrs}
        hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )
        has_boilerplate_name = (
            tag not in ("html", "body", "main")
            and not self._open_tags["pre"]
            and _has_boilerplate_name(tag, attributes)
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes, hidden, has_boilerplate_name)
        elif hidden or has_boilerplate_name or self._open_tags[tag]:
            self._push(replace(self._open[-1], tag=tag, hidden=True))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _CONTAINER_TAGS
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class would reject unknown keywords."""
        return self.parse_bogus_comment(position)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open:
            self._pop()
        self.extents[0] = range(len(self.blocks))

    def _open_block(
        self,
        tag: str,
        attributes: dict[str, str],
        hidden: bool,
        has_boilerplate_name: bool,
    ) -> None:
        while self._open[-1].tag == "p" or (
            self._open[-1].tag == tag and tag in _CLOSED_BY_SIBLING
        ):
            self._pop()
        parent = self._open[-1]
        role = attributes.get("role")
        is_main = "main" in (tag, role)
        is_article = "article" in (tag, role)
        if parent.suspect and (is_main or (tag == "h1" and parent.article)):
            for ancestor in self._open:
                ancestor.suspect = False
        path = crc32(f"{tag}.{attributes.get('class', '')}".encode(), parent.path)
        # Following the HTML standard, treat a nested article as a comment on the outer one.
        is_article_header, is_nested_article = (
            bool(parent.article) and flag for flag in (tag == "header", is_article)
        )
        element = _Element(
            tag=tag,
            path=path,
            container=(
                parent.path if parent.tag in _CONTAINER_TAGS else parent.container
            ),
            first_block=len(self.blocks),
            article=parent.article or path * is_article,
            in_main=parent.in_main or is_main,
            in_structure=parent.in_structure
            or (bool(parent.article) and tag in _STRUCTURAL_TAGS),
            in_header=parent.in_header or is_article_header,
            hidden=parent.hidden or hidden,
            furniture=parent.furniture
            or role in _BOILERPLATE_ROLES
            or (tag in _BOILERPLATE_TAGS and not is_article_header),
            suspect=parent.suspect
            or has_boilerplate_name
            or is_nested_article
            or tag == "form",
        )
        self._push(element)

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _CONTAINER_TAGS:
            start = (
                self.extents[element.path].start
                if element.path in self.extents
                else element.first_block
            )
            self.extents[element.path] = range(start, len(self.blocks))
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = "".join(self._pieces).strip()
        element = self._open[-1]
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        if element.tag in HEADING_TAGS and self._opens_comments(text):
            element.furniture = self._open[-2].furniture = True
        if text:
            is_boilerplate = (
                element.furniture
                or element.suspect
                or (element.in_header and element.tag not in HEADING_TAGS)
            )
            dom_context = (
                element.tag,
                element.path,
                element.container,
                element.article,
                element.in_main,
            )
            is_link = 2 * self._link_chars > len(text)
            self.blocks.append(
                TextBlock(
                    text, *dom_context, element.in_structure, is_boilerplate, is_link
                )
            )
        self._pieces, self._link_chars = [], 0

    def _opens_comments(self, heading: str) -> bool:
        section = self._open[-2]
        is_first_block = section.tag in (
            "div",
            "section",
        ) and section.first_block == len(self.blocks)
        return is_first_block and bool(_COMMENTS_HEADING.fullmatch(heading.lower()))


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    """Check the classes and id for a boilerplate keyword. A heading's id is ignored, as it only repeats the text."""
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    )
    parts = (
        part.lower()
        for name in names
        if not _ALLOWED_NAME.fullmatch(name)
        for part in _NAME_PART.findall(name)
    )
    return not _BOILERPLATE_NAMES.isdisjoint(parts)

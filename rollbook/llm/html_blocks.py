"""Parse a web page into text blocks, each annotated with its tag path.

Like a browser, the parser tolerates malformed HTML such as unclosed and unmatched tags. It runs in
time linear in the page size, regardless of nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import count
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary hgroup "
    "table caption thead tbody tfoot tr td th"
)
_BOILERPLATE_TAGS = _name_set("nav menu header footer aside form dialog")
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _name_set("main article section div center fieldset")
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "script style title textarea noscript iframe noembed noframes"
)
_SKIPPED_TAGS = _name_set(
    "template svg canvas object audio video select button label datalist"
)
_IMPLIED_TAGS = _name_set("html head body")
_FORM_TAGS = _name_set("form input select")
# Maps a start tag to the elements it closes if they are the innermost open blocks.
_IMPLICITLY_CLOSES = {
    "li": _name_set("p li"),
    **dict.fromkeys(["dt", "dd"], _name_set("p dt dd")),
    **dict.fromkeys(["td", "th"], _name_set("p td th")),
    "tr": _name_set("p td th tr"),
    **dict.fromkeys(["tbody", "tfoot"], _name_set("p td th tr thead tbody")),
}
_CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "header masthead topbar banner footer contentinfo copyright "
    "sidebar aside complementary widget related recommended share sharing social "
    "notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe signup login "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond discussion"
)

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
          | !-- (?: -?> | .*? (?:--!?>|\Z) )
          | [!?/] [^>]* (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+\b")
# Names like "has-sidebar", "tag-cookies" or "post-header" match a keyword but mark article content.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:\b|_)(?:has|with|without|no|tag|category)[-_]\S*|(?:article|post|entry|story)[-_]+header"
)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block elements from the root, identified by their tags and classes.

    ``container`` is the path of the enclosing article or, if there is none, of the nearest layout
    element. Prose elements such as paragraphs, lists and tables do not count as layout.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    name: str = ""
    container: "TagPath" = field(init=False)
    in_article: bool = field(init=False)
    in_main: bool = field(init=False)

    def __post_init__(self) -> None:
        parent = self.parent
        self.in_article = self.tag == "article" or bool(parent and parent.in_article)
        self.in_main = self.tag in ("article", "main") or bool(
            parent and parent.in_main
        )
        if parent and parent.tag == "td" and not parent.in_article:
            self.container = parent
        elif parent and (parent.in_article or self.tag in _PROSE_TAGS):
            self.container = parent.container
        else:
            self.container = self


class Block(NamedTuple):
    """The text between two block boundaries, with its non-link character count.

    ``number`` is the block's index in the page. ``holder`` is the id of its container element,
    which distinguishes elements that share the same container path.
    """

    number: int
    path: TagPath
    holder: int
    text: str
    unlinked: int

    @property
    def is_headline(self) -> bool:
        """Whether the block is an ``<h1>`` heading."""
        return self.path.tag == "h1"


class LayoutBox(NamedTuple):
    """The block range of a layout element, and whether it contains form fields."""

    start: int
    stop: int
    has_fields: bool


class BoilerplateRegion(NamedTuple):
    """The block range of a boilerplate element. ``marks`` holds the matching tags and keywords."""

    start: int
    stop: int
    marks: frozenset[str]


class Page(NamedTuple):
    """A parsed page: blocks in document order, boilerplate regions and layout boxes by path."""

    blocks: list[Block]
    furniture: list[BoilerplateRegion]
    boxes: dict[TagPath, list[LayoutBox]]

    def within(self, box: LayoutBox) -> list[Block]:
        """Return the blocks in ``box``. The result is never empty."""
        return self.blocks[box.start : box.stop]


class _Element(NamedTuple):
    tag: str
    path: TagPath
    holder: int = 0
    unread: bool = False
    linked: bool = False
    first_block: int = 0
    marks: frozenset[str] = frozenset()
    fields_before: int = 0
    in_marked_span: bool = False


def parse_page(html: str) -> Page:
    """Parse a page into blocks, decoding character references and normalising whitespace."""
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(html, pos).start()
        elif tag and tag not in _IMPLIED_TAGS:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    return parser.finish()


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return the class or id without numeric suffixes, boilerplate keywords and a hidden flag."""
    if not attributes:
        return "", frozenset(), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [values.get(attribute, "") for attribute in ("class", "id", "role")]
    words = map(
        str.lower, _NAME_WORD.findall(_IGNORED_NAME_PATTERN.sub("", " ".join(names)))
    )
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    hidden = hidden or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return (
        _NUMERIC_SUFFIX.sub("", names[0] or names[1]),
        _BOILERPLATE_KEYWORDS.intersection(words),
        hidden,
    )


class _PageParser:
    """Tracks the stack of open elements in a page and collects its text blocks."""

    def __init__(self) -> None:
        self.page = Page([], [], {})
        self.stack = [_Element("", TagPath())]
        self.open_tags: Counter[str] = Counter()
        self.paths: dict[tuple[TagPath, str, str], TagPath] = {}
        self.numbers = count(1)
        self.pieces: list[str] = []
        self.linked = 0
        self.has_unmarked_text = False
        self.fields = 0

    def text(self, raw: str) -> None:
        current = self.stack[-1]
        if not current.unread:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.pieces.append(text)
            self.has_unmarked_text |= not current.in_marked_span and bool(text.strip())
            if current.linked:
                self.linked += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        self.fields += tag in _FORM_TAGS
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            if tag in ("br", "hr") and not self.stack[-1].unread:
                self._end_block()
            return
        name, markers, hidden = _parse_attributes(attributes)
        # Custom elements, such as <cookie-banner>, have their keywords in the tag name.
        tag_markers = _BOILERPLATE_KEYWORDS.intersection(
            tag.split("-") if "-" in tag else ()
        )
        if tag in _BLOCK_TAGS or tag_markers:
            element = self._block(tag, name, markers | tag_markers, hidden)
        else:
            parent = self.stack[-1]
            skipped = parent.unread or hidden or tag in _SKIPPED_TAGS
            in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
            # Inside prose, these keywords are only style names, e.g. "comment" in a code listing.
            in_boilerplate = parent.in_marked_span or (
                bool(markers) and parent.path.tag not in _PROSE_TAGS
            )
            element = _Element(
                tag,
                parent.path,
                parent.holder,
                skipped,
                in_link,
                in_marked_span=in_boilerplate,
            )
        self.stack.append(element)
        self.open_tags[tag] += 1

    def _block(
        self, tag: str, name: str, markers: frozenset[str], hidden: bool
    ) -> _Element:
        while (open_tag := self.stack[-1].path.tag) in _IMPLICITLY_CLOSES.get(
            tag, _CLOSED_BY_ANY_BLOCK
        ):
            self.end(open_tag)
        self._end_block()
        parent = self.stack[-1]
        path = self._path(parent.path, tag, name)
        container_id = next(self.numbers) if path.container is path else parent.holder
        markers = (
            frozenset() if tag == "main" else markers | ({tag} & _BOILERPLATE_TAGS)
        )
        # A header inside an article contains the headline, so it is not boilerplate.
        markers = markers - {"header"} if parent.path.in_main else markers
        # The HTML spec reserves nested articles for comments and similar content.
        markers = (
            markers | {"comment"}
            if tag == "article" and parent.path.in_article
            else markers
        )
        skipped = parent.unread or hidden
        first_block = len(self.page.blocks)
        return _Element(
            tag,
            path,
            container_id,
            skipped,
            parent.linked,
            first_block,
            markers,
            self.fields,
        )

    def _path(self, parent: TagPath, tag: str, name: str = "") -> TagPath:
        if (parent, tag, name) not in self.paths:
            self.paths[parent, tag, name] = TagPath(tag, parent, name)
        return self.paths[parent, tag, name]

    def end(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _pop(self) -> str:
        if is_block := self.stack[-1].tag == self.stack[-1].path.tag:
            self._end_block()
        element = self.stack.pop()
        self.open_tags[element.tag] -= 1
        path = element.path
        block_range = (element.first_block, len(self.page.blocks))
        if element.marks:
            self.page.furniture.append(BoilerplateRegion(*block_range, element.marks))
        if is_block and path.tag not in _PROSE_TAGS and block_range[0] < block_range[1]:
            box = LayoutBox(
                *block_range, has_fields=self.fields > element.fields_before
            )
            self.page.boxes.setdefault(path, []).append(box)
        return element.tag

    def _end_block(self) -> None:
        if self.pieces:
            if self.has_unmarked_text:
                text = " ".join("".join(self.pieces).split())
                current = self.stack[-1]
                non_link_chars = max(0, len(text) - self.linked)
                is_link = current.path.tag == "li" and not non_link_chars
                path = self._path(current.path, "a") if is_link else current.path
                blocks = self.page.blocks
                blocks.append(
                    Block(len(blocks), path, current.holder, text, non_link_chars)
                )
            self.pieces, self.linked, self.has_unmarked_text = [], 0, False

    def finish(self) -> Page:
        while len(self.stack) > 1:
            self._pop()
        self._end_block()
        return self.page

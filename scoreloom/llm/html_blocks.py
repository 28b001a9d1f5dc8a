"""Parse an HTML page into text blocks, each annotated with metadata from its markup.

Like a browser, the parser tolerates tags that are unclosed, closed twice or truncated.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_DEPTH = 256

# Element categories, based on the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, ARIA roles and class name tokens that sites use to mark boilerplate around an article.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer foot footer masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing side sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Class names with these prefixes describe a state or a topic, not the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks from index ``first`` (inclusive) to ``end`` (exclusive).

    Attributes:
        slot: The element's path of tags and class names, shared by pages with the same template.
        role: "article", "main", "header", "furniture" (boilerplate), "link", "hidden" or empty.
    """

    tag: str
    slot: str
    role: str
    parent: "Element | None"
    first: int
    end: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A run of text between block-level tags, with its ancestor elements, innermost first."""

    text: str
    link_share: float
    lineage: list[Element]

    @property
    def slot(self) -> str:
        return self.lineage[0].slot

    @property
    def is_heading(self) -> bool:
        return self.lineage[0].tag in _HEADING_TAGS


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(html, pos)
            pos = end_match.start() if end_match else len(html)
    parser.add_text(html[pos:])
    return parser.finish()


class _BlockParser:
    """Tracks the stack of open elements and collects the page's text into blocks."""

    def __init__(self):
        self._open = [Element("", "/", "", None, 0)]
        self._open_tags = defaultdict(int)
        self._open_roles = defaultdict(int)
        self._container = self._open[0]
        self._blocks = []
        self._pieces = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._open_roles["hidden"]:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open_roles["link"]:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while self._container.tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self._pop()
        if tag == "br":
            self._pieces.append(" ")
        is_empty = (
            tag in _VOID_TAGS
            or not is_block
            and tag != "a"
            and attributes.endswith("/")
        )
        if is_empty or len(self._open) > _MAX_DEPTH:
            return
        segment, role = _classify_element(
            tag, attributes if is_block or tag != "a" else ""
        )
        path = f"{self._container.slot}/{segment}"
        self._open.append(Element(tag, path, role, self._container, len(self._blocks)))
        self._open_tags[tag] += 1
        self._open_roles[role] += 1
        if is_block:
            self._container = self._open[-1]

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open_tags[tag] and self._pop().tag != tag:
                pass
        elif self._open_tags[tag]:
            # Close only the inline element, even if a block that started inside it is still open.
            self._pop(
                max(
                    index
                    for index, element in enumerate(self._open)
                    if element.tag == tag
                )
            )

    def finish(self) -> list[Block]:
        self._end_block()
        for element in self._open:
            element.end = len(self._blocks)
        return self._blocks

    def _pop(self, index: int = -1) -> Element:
        element = self._open.pop(index)
        element.end = len(self._blocks)
        self._open_tags[element.tag] -= 1
        self._open_roles[element.role] -= 1
        if element is self._container:
            self._container = element.parent
        return element

    def _end_block(self) -> None:
        if self._pieces and (text := "".join(self._pieces).strip()):
            # The space is the only whitespace character that counts as printable.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            ancestors = [self._container]
            while ancestors[-1].parent:
                ancestors.append(ancestors[-1].parent)
            self._blocks.append(Block(text, self._link_chars / len(text), ancestors))
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's ``slot`` path segment (ignoring digits in class and ID) and its role."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    non_modifiers = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    tokens = [token.lower() for token in _NAME_PART.findall(non_modifiers)]
    aria_role = values.get("role", "").lower()

    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if (
        is_hidden
        or tag in _NON_PROSE_TAGS
        or _INVISIBLE_STYLE.search(values.get("style", ""))
    ):
        role = "hidden"
    elif tag in ("html", "body"):
        role = ""
    elif "main" in (tag, aria_role):
        role = "main"
    elif (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or _BOILERPLATE_NAMES & set(tokens)
    ):
        role = "furniture" if tag in _BLOCK_TAGS else "hidden"
    elif "article" in (tag, aria_role) or values.get("itemprop") == "articleBody":
        role = "article"
    elif "header" in (tag, *tokens):
        role = "header"
    else:
        role = "link" if tag == "a" else ""
    return ".".join([tag, *tokens[:4]]), role

"""Parse real-world HTML into an element tree, handling omitted start and end tags."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

# Tag categories, based on the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre search section
    summary table ul xmp""".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup", "col"}

_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr", "colgroup"}
_TABLE_SCOPE = frozenset({"table", "template"})
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object", "marquee"}
_LIST_ITEM_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS - {"address", "div", "p"}

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE),
    "option": ({"option"}, _DEFAULT_SCOPE | {"select"}),
    "optgroup": ({"optgroup"}, _DEFAULT_SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _DEFAULT_SCOPE | {"ruby"}),
    "a": ({"a"}, _DEFAULT_SCOPE | BLOCK_TAGS),
    "button": ({"button"}, _DEFAULT_SCOPE),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Element:
    """An HTML element whose children are elements or text strings."""

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children: list[Element | str] = []


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("text", "", text)``, ``("start", tag, attributes)`` and ``("end", tag, "")`` tokens."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", "", _decode_entities(html[position : markup.start()])
        position = markup.end()
        closing = markup[1]
        tag = (markup[2] or "").lower()
        if tag:
            yield ("end", tag, "") if closing else ("start", tag, markup[3])
        # <style> and <title> can be self-closing in SVG.
        is_empty = closing or (tag in ("style", "title") and markup[3].endswith("/"))
        if tag in RAW_TEXT_TAGS and not is_empty:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            text, position = html[position:end], end
            yield "text", "", (
                _decode_entities(text) if tag in ("textarea", "title") else text
            )
    yield "text", "", _decode_entities(html[position:])


class Page:
    """A parsed HTML page: its ``body`` tree, plus the ``title`` and ``styles`` found anywhere in it.

    Head elements are not rendered, so they are stored as children of the body, and ``root`` holds
    only attributes. ``styles`` is a list of ``(media, stylesheet)`` pairs.
    """

    def __init__(self, html: str):
        self.root = Element("html")
        self.body = Element("body")
        self.title: str | None = None
        self.styles: list[tuple[str, str]] = []
        # Stack of open elements. None marks an inline element closed while a nested block is open.
        self._open: list[Element | None] = [self.body]
        # Index stack depths by tag and for non-block elements, to avoid a stack scan on every tag.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []
        html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        for token_type, tag, content in _tokens(html.replace("\0", "")):
            if token_type == "start":
                self._start(tag, content)
            elif token_type == "end":
                self._end(tag)
            elif content:
                self._text(content)

    def _find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in scope that matches ``tags``, or 0."""
        if len(self._open) > 1 and self._open[-1].tag in tags:
            return len(self._open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        if depth := self._find(tags, scope):
            self._close_from(depth)
        return depth > 0

    def _close_from(self, depth: int, keep_blocks: bool = False) -> None:
        """Close open elements at ``depth`` or deeper, leaving blocks open if ``keep_blocks``."""
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self._open[inline_depth].tag].pop()
            self._open[inline_depth] = None
        while self._open[-1] is None or (len(self._open) > depth and not keep_blocks):
            if block := self._open.pop():
                self._depths[block.tag].pop()

    def _insert(self, node: Element | str) -> None:
        """Append a node to the current element.

        Content between table cells is inserted before the table instead (foster parenting).
        """
        is_non_table_node = isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        if is_non_table_node and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._open[self._find({"table"}, ()) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _push(self, element: Element) -> None:
        self._insert(element)
        self._depths[element.tag].append(len(self._open))
        if element.tag not in BLOCK_TAGS:
            self._inline_depths.append(len(self._open))
        self._open.append(element)

    def _text(self, text: str) -> None:
        parent_tag = self._open[-1].tag
        if parent_tag == "style" and not self._find({"template"}, ()):
            self.styles.append((self._open[-1].attributes.get("media", ""), text))
        elif (
            parent_tag == "title" and self.title is None and not self._find({"svg"}, ())
        ):
            self.title = " ".join(text.split())
        elif parent_tag not in _TABLE_STRUCTURE_TAGS or text.strip():
            self._insert(text)

    def _enter_table(self, tag: str) -> bool:
        """Close elements up to a valid parent for a table part, opening an implied row if needed.

        Return False if no table is in scope.
        """
        parent_tags = {"table"}
        parent_tags |= ROW_GROUP_TAGS if tag == "tr" or tag in CELL_TAGS else set()
        parent_tags |= {"tr"} if tag in CELL_TAGS else set()
        if depth := self._find(parent_tags, _TABLE_SCOPE):
            self._close_from(depth + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        return depth > 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {
            name.lower(): _decode_entities("".join(value)) for name, *value in matches
        }
        if tag in ("html", "body"):
            implied_element = self.root if tag == "html" else self.body
            for name, value in attributes.items():
                implied_element.attributes.setdefault(name, value)
        if tag in ("html", "head", "body") or (
            tag in TABLE_PART_TAGS and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag == "table":
            self._close({"table"}, _DEFAULT_SCOPE)
        self._push(Element(tag, attributes))
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and self._find({"svg", "math"}, ())
        ):
            self._close_from(len(self._open) - 1)

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._insert(Element("br"))
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif (
            tag in BLOCK_TAGS
            or tag in _DEFAULT_SCOPE
            or tag in ("button", "select", "audio", "video")
        ):
            scope = _DEFAULT_SCOPE | {"ol", "ul"} if tag == "li" else _DEFAULT_SCOPE
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self._insert(Element("p"))
        elif depth := self._find({tag}, _DEFAULT_SCOPE):
            # Closing an inline element leaves any block nested inside it open.
            self._close_from(depth, keep_blocks=True)

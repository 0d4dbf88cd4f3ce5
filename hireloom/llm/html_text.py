"""Extract the visible text of web pages, laid out as a text browser would render it."""

import re
import unicodedata
from collections.abc import Generator, Iterator
from itertools import accumulate, chain
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import map_column
from hireloom.llm.html_style import PREFORMATTED_TAGS, Style, StyleSheet
from hireloom.llm.html_tree import HEADING_TAGS, ROW_GROUP_TAGS, Element, Page
from hireloom.llm.tables import pack_rows, unpack_rows

# Tag groups, based on the default style sheet in the HTML standard.
LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
INDENTED_TAGS = frozenset({"blockquote", "dd"})

# Wider cells are not truncated, but the other cells in their column are not padded to match.
MAX_PADDED_WIDTH = 60
CELL_SEPARATOR = " | "

# Roman numerals in descending order of value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER = re.compile(r"\s*([+-]?\d{1,9})", re.ASCII)

# A trampolined layout step: it yields nested steps instead of recursing and is sent their results.
Layout = Generator


def _run_layout(layout: Layout) -> list[str]:
    """Run a layout on an explicit stack, since page nesting can exceed Python's recursion limit."""
    stack, result = [layout], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width of a text in terminal columns."""
    if text.isascii():
        return len(text)
    num_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in text)
    return len(text) + num_wide - sum(unicodedata.combining(char) > 0 for char in text)


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per ``list_type``, falling back to decimal."""
    numeral = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = ascii_lowercase[letter_index] + numeral
    elif list_type in ("i", "I") and 0 < number < 4_000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


class _ListCounter:
    """Generates the item markers of an ordered list."""

    def __init__(self, ordered_list: Element):
        num_items = sum(
            getattr(child, "tag", "") == "li" for child in ordered_list.children
        )
        default_start, self._step = (
            (num_items, -1) if "reversed" in ordered_list.attributes else (1, 1)
        )
        self._next = _get_int_attribute(ordered_list, "start", default_start)
        self._kind = ordered_list.attributes.get("type", "1")

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return (
            _format_list_number(number, item.attributes.get("type", self._kind)) + ". "
        )


class _FlowLayout:
    """Lays out the content of one element as ``lines``, each prefixed with ``indent``."""

    def __init__(self, sheet: StyleSheet, element: Element, indent: str = ""):
        self.lines: list[str] = []
        self._sheet = sheet
        self._in_item = element.tag == "li"
        self._element, self._indent = element, indent
        self._line: list[str] = []
        self._space_due = self._gap_due = False
        self._numbering: _ListCounter | None = None

    def lay_out(self, style: Style) -> Layout:
        yield self._add_children(self._element, style)
        self._end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _add_lines(self, lines: list[str]) -> None:
        if lines and self._gap_due and self.lines and self.lines[-1]:
            self.lines.append("")
        self._gap_due &= not lines
        self.lines += lines

    def _end_line(self, even_if_empty: bool = False, gap: bool = False) -> None:
        line = "".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip()
        if line:
            self._add_lines([self._indent + line])
        elif even_if_empty and self.lines and not self._gap_due:
            self.lines.append("")
        self._line, self._space_due = [], False
        self._gap_due |= gap

    def _add_text(self, text: str, style: Style) -> None:
        white_space = style.white_space
        preserve_newlines = (
            white_space.startswith("pre") or white_space == "break-spaces"
        )
        for i, segment in enumerate(text.split("\n") if preserve_newlines else [text]):
            if i:
                self._end_line(even_if_empty=True)
            content = segment
            if not preserve_newlines or white_space == "pre-line":
                segment = _SPACES.sub(" ", segment)
                content = segment.strip(" ")
            self._space_due |= segment[:1] != content[:1]
            if content:
                self._line += (
                    [" ", content] if self._space_due and self._line else [content]
                )
                self._space_due = segment[-1] != content[-1]

    def _add_children(self, parent: Element, parent_style: Style) -> Layout:
        for child, style in self._sheet.shown(parent, parent_style):
            if isinstance(child, str):
                self._add_text(child, style)
            elif child.tag == "br":
                self._end_line(even_if_empty=True)
            elif (
                style.display.startswith(("inline", "contents"))
                and child.tag != "table"
            ):
                yield self._add_children(child, style)
            else:
                needs_gap = child.tag in BLANK_LINE_TAGS and not (
                    self._in_item and child.tag in LIST_TAGS
                )
                self._end_line(gap=needs_gap)
                yield from self._add_block(child, style)
                self._end_line(gap=needs_gap)

    def _add_block(self, block: Element, style: Style) -> Layout:
        if block.tag == "table":
            lines = yield _layout_table(self._sheet, block, style)
            self._add_lines([line and self._indent + line for line in lines])
        elif block.tag == "li" or block.tag in INDENTED_TAGS:
            prefix = self._indent + (self._marker(block) if block.tag == "li" else "  ")
            if lines := (
                yield _FlowLayout(self._sheet, block, " " * len(prefix)).lay_out(style)
            ):
                lines[0] = prefix + lines[0][len(prefix) :]
            self._add_lines(lines)
        elif block.tag in LIST_TAGS:
            outer_counter = self._numbering
            self._numbering = _ListCounter(block) if block.tag == "ol" else None
            yield self._add_children(block, style)
            self._numbering = outer_counter
        else:
            yield self._add_children(block, style)

    def _marker(self, item: Element) -> str:
        return self._numbering.marker(item) if self._numbering else "- "


# A table cell: start column, end column (exclusive) and lines of text.
Cell = tuple[int, int, list[str]]


def _place_cells(sheet: StyleSheet, rows: list[tuple[Element, Style]]) -> Layout:
    """Assign columns to a row group's cells, skipping those occupied by an earlier ``rowspan``."""
    rowspans: dict[int, tuple[int, int]] = {}
    grid: list[list[Cell]] = []
    for row_index, (row, row_style) in enumerate(rows):
        cells, column = [], 0
        for cell, style in sheet.shown(row, row_style):
            while rowspans.get(column, (0, 0))[1] > row_index:
                column = rowspans[column][0]
            end = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            rowspans[column] = end, row_index + (
                _get_int_attribute(cell, "rowspan", 1) or len(rows)
            )
            if lines := (yield _FlowLayout(sheet, cell).lay_out(style)):
                cells.append((column, end, lines))
            column = end
        grid.append(cells)
    return grid


def _align_columns(rows: list[list[Cell]]) -> Iterator[str]:
    """Yield the aligned lines of a table, omitting columns in which no non-empty cell starts."""
    starts = sorted({start for row in rows for start, _, _ in row})
    if len(starts) == 1:
        yield from chain.from_iterable(lines for row in rows for _, _, lines in row)
        return
    column_index = {start: i for i, start in enumerate(starts)}
    widths = [0] * len(starts)
    for start, end, lines in sorted(
        (c for row in rows for c in row), key=lambda c: c[1] - c[0]
    ):
        first = last = column_index[start]
        while last + 1 < len(starts) and starts[last + 1] < end:
            last += 1
        span_width = sum(widths[first : last + 1]) + len(CELL_SEPARATOR) * (
            last - first
        )
        cell_width = max(map(_display_width, lines))
        widths[last] += (
            max(cell_width - span_width, 0) if cell_width <= MAX_PADDED_WIDTH else 0
        )
    offsets = [0, *accumulate(width + len(CELL_SEPARATOR) for width in widths)]
    for row in rows:
        line_index = 0
        while row := [cell for cell in row if len(cell[2]) > line_index]:
            parts, line_width = [], 0
            for start, _, lines in row:
                if offset := offsets[column_index[start]]:
                    parts.append(CELL_SEPARATOR.rjust(offset - line_width))
                    line_width += len(parts[-1])
                parts.append(lines[line_index])
                line_width += _display_width(lines[line_index])
            yield "".join(parts).rstrip()
            line_index += 1


def _layout_table(sheet: StyleSheet, table: Element, table_style: Style) -> Layout:
    captions = []
    grid = []
    row_groups = [("tbody", [])]
    for child, style in sheet.shown(table, table_style):
        if child.tag == "tr":
            row_groups[-1][1].append((child, style))
        elif child.tag in ROW_GROUP_TAGS:
            row_groups += [(child.tag, list(sheet.shown(child, style))), ("tbody", [])]
        else:
            captions += yield _FlowLayout(sheet, child).lay_out(style)
    row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group[0]))
    for _, rows in row_groups:
        grid += yield _place_cells(sheet, rows)
    return [*captions, *_align_columns(grid)]


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    page = Page(html)
    sheet = StyleSheet(page)
    return page.title, "\n".join(
        _run_layout(_FlowLayout(sheet, page.body).lay_out(sheet.body))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and all visible ``text`` of each page's ``html``, without a shuffle.

    Block elements start new lines, and blank lines separate paragraphs, headings, lists and tables.
    List items get markers and indentation, and table cells are aligned. Scripts, comments,
    collapsed ``<details>`` and content hidden by ``hidden``, ``display`` or ``visibility`` are
    dropped; menus and footers are visible, so they are kept. Scripts are not executed and external
    style sheets are not fetched.

    Any string is accepted, however long or malformed. Null and empty pages give empty text, and the
    title is null if missing. Duplicate rows get identical results; empty input gives empty output.
    """

    def render_batch(batch) -> list[tuple]:
        return [
            render((html or b"").decode(errors="replace")) for html in batch.to_pylist()
        ]

    rendered = map_column(
        F.col("html").cast("binary"), render_batch, "title string, text string"
    )
    packed_df = pack_rows(pages, rendered.alias("page"))
    return unpack_rows(packed_df, title=F.col("page.title"), text=F.col("page.text"))

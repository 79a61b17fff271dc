"""Render the visible content of web pages as plain text, preserving layout.

There is no boilerplate removal, so visible menus and footers are kept. Inline and embedded styles
are applied; external style sheets and scripts are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.html_style import inline_style_sheets, parse_inline_style
from tapehouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse,
    tag_set,
)
from tapehouse.llm.shards import map_shards

# Tags that the default browser style sheet hides, surrounds with margins, or renders with whitespace preserved.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video"
)
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | tag_set("caption legend option tr")

# Wider cells are rendered in full, but do not count towards the column width.
MAX_COLUMN_WIDTH = 60
_MAX_SPAN = 1000
_CELL_SEPARATOR = " | "

_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")

# Roman numerals, including the subtractive pairs.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_MAX_ROMAN = 3999


def _is_displayed(element: Element) -> bool:
    is_closed_dialog = element.name == "dialog" and "open" not in element.attributes
    default = "none" if is_closed_dialog or "hidden" in element.attributes else None
    return (
        element.name not in _HIDDEN_TAGS
        and parse_inline_style(element).get("display", default) != "none"
    )


def _is_visible(element: Element, inherited: bool) -> bool:
    return {"hidden": False, "collapse": False, "visible": True}.get(
        parse_inline_style(element).get("visibility"), inherited
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _width(text: str) -> int:
    """Return the display width in terminal columns, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list item number as letters (``a``, ``A``) or Roman numerals (``i``, ``I``), falling back to digits."""
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            label = chr(ord("a") + letter_index) + label
    elif list_type in ("i", "I") and 0 < number <= _MAX_ROMAN:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            label += numeral * count
    return (label.upper() if list_type.isupper() else label) or str(number)


@dataclass
class _ListCounter:
    """Numbering state of an ordered list."""

    upcoming: int
    step: int
    kind: str

    @classmethod
    def of(cls, list_element: Element) -> _ListCounter:
        start, step = 1, 1
        if "reversed" in list_element.attributes:
            start = sum(
                item.name == "li" and _is_displayed(item)
                for item in list_element.elements()
            )
            step = -1
        return cls(
            _parse_int_attribute(list_element, "start", start),
            step,
            list_element.attributes.get("type", "1"),
        )

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.upcoming)
        self.upcoming = number + self.step
        return f"{_format_list_number(number, self.kind)}. "


class _TextLayout:
    """Text layout buffer. Line breaks and spaces are deferred until more text is written, so that they collapse."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.owed_breaks, self.owed_space = 0, False
        self.indent = self.line_start = ""
        self.lists: list[_ListCounter | None] = []

    def text(self) -> str:
        return "".join(self.pieces)

    def separate(self, n_breaks: int) -> None:
        if self.line_start == self.indent:
            self.owed_breaks = max(self.owed_breaks, n_breaks)

    def put(self, fragment: str) -> None:
        if not self.pieces:
            self.pieces.append(self.line_start)
        elif self.owed_breaks:
            self.pieces.append("\n" * self.owed_breaks + self.line_start)
        elif self.owed_space:
            self.pieces.append(" ")
        self.pieces.append(fragment)
        self.owed_breaks, self.owed_space, self.line_start = 0, False, self.indent

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                self.owed_breaks += line_index > 0
                if line:
                    self.put(line)
            return
        text = _WHITE_SPACE.sub(" ", text)
        self.owed_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self.owed_space = text.endswith(" ")

    def lay_out(
        self, node: Element | str, visible: bool = True, preformatted: bool = False
    ) -> None:
        if isinstance(node, str):
            self.write(node if visible else " ", preformatted)
            return
        if not _is_displayed(node):
            return
        name = node.name
        style = parse_inline_style(node)
        indent = self.indent
        visible = _is_visible(node, visible)
        preformatted = preformatted or name in _PREFORMATTED_TAGS
        if "white-space" in style:
            preformatted = style["white-space"].startswith(("pre", "break"))
        margin = self._margin(name, style.get("display"))
        self.separate(margin)
        self.owed_breaks += name == "br"
        if name in LIST_TAGS:
            self.lists.append(_ListCounter.of(node) if name == "ol" else None)
        elif name in ("li", "dd", "blockquote"):
            marker = self._marker(node) if name == "li" else "  "
            self.indent, self.line_start = (
                indent + " " * len(marker),
                self.line_start + marker,
            )
        if name == "table":
            self._table(node, visible)
        else:
            is_collapsed = name == "details" and "open" not in node.attributes
            for child in node.children:
                if (
                    not is_collapsed
                    or isinstance(child, Element)
                    and child.name == "summary"
                ):
                    self.lay_out(child, visible, preformatted)
        if name in LIST_TAGS:
            self.lists.pop()
        self.indent, self.line_start = indent, self.line_start[: len(indent)]
        self.separate(margin)

    def _margin(self, name: str, display: str | None) -> int:
        if display and display.startswith("inline"):
            return 0
        if name in _PARAGRAPH_BREAK_TAGS and not (name in LIST_TAGS and self.lists):
            return 2
        return int(
            name in _LINE_BREAK_TAGS
            or display in ("block", "flex", "grid", "list-item", "table")
        )

    def _marker(self, item: Element) -> str:
        return self.lists[-1].marker(item) if self.lists and self.lists[-1] else "- "

    def _parts(
        self, parent: Element, tag_names, visible: bool
    ) -> Iterator[tuple[Element, bool]]:
        """Yield table rows or cells with their visibility. Captions and misplaced content are rendered before the table."""
        for child in parent.children:
            if isinstance(child, str) or child.name not in (
                *tag_names,
                "thead",
                "tbody",
                "tfoot",
                "form",
            ):
                self.lay_out(child, visible)
            elif _is_displayed(child) and child.name in tag_names:
                yield child, _is_visible(child, visible)
            elif _is_displayed(child):
                yield from self._parts(child, tag_names, _is_visible(child, visible))

    def _table(self, table: Element, visible: bool) -> None:
        grid, rowspan_ends = [], {}
        for row_index, (row, row_visible) in enumerate(
            self._parts(table, ("tr",), visible)
        ):
            cells, column = [], 0
            for cell, cell_visible in self._parts(row, CELL_TAGS, row_visible):
                while rowspan_ends.get(column, 0) > row_index:
                    column += 1
                end_column = max(
                    column + 1,
                    min(column + _parse_int_attribute(cell, "colspan", 1), _MAX_SPAN),
                )
                rowspan_ends |= dict.fromkeys(
                    range(column, min(end_column, _MAX_SPAN)),
                    row_index + _parse_int_attribute(cell, "rowspan", 1),
                )
                cell_layout = _TextLayout()
                cell_layout.lay_out(cell, cell_visible)
                cells.append((column, end_column, cell_layout.text().split("\n")))
                column = end_column
            grid.append(cells)
        for line in _format_table_rows(grid):
            self.separate(1)
            self.put(line)


def _format_table_rows(grid: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    """Yield column-aligned text lines for a table. Each cell is (start column, exclusive end column, lines)."""
    offsets = [0]
    for column, end_column, lines in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell[1]
    ):
        while len(offsets) <= end_column:
            offsets.append(offsets[-1])
        width = max(
            (width for width in map(_width, lines) if width <= MAX_COLUMN_WIDTH),
            default=0,
        )
        offsets[end_column] = max(
            offsets[end_column], offsets[column] + width + len(_CELL_SEPARATOR)
        )
    for row in grid:
        height = max((len(lines) for _, _, lines in row), default=0)
        fragments, line_widths = [[] for _ in range(height)], [0] * height
        for column, _, lines in row:
            for line_index, line in enumerate(lines):
                if line:
                    fragment = (
                        " "
                        * (
                            offsets[column]
                            - len(_CELL_SEPARATOR)
                            - line_widths[line_index]
                        )
                        + _CELL_SEPARATOR * (column > 0)
                        + line
                    )
                    fragments[line_index].append(fragment)
                    line_widths[line_index] += _width(fragment)
        yield from ("".join(line) for line in fragments if line)


def render_text(page: str) -> str:
    """Render HTML as plain text, with blank lines between paragraphs, list markers and aligned table columns."""
    layout, body = _TextLayout(), parse(page)
    inline_style_sheets(body)
    layout.lay_out(body)
    return layout.text().replace("\xa0", " ")


def extract_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add the visible text of every page as ``text_column``, replacing any column of that name.

    Each row is rendered independently and in full, however long or malformed, so duplicates are preserved
    and no shuffle is needed. Null pages and pages with no visible content produce an empty string.
    """

    def render_shard(shard: pa.Array) -> pa.Array:
        return pa.array(
            [render_text(page.decode(errors="replace")) for page in shard.to_pylist()],
            pa.string(),
        )

    html_bytes = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    return pages.withColumn(text_column, map_shards(render_shard, "string", html_bytes))

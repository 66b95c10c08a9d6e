"""Extract visible text from HTML pages, preserving layout as monospaced plain text."""

import re
from collections.abc import Generator, Iterator
from itertools import zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from tallyhouse.llm.html_style import apply_styles
from tallyhouse.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    NON_RENDERED_TAGS,
    PARAGRAPHS,
    PREFORMATTED,
    Element,
    build_tree,
)
from tallyhouse.llm.tasks import decoded, map_texts

# Cell span limits defined by the HTML standard.
MAX_COLSPAN = 1000
MAX_ROWSPAN = 65534
COLUMN_GAP = "  "

# Default browser `display` value for each tag. Unlisted tags are inline.
_DEFAULT_DISPLAYS = {
    **dict.fromkeys([*BLOCKS, "html", "body", "caption", "option", "text"], "block"),
    **dict.fromkeys(CELLS, "table-cell"),
    "thead": "table-header-group",
    "tbody": "table-row-group",
    "tfoot": "table-footer-group",
    "li": "list-item",
    "table": "table",
    "tr": "table-row",
}
# Sort order of row groups within a table.
_ROW_GROUP_ORDER = {
    "table-header-group": -1,
    "table-row-group": 0,
    "table-footer-group": 1,
}
_TABLE_PARTS = {*_ROW_GROUP_ORDER, "table-row", "table-cell"}
_BLOCK_DISPLAYS = set(
    "block flow-root flex -webkit-box grid list-item table inline-table table-caption".split()
)
_VISIBILITIES = {"visible": True, "initial": True, "hidden": False, "collapse": False}
# Whitespace preserved per `white-space` value. Placeholders prevent collapsing until final output.
_PRESERVED_WHITESPACE = {"pre-line": "\n", "normal": "", "nowrap": ""}
_PRESERVED_WHITESPACE |= dict.fromkeys(["pre", "pre-wrap", "break-spaces"], "\n \t")
_HARD_SPACE, _HARD_TAB = "\xa0", "\0"
_SPACES = re.compile("  +")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

_Nodes = list[Element | str]
# A generator-based layout task. It yields subtasks that must complete before it resumes.
_Steps = Generator["_Steps", None, list[str] | None]


def extract_text(
    pages: DataFrame,
    html: str = "html",
    output: str = "text",
    max_column_width: int | None = None,
) -> DataFrame:
    """Add each page's visible text as the `output` column, replacing any column of that name.

    Block elements start a new line, and blank lines surround paragraphs, headings, lists and tables.
    List items are bulleted or numbered and indented, table cells are aligned in columns, and
    preformatted text keeps its whitespace. Scripts, styles, the head and content hidden by
    attributes or the page's own CSS are excluded. Menus and footers are visible, so they are kept.

    A single very long cell pads every row of its table. If `max_column_width` is set, longer lines
    overflow their column instead.

    Rows are processed independently, so there is no shuffle, duplicates are preserved and an empty
    DataFrame stays empty. Null or empty HTML produces an empty string. Malformed markup is repaired
    regardless of length or nesting depth.
    """

    def render_batch(texts: list[bytes]) -> Iterator[str]:
        return (render_page(decoded(text), max_column_width) for text in texts)

    return pages.withColumn(output, map_texts(html, "string", lambda: render_batch))


def render_page(html: str, max_column_width: int | None = None) -> str:
    """Return the visible text of a single HTML page."""
    root, stylesheets = build_tree(html.removeprefix("\ufeff"))
    apply_styles(root, stylesheets)
    page = _TextFlow(max_column_width)
    # Use an explicit stack because HTML nesting can exceed Python's recursion limit.
    stack = [page.add_children([root], _Inherited())]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)
    return "\n".join(page.finish()).replace(_HARD_SPACE, " ").replace(_HARD_TAB, "\t")


class _Inherited(NamedTuple):
    """Visibility and whitespace settings inherited by an element's children."""

    visible: bool = True
    kept: str = ""

    def within(self, element: Element) -> "_Inherited":
        """Return these settings with the element's own overrides applied."""
        style = element.style
        if not style and element.tag not in PREFORMATTED:
            return self
        white_space = style.get(
            "white-space", "pre" if element.tag in PREFORMATTED else None
        )
        visible = _VISIBILITIES.get(style.get("visibility"), self.visible)
        return _Inherited(visible, _PRESERVED_WHITESPACE.get(white_space, self.kept))


class _TextFlow:
    """Line buffer for one layout box: the page, a table cell or a flex item."""

    def __init__(self, max_column_width: int | None):
        self._max_column_width = max_column_width
        self._lines: list[str] = []
        self._inline: list[str] = []
        # Pending blank lines from line breaks or a margin, emitted only if more text follows.
        self._n_breaks, self._has_margin = 0, False
        # Prefix for the next line (including list markers) and indent for subsequent lines.
        self._lead = self._indent = ""
        self._next_number: int | None = None
        self._number_step = 1

    def finish(self) -> list[str]:
        """Flush pending text and return the lines, without leading or trailing blank lines."""
        self._end_line()
        return self._lines

    def add_children(self, children: _Nodes, inherited: _Inherited) -> _Steps:
        """Lay out child nodes. Consecutive rows or cells outside a table form an anonymous table."""
        orphan_parts: _Nodes = []
        for child in children:
            display = _get_display(child)
            if (
                display == "none"
                or orphan_parts
                and display is None
                and child.isspace()
            ):
                continue
            if display in _TABLE_PARTS:
                orphan_parts.append(child)
                continue
            if orphan_parts:
                yield self._add_table(orphan_parts, inherited)
                orphan_parts = []
            if display is None:
                self._add_text(child, inherited)
            else:
                yield self._add_element(child, display, inherited.within(child))
        if orphan_parts:
            yield self._add_table(orphan_parts, inherited)

    def _add_element(
        self, element: Element, display: str, inherited: _Inherited
    ) -> _Steps:
        tag = element.tag
        children = _get_rendered_children(element)
        has_margin = tag in PARAGRAPHS and not (self._indent and tag in LISTS)
        if display in _BLOCK_DISPLAYS:
            self._end_line(has_margin)
        if tag == "br":
            self._break_line()
        elif display in ("table", "inline-table"):
            yield from self._add_table(children, inherited)
        elif display in ("flex", "inline-flex", "grid", "inline-grid"):
            is_flex_row = "flex" in display and "column" not in element.style.get(
                "flex-direction", ""
            )
            yield from self._add_boxes(children, inherited, is_flex_row)
        elif display == "list-item":
            yield from self._add_item(element, inherited)
        elif tag in LISTS:
            yield from self._add_list(element, inherited)
        else:
            yield from self.add_children(children, inherited)
        if display in _BLOCK_DISPLAYS:
            self._end_line(has_margin)

    def _add_list(self, element: Element, inherited: _Inherited) -> _Steps:
        saved_numbering = self._next_number, self._number_step
        n_items = sum(_get_display(child) == "list-item" for child in element.children)
        start, self._number_step = (
            (n_items, -1) if "reversed" in element.attributes else (1, 1)
        )
        self._next_number = (
            _get_int_attribute(element, "start", start) if element.tag == "ol" else None
        )
        yield from self.add_children(element.children, inherited)
        self._next_number, self._number_step = saved_numbering

    def _add_item(self, item: Element, inherited: _Inherited) -> _Steps:
        marker, next_number = "- ", None
        if self._next_number is not None:
            number = _get_int_attribute(item, "value", self._next_number)
            marker = f"{number}. "
            next_number = number + self._number_step
        self._lead, self._indent = self._lead + marker, self._indent + " " * len(marker)
        self._next_number, n_lines_before = None, len(self._lines)
        yield from self.add_children(_get_rendered_children(item), inherited)
        self._end_line()
        if len(self._lines) > n_lines_before:
            self._n_breaks, self._has_margin = 0, False
        self._lead, self._indent = (
            self._lead[: -len(marker)],
            self._indent[: -len(marker)],
        )
        self._next_number = next_number

    def _add_boxes(
        self, items: _Nodes, inherited: _Inherited, is_flex_row: bool
    ) -> _Steps:
        """Lay out a flex row of single-line items horizontally; otherwise stack for readability."""
        boxes = []
        for item in items:
            if _get_display(item) != "none" and (
                lines := (yield from self._boxed(item, inherited))
            ):
                boxes.append(lines)
        if is_flex_row and all(len(lines) == 1 for lines in boxes):
            row = COLUMN_GAP.join(line for (line,) in boxes)
            self._inline.append(row.replace(" ", _HARD_SPACE))
        else:
            self._end_line()
            for lines in boxes:
                self._add_lines(lines)

    def _boxed(self, node: Element | str, inherited: _Inherited) -> _Steps:
        """Lay out a node in its own box and return its lines."""
        box = _TextFlow(self._max_column_width)
        if isinstance(node, str):
            box._add_text(node, inherited)
        else:
            yield box._add_element(node, _get_display(node), inherited.within(node))
        return box.finish()

    def _add_table(self, nodes: _Nodes, inherited: _Inherited) -> _Steps:
        grid = _Grid()
        self._end_line()
        yield self._fill_grid(nodes, inherited, grid)
        self._end_line()
        self._add_lines(grid.lines(self._max_column_width))

    def _fill_grid(self, nodes: _Nodes, inherited: _Inherited, grid: "_Grid") -> _Steps:
        """Add cells to the grid. Captions and other non-cell content are emitted before the table."""
        for node in sorted(
            nodes, key=lambda node: _ROW_GROUP_ORDER.get(_get_display(node), 0)
        ):
            display = _get_display(node)
            if (
                display == "table-cell"
                or display not in (None, "none")
                and node.tag in CELLS
            ):
                lines = yield from self._boxed(node, inherited)
                grid.add(
                    lines,
                    _get_int_attribute(node, "colspan", 1),
                    _get_int_attribute(node, "rowspan", 1),
                )
            elif display in _TABLE_PARTS:
                grid.end_row(ends_group=display in _ROW_GROUP_ORDER)
                if display == "table-row":
                    grid.start_row()
                yield self._fill_grid(node.children, inherited.within(node), grid)
                grid.end_row(ends_group=display in _ROW_GROUP_ORDER)
            else:
                yield self.add_children([node], inherited)

    def _add_text(self, text: str, inherited: _Inherited) -> None:
        if not inherited.visible:
            return
        if " " in inherited.kept:
            text = text.replace(" ", _HARD_SPACE).replace("\t", _HARD_TAB)
        *complete_lines, remainder = text.split("\n") if inherited.kept else [text]
        for line in complete_lines:
            self._inline.append(line)
            self._break_line()
        self._inline.append(remainder)

    def _break_line(self) -> None:
        if not self._end_line() and self._lead == self._indent:
            self._n_breaks += 1

    def _end_line(self, has_margin: bool = False) -> bool:
        """Flush the current line and return whether it contained text."""
        text = "".join(self._inline)
        self._inline.clear()
        if has_text := bool(text) and not text.isspace():
            text = (
                text.replace("\n", " ").replace("\t", " ").replace("\f", " ").strip(" ")
            )
            self._add_lines([_SPACES.sub(" ", text) if "  " in text else text])
        self._has_margin |= has_margin and self._lead == self._indent
        return has_text

    def _add_lines(self, lines: list[str]) -> None:
        if not lines:
            return
        if self._lines:
            self._lines += [""] * max(self._n_breaks, self._has_margin)
        if self._indent:
            lines = [
                self._lead + lines[0],
                *(line and self._indent + line for line in lines[1:]),
            ]
        self._lines += lines
        self._lead, self._n_breaks, self._has_margin = self._indent, 0, False


class _Grid:
    """Table cells by row, each stored as (start column, exclusive end column, lines)."""

    def __init__(self):
        self._rows: list[list[tuple[int, int, list[str]]]] = []
        self._column: int | None = None
        # Active rowspans as (start column, end column, last row), and those remaining in this row.
        self._spanning: list[tuple[int, int, int]] = []
        self._ahead: list[tuple[int, int, int]] = []

    def start_row(self) -> None:
        """Start a new row. Empty rows still count toward rowspans."""
        self._rows.append([])
        self._spanning = [span for span in self._spanning if span[2] >= len(self._rows)]
        self._column, self._ahead = 0, sorted(self._spanning, reverse=True)

    def end_row(self, ends_group: bool) -> None:
        """End the current row. Rowspans do not extend past the end of a row group."""
        self._column = None
        if ends_group:
            self._spanning = []

    def add(self, lines: list[str], colspan: int, rowspan: int) -> None:
        """Add a cell at the next free column. A rowspan of 0 spans the rest of the row group."""
        if self._column is None:
            self.start_row()
        start_col = self._column
        while self._ahead and self._ahead[-1][0] <= start_col:
            start_col = max(start_col, self._ahead.pop()[1])
        self._column = start_col + min(max(colspan, 1), MAX_COLSPAN)
        self._rows[-1].append((start_col, self._column, lines))
        if rowspan == 0 or rowspan > 1:
            last_row = len(self._rows) + min(rowspan or MAX_ROWSPAN, MAX_ROWSPAN) - 1
            self._spanning.append((start_col, self._column, last_row))

    def lines(self, max_column_width: int | None) -> list[str]:
        """Render the table as lines of text with left-aligned columns."""
        offsets = self._margins(max_column_width)
        result = []
        for row in self._rows:
            if len(row) == 1 and offsets[row[0][0]] == 0:
                result += row[0][2]
                continue
            for texts in zip_longest(*(lines for _, _, lines in row)):
                parts, position = [], 0
                for (start_col, _, _), text in zip(row, texts):
                    if text:
                        padding = " " * (offsets[start_col] - position)
                        parts.append(padding + text)
                        position += (
                            len(padding) + _display_width(text) + len(COLUMN_GAP)
                        )
                result.append(COLUMN_GAP.join(parts))
        return result

    def _margins(self, max_column_width: int | None) -> dict[int, int]:
        """Map each start column to a horizontal offset past all cells that end before it."""
        cells = sorted(
            (cell for row in self._rows for cell in row), key=lambda cell: -cell[1]
        )
        offsets, offset = {}, 0
        for column in sorted({start_col for start_col, _, _ in cells}):
            while cells[-1][1] <= column:
                start_col, _, lines = cells.pop()
                if width := max(map(_display_width, lines), default=0):
                    width = min(width, max_column_width or width)
                    offset = max(offset, offsets[start_col] + width + len(COLUMN_GAP))
            offsets[column] = offset
        return offsets


def _get_display(node: Element | str) -> str | None:
    """Return an element's effective CSS `display` value, or None for a text node."""
    if isinstance(node, str):
        return None
    if node.tag in NON_RENDERED_TAGS:
        return "none"
    declared_display = node.style.get("display", "revert")
    if declared_display not in ("revert", "inherit"):
        return declared_display
    attributes = node.attributes
    is_closed = (
        "popover" in attributes or node.tag == "dialog" and "open" not in attributes
    )
    return (
        "none"
        if is_closed or "hidden" in attributes
        else _DEFAULT_DISPLAYS.get(node.tag, "inline")
    )


def _get_rendered_children(element: Element) -> _Nodes:
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if getattr(child, "tag", "") == "summary"
        ][:1]
    return element.children


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide characters as 2 and combining as 0."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "WF") for char in text
    )

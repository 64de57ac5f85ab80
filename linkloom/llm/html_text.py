"""Extract the visible text of web pages, laid out as in a text-mode browser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.columns import make_text_udf
from linkloom.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse_html,
    tag_set,
)
from linkloom.llm.text import ByteStringArray

# Cap padding to keep the output size proportional to the input. Text is never truncated.
MAX_COLUMN_WIDTH = 60
MAX_INDENT = 240
MAX_TABLE_DEPTH = 8

# Tags that a browser's default style sheet hides or surrounds with blank lines.
_NON_RENDERED_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video"
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | tag_set("blockquote dl figure hr p pre table xmp")
)
_PREFORMATTED_TAGS = tag_set("pre textarea xmp")
# Block tags that CSS can make inline; lists and tables always keep their layout.
_PLAIN_BLOCK_TAGS = BLOCK_TAGS - LIST_TAGS - {"table"}

# CSS values that control block layout, visibility and whitespace preservation.
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_IS_VISIBLE = {"visible": True, "hidden": False, "collapse": False}
_PRESERVES_WHITESPACE = {
    "normal": False,
    "nowrap": False,
    "pre": True,
    "pre-line": True,
    "pre-wrap": True,
}

_COLUMN_GAP = 2
_MAX_COLUMNS = MAX_INDENT // _COLUMN_GAP
_WHITESPACE = re.compile(r"[ \t\n\f]+")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_CSS_PART = re.compile(r"([^{}]*)([{}]|\Z)")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add a ``text`` column with each page's visible text in reading order.

    Block elements start new lines, and blank lines surround paragraphs and headings. List items
    get markers and are indented by depth, table cells are aligned in columns, and ``pre`` preserves
    whitespace. The output excludes the head, scripts, comments, closed dialogs and details, and
    content hidden by the ``hidden`` attribute, an inline style or a simple style sheet rule.
    These styles can also make an element block or inline, or preserve its whitespace.

    Null and empty pages produce an empty string. Malformed markup is repaired without raising.
    Each row is rendered independently and in full, regardless of length or nesting depth. An
    existing output column is overwritten, and an empty DataFrame stays empty.
    """
    return pages.withColumn(text, make_text_udf(_render_pages, "string")(html))


def render_html(html: str) -> str:
    """Return the visible text of a single HTML page."""
    root, css = parse_html(html)
    buffer = _TextBuffer()
    # Each generator yields its children's generators; an explicit stack avoids the recursion limit.
    stack = [_PageRenderer(css).flow(root, buffer, _Style())]
    while stack:
        if child_generator := next(stack[-1], None):
            stack.append(child_generator)
        else:
            stack.pop()
    return "\n".join(buffer.lines())


class _TextBuffer:
    """Output buffer that defers line breaks and spaces until more text is written."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks, self._space = 0, False
        self.indent, self.marker = 0, ""

    def write(self, text: str) -> None:
        """Append text, collapsing consecutive whitespace into a single space."""
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        """Append text, preserving spaces and line breaks."""
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line:
                self._put(line)

    def new_line(self) -> None:
        """End the current line, even if it is empty."""
        self._breaks += 1

    def separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks precede the next text."""
        self._breaks = max(self._breaks, min_breaks)

    def lines(self) -> list[str]:
        """Return the lines written so far."""
        text = "".join(self._parts).replace("\xa0", " ")
        return [line.rstrip(" ") for line in text.split("\n")] if text.strip() else []

    def _put(self, text: str) -> None:
        if self._breaks or not self._parts:
            margin = self.marker.rjust(min(self.indent, MAX_INDENT))
            self._parts.append("\n" * (self._breaks if self._parts else 0) + margin)
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self.marker = 0, False, ""


@dataclass(frozen=True, slots=True)
class _Style:
    """An element's computed style. Children inherit every field except ``display``."""

    visible: bool = True
    verbatim: bool = False
    display: str = ""


# Maps (property, is ``!important``) to the last declaration's (source order, value).
_Declarations = dict[tuple[str, bool], tuple[int, str]]


@dataclass(frozen=True, slots=True)
class _Cell:
    column: int
    span: int
    lines: list[str]


class _PageRenderer:
    """Renders the elements of one page, applying its style sheet rules."""

    def __init__(self, css: str):
        self._rules = _parse_style_rules(css)
        self._numbers: list[Iterator[int] | None] = []
        self._table_depth = 0

    def flow(
        self, parent: Element, buffer: _TextBuffer, style: _Style
    ) -> Iterator[Iterator]:
        """Render an element's children into ``buffer``."""
        children = parent.children
        if parent.tag == "details" and "open" not in parent.attributes():
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        for child in children:
            if not isinstance(child, str):
                if child_style := self._style_of(child, style):
                    yield self._element(child, buffer, child_style)
            elif not style.visible:
                buffer.write(" ")
            elif style.verbatim:
                buffer.write_verbatim(child)
            else:
                buffer.write(child)

    def _element(
        self, element: Element, buffer: _TextBuffer, style: _Style
    ) -> Iterator[Iterator]:
        tag, saved_indent = element.tag, buffer.indent
        if style.display.startswith("inline") and tag in _PLAIN_BLOCK_TAGS:
            # Approximate the margins between inline boxes with spaces.
            buffer.write(" ")
            yield from self.flow(element, buffer, style)
            buffer.write(" ")
            return
        is_block = tag in BLOCK_TAGS or tag in ("option", "td", "th")
        breaks = (
            2
            if tag in _BLANK_LINE_TAGS
            else int(is_block or style.display in _BLOCK_DISPLAYS)
        )
        if tag == "br":
            buffer.new_line()
        elif tag in LIST_TAGS:
            breaks = 1 if self._numbers else 2
            self._numbers.append(
                count(_get_int_attribute(element, "start", 1)) if tag == "ol" else None
            )
        elif tag == "li":
            buffer.marker = self._marker(element)
            buffer.indent += len(buffer.marker)
        elif tag in ("blockquote", "dd"):
            buffer.indent += 2
        buffer.separate(breaks)
        is_grid = tag == "table" and self._table_depth < MAX_TABLE_DEPTH
        yield from (self._table if is_grid else self.flow)(element, buffer, style)
        buffer.separate(breaks)
        buffer.indent = saved_indent
        if tag in LIST_TAGS:
            self._numbers.pop()
        elif tag == "li":
            buffer.marker = ""

    def _marker(self, item: Element) -> str:
        if not (self._numbers and self._numbers[-1]):
            return "- "
        self._numbers[-1] = count(
            _get_int_attribute(item, "value", next(self._numbers[-1]))
        )
        return f"{next(self._numbers[-1])}. "

    def _table(
        self, table: Element, buffer: _TextBuffer, style: _Style
    ) -> Iterator[Iterator]:
        """Render each cell into its own buffer and assign it to the first unoccupied column."""
        self._table_depth += 1
        rows: list[list[_Cell]] = []
        sections = sorted(
            self._shown(table, style), key=lambda section: section[0].tag == "tfoot"
        )
        for section, section_style in sections:
            if section.tag == "caption":
                yield self.flow(section, buffer, section_style)
                buffer.separate(1)
                continue
            rowspan_ends: dict[int, int] = {}
            for row, row_style in self._shown(section, section_style):
                column, cells = 0, []
                for cell, cell_style in self._shown(row, row_style):
                    yield self.flow(cell, cell_buffer := _TextBuffer(), cell_style)
                    column = next(
                        c for c in count(column) if rowspan_ends.get(c, 0) <= len(rows)
                    )
                    colspan = max(1, _get_int_attribute(cell, "colspan", 1))
                    for spanned_col in range(
                        column, min(column + colspan, _MAX_COLUMNS)
                    ):
                        rowspan_ends[spanned_col] = len(rows) + _get_int_attribute(
                            cell, "rowspan", 1
                        )
                    cells.append(
                        _Cell(min(column, _MAX_COLUMNS), colspan, cell_buffer.lines())
                    )
                    column += colspan
                rows.append(cells)
        buffer.write_verbatim("\n".join(_format_table(rows)))
        self._table_depth -= 1

    def _shown(
        self, parent: Element, parent_style: _Style
    ) -> list[tuple[Element, _Style]]:
        return [
            (child, style)
            for child in parent.children
            if (style := self._style_of(child, parent_style))
        ]

    def _style_of(self, element: Element, parent_style: _Style) -> _Style | None:
        """Return the element's computed style, or None if its entire subtree is hidden."""
        tag, style = element.tag, parent_style
        if (
            tag in _NON_RENDERED_TAGS
            or tag == "dialog"
            and "open" not in element.attributes()
        ):
            return None
        if style.display or tag in _PREFORMATTED_TAGS:
            style = _Style(style.visible, style.verbatim or tag in _PREFORMATTED_TAGS)
        attribute_text = element.attribute_text.lower()
        if not (self._rules or "hidden" in attribute_text or "style" in attribute_text):
            return style
        properties = self._cascade(element)
        if properties.get("display") == "none":
            return None
        return _Style(
            _IS_VISIBLE.get(properties.get("visibility"), style.visible),
            _PRESERVES_WHITESPACE.get(properties.get("white-space"), style.verbatim),
            properties.get("display", ""),
        )

    def _cascade(self, element: Element) -> dict[str, str]:
        """Resolve each CSS property by importance, then specificity, then source order."""
        tag = element.tag
        attributes = element.attributes()
        qualifiers = [(2, f".{name}") for name in attributes.get("class", "").split()]
        qualifiers += [(4, f"#{attributes['id']}")] if "id" in attributes else []
        selectors = [
            (1, tag),
            *qualifiers,
            *((specificity + 1, tag + name) for specificity, name in qualifiers),
        ]
        rules = [
            (specificity, self._rules[name])
            for specificity, name in selectors
            if name in self._rules
        ]
        rules += (
            [(6, _parse_declarations(attributes["style"], 0))]
            if "style" in attributes
            else []
        )
        ranked_declarations = sorted(
            (important, specificity, source_order, name, value)
            for specificity, declarations in rules
            for (name, important), (source_order, value) in declarations.items()
        )
        defaults = {"display": "none"} if "hidden" in attributes else {}
        return defaults | {name: value for *_, name, value in ranked_declarations}


def _parse_style_rules(css: str) -> dict[str, _Declarations]:
    """Parse layout declarations by selector, skipping nested rules such as those in ``@media``."""
    rules: dict[str, _Declarations] = {}
    selector_stack: list[str] = []
    for source_order, (segment, brace) in enumerate(
        _CSS_PART.findall(_CSS_COMMENT.sub("", css))
    ):
        if brace == "{":
            selector_stack.append(segment.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            declarations = _parse_declarations(segment, source_order)
            for selector in (
                selectors.split(",") if declarations and not selector_stack else ()
            ):
                rules.setdefault(selector.strip(), {}).update(declarations)
    return rules


def _parse_declarations(css: str, source_order: int) -> _Declarations:
    matches = _DECLARATION.findall(css.lower())
    return {
        (name, bool(important)): (source_order, value)
        for name, value, important in matches
    }


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield column-aligned lines. An overflowing cell shifts later cells on that line only."""
    widths = [0] * (_MAX_COLUMNS + 1)
    for cell in (cell for row in rows for cell in row if cell.span == 1 and cell.lines):
        width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[cell.column] = max(widths[cell.column], width)
    offsets = [min(offset, MAX_INDENT) for offset in accumulate(widths, initial=0)]
    for row in rows:
        lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
        line_widths = [0] * len(lines)
        for cell in row:
            for i, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.column] - line_widths[i],
                    _COLUMN_GAP * (line_widths[i] > 0),
                )
                lines[i].append(" " * padding + text)
                line_widths[i] += padding + _display_width(text)
        yield from ("".join(parts) for parts in lines)


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes().get(attribute, ""))
    return int(match[1]) if match else default


def _render_pages(pages: ByteStringArray) -> pa.Array:
    decoded_pages = (
        page.decode(errors="replace") for page in pages.to_arrow().to_pylist()
    )
    return pa.array(map(render_html, decoded_pages), pa.string())

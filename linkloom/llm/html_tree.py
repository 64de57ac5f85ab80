"""Parse real-world HTML into an element tree, inferring omitted tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Split space-separated tag names into a set."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
        " figure footer form header hgroup hr legend li main nav p pre section summary table xmp"
    ),
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_SCOPE_TAGS = CELL_TAGS | tag_set("button caption object table template")
_FOREIGN_TAGS = tag_set("math svg")
# These tags are skipped because they do not affect how their content renders.
_PASSTHROUGH_TAGS = tag_set("body colgroup head html")

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# No code point needs this many digits, and converting them could be arbitrarily slow.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with unparsed attributes and child nodes in document order."""

    tag: str
    attribute_text: str = ""
    children: list["Element | str"] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        """Return attribute values by lowercase name, keeping the first of any duplicates."""
        matches = reversed(_ATTRIBUTE.findall(self.attribute_text))
        return {
            name.lower(): double or single or unquoted
            for name, double, single, unquoted in matches
        }


def parse_html(html: str) -> tuple[Element, str]:
    """Parse any string as HTML in linear time and return the root element and style sheet text."""
    builder, style_sheets, pos = _TreeBuilder(), [], 0
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.text(_decode_entities(html[pos : match.start()]))
        (is_end_tag, tag, attributes), pos = match.groups(), match.end()
        if tag is None or (tag := tag.lower()) in _PASSTHROUGH_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if tag in ("pre", "textarea") and html.startswith("\n", pos):
            pos += 1
        if tag in _RAW_TEXT_TAGS:
            raw_text = html[pos : (pos := _RAW_TEXT_END[tag].search(html, pos).start())]
            builder.text(_decode_entities(raw_text) if tag == "textarea" else raw_text)
            if tag == "style" and "print" not in attributes:
                style_sheets.append(raw_text)
    builder.text(_decode_entities(html[pos:]))
    return builder.root, "\n".join(style_sheets)


class _TreeBuilder:
    """Builds the tree with a stack of open elements, indexed by tag to avoid stack scans."""

    def __init__(self):
        self.root = Element("body")
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Per stack entry: the depths of the innermost scope, block and list item scope boundaries.
        self._fences = [(0, 0, 0)]

    def text(self, text: str) -> None:
        if self._stack[-1].tag not in _TABLE_CONTAINER_TAGS or text.strip():
            self._attach(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PART_TAGS:
            if not self._depths["table"]:
                return
            self._make_room_in_table(tag)
        elif tag in BLOCK_TAGS:
            if tag == "table":
                self._close((tag,), self._innermost((*CELL_TAGS, "caption")))
            elif tag in ("li", "dd", "dt"):
                self._close(
                    ("li",) if tag == "li" else ("dd", "dt"), self._fences[-1][2]
                )
            self._close(("p",), self._fences[-1][0])
            if tag in HEADING_TAGS:
                self._close(HEADING_TAGS, len(self._stack) - 1)
        elif tag in ("a", "option", "optgroup"):
            self._close((tag,), self._fences[-1][1])
        elif tag in ("rp", "rt"):
            self._close(("rp", "rt"), len(self._stack) - 1)
        self._open(tag, attributes)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._innermost(_FOREIGN_TAGS)
        ):
            self._pop_to(len(self._stack) - 1)

    def end(self, tag: str) -> None:
        scope_depth, block_depth, _ = self._fences[-1]
        if tag == self._stack[-1].tag:
            self._pop_to(len(self._stack) - 1)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), self._innermost(("table",)))
        elif tag == "br" or tag == "p" and self._innermost(("p",)) <= scope_depth:
            self._attach(Element(tag))
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                0 if tag == "template" else scope_depth,
            )
        elif self._innermost((tag,)) >= block_depth:
            self._close((tag,), block_depth)
        elif self._innermost((tag,)) > scope_depth:
            # Misnested inline element closed inside a block: exclude content after that block.
            depth = self._depths[tag].pop()
            self._stack[depth] = Element("span")
            self._attach(self._stack[depth], depth - 1)

    def _make_room_in_table(self, tag: str) -> None:
        """Close elements that cannot contain this table tag and open its implied parents."""
        depth = self._depths["table"][-1]
        parents = [(ROW_GROUP_TAGS, "tbody"), (("tr",), "tr")][
            : 2 if tag in CELL_TAGS else tag == "tr"
        ]
        for allowed_tags, implied_tag in parents:
            depth += 1
            if depth == len(self._stack) or self._stack[depth].tag not in allowed_tags:
                self._pop_to(depth)
                self._open(implied_tag)
        self._pop_to(depth + 1)

    def _attach(self, child: Element | str, depth: int = -1) -> None:
        parent = self._stack[depth]
        if parent.tag in _TABLE_CONTAINER_TAGS and (
            isinstance(child, str) or child.tag not in _TABLE_PART_TAGS
        ):
            # Foster parenting: table content outside any cell is inserted before the table.
            self._stack[self._depths["table"][-1] - 1].children.insert(-1, child)
        else:
            parent.children.append(child)

    def _open(self, tag: str, attributes: str = "") -> None:
        element = Element(tag, attributes)
        depth = len(self._stack)
        self._attach(element)
        self._stack.append(element)
        self._depths[tag].append(depth)
        scope_depth, block_depth, list_scope_depth = self._fences[-1]
        if tag in _SCOPE_TAGS:
            scope_depth = block_depth = list_scope_depth = depth
        elif tag in BLOCK_TAGS:
            block_depth = depth
            list_scope_depth = (
                list_scope_depth if tag in ("address", "div", "p") else depth
            )
        self._fences.append((scope_depth, block_depth, list_scope_depth))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close(self, tags: Iterable[str], min_depth: int) -> None:
        """Close the innermost of ``tags`` and its descendants if it is at ``min_depth`` or deeper."""
        if (depth := self._innermost(tags)) >= max(min_depth, 1):
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            depths = self._depths[self._stack.pop().tag]
            if depths and depths[-1] == len(self._stack):
                depths.pop()
            self._fences.pop()


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text

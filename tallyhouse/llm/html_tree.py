"""Parse HTML into an element tree, with browser-style error recovery for malformed markup."""

import re
from collections.abc import Collection
from html import unescape

# Element categories defined by the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
PARAGRAPHS = (
    HEADINGS | LISTS | PREFORMATTED | set("blockquote dl figure hr p table".split())
)
BLOCKS = PARAGRAPHS | set(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav search section summary""".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = (_RAW_TEXT - PREFORMATTED) | set(
    "annotation audio canvas datalist defs desc metadata rp template video".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN = ("svg", "math")
_HTML_IN_FOREIGN = ("foreignobject", "desc", "title", "mtext")
_FOREIGN_BREAKOUT_TAGS = BLOCKS | (_FORMATTING - {"a", "font"}) | {"br", "img", "span"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_SCOPE = CELLS | {"caption", "object", "table", "template"}
_INLINE_SCOPE = _SCOPE | BLOCKS
_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}

# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}
# HTML standard limits for repairing misnested formatting: how many open elements an end tag can
# cross, and how many elements per tag are reopened after a block implicitly closes them.
_MAX_ADOPTION_DEPTH = 8
_MAX_REOPENED_PER_TAG = 3

_MARKUP = re.compile(
    r"""<(?: (/?)([A-Za-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with its attributes, text-related CSS properties and child nodes."""

    __slots__ = ("tag", "attributes", "style", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.style: dict[str, str] = {}
        self.children: list[Element | str] = []


def build_tree(html: str) -> tuple[Element, list[Element]]:
    """Return the `html` root (with `body` as its only child) and the `style` elements in order."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(_unescape_text(html[position : markup.start()]))
        slash, name, attributes = markup.groups("")
        tag, position = name.lower(), markup.end()
        if slash:
            builder.end(tag)
            continue
        # An SVG `title` is a normal element, not raw text, so it cannot extend past the SVG.
        is_raw_text = tag in _RAW_TEXT and not (
            tag == "title" and builder.foreign_depth()
        )
        if tag and builder.start(tag, attributes) and is_raw_text:
            end_tag = _RAW_TEXT_END[tag].search(html, position)
            text = html[position : end_tag and end_tag.start()]
            builder.open[-1].children.append(
                _unescape_text(text) if tag == "textarea" else text
            )
            position += len(text)
    if position < len(html):
        builder.add_text(_unescape_text(html[position:]))
    return builder.root, builder.sheets


def _unescape_text(text: str) -> str:
    # Python rejects integers with thousands of digits, and they are not valid code points anyway.
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text) if "&#" in text else text)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source)) if source else ()
    return {name.lower(): "".join(value) for name, *value in matches}


class _TreeBuilder:
    """Tracks the stack of open elements and infers tags that the HTML standard makes optional."""

    def __init__(self):
        self.root = Element("html", {})
        self.open = [Element("body", {})]
        self.root.children.append(self.open[0])
        self.sheets: list[Element] = []
        # Depths of open elements, indexed by tag to avoid scanning a deep stack.
        self._depths: dict[str, list[int]] = {}
        # Implicitly closed formatting elements, tracked for the body and each open scope.
        self._cut_off: list[list[Element]] = [[]]

    def add_text(self, text: str) -> None:
        """Append text to the innermost open element."""
        self._reopen_formatting()
        self.open[-1].children.append(text)

    def start(self, tag: str, source: str = "") -> bool:
        """Add an element and return whether it remains open. `source` is its raw attribute text."""
        # There is always exactly one body, even if its tag is omitted. Head content is not rendered.
        if tag in ("html", "body"):
            existing = self.root if tag == "html" else self.open[0]
            existing.attributes = _parse_attributes(source) | existing.attributes
            return False
        while tag in _FOREIGN_BREAKOUT_TAGS and (depth := self.foreign_depth()):
            self._close_from(depth)
        if tag == "head" or tag in _TABLE_PARTS and not self._make_room_in_table(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag == "a":
            self._end_formatting(tag)
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        elif tag not in _TABLE_PARTS:
            self._reopen_formatting()

        element = Element(tag, _parse_attributes(source))
        if tag == "style" and "template" not in self._depths:
            self.sheets.append(element)
        # Self-closing syntax only takes effect in embedded SVG and MathML.
        if (
            tag in _VOID
            or source.endswith("/")
            and (tag in _FOREIGN or self.foreign_depth())
        ):
            self.open[-1].children.append(element)
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        """Close an element. End tags with no matching element in scope are ignored."""
        if tag == "br" or tag == "p" and not self._find(("p",), _SCOPE):
            self.start(tag)
        if tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), ("table", "template"))
        elif tag in NON_RENDERED_TAGS:
            self._close((tag,), ())
        elif tag in BLOCKS:
            self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE)
        else:
            self._close(
                (tag,), _SCOPE if tag in ("button", "object", "svg") else _INLINE_SCOPE
            )

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element. Nested blocks stay open, with only prior content formatted."""
        for element in reversed(self._cut_off[-1]):
            if element.tag == tag:
                self._cut_off[-1].remove(element)
                return
        depth = self._find((tag,), _SCOPE)
        if not depth:
            return
        is_misnested = depth < len(self.open) - 1 and self._innermost(BLOCKS) > depth
        if is_misnested and len(self.open) - depth - 1 > _MAX_ADOPTION_DEPTH:
            return
        formatting_element, *descendants = self._pop_from(depth)
        parent = formatting_element
        for element in descendants:
            if element.tag in BLOCKS:
                self._reopen_formatting()
                self._push(parent.children.pop())
                parent = Element(formatting_element.tag, formatting_element.attributes)
                parent.children, element.children = element.children, [parent]
            else:
                parent = element
                if element.tag in _FORMATTING:
                    self._cut(element)

    def _cut(self, element: Element) -> None:
        same_tag_elements = [
            other for other in self._cut_off[-1] if other.tag == element.tag
        ]
        if len(same_tag_elements) == _MAX_REOPENED_PER_TAG:
            self._cut_off[-1].remove(same_tag_elements[0])
        self._cut_off[-1].append(element)

    def _reopen_formatting(self) -> None:
        while self._cut_off[-1]:
            element = self._cut_off[-1].pop(0)
            self._push(Element(element.tag, element.attributes))

    def _make_room_in_table(self, tag: str) -> bool:
        """Unwind to a table part's parent, creating it if implied. Return False outside a table."""
        table_depth = self._find(("table",), ("template",))
        if not table_depth:
            return False
        row_depth = tag in CELLS and self._find(("tr",), ("table",))
        group_depth = (tag in CELLS or tag == "tr") and self._find(
            ROW_GROUPS, ("table",)
        )
        self._close_from((row_depth or group_depth or table_depth) + 1)
        if tag in CELLS and not row_depth:
            self.start("tr")
        elif tag == "tr" and not group_depth:
            self.start("tbody")
        return True

    def foreign_depth(self) -> int:
        """Return the depth of the enclosing SVG or MathML element, or 0 where HTML rules apply."""
        has_open_foreign = "svg" in self._depths or "math" in self._depths
        return self._find(_FOREIGN, _HTML_IN_FOREIGN) if has_open_foreign else 0

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        if self.open[-1].tag in tags:
            return len(self.open) - 1
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._find(tags, boundary_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        for element in self._pop_from(depth):
            if element.tag in _SCOPE:
                break
            if element.tag in _FORMATTING:
                self._cut(element)

    def _push(self, element: Element) -> None:
        self.open[-1].children.append(element)
        self._depths.setdefault(element.tag, []).append(len(self.open))
        self.open.append(element)
        if element.tag in _SCOPE:
            self._cut_off.append([])

    def _pop_from(self, depth: int) -> list[Element]:
        closed = self.open[depth:]
        del self.open[depth:]
        for element in closed:
            self._depths[element.tag].pop()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if element.tag in _SCOPE:
                self._cut_off.pop()
        return closed

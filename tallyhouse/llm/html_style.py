"""Resolve the CSS cascade for the properties that affect text visibility and layout.

Only embedded and inline styles are applied, assuming a desktop viewport and no user interaction.
Selectors are matched in a single top-down traversal that tracks the selector prefixes matched by
ancestors and preceding siblings, which avoids backtracking.
"""

import operator
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

from tallyhouse.llm.html_tree import Element

SCREEN_PIXELS = {"width": 1280, "height": 800}
SCREEN_FEATURES = (
    "orientation:landscape",
    "hover:hover",
    "pointer:fine",
    "color",
    "hover",
)
PIXELS_PER_EM = 16

# Supported properties and their valid values. As in a browser, invalid declarations are ignored.
_PROPERTY_VALUES = {
    "display": """none contents block flow-root flex -webkit-box grid list-item inline inline-block
        inline-flex inline-grid inline-table table table-caption table-cell table-row
        table-row-group table-header-group table-footer-group""".split(),
    "visibility": "visible hidden collapse".split(),
    "white-space": "normal nowrap pre pre-line pre-wrap break-spaces".split(),
    "flex-direction": "row row-reverse column column-reverse".split(),
}
_CSS_WIDE_KEYWORDS = ("inherit", "initial", "unset", "revert")
# Specificity weight of each selector type. Inline styles take precedence over any selector.
_TYPE, _CLASS, _ID, _INLINE = (2 ** (20 * level) for level in range(4))
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->|<!\[CDATA\[|\]\]>", re.DOTALL)
_QUOTED = r""""[^"\n]*+"|'[^'\n]*+'"""
_STATEMENT = re.compile(rf"((?:{_QUOTED}|[^{{}};])*+)([{{}};]|\Z)")
_PRELUDE = re.compile(r"\s*(@[\w-]+)?(.*)", re.DOTALL)
_DECLARATION = re.compile(
    rf"(?:^|;)\s*+({'|'.join(_PROPERTY_VALUES)})\s*+:\s*+([a-z-]++)[a-z\s-]*+(!\s*+important)?\s*+(?=;|\Z)"
)
_NAME = r"(?:[\w-]|\\.)++"
_NESTED = r"(?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+"
_SELECTOR_LIST_ITEM = re.compile(rf"(?:\[[^\[\]]*+\]|\({_NESTED}\)|[^,])++")
_SELECTOR_PART = re.compile(
    rf"""\s*+(?P<combinator>[>+~])\s*+ | (?P<space>\s++) | (?P<key>[#.]?{_NAME}|\*)
       | \[\s*(?P<attribute>{_NAME})\s*
           (?:(?P<relation>[~|^$*]?)=\s*(?P<value>{_QUOTED}|{_NAME})\s*(?P<case>[is])?\s*)?\]
       | :(?P<pseudo>:?{_NAME})(?:\((?P<argument>{_NESTED})\))? | (?P<invalid>.)""",
    re.VERBOSE,
)
_NTH = re.compile(r"(?:([+-]?)(\d{0,9})n)?([+-]?\d{1,9})?")
_MEDIA_SIZE = re.compile(
    r"(min-|max-)?(?:device-)?(width|height)(:|[<>]?=|[<>])(\d++(?:\.\d++)?)(px|r?em)?"
)
_COMPARISONS = {
    **dict.fromkeys(["min-", ">="], operator.ge),
    **dict.fromkeys(["max-", "<="], operator.le),
    **dict.fromkeys([":", "="], operator.eq),
    ">": operator.gt,
    "<": operator.lt,
}
# Regex templates for attribute selector values, keyed by the operator prefix before `=`.
_ATTRIBUTE_OPERATORS = {
    "": "{}",
    "~": r"(?:.*\s)?{}(?:\s.*)?",
    "|": "{}(?:-.*)?",
    "^": "{}.*",
    "$": ".*{}",
    "*": ".*{}.*",
}
# Pseudo-classes whose initial state is determined by the presence of an attribute.
_PSEUDO_CLASS_ATTRIBUTES = {
    "link": "href",
    "checked": "checked",
    "disabled": "disabled",
    "open": "open",
}


class _MatchContext(NamedTuple):
    """An element, its sibling positions keyed by `nth-` suffix, and its matched step IDs."""

    element: Element
    positions: dict[str, int]
    matched: set[int]


class _SelectorStep(NamedTuple):
    """A compound selector and the combinator that links it to the previous step."""

    keys: set[str]
    tests: list[Callable[[_MatchContext], object]]
    combinator: str | None
    before: int | None


def apply_styles(root: Element, stylesheets: list[Element]) -> None:
    """Set each element's `style`, resolving conflicts by importance, specificity, then order."""
    rules = _RuleSet()
    for stylesheet in stylesheets:
        if _matches_media_query(stylesheet.attributes.get("media", "")):
            rules.read("".join(stylesheet.children))

    stack: list[tuple[list, frozenset[int], set[int]]] = [([root], frozenset(), set())]
    while stack:
        children, ancestor_steps, parent_steps = stack.pop()
        elements = [child for child in children if not isinstance(child, str)]
        for element, matched in zip(
            elements, rules.match(elements, ancestor_steps, parent_steps)
        ):
            if matched or "style" in element.attributes:
                declarations = [
                    decl
                    for step_id in matched
                    for decl in rules.declarations.get(step_id, ())
                ]
                declarations += _parse_declarations(
                    element.attributes.get("style", ""), _INLINE
                )
                element.style = {
                    name: value for *_, name, value in sorted(declarations)
                }
            inherited_steps = (
                ancestor_steps
                if matched <= ancestor_steps
                else ancestor_steps | matched
            )
            stack.append((element.children, inherited_steps, matched))


def _parse_declarations(text: str, specificity: int, start: int = 0) -> list[tuple]:
    """Parse declarations into (important, specificity, order, name, value) cascade sort keys."""
    return [
        (bool(important), specificity, order, name, value)
        for order, (name, value, important) in enumerate(
            _DECLARATION.findall(text.lower()), start
        )
        if value in _PROPERTY_VALUES[name] or value in _CSS_WIDE_KEYWORDS
    ]


def _matches_media_query(media: str) -> bool:
    """Return whether any query in a media query list matches the assumed screen."""

    def matches_term(term: str) -> bool:
        if size_match := _MEDIA_SIZE.fullmatch(term):
            bound, dimension, op, number, unit = size_match.groups("")
            pixels = float(number) * (PIXELS_PER_EM if unit.endswith("em") else 1)
            return _COMPARISONS[bound or op](SCREEN_PIXELS[dimension], pixels)
        return term in ("", "all", "screen", *SCREEN_FEATURES)

    for query in media.lower().split(","):
        terms = re.split(r"\b(?:and|not|only)\b", query)
        if all(matches_term(re.sub(r"[\s()]", "", term)) for term in terms) != (
            "not" in query.split()
        ):
            return True
    return False


class _RuleSet:
    """A page's selectors compiled into steps, with declarations keyed by each final step's ID."""

    def __init__(self):
        self.steps: list[_SelectorStep] = []
        self.declarations: dict[int, list[tuple]] = {}
        self._steps_by_key: dict[str, list[int]] = {}
        self._selectors: dict[str, list[tuple[int, int]]] = {}
        self._n_read = 0

    def read(self, stylesheet: str) -> None:
        """Parse a stylesheet and add the rules that apply to the assumed screen."""
        # Stack of open blocks as (applies, selectors). At-rules have no selectors.
        blocks: list[tuple[bool, str]] = [(True, "")]
        for text, delimiter in _STATEMENT.findall(_COMMENT.sub("", stylesheet)):
            applies, selectors = blocks[-1]
            if delimiter == "{":
                keyword, condition = _PRELUDE.match(text.lower()).groups()
                is_active = (
                    keyword in (None, "@supports", "@layer") and condition[:4] != " not"
                )
                is_active = (
                    is_active or keyword == "@media" and _matches_media_query(condition)
                )
                blocks.append(
                    (applies and is_active and not selectors, "" if keyword else text)
                )
                continue
            self._n_read += 1
            if applies and _DECLARATION.match(text.lower()):
                for step_id, specificity in self._compiled(selectors):
                    declarations = _parse_declarations(text, specificity, self._n_read)
                    self.declarations.setdefault(step_id, []).extend(declarations)
            if delimiter == "}" and len(blocks) > 1:
                blocks.pop()

    def match(
        self,
        siblings: list[Element],
        ancestor_steps: frozenset[int],
        parent_steps: set[int],
    ) -> Iterator[set[int]]:
        """Yield the set of matched step IDs for each sibling element."""
        if not self.steps:
            yield from [parent_steps] * len(siblings)
            return
        steps_by_combinator = {
            None: {None},
            " ": ancestor_steps,
            ">": parent_steps,
            "+": set(),
            "~": set(),
        }
        seen_counts = Counter()
        total_counts = Counter(element.tag for element in siblings)
        for index, element in enumerate(siblings):
            tag, attributes = element.tag, element.attributes
            seen_counts[tag] += 1
            positions = {
                "child": index + 1,
                "last-child": len(siblings) - index,
                "of-type": seen_counts[tag],
                "last-of-type": total_counts[tag] - seen_counts[tag] + 1,
            }
            ctx = _MatchContext(element, positions, set())
            classes = [f".{name}" for name in attributes.get("class", "").split()]
            keys = {"*", tag, f"#{attributes.get('id', '')}", *classes}
            # Steps nested in `:not` and `:is` have lower IDs, so they run before the enclosing step.
            for step_id in sorted(
                n for key in keys for n in self._steps_by_key.get(key, ())
            ):
                step = self.steps[step_id]
                if (
                    step.before in steps_by_combinator[step.combinator]
                    and step.keys <= keys
                ):
                    if all(predicate(ctx) for predicate in step.tests):
                        ctx.matched.add(step_id)
            steps_by_combinator["+"] = ctx.matched
            steps_by_combinator["~"] |= ctx.matched
            yield ctx.matched

    def _compiled(self, selectors: str) -> list[tuple[int, int]]:
        """Compile and cache a selector list as (final step ID, specificity) pairs."""
        if selectors not in self._selectors:
            items = filter(None, map(str.strip, _SELECTOR_LIST_ITEM.findall(selectors)))
            self._selectors[selectors] = list(map(self._compile, items))
        return self._selectors[selectors]

    def _compile(self, selector: str) -> tuple[int, int]:
        step = _SelectorStep(set(), [], None, None)
        specificity = 0
        for token in _SELECTOR_PART.finditer(selector):
            if token["combinator"] or token["space"]:
                step = _SelectorStep(
                    set(), [], token["combinator"] or " ", self._add(step)
                )
            elif key := token["key"]:
                step.keys.add(key.replace("\\", "") if key[0] in "#." else key.lower())
                specificity += {"#": _ID, ".": _CLASS, "*": 0}.get(key[0], _TYPE)
            elif token["attribute"]:
                step.tests.append(_build_attribute_predicate(token))
                specificity += _CLASS
            elif token["pseudo"] in ("not", "is", "where"):
                nested = dict(self._compiled(token["argument"] or ""))
                step.tests.append(
                    _build_membership_predicate(set(nested), token["pseudo"] == "not")
                )
                specificity += max(nested.values(), default=0) * (
                    token["pseudo"] != "where"
                )
            else:
                step.tests.append(
                    _build_pseudo_predicate(
                        (token["pseudo"] or "").lower(), token["argument"]
                    )
                )
                specificity += _CLASS
        return self._add(step), specificity

    def _add(self, step: _SelectorStep) -> int:
        # Index by ID or class where possible: both sort before tag names and are more selective.
        key = min(step.keys - {"*"}, default="*")
        self._steps_by_key.setdefault(key, []).append(len(self.steps))
        self.steps.append(step)
        return len(self.steps) - 1


def _build_membership_predicate(
    step_ids: set[int], is_negated: bool
) -> Callable[[_MatchContext], object]:
    return lambda ctx: step_ids.isdisjoint(ctx.matched) == is_negated


def _build_attribute_predicate(token: re.Match) -> Callable[[_MatchContext], object]:
    name = token["attribute"].lower()
    expected = re.escape((token["value"] or "").strip("\"'"))
    flags = re.DOTALL | (re.IGNORECASE if token["case"] == "i" else 0)
    matches = re.compile(
        _ATTRIBUTE_OPERATORS.get(token["relation"], ".*").format(expected), flags
    ).fullmatch
    return lambda ctx: name in ctx.element.attributes and matches(
        ctx.element.attributes[name]
    )


def _build_pseudo_predicate(
    name: str, argument: str | None
) -> Callable[[_MatchContext], object]:
    """Build a pseudo-class predicate. Unsupported selectors (`:hover`, `::before`) never match."""
    prefix, _, suffix = name.partition("-")
    if prefix in ("first", "last", "only") and suffix in ("child", "of-type"):
        position_keys = [suffix] * (prefix != "last") + [f"last-{suffix}"] * (
            prefix != "first"
        )
        return lambda ctx: all(ctx.positions[key] == 1 for key in position_keys)
    formula = (
        "".join((argument or "").lower().split())
        .replace("odd", "2n+1")
        .replace("even", "2n")
    )
    if prefix == "nth" and (terms := _NTH.fullmatch(formula)):
        stride = 0 if terms[1] is None else int(terms[1] + (terms[2] or "1"))
        offset = int(terms[3] or 0)
        target_positions = range(offset, 2**62 * stride, stride) if stride else [offset]
        return (
            lambda ctx: suffix in ctx.positions
            and ctx.positions[suffix] in target_positions
        )
    if name == "root":
        return lambda ctx: ctx.element.tag == "html"
    if name == "empty":
        return lambda ctx: not ctx.element.children
    return lambda ctx: _PSEUDO_CLASS_ATTRIBUTES.get(name) in ctx.element.attributes

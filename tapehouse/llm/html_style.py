"""Parse and apply the subset of CSS that controls text visibility and line breaks.

Supported rules apply to all screens and select by tag name, id, class, attribute, ancestor or parent.
Other rules, such as those for print, narrow viewports or hover states, are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from tapehouse.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"""((?:[^{}"']++|"[^"\n]*+"?|'[^'\n]*+'?)*+)([{}]|\Z)""")
_SCREEN_MEDIA_QUERY = re.compile(
    r"(?:^|,)\s*+(?:only\s++)?(?:all|screen)\s*+(?:,|$)", re.IGNORECASE
)
_ARGUMENTS = re.compile(r"\((?:[^()]++|\([^()]*+\)?)*+\)?")
_SELECTOR_PART = re.compile(
    r"""(?P<child>\s*+>\s*+) | (?P<descendant>\s++) | (?P<anything>\*) | (?P<label>[.\#][\w-]++) | (?P<name>[\w-]++)
      | \[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+(?P<value>"[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\] | (?P<other>.)""",
    re.VERBOSE,
)


@dataclass(frozen=True)
class _CompoundSelector:
    """The simple selectors one element must match, and whether they follow a child or descendant combinator."""

    is_child: bool
    traits: set[str]


@dataclass(frozen=True)
class _CssRule:
    steps: list[_CompoundSelector]
    declarations: str

    def specificity(self) -> tuple[int, int, int]:
        prefixes = [
            selector[0] for compound in self.steps for selector in compound.traits
        ]
        return (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            len(prefixes),
        )

    def key(self) -> str:
        """Return the rule's index key: a simple selector the target element must match, preferring an id or class."""
        return min(self.steps[-1].traits, default="*")

    def selects(self, path: list[set[str]]) -> bool:
        """Return whether the rule matches an element, given the simple selectors of each node from the root down to it."""
        depths = [len(path) - 1]
        for compound in reversed(self.steps):
            matched_depths = [
                depth
                for depth in depths
                if depth >= 0 and compound.traits <= path[depth]
            ]
            if not matched_depths:
                return False
            depths = (
                [depth - 1 for depth in matched_depths]
                if compound.is_child
                else range(matched_depths[-1])
            )
        return True


def parse_inline_style(element: Element) -> dict[str, str]:
    """Return the layout properties in ``style``. ``!important`` declarations take precedence, then later ones."""
    style = element.attributes.get("style")
    if not style:
        return {}
    declarations = sorted(
        _DECLARATION.findall(style.lower()),
        key=lambda declaration: bool(declaration[2]),
    )
    return {name: value for name, value, _ in declarations}


def _get_simple_selectors(element: Element) -> set[str]:
    """Return all supported simple selectors that match the element."""
    attributes = element.attributes
    return {
        *("*", element.name, f"#{attributes.get('id', '')}"),
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(
            selector
            for name, value in attributes.items()
            for selector in (f"[{name}]", f"[{name}={value}]")
        ),
    }


def _steps(selector: str) -> list[_CompoundSelector]:
    """Parse a selector into compound selectors. Return an empty list if it is malformed or unsupported."""
    compounds = [_CompoundSelector(False, set())]
    expects_selector = True
    for part in _SELECTOR_PART.finditer(selector.strip()):
        is_combinator = bool(part["child"] or part["descendant"])
        if part["other"] or is_combinator and expects_selector:
            return []
        if expects_selector := is_combinator:
            compounds.append(_CompoundSelector(bool(part["child"]), set()))
        elif part["attribute"]:
            value = "=" + part["value"].strip("\"'") if part["value"] else ""
            compounds[-1].traits.add(f"[{part['attribute'].lower()}{value}]")
        elif not part["anything"]:
            compounds[-1].traits.add(part["label"] or part["name"].lower())
    return [] if expects_selector else compounds


def _parse_rules(sheet: str) -> Iterator[_CssRule]:
    # Stack of open blocks: each one's prelude, and whether it and all enclosing blocks are @media rules for all screens.
    blocks = [("", True)]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_screen_media = prelude.startswith("@media") and bool(
                _SCREEN_MEDIA_QUERY.search(prelude.removeprefix("@media"))
            )
            blocks.append((prelude, is_screen_media and blocks[-1][1]))
        elif len(blocks) > 1:
            prelude, _ = blocks.pop()
            if blocks[-1][1] and (matches := _DECLARATION.findall(text.lower())):
                declarations = ";".join(
                    f"{name}:{value}{importance}" for name, value, importance in matches
                )
                selectors = map(_steps, _ARGUMENTS.sub("()", prelude).split(","))
                yield from (
                    _CssRule(compounds, declarations)
                    for compounds in selectors
                    if compounds
                )


def _iter_style_sheets(parent: Element) -> Iterator[str]:
    for element in parent.elements():
        if element.name == "style" and _SCREEN_MEDIA_QUERY.search(
            element.attributes.get("media") or "all"
        ):
            yield from (child for child in element.children if isinstance(child, str))
        elif element.name != "template":
            yield from _iter_style_sheets(element)


def inline_style_sheets(body: Element) -> None:
    """Prepend matching style sheet declarations to each element's ``style``, in ascending order of specificity.

    The body itself is skipped, because a style sheet that hides the whole page only does so until a script runs.
    """
    rules = sorted(
        (rule for sheet in _iter_style_sheets(body) for rule in _parse_rules(sheet)),
        key=_CssRule.specificity,
    )
    ranks_by_key = defaultdict(list)
    for rank, rule in enumerate(rules):
        ranks_by_key[rule.key()].append(rank)

    def apply_rules(parent: Element, parent_path: list[set[str]]) -> None:
        for element in parent.elements():
            path = [*parent_path, _get_simple_selectors(element)]
            ranks = sorted(
                rank for selector in path[-1] for rank in ranks_by_key.get(selector, ())
            )
            if declarations := [
                rules[rank].declarations for rank in ranks if rules[rank].selects(path)
            ]:
                element.attributes["style"] = ";".join(
                    [*declarations, element.attributes.get("style", "")]
                )
            apply_rules(element, path)

    if rules:
        apply_rules(
            body,
            [
                _get_simple_selectors(Element("html", body.attributes)),
                _get_simple_selectors(body),
            ],
        )

"""Build a tree from real-world HTML, in which end tags are optional, missing or out of order."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
LIST_TAGS = tag_set("ul ol menu dir")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr li listing main nav p pre search section summary table xmp"""
    )
)
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
_RCDATA_TAGS = tag_set("textarea title")
_SKIP_FIRST_NEWLINE_TAGS = tag_set("listing pre textarea")
_FOREIGN_TAGS = tag_set("math svg")
_TABLE_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup table tr")
_SCOPE_TAGS = CELL_TAGS | tag_set("caption object table template")
_TABLE_SCOPE_TAGS = tag_set("table template")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    "a": (tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
    "option": (tag_set("option"), _SCOPE_TAGS),
    "optgroup": (tag_set("option optgroup"), _SCOPE_TAGS),
    "tr": (_TABLE_TAGS - ROW_GROUP_TAGS - _TABLE_SCOPE_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE_TAGS | tag_set("ruby"))),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | tag_set("caption colgroup"), _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (_TABLE_TAGS - _TABLE_SCOPE_TAGS, _TABLE_SCOPE_TAGS)
    ),
}

# As in browsers, elements nested beyond this depth become siblings instead. No text is lost.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def elements(self) -> list[Element]:
        return [child for child in self.children if not isinstance(child, str)]


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _tokenize(page: str) -> Iterator[str | re.Match]:
    """Yield decoded text and tags in document order, skipping comments and declarations."""
    position = 0
    while tag := _MARKUP.search(page, position):
        if tag.start() > position:
            yield _unescape(page[position : tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name:
            yield tag
        if (
            not tag["closing"]
            and name in _SKIP_FIRST_NEWLINE_TAGS
            and page.startswith("\n", position)
        ):
            position += 1
        if (
            not tag["closing"]
            and (name in _RAW_TEXT_TAGS or name in _RCDATA_TAGS)
            and not tag["rest"].endswith("/")
        ):
            end_tag = re.compile(
                rf"</{name}[\s/>]|\Z", re.IGNORECASE | re.ASCII
            ).search(page, position)
            content = page[position : end_tag.start()]
            position = end_tag.start()
            yield content if name in _RAW_TEXT_TAGS else _unescape(content)
    if position < len(page):
        yield _unescape(page[position:])


class _TreeBuilder:
    def __init__(self) -> None:
        self.body = Element("body")
        self.open = [self.body]

    def start(self, name: str, raw_attributes: str) -> None:
        attribute_matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {
            key.lower(): _unescape("".join(value)) for key, *value in attribute_matches
        }
        if name in ("html", "body"):
            self.body.attributes = attributes | self.body.attributes
            return
        if (
            name == "head"
            or name in _TABLE_TAGS
            and name != "table"
            and not self._inside(_TABLE_SCOPE_TAGS)
        ):
            return
        if name in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[name]):
                pass
        if name in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
        if name in HEADING_TAGS and self.open[-1].name in HEADING_TAGS:
            self.open.pop()
        if name in CELL_TAGS and self._find(("tr",), _TABLE_SCOPE_TAGS) is None:
            self._insert(Element("tr"))
        self._insert(Element(name, attributes))
        is_self_closing = raw_attributes.endswith("/") and (
            name in _RAW_TEXT_TAGS | _RCDATA_TAGS or self._inside(_FOREIGN_TAGS)
        )
        if name in _VOID_TAGS or is_self_closing:
            self.open.pop()

    def end(self, name: str) -> None:
        if name == "br" or name == "p" and self._find(("p",), _SCOPE_TAGS) is None:
            self.start(name, "")
        depth = self._find(
            HEADING_TAGS if name in HEADING_TAGS else (name,),
            _TABLE_SCOPE_TAGS if name in _TABLE_TAGS else _SCOPE_TAGS,
        )
        if depth is None:
            return
        is_inline = (
            name not in BLOCK_TAGS
            and name not in _SCOPE_TAGS
            and name not in _TABLE_TAGS
        )
        if is_inline and any(
            element.name in BLOCK_TAGS for element in self.open[depth:]
        ):
            del self.open[depth]
        else:
            del self.open[depth:]

    def _insert(self, element: Element) -> None:
        del self.open[MAX_DEPTH:]
        self.open[-1].children.append(element)
        self.open.append(element)

    def _inside(self, tag_names: frozenset[str]) -> bool:
        return any(element.name in tag_names for element in self.open)

    def _find(self, tag_names, scope: frozenset[str]) -> int | None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in tag_names:
                return depth
            if self.open[depth].name in scope:
                break
        return None

    def _close(self, tag_names, scope: frozenset[str]) -> bool:
        depth = self._find(tag_names, scope)
        if depth is not None:
            del self.open[depth:]
        return depth is not None


def parse(page: str) -> Element:
    """Parse a page into a tree rooted at an implicit body. Head elements are included, and later hidden by tag name."""
    builder = _TreeBuilder()
    for token in _tokenize(
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    ):
        if isinstance(token, str):
            builder.open[-1].children.append(token)
        elif token["closing"]:
            builder.end(token["name"].lower())
        else:
            builder.start(token["name"].lower(), token["rest"])
    return builder.body

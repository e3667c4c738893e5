"""Parse the company cards of a directory page within a task.

Real pages contain truncated HTML, commented-out cards and unclosed tags, so parsing never fails:
an end tag closes the nearest open element with the same name, and any remaining elements are
closed at the end of the page.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from html import unescape

# Selectors for the directory's HTML: the tag and CSS classes that identify each role on a card.
ROLES = {
    "card": (
        "div",
        {"card", "border-bottom-1", "border-bottom-success", "rounded-bottom-0"},
    ),
    "title": ("h3", {"card-title"}),
    "link": ("a", set()),
    "legal_form": ("span", {"d-block", "font-size-base"}),
    "activity": ("div", {"card-body"}),
    "row": ("div", {"row"}),
    "column": ("div", {"col-md-6"}),
    "list": ("ul", {"list-group"}),
    "item": ("li", {"list-group-item"}),
    "label": ("span", {"font-weight-semibold"}),
    "value": ("div", {"ml-auto"}),
}

CARDS_TYPE = (
    "array<struct<name: string, legal_form_and_capital: string, activity: string, ratio: double, "
    "items: array<struct<list_side: string, item_no: int, label: string, value: string, "
    "item_text: string>>>>"
)

# HTML void elements, which never have content.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_MARKUP = re.compile(
    r"""( </?(?!(?:script|style)\b)[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>?
        | <!--.*?(?:-->|\Z)
        | <(?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)
        | <[!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"<(/?)(?!(?:script|style)\b)([a-z][^\s/>]*)", re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)


class _Element:
    """An element that matches a role, with index ranges for its text nodes and descendants."""

    __slots__ = (
        "roles",
        "in_row",
        "first_piece",
        "end_piece",
        "first_inner",
        "end_inner",
    )

    def __init__(
        self, roles: frozenset[str], in_row: bool, text_idx: int, child_idx: int
    ) -> None:
        self.roles = roles
        self.in_row = in_row
        self.first_piece = text_idx
        self.first_inner = child_idx
        self.end_piece = self.end_inner = None


def _parse_tag(markup: str) -> tuple[str | None, bool, frozenset[str]]:
    """Return ``(name, is_end_tag, roles)``. The name is None for void tags and other markup."""
    match = _TAG_NAME.match(markup)
    if match is None or not markup.endswith(">") or match[2].lower() in _VOID:
        return None, False, frozenset()
    name = match[2].lower()
    attributes = _ATTRIBUTE.findall(markup, match.end())
    class_attr = next(
        ("".join(value) for key, *value in attributes if key.lower() == "class"), ""
    )
    classes = set(unescape(class_attr).split())
    roles = (
        role
        for role, (tag, required) in ROLES.items()
        if tag == name and required <= classes
    )
    return name, bool(match[1]), frozenset(roles)


class CardParser:
    """Reusable page parser. Parsed tags are cached because they repeat across pages."""

    def __init__(self) -> None:
        self._tags: dict[str, tuple[str | None, bool, frozenset[str]]] = {}
        self._pieces: list[str] = []
        self._elements: list[_Element] = []

    def read(self, html: str, wanted_name: str | None = None) -> list[tuple]:
        """Parse the page's cards as :data:`CARDS_TYPE`.

        ``ratio`` is the similarity between a card's name and ``wanted_name``.
        """
        self._scan(html)
        return [self._card(e, wanted_name) for e in self._elements if "card" in e.roles]

    def _scan(self, html: str) -> None:
        tokens = _MARKUP.split(html)
        self._pieces = [text and unescape(text).strip() for text in tokens[::2]]
        elements = self._elements = []
        tag_stack: list[str] = []
        element_stack: list[_Element | None] = [None]
        for text_idx, markup in enumerate(tokens[1::2], start=1):
            if markup not in self._tags:
                self._tags[markup] = _parse_tag(markup)
            name, is_end_tag, roles = self._tags[markup]
            if is_end_tag and name in tag_stack:
                closed_tag = None
                while closed_tag != name:
                    closed_tag = tag_stack.pop()
                    element = element_stack.pop()
                    if element:
                        element.end_piece, element.end_inner = text_idx, len(elements)
            elif name and not is_end_tag:
                parent, element = element_stack[-1], None
                if roles:
                    in_row = parent is not None and "row" in parent.roles
                    element = _Element(roles, in_row, text_idx, len(elements) + 1)
                    elements.append(element)
                tag_stack.append(name)
                element_stack.append(element)

    def _all(self, root: _Element, role: str) -> list[_Element]:
        return [
            e
            for e in self._elements[root.first_inner : root.end_inner]
            if role in e.roles
        ]

    def _nested(self, root: _Element, ancestor: str, role: str) -> list[_Element]:
        return list(
            dict.fromkeys(
                e for a in self._all(root, ancestor) for e in self._all(a, role)
            )
        )

    def _first_text(self, nodes: list[_Element]) -> str | None:
        return (
            "".join(self._pieces[nodes[0].first_piece : nodes[0].end_piece])
            if nodes
            else None
        )

    def _card(self, card: _Element, wanted_name: str | None) -> tuple:
        text = self._first_text
        name = text(self._nested(card, "title", "link"))
        ratio = None
        if name and wanted_name is not None:
            ratio = SequenceMatcher(None, name, wanted_name, autojunk=False).ratio()
        columns = [column for column in self._all(card, "column") if column.in_row]
        items = [
            (
                side,
                n,
                text(self._all(item, "label")),
                text(self._all(item, "value")),
                text([item]),
            )
            for side, column in zip(("left", "right"), columns)
            for n, item in enumerate(self._nested(column, "list", "item"), start=1)
        ]
        legal_form, activity = (
            text(self._all(card, role)) for role in ("legal_form", "activity")
        )
        return name, legal_form, activity, ratio, items

"""Brute-force, single-machine reference implementations of logic that SQL cannot express."""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
LABELS = [
    "ice",
    "registre du commerce",
    "identifiant fiscal",
    "date de création",
    "état",
]


def jaccard_distance(left: str, right: str) -> float:
    a, b = (set(zip(name, name[1:])) for name in (left, right))
    return 1 - len(a & b) / len(a | b)


def count_matching_characters(a: str, b: str) -> int:
    """Count Ratcliff-Obershelp matches, recursing on both sides of the longest common substring."""
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            if (j := b.find(a[i : i + size])) >= 0:
                right_count = count_matching_characters(a[i + size :], b[j + size :])
                return count_matching_characters(a[:i], b[:j]) + size + right_count
    return 0


class Node:
    def __init__(self, tag: str, classes: str, parent: Node | None) -> None:
        self.tag = tag
        self.classes = set(classes.split())
        self.parent = parent
        self.children = []

    def fits(self, selector: str) -> bool:
        tag, *classes = selector.split(".")
        return self.tag == tag and self.classes >= set(classes)

    def find(self, selector: str) -> list[Node]:
        nodes = [child for child in self.children if isinstance(child, Node)]
        return [
            n
            for child in nodes
            for n in [child] * child.fits(selector) + child.find(selector)
        ]

    def text(self) -> str:
        return "".join(
            c.text() if isinstance(c, Node) else c.strip() for c in self.children
        )


class TreeParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = self.current = Node("", "", None)
        self.feed(html + "<!---->")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs).get("class") or "", self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _first_text(nodes: list[Node]) -> str | None:
    return nodes[0].text() if nodes else None


def find_card_nodes(page: dict) -> list[Node]:
    selector = "div.card.border-bottom-1.border-bottom-success.rounded-bottom-0"
    return TreeParser(page["html"]).root.find(selector) if is_usable(page) else []


def is_usable(page: dict) -> bool:
    status = page["http_status"]
    return status is not None and status < 400 and page["html"] is not None


def items(card: Node) -> list[tuple]:
    columns = [
        column for column in card.find("div.col-md-6") if column.parent.fits("div.row")
    ]
    rows = []
    for side, column in zip(["left", "right"], columns):
        lists = column.find("ul.list-group")
        list_items = [li for ul in lists for li in ul.find("li.list-group-item")]
        for item_no, item in enumerate(list_items, 1):
            label = _first_text(item.find("span.font-weight-semibold"))
            label = label and label.replace(":", "").lower()
            rows.append(
                (
                    side,
                    item_no,
                    label,
                    _first_text(item.find("div.ml-auto")),
                    item.text(),
                )
            )
    return rows


def parse_cards(page: dict) -> list[tuple]:
    """Return each card's name, legal form, activity, five labelled fields and address."""
    cards = []
    for card in find_card_nodes(page):
        values = {
            label: value for _, _, label, value, _ in items(card) if value is not None
        }
        unlabelled = [
            text
            for side, _, label, _, text in items(card)
            if (side, label) == ("right", None)
        ]
        name = _first_text(
            [link for h3 in card.find("h3.card-title") for link in h3.find("a")]
        )
        selectors = ("span.d-block.font-size-base", "div.card-body")
        header = [_first_text(card.find(selector)) for selector in selectors]
        cards.append(
            (
                name,
                *header,
                *map(values.get, LABELS),
                [None, *filter(None, unlabelled)][-1],
            )
        )
    return cards


def select_card(page: dict) -> tuple[int, float | None]:
    """Return the 1-based position and similarity ratio of the best card for a page's search."""
    query = page["search_text"]
    scored = [
        (
            2 * count_matching_characters(name, query) / (len(name) + len(query)),
            name,
            -card_no,
        )
        for card_no, (name, *_) in enumerate(parse_cards(page), 1)
        if name and page["search_type"] == "name"
    ]
    ratio, _, negated_card_no = max(
        (r for r in scored if r[0] >= 0.5), default=(None, None, -1)
    )
    return -negated_card_no, ratio


def enrich_clients(clients: list[tuple], pages: list[dict]) -> list[tuple]:
    """Return the eleven enriched columns and the source page ID for each client."""
    sorted_pages = sorted(
        filter(is_usable, pages), key=lambda p: (p["fetched_at"], p["page_id"])
    )
    latest_pages = {
        (page["search_type"], page["search_text"]): page for page in sorted_pages
    }
    rows = []
    for client_id, name, sigle, rc, ice in clients:
        search = next(
            (s for s in [("ice", ice), ("rc", rc), ("name", name)] if s[1]), None
        )
        page, card = latest_pages.get(search), [None] * 9
        if page and parse_cards(page):
            card = parse_cards(page)[select_card(page)[0] - 1]
        keys = [
            old if new is None else new for old, new in [(rc, card[4]), (ice, card[3])]
        ]
        page_id = page and page["page_id"]
        rows.append((client_id, name, sigle, *keys, *card[1:3], *card[5:], page_id))
    return rows


def max_assignment_score(pairs: list[tuple]) -> float:
    """Return the maximum one-to-one assignment score by enumerating all sets of used entries."""
    totals = {frozenset(): 0.0}
    for client in {pair[0] for pair in pairs}:
        for used, total in list(totals.items()):
            for _, entry, score, *_ in (
                p for p in pairs if p[0] == client and p[1] not in used
            ):
                totals[used | {entry}] = max(
                    totals.get(used | {entry}, 0), total + score
                )
    return max(totals.values())


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method; return the intercept and coefficients."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [0.001] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - labels) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)
    return weights


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = scores[labels][:, None] - scores[~labels]
    return float(np.mean((np.sign(margins) + 1) / 2))

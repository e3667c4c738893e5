"""Test card extraction, enrichment and linking against a full HTML parse and row-by-row lookup."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmweave.functions.markup import CardParser
from firmweave.plans import directory, streams
from firmweave.schemas import PREPARED_CLIENTS
from tests import brute_force
from tests.awkward_tables import render_card_html
from tests.support import Database, make_arrow_table, assert_same_rows, to_sorted_tuples


@pytest.fixture(
    scope="module", params=[("spark", "data_dir"), ("strained_spark", "awkward_dir")]
)
def source(request):
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="module")
def pages(source):
    return Database(source[1]).select("FROM directory_pages").to_pylist()


@pytest.fixture(scope="module")
def clients(source):
    return to_sorted_tuples(Database(source[1]).query("prepare_clients"))


def normalize_key(value):
    is_valid = value is not None and value.strip(" ") not in ("", "null")
    return re.sub(r"\s", "", value, flags=re.ASCII).lower() if is_valid else None


def test_extract_card_items(source, pages):
    expected = [
        (page["page_id"], card_number, *item)
        for page in pages
        for card_number, node in enumerate(brute_force.find_card_nodes(page), 1)
        for item in brute_force.items(node)
    ]
    assert_same_rows(directory.extract_card_items(*source), expected)


def test_extract_company_cards(source, pages):
    expected = [
        (p["page_id"], n, *c)
        for p in pages
        for n, c in enumerate(brute_force.parse_cards(p), 1)
    ]
    assert_same_rows(directory.extract_company_cards(*source), expected)


def test_closest_name_card(source, pages):
    expected = []
    for page in pages:
        if page["search_type"] == "name" and (cards := brute_force.parse_cards(page)):
            card_number, ratio = brute_force.select_card(page)
            name = cards[card_number - 1][0]
            expected.append(
                (page["page_id"], page["search_text"], card_number, name, ratio)
            )
    assert_same_rows(directory.closest_name_card(*source), expected)


def test_directory_companies_keeps_latest_card_per_ice(source, pages):
    cards_by_ice = defaultdict(list)
    for page in pages:
        for card_index, fields in enumerate(brute_force.parse_cards(page)):
            cards_by_ice[normalize_key(fields[3])].append(
                (page["fetched_at"], page["page_id"], -card_index, fields)
            )
    expected = [
        (
            ice,
            *max(cards)[3][:3],
            *max(cards)[3][4:],
            len(cards),
            min(cards)[0],
            max(cards)[0],
        )
        for ice, cards in cards_by_ice.items()
        if ice is not None
    ]
    assert_same_rows(directory.directory_companies(*source), expected)


def test_directory_companies_are_linked_like_clients(source):
    columns = ["ice_key", "name", "status", "registre_du_commerce"]
    companies = sorted(
        to_sorted_tuples(directory.directory_companies(*source).select(columns))
    )
    client_rows = [
        (client_id, name and name.lower(), None, rc and rc.lower(), ice)
        for client_id, (ice, name, _, rc) in enumerate(companies)
    ]
    database = Database(source[1])
    links = defaultdict(set)
    database.put("prepare_clients", make_arrow_table(PREPARED_CLIENTS, client_rows))
    for client_id, registry_id, score, distance, *_, stage in to_sorted_tuples(
        database.query("match_waterfall")
    ):
        links[client_id].add((registry_id, stage, score, distance))
    expected = [
        (ice, *link, name, status)
        for client_id, (ice, name, status, _) in enumerate(companies)
        for link in links[client_id] or [(None, "none", None, None)]
    ]
    assert_same_rows(directory.link_directory_to_registry(*source), expected)


def test_page_health(source, pages):
    totals = defaultdict(lambda: np.zeros(7, int))
    for page in pages:
        usable, cards = brute_force.is_usable(page), brute_force.parse_cards(page)
        missing_counts = [
            sum(not fields[position] for fields in cards) for position in (0, 3)
        ]
        day = to_sorted_tuples([(page["fetched_at"],)])[0][0].date()
        outcomes = [not usable, usable and not cards, bool(cards)]
        totals[day, page["search_type"]] += [1, *outcomes, len(cards), *missing_counts]
    expected = [(*group, *counts.tolist()) for group, counts in totals.items()]
    assert_same_rows(directory.directory_page_health(*source), expected)


def test_batch_and_streaming_enrichment(source, pages, clients):
    expected = brute_force.enrich_clients(clients, pages)
    assert_same_rows(directory.enrich_clients(*source), [row[:-1] for row in expected])
    assert_same_rows(streams.stream_directory_enrichment(*source), expected)


def test_enrichment_overwrites(source, pages, clients):
    change_types = {
        (False, True): "filled",
        (True, False): "erased",
        (True, True): "replaced",
    }
    expected = set()
    for before, after in zip(clients, brute_force.enrich_clients(clients, pages)):
        for key_type, old, new in zip(["rc_and_ct", "ice"], before[3:], after[3:]):
            validity = (normalize_key(old) is not None, normalize_key(new) is not None)
            change_type = (
                "reformatted"
                if normalize_key(old) == normalize_key(new)
                else change_types[validity]
            )
            if old != new:
                expected.add((before[0], key_type, old, new, change_type))
    assert_same_rows(directory.enrichment_overwrites(*source), expected)


def count_stage_transitions(clients, before, after):
    runs = []
    for matches in (before, after):
        runs.append(defaultdict(lambda: ("none", frozenset())))
        for client_id, registry_id, *_, stage in to_sorted_tuples(matches):
            runs[-1][client_id] = (stage, runs[-1][client_id][1] | {registry_id})
    transitions = defaultdict(lambda: np.zeros(2, int))
    for client_id in {row[0] for row in clients}:
        (old_stage, old_ids), (new_stage, new_ids) = (
            runs[0][client_id],
            runs[1][client_id],
        )
        transitions[old_stage, new_stage] += [
            1,
            bool(old_ids and new_ids and old_ids != new_ids),
        ]
    return [(*stages, *counts.tolist()) for stages, counts in transitions.items()]


def test_match_lift(source, pages, clients):
    database = Database(source[1])
    before = database.query("match_waterfall")
    enriched = brute_force.enrich_clients(clients, pages)
    database.put("prepare_clients", make_arrow_table(PREPARED_CLIENTS, enriched))
    expected = count_stage_transitions(
        clients, before, database.query("match_waterfall")
    )
    assert_same_rows(directory.enrichment_match_lift(*source), expected)


# The malformed pages below are synthetic test data.
@pytest.mark.parametrize(
    ("html", "names"),
    [
        (render_card_html(" A&amp;B&nbsp;<mark> C </mark>", "1", None), ["A&BC"]),
        (
            render_card_html("A", "1", None).replace('"', "'").replace("<div", "<DIV"),
            ["A"],
        ),
        (
            render_card_html("A", "1", None).replace(
                "<a>", '<a title="1 > 0" data-class="x">'
            ),
            ["A"],
        ),
        (
            render_card_html("1 < 2<!-- no --></b><script>'<a>'</script>", None, None),
            ["1 < 2"],
        ),
        (
            f"<!-- {render_card_html('A', '1', '')} -->{render_card_html('B', '2', '')}<!-- {render_card_html('C', '3', '')}",
            ["B"],
        ),
        (render_card_html("A", "1", None).partition("</a>")[0], ["A"]),
        (render_card_html("A", "1", None).partition("<a>")[0] + '<a href="', [None]),
        (render_card_html("A", "1", None).replace(" rounded-bottom-0", ""), []),
        ("", []),
    ],
)
def test_parser_handles_malformed_html(html, names):
    assert [name for name, *_ in CardParser().read(html)] == names


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.split("(?=<)", render_card_html("A", "1", "2")),
                "<",
                "'",
                "<!--",
                "</",
            ]
        )
    )
)
def test_parser_does_not_raise_on_random_tag_sequences(fragments):
    CardParser().read("".join(fragments), "a")

"""Small input tables that cover edge cases and data skew.

All companies, numbers and pages are synthetic. One client and one entry account for a large share
of the rows and have ties at their latest timestamp. Dozens of IDs share placeholder keys, names
have many duplicates and near-duplicates, and the match history contains a long chain and a hub.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from firmweave.schemas import INPUT_TABLES
from firmweave.sources.tables import table_path
from tests.support import make_arrow_table, utc

HOT_CLIENT, HOT_ENTRY = 7, 7
IDS = [*range(1, 120), -5, 2**40, 2**63 - 1]
CHAIN_IDS = range(200, 204)

TIMES = [
    utc(2024, 1, 31, 23, 59, 59),
    utc(2024, 2, 1),
    utc(2024, 11, 1),
    utc(2024, 12, 2),
    utc(2024, 12, 2, 0, 0, 0, 1),
    utc(2024, 12, 20),
]
STOP_WORDS = ["the", "of", "and", "it's", "a"]
EDGE_CASE_NAMES = [
    *(None, "", " ", "x", "ab", "aaaa", "The OF", "it's"),
    *("شركة", "a\u00a0b", 'q"\\,\r\nz\rw'),
]
EDGE_CASE_KEYS = [None, None, "", " ", "\t", "null", " null ", "NULL", "0", "12\u00a0é"]
MALFORMED_FIELDS = ['"open', 'in"side', "a,b", "", "2024-02-30 00:00:00"]
CITIES = [
    ("Arno", "10"),
    ("Arno", "10"),
    ("Belk", "20"),
    ("Belk", " 21"),
    ("Cyr", None),
    (None, "9"),
]


def render_card_html(name: str, ice: str | None, register_number: str | None) -> str:
    items = "".join(
        f'<li class="list-group-item"><span class="font-weight-semibold">{label}</span>'
        f'<div class="ml-auto">{value}</div></li>'
        for label, value in (("ICE:", ice), ("Registre du commerce:", register_number))
        if value is not None
    )
    return (
        '<div class="card border-bottom-1 border-bottom-success rounded-bottom-0">'
        f'<h3 class="card-title"><a>{name}</a></h3><div class="card-body">trade, "misc"</div>'
        f'<div class="row"><div class="col-md-6"><ul class="list-group">{items}</ul></div>'
        '<div class="col-md-6"><ul class="list-group"><li class="list-group-item">1 Main St</li>'
        "</ul></div></div></div>"
    )


class _DataGenerator(random.Random):
    def name(self) -> str | None:
        stem = self.choice(
            ["Atlas Négoce", "Ruche d'Or", "Kivu and Sons", "Façade Žen", "Okapi"]
        )
        suffix = self.choice(
            ["", " SARL", " s.a.r.l", " Transport", "\tImport", " the Group"]
        )
        return self.choice(
            [
                self.choice(EDGE_CASE_NAMES),
                "Comptoir Maritime",
                f"Comptoir Maritime {self.randrange(300)}",
                stem + suffix,
                stem + suffix + self.choice("xyz"),
                "".join(self.choices("abcde ", k=self.randrange(2, 9))),
            ]
        )

    def ice(self) -> str | None:
        digits = f"{self.randrange(400):015d}"
        variants = [
            digits,
            digits,
            digits[1:],
            digits + "1",
            f" {digits[:7]} {digits[7:]}",
        ]
        missing = self.choices(EDGE_CASE_KEYS[:4], k=3)
        return self.choice(
            [*missing, self.choice(EDGE_CASE_KEYS), "9" * 15, self.choice(variants)]
        )

    def number(self) -> str | None:
        edge_case = self.choice(EDGE_CASE_KEYS)
        numbers = [str(self.randrange(1000, 1150)) for _ in range(2)]
        return self.choice([None, edge_case, *numbers])

    def sigle(self) -> str | None:
        return self.choice([None, "", " CM ", "cm", "ANS", "ÄNS", "OK"])

    def versions(self, hot_id: int) -> list[tuple]:
        regular = [
            (id_, self.choice([*TIMES, None])) for id_ in [*IDS, None] for _ in "abc"
        ]
        hourly = [(hot_id, TIMES[2] + timedelta(hours=hour)) for hour in range(120)]
        return regular + hourly + [(hot_id, TIMES[-1])] * 30

    def feed_line(self) -> str:
        name = (self.name() or "").replace('"', '""')
        time = f"{self.choice([*TIMES, utc(2024, 12, 25)]):%Y-%m-%d %H:%M:%S}"
        fields = [
            str(self.randrange(100, 140)),
            f'"{name}"',
            "",
            '""',
            "Belk",
            "007",
            time,
        ]
        if self.random() < 0.3:
            fields[self.randrange(7)] = self.choice(MALFORMED_FIELDS)
        return ",".join(fields)


def build_tables(seed: int = 11) -> dict[str, list[tuple]]:
    gen = _DataGenerator(seed)
    choice = gen.choice
    clients = [
        (
            id_,
            gen.name(),
            choice(["", "", "", " ", " sa", None]),
            gen.sigle(),
            gen.number(),
        )
        + (
            choice(["10", "10", " 21", "", None]),
            time,
            choice(["3", "3", "3", "03", "1", None]),
        )
        for id_, time in gen.versions(HOT_CLIENT)
    ]
    registry = [
        (id_, gen.name(), gen.sigle(), gen.number())
        + (choice(["Arno", "Arno", "Belk", "Cyr", " ARNO", "", None]), gen.ice(), time)
        for id_, time in gen.versions(HOT_ENTRY)
    ]
    registry += [
        (*row[:-1], row[-1] - timedelta(minutes=1)) for row in registry[::4] if row[-1]
    ]
    identifiers = [
        (id_, choice(["09", "09", "09", "9", None]), gen.ice())
        for id_ in [*IDS, *IDS[:20], None]
    ]

    # Build a chain of historical matches in which only the first client has an ICE.
    clients += [
        (id_, f"Link {id_}", "", None, None, None, TIMES[0], "3") for id_ in CHAIN_IDS
    ]
    registry += [(id_, None, None, None, None, None, TIMES[0]) for id_ in CHAIN_IDS]
    identifiers.append((CHAIN_IDS[0], "09", "555000555000555"))
    matched = [(id_, id_) for id_ in CHAIN_IDS] + [(id_ + 1, id_) for id_ in CHAIN_IDS]
    matched += (
        [(3, id_) for id_ in IDS[60:90]] + [(id_, 5) for id_ in IDS[40:70]] + [(999, 1)]
    )
    attributes = [""] * 4 + [None] * 4
    history = [
        (*pair, choice([1.0, gen.random()]), 0.0, *attributes, choice(TIMES))
        for pair in matched
    ]

    pairs = sorted({(choice(IDS), choice(IDS)) for _ in range(1500)})
    feed = [
        (f"part{file_no}.csv", line_no, TIMES[-1], gen.feed_line())
        for file_no, line_count in enumerate([1, 20, 70])
        for line_no in range(1, line_count + 1)
    ]
    searches = [("ice", row[2]) for row in identifiers if row[2]]
    searches += [("rc", f"{row[4]}10") for row in clients[::5]]
    searches += [("name", "comptoir maritime")] * 9
    pages = [
        (page_id, *search, choice(TIMES), choice([200, 200, 200, 302, 404, None]))
        + (
            "".join(
                render_card_html(gen.name() or "", gen.ice(), gen.number())
                for _ in range(page_id % 4)
            ),
        )
        for page_id, search in enumerate(searches)
    ]
    responses = [
        (
            index,
            search_type.replace("name", ""),
            search_text,
            choice([5, 10_000, 10_001]),
        )
        + (choice([200, 200, 200, 503, None]), choice(["utf-8", "x-made-up", None]))
        + (choice([None, "", render_card_html("Café", gen.ice(), None)]),)
        for index, (search_type, search_text) in enumerate(
            searches[::2] + searches[::3]
        )
    ]
    return {
        "raw_clients": clients + clients[::7],
        "raw_registry": registry + registry[::7],
        "client_identifiers": identifiers + identifiers[::7],
        "cities": CITIES,
        "stop_words": [(word,) for word in STOP_WORDS],
        "registry_feed": feed + feed[::3],
        "directory_pages": pages,
        "directory_responses": responses,
        "match_history": history + history[::7],
        "match_trace": [
            (*pair, choice([1, 4]), choice([None, 0.9]), choice(TIMES))
            for pair in pairs[::3]
        ],
        "pair_reviews": [
            (review_id, *choice(pairs), choice([True, False, None]), choice(TIMES))
            for review_id in range(2500)
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet; those not in ``tables`` are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)

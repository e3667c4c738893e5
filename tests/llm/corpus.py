"""Helpers for building small synthetic corpora and reading the stored corpus as Python values."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.llm.tables import CORPUS_TABLES
from firmweave.sources.tables import table_path
from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Intermediate and output column names. Operators must tolerate inputs that already contain them.
CONFLICTING_COLUMNS = """
    id group block bucket score n_words n_removed removed kept component_id n_shingles digest hash
    tokens place ids part share key speaker payload original metadata vector n_links count
""".split()

EDGE_CASE_TEXTS = [
    *(None, "", " ", " \t\r\n\v\f", "a", " a", "a ", "a  ", "a  b", "a\n\nb \n c"),
    *("a  b", "a  　 b", "a\x1c b\x85 c", "a\0b \0", "é É ß İ ǅ é"),
    *(
        "it's. 'tis,'ll 3.14!?",
        "<s> </s> <unk> <0x41>",
        "a  <|endoftext|> b",
        "▁a ▁ b▁ c",
    ),
    *("日本語 🙂 \U0010fffd", "a" + " " * 45 + "b", "x" * 3000),
]


def random_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return [
        "w" + number.translate(str.maketrans("0123456789", "abcdefghij"))
        for number in numbers
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with extra columns to test name collisions."""
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {id_: min(component) for id_, component in components.items()}


class Corpus:
    """Exposes the tables in a corpus directory as DuckDB views."""

    def __init__(self, data_dir: str) -> None:
        self._connection = duckdb.connect(config={"threads": 2})
        for name in CORPUS_TABLES:
            self._connection.sql(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )

    def select(self, query: str) -> pa.Table:
        return pa.table(self._connection.sql(query))

    def rows(self, query: str) -> list[tuple]:
        return self._connection.sql(query).fetchall()

    def texts(self) -> dict[int, str]:
        return dict(self.rows("SELECT doc_id, text FROM documents ORDER BY doc_id"))

"""A persisted table of candidate name pairs, updated incrementally as the registry changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.operators.candidates import (
    candidate_changes,
    name_candidates,
    renamed_entries,
    select_usable_names,
)
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.ranking import get_latest_rows, top_per_key
from firmweave.operators.skew import rows_in
from firmweave.schemas import ENTRY_ID, PAIR, PAIR_IDS
from firmweave.sources.scratch import materialize
from firmweave.stores.upserts import UpsertTable


def _get_current_pairs(rows: DataFrame) -> DataFrame:
    return top_per_key(rows, PAIR, [F.desc("version")]).filter(
        "jaccard_dist IS NOT NULL"
    )


def _get_current_names(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, ENTRY_ID, "version").filter("cleaned IS NOT NULL")


class CandidateStore:
    """Stores the candidate pairs for ``records_df`` and the entry names they were computed from.

    In both tables a row with a null value is a tombstone. Pairs are written before names, so an
    update that fails between the two writes is retried by the next update.
    """

    def __init__(self, path: str, records_df: DataFrame, config: MatchConfig) -> None:
        spark = records_df.sparkSession
        self._config = config
        self._clients, entries_df = select_usable_names(records_df)
        self._encoded: EncodedNames | None = None
        self._pairs = UpsertTable(
            spark,
            f"{path}/pairs",
            f"{PAIR_IDS}, jaccard_dist double, version int",
            _get_current_pairs,
        )
        self._names = UpsertTable(
            spark,
            f"{path}/names",
            f"{ENTRY_ID} bigint, cleaned string, version int",
            _get_current_names,
        )
        initial_exprs = ("*", "0 AS version")
        self._pairs.initialize(
            lambda: self._search_all(records_df).selectExpr(*initial_exprs)
        )
        self._names.initialize(lambda: entries_df.selectExpr(*initial_exprs))

    def _search_all(self, records_df: DataFrame) -> DataFrame:
        """Compute the initial candidates. Keeps the encodings, as updates use the same clients."""
        self._encoded = EncodedNames.of(*select_usable_names(records_df), self._config)
        return name_candidates(records_df, self._config, self._encoded)

    def read(self) -> DataFrame:
        """Return the current candidate pairs."""
        return self._pairs.read().drop("version")

    def update(self, entries_df: DataFrame) -> DataFrame:
        """Apply a full snapshot of the registry's ``cleaned`` names and return the changed pairs.

        Only new and renamed entries are searched for, and only their changed pairs are written.
        """
        entries_df = materialize(entries_df, "entry-names")
        renamed_df = materialize(
            renamed_entries(self._names.read(), entries_df), "renamed"
        )
        new_names_df = materialize(
            rows_in(entries_df, renamed_df, [ENTRY_ID]), "new-names"
        )
        old_pairs_df = rows_in(self.read(), renamed_df, [ENTRY_ID])
        encoded = self._encoded.with_right(new_names_df) if self._encoded else None
        changes_df = candidate_changes(
            old_pairs_df, self._clients, new_names_df, self._config, encoded
        )
        changes_df = materialize(changes_df, "changes")
        if not renamed_df.isEmpty():
            version_expr = f"{self._pairs.next_version()} AS version"
            self._pairs.upsert(
                changes_df.selectExpr(*PAIR, "new_dist AS jaccard_dist", version_expr)
            )
            name_updates_df = new_names_df.unionByName(
                renamed_df, allowMissingColumns=True
            )
            self._names.upsert(name_updates_df.selectExpr("*", version_expr))
        return changes_df

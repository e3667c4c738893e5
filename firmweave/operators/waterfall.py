"""Three-stage matching waterfall. Each stage processes only the ids that are still unmatched."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.functions.dates import timestamp_literal
from firmweave.operators.candidates import recompute_distances, select_usable_names
from firmweave.operators.exact import KEY_STAGES, STAGE_KEY, assign_stages, key_matches
from firmweave.operators.names import NameCleaner
from firmweave.operators.nearest import find_nearest_neighbors, precompute_name_pairs
from firmweave.operators.preparation import exclude_test_accounts
from firmweave.operators.records import split_sides, select_side, union_sides
from firmweave.operators.scoring import score_candidates
from firmweave.operators.selection import select_best_matches
from firmweave.operators.summaries import summarize_set_unions
from firmweave.schemas import (
    CLIENT,
    CLIENT_ID,
    ENTRY_ID,
    MATCH_COLUMNS,
    PREPARED_VALUES,
)
from firmweave.session import run_concurrently
from firmweave.sources.scratch import materialize, materialize_partitioned

log = logging.getLogger(__name__)

NAME_STAGE = "name"


class Waterfall:
    """Matches prepared clients to a prepared registry by ICE, register number and name.

    Each step is computed lazily, and materialized if several downstream steps read it.
    Materialized steps are logged on completion; rows are counted only if INFO logging is enabled.
    """

    def __init__(
        self,
        clients: DataFrame,
        registry: DataFrame,
        stop_words: DataFrame,
        run_time: datetime,
        config: MatchConfig = MatchConfig(),
    ) -> None:
        self.spark = clients.sparkSession
        self.run_time = run_time
        self.config = config
        self._stop_words = stop_words
        self._name_pairs: DataFrame | None = None
        if config.exclude_test_accounts:
            clients = exclude_test_accounts(clients)
        self._prepared = union_sides(
            clients.select(CLIENT_ID, *PREPARED_VALUES),
            registry.select(ENTRY_ID, *PREPARED_VALUES),
        )

    @cached_property
    def records(self) -> DataFrame:
        """All prepared rows with their id's exact ``stage``, its join key and ``cleaned`` name."""
        cleaner = NameCleaner(self._stop_words, self.config.legacy_accents)
        staged = cleaner.add_cleaned(assign_stages(self._prepared), barrier=False)
        # Partition by side: most later steps read one side, and the last join already sorts by it.
        records = materialize_partitioned(staged, "records", "side")
        _log_row_count("matching %d prepared rows", records)
        for stage in KEY_STAGES:
            _log_row_count(
                f"the {stage} stage matched %d rows",
                records.filter(F.col("stage") == stage),
            )
        return records

    @property
    def remainder(self) -> DataFrame:
        """The rows whose id was not matched by either exact stage."""
        return self.records.filter("stage IS NULL")

    @property
    def key_holders(self) -> tuple[DataFrame, DataFrame]:
        """Distinct (id, stage, key) rows for each side. Joining the two gives the exact matches."""
        clients, entries = split_sides(
            self.records.filter("key_value IS NOT NULL"), *STAGE_KEY
        )
        return clients.distinct(), entries.distinct()

    @property
    def key_reach(self) -> DataFrame:
        """Summary of exact-matched entries per client and stage; see :func:`summarize_set_unions`."""
        key_expr = f"struct({', '.join(STAGE_KEY)}) AS key"
        clients, entries = self.key_holders
        client_keys = clients.selectExpr("*", key_expr)
        entry_keys = entries.selectExpr(ENTRY_ID, key_expr)
        group_by = [CLIENT_ID, "stage"]
        return summarize_set_unions(
            client_keys.select(*group_by, "key"),
            entry_keys,
            group_by,
            ["key"],
            ENTRY_ID,
        )

    def share_name_search(self, other: Waterfall) -> None:
        """Run one search over two runs' unmatched names, which saves work if they mostly overlap.

        Each run still ranks only its own clients and entries, so its candidates do not change.
        """
        if self.config != other.config or self.config.approximate:
            raise ValueError("only exact searches under the same rules can be shared")
        unmatched_dfs = run_concurrently(
            self.spark, lambda: self.remainder, lambda: other.remainder
        )
        names = [select_usable_names(df) for df in unmatched_dfs]
        self._name_pairs = other._name_pairs = precompute_name_pairs(names, self.config)

    @cached_property
    def candidates(self) -> DataFrame:
        """The nearest unmatched entries for each unmatched client, with their rank."""
        neighbors = find_nearest_neighbors(
            *select_usable_names(self.remainder),
            self.config,
            name_pairs=self._name_pairs,
        )
        neighbors = materialize(neighbors, "candidates")
        _log_row_count("the name stage found %d candidates", neighbors)
        if not self.config.approximate:
            return neighbors
        return materialize(recompute_distances(neighbors, self.remainder), "measured")

    @property
    def scored(self) -> DataFrame:
        """The candidates with their weighted scores."""
        return score_candidates(self.candidates, self.remainder, self.config)

    @property
    def name_matches(self) -> DataFrame:
        """The one-to-one matches of the name stage."""
        metadata = {
            "match_time": timestamp_literal(self.run_time),
            "stage": F.lit(NAME_STAGE),
        }
        return (
            select_best_matches(self.scored)
            .withColumns(metadata)
            .select(*MATCH_COLUMNS, "stage")
        )

    @property
    def matches(self) -> DataFrame:
        """The matches of all three stages."""
        build_exact_matches = partial(key_matches, self.records, self.run_time)
        return DataFrame.unionByName(
            *run_concurrently(
                self.spark, build_exact_matches, lambda: self.name_matches
            )
        )

    @property
    def matched_clients(self) -> DataFrame:
        """One row per matched client with its stage, computed without generating exact pairs."""
        exact_matched = select_side(
            self.records.filter("stage IS NOT NULL"), CLIENT, "stage"
        ).distinct()
        return exact_matched.unionByName(self.name_matches.select(CLIENT_ID, "stage"))


def _log_row_count(message: str, df: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info(message, df.count())

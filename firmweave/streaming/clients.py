"""Streaming jobs that incrementally maintain the prepared and enriched client tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.enrichment import (
    select_enriched_columns,
    route_lookups,
    get_lookup_results,
)
from firmweave.operators.preparation import (
    aggregate_client_ice,
    get_latest_clients,
    prepare_clients,
)
from firmweave.operators.ranking import latest_rows, top_per_key
from firmweave.operators.skew import Tiling
from firmweave.schemas import (
    CLIENT_ID,
    ENRICHED_CLIENTS,
    PREPARED_CLIENTS,
    PREPARED_VALUES,
    SEARCH,
)
from firmweave.sources.scratch import materialize
from firmweave.stores.upserts import UpsertTable
from firmweave.streaming.base import StaticTables, StreamJob


class PreparedClientStream(StreamJob):
    """Upserts prepared clients from raw client versions, handling late and duplicate records."""

    sources = ("raw_clients",)

    def set_up(self, static: StaticTables) -> UpsertTable:
        client_ices = aggregate_client_ice(static("client_identifiers"))
        self._ices = materialize(client_ices.select(CLIENT_ID, "ice"), "ices")
        return UpsertTable(
            self.spark,
            f"{self.state_dir}/clients",
            f"{PREPARED_CLIENTS}, record_time timestamp",
            partial(latest_rows, key=CLIENT_ID, time="record_time"),
        )

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        return get_latest_clients(batch, self._ices, "record_time")


class EnrichmentStream(StreamJob):
    """Enriches prepared clients as directory pages arrive, without blocking on a slow crawl.

    Each row stores both its prepared keys and the card's keys, so a newer page fully overwrites
    an earlier enrichment and a page without cards restores the prepared values.
    """

    sources = ("directory_pages",)

    def set_up(self, static: StaticTables) -> UpsertTable:
        clients = prepare_clients(static("raw_clients"), static("client_identifiers"))
        self._routed = materialize(route_lookups(clients), "routed")
        self._by_search = Tiling.for_lookup(self._routed, SEARCH)
        table = UpsertTable(
            self.spark,
            f"{self.state_dir}/enriched",
            f"{ENRICHED_CLIENTS}, card_rc_and_ct string, card_ice string, "
            "page_id bigint, fetched_at timestamp",
            partial(
                top_per_key,
                keys=[CLIENT_ID, *PREPARED_VALUES],
                order=[F.desc_nulls_last("fetched_at"), F.desc("page_id")],
            ),
        )
        table.initialize(lambda: self._routed.drop(*SEARCH))
        return table

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        return self._by_search.join(
            self._routed, get_lookup_results(batch, self._routed)
        ).drop(*SEARCH)

    def result(self) -> DataFrame:
        return select_enriched_columns(self.table.read(), "page_id")

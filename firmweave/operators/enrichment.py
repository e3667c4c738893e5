"""Enrich prepared clients from fetched directory pages: one lookup per client, joined in bulk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.dates import timestamp_literal
from firmweave.functions.text import normalized_key
from firmweave.operators.cards import USABLE_PAGE, select_best_cards
from firmweave.operators.ranking import top_per_key
from firmweave.operators.skew import lookup_join
from firmweave.schemas import CLIENT_ID, DIRECTORY_FIELDS, NAME, SEARCH
from firmweave.sources.scratch import materialize

# Search types in priority order, each mapped to the prepared column used as the search text.
LOOKUP_COLUMNS = {"ice": "ice", "rc": "rc_and_ct", "name": NAME}

# Maps each prepared key column to the card field that overrides it.
OVERRIDDEN_KEYS = {"rc_and_ct": "registre_du_commerce", "ice": "ice"}


def route_lookups(clients: DataFrame) -> DataFrame:
    """Add each row's search type and text, using its first non-empty key or else its name."""
    when_clauses = {
        kind: f"WHEN {column} != ''" for kind, column in LOOKUP_COLUMNS.items()
    }
    type_cases = " ".join(
        f"{when_clauses[kind]} THEN '{kind}'" for kind in LOOKUP_COLUMNS
    )
    text_cases = " ".join(
        f"{when_clauses[kind]} THEN {column}" for kind, column in LOOKUP_COLUMNS.items()
    )
    return clients.selectExpr(
        "*",
        f"CASE {type_cases} END AS search_type",
        f"CASE {text_cases} END AS search_text",
    )


def get_lookup_results(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the latest usable page and its best card for each search in ``lookups``.

    Pages are filtered first to avoid parsing outdated or unneeded ones.
    """
    latest_first = [F.desc("fetched_at"), F.desc("page_id")]
    latest_pages = top_per_key(pages.filter(USABLE_PAGE), SEARCH, latest_first)
    required_pages = latest_pages.join(
        lookups.select(SEARCH).distinct(), SEARCH, "semi"
    )
    key_exprs = [f"{field} AS card_{key}" for key, field in OVERRIDDEN_KEYS.items()]
    page_columns = [*SEARCH, "page_id", "fetched_at"]
    return select_best_cards(required_pages).selectExpr(
        *page_columns, *key_exprs, *DIRECTORY_FIELDS
    )


def with_lookup_results(clients: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each prepared row to its directory lookup result, with nulls if there is none."""
    lookups = materialize(route_lookups(clients), "routed")
    return lookup_join(lookups, get_lookup_results(pages, lookups), SEARCH)


def select_enriched_columns(
    lookup_results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the eleven enriched columns. Non-null card keys, even blank, override client keys."""
    key_exprs = [f"coalesce(card_{key}, {key}) AS {key}" for key in OVERRIDDEN_KEYS]
    return lookup_results.selectExpr(
        CLIENT_ID, NAME, "sigle", *key_exprs, *DIRECTORY_FIELDS, *extra_columns
    )


def enrich_clients(clients: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each prepared row with six company fields and the directory's keys."""
    return select_enriched_columns(with_lookup_results(clients, pages))


def key_overwrites(clients: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every key that enrichment ``filled``, ``erased``, ``replaced`` or ``reformatted``."""
    stack_args = ", ".join(f"'{key}', {key}, card_{key}" for key in OVERRIDDEN_KEYS)
    old_key = normalized_key("old_value")
    new_key = normalized_key("new_value")
    change_kind = (
        F.when(old_key.eqNullSafe(new_key), "reformatted")
        .when(old_key.isNull(), "filled")
        .when(new_key.isNull(), "erased")
        .otherwise("replaced")
    )
    return (
        with_lookup_results(clients, pages)
        .selectExpr(
            CLIENT_ID, f"stack(2, {stack_args}) AS (key_type, old_value, new_value)"
        )
        .filter("new_value IS NOT NULL AND NOT old_value <=> new_value")
        .distinct()
        .withColumn("change_kind", change_kind)
    )


def fetch_queue(
    clients: DataFrame, pages: DataFrame, fresh_since: datetime
) -> DataFrame:
    """Return the searches with no usable page since ``fresh_since``, each with a reason."""
    required_searches = (
        route_lookups(clients)
        .filter("search_type IS NOT NULL")
        .groupBy(SEARCH)
        .agg(F.count_distinct(CLIENT_ID).alias("client_ids"))
    )
    fetch_stats = pages.groupBy(SEARCH).agg(
        F.count("*").alias("requests"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.expr(f"max(fetched_at) FILTER (WHERE {USABLE_PAGE}) AS last_usable"),
    )
    return (
        required_searches.join(fetch_stats, SEARCH, "left")
        .filter(
            F.col("last_usable").isNull()
            | (F.col("last_usable") < timestamp_literal(fresh_since))
        )
        .selectExpr(
            *SEARCH,
            "CASE WHEN requests IS NULL THEN 'never' WHEN last_usable IS NULL THEN 'failed' "
            "ELSE 'stale' END AS reason",
            "client_ids",
            "coalesce(requests, 0) AS requests",
            "last_fetched_at",
        )
    )

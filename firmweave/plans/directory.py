"""Queries for parsing fetched directory pages and enriching clients with them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from firmweave.config import MatchConfig
from firmweave.jobs.directory_fetch import Crawl
from firmweave.jobs.launcher import Run
from firmweave.operators import cards, enrichment
from firmweave.operators.coverage import match_lift
from firmweave.operators.linking import MatchColumns, link_tables
from firmweave.operators.skew import lookup_join, rows_not_in, task_count
from firmweave.operators.waterfall import Waterfall
from firmweave.plans.inputs import DEFAULT_RUN_TIME, Inputs, resolve_output_dir
from firmweave.schemas import ENTRY_ID
from firmweave.session import run_concurrently
from firmweave.sources.directory import DirectoryClient
from firmweave.sources.files import Location
from firmweave.sources.recordings import make_replay_fetcher
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import write_table

DEFAULT_FRESH_SINCE = datetime(2024, 10, 1, tzinfo=timezone.utc)

# Recorded responses return immediately and need no rate limiting, so replays use larger batches.
_REPLAYED_REQUESTS_PER_TASK = 20_000


def extract_card_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list items of each company card as label-value pairs."""
    return cards.card_items(Inputs(spark, data_dir)["directory_pages"])


def extract_company_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each company card into a typed record."""
    return cards.company_cards(Inputs(spark, data_dir)["directory_pages"])


def closest_name_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest-matching card for each name search, falling back to the first card."""
    return cards.closest_name_cards(Inputs(spark, data_dir)["directory_pages"])


def directory_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fetch and extraction metrics to detect outages and markup changes."""
    return cards.page_health(Inputs(spark, data_dir)["directory_pages"])


def directory_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a local company directory containing the latest fetched card for each ICE."""
    companies = cards.directory_companies(Inputs(spark, data_dir)["directory_pages"])
    return write_table(
        companies, f"{resolve_output_dir(spark, output_dir)}/directory_companies"
    )


def route_lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prepared client a lookup key, preferring ICE, then register number, then name."""
    return enrichment.route_lookups(Inputs(spark, data_dir).clients())


def directory_fetch_queue(
    spark: SparkSession, data_dir: str, fresh_since: datetime = DEFAULT_FRESH_SINCE
) -> DataFrame:
    """Return the pending searches: those that were never sent, failed, or have stale results."""
    inputs = Inputs(spark, data_dir)
    return enrichment.fetch_queue(
        inputs.clients(), inputs["directory_pages"], fresh_since
    )


def enrich_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each prepared client with the keys and six company fields from the directory."""
    inputs = Inputs(spark, data_dir)
    return enrichment.enrich_clients(inputs.clients(), inputs["directory_pages"])


def enrichment_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the client keys that enrichment fills, clears, reformats or replaces."""
    inputs = Inputs(spark, data_dir)
    return enrichment.key_overwrites(inputs.clients(), inputs["directory_pages"])


def enrichment_match_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients that change stage, gain a match or lose a match after enrichment."""
    inputs = Inputs(spark, data_dir)
    clients, registry = run_concurrently(
        spark,
        lambda: materialize(inputs.clients(), "clients"),
        lambda: materialize(inputs.registry(), "registry"),
    )
    before, after = (
        Waterfall(clients_df, registry, inputs["stop_words"], DEFAULT_RUN_TIME)
        for clients_df in (
            clients,
            enrichment.enrich_clients(clients, inputs["directory_pages"]),
        )
    )
    # Enrichment changes keys but not names, so both runs search for mostly the same names.
    before.share_name_search(after)
    return match_lift(before, after)


def fetch_directory_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch each distinct directory lookup once from recorded responses and write the pages."""
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    return _build_replay_crawl(
        inputs, inputs.clients(), f"{base_dir}/fetched_pages"
    ).new_pages()


def directory_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch pending searches into a copy of the pages table and write the re-enriched clients.

    Uses recorded responses. Rerunning with the same ``output_dir`` resumes the crawl.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    pages_path = f"{base_dir}/directory_pages"
    if not Location(spark, pages_path).exists():
        write_table(inputs["directory_pages"], pages_path)
    clients = materialize(inputs.clients(), "clients")
    crawl = _build_replay_crawl(inputs, clients, pages_path)
    return write_table(crawl.enriched_clients(clients), f"{base_dir}/enriched_clients")


def link_directory_to_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Write each directory company's links to registry entries, including unmatched companies."""
    inputs = Inputs(spark, data_dir)
    companies = materialize(
        cards.directory_companies(inputs["directory_pages"]), "companies"
    )
    links = link_tables(
        companies.selectExpr(
            "ice_key", "lower(name) AS name", "lower(registre_du_commerce) AS rc"
        ),
        MatchColumns(
            id="ice_key", name="name", register_number="rc", acronym=None, ice="ice_key"
        ),
        inputs.registry(),
        MatchColumns(id=ENTRY_ID),
        inputs["stop_words"],
        config,
    ).withColumnsRenamed({"left_id": "ice_key", "right_id": ENTRY_ID})
    links = materialize(links, "links")
    details = companies.select("ice_key", "name", "status")
    unmatched = rows_not_in(details, links, ["ice_key"]).selectExpr(
        "*", "'none' AS stage"
    )
    df = lookup_join(links, details, ["ice_key"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return write_table(df, f"{resolve_output_dir(spark, output_dir)}/directory_links")


def _build_replay_crawl(inputs: Inputs, clients: DataFrame, pages_path: str) -> Crawl:
    num_tasks = task_count(inputs.spark)
    client = DirectoryClient(
        "https://directory.example/search", tasks=num_tasks, threads=1
    )
    fetcher = make_replay_fetcher(client, inputs["directory_responses"])
    crawl = Crawl(Run(inputs.spark, DEFAULT_RUN_TIME), pages_path)
    crawl.send_due(
        clients, fetcher, DEFAULT_FRESH_SINCE, num_tasks * _REPLAYED_REQUESTS_PER_TASK
    )
    return crawl

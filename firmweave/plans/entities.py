"""Entity resolution queries that group records into real-world companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmweave.config import MatchConfig
from firmweave.operators import duplicates
from firmweave.operators.entities import EntityGraph
from firmweave.operators.preparation import prepare_company_clients
from firmweave.plans.inputs import Inputs, resolve_output_dir
from firmweave.sources.scratch import materialize
from firmweave.sources.tables import write_table


def _build_entity_graph(spark: SparkSession, data_dir: str) -> EntityGraph:
    inputs = Inputs(spark, data_dir)
    return EntityGraph(
        materialize(inputs.records(), "records"), inputs["match_history"]
    )


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients and entries into companies using shared keys and the match history."""
    return _build_entity_graph(spark, data_dir).clusters()


def golden_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one golden record per company, along with the record-to-company mapping."""
    graph = _build_entity_graph(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    clusters = write_table(graph.clusters(), f"{base_dir}/record_clusters")
    return write_table(graph.golden_records(clusters), f"{base_dir}/golden_records")


def propagate_ice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each missing ICE from the nearest linked record that has one."""
    return _build_entity_graph(spark, data_dir).propagate_ice()


def duplicate_clients(
    spark: SparkSession, data_dir: str, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find companies stored under two client ids by matching the client table against itself."""
    inputs = Inputs(spark, data_dir)
    companies = prepare_company_clients(
        inputs["raw_clients"], inputs["client_identifiers"]
    )
    cleaned_companies = materialize(
        inputs.cleaner(config).add_cleaned(companies), "companies"
    )
    return duplicates.duplicate_clients(cleaned_companies, config)

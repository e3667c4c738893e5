"""Record linkage between two company tables with arbitrary column names."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.operators.skew import lookup_join
from firmweave.operators.waterfall import Waterfall
from firmweave.schemas import CLIENT_ID, ENTRY_ID, NAME, PAIR
from firmweave.session import run_concurrently
from firmweave.sources.scratch import materialize

# The waterfall needs a run time to timestamp its matches, but the output links do not include it.
_PLACEHOLDER_RUN_TIME = datetime.fromtimestamp(0, timezone.utc)


@dataclass(frozen=True)
class MatchColumns:
    """Mapping from match fields to a table's column names. None marks a missing field."""

    id: str
    name: str | None = NAME
    register_number: str | None = "rc_and_ct"
    acronym: str | None = "sigle"
    ice: str | None = "ice"

    def select(self, df: DataFrame) -> DataFrame:
        """Select ``id`` and the four standardised match columns, dropping rows with a null id."""
        column_mapping = {
            NAME: self.name,
            "sigle": self.acronym,
            "rc_and_ct": self.register_number,
            "ice": self.ice,
        }
        columns = [
            (F.col(source) if source else F.lit(None)).cast("string").alias(target)
            for target, source in column_mapping.items()
        ]
        return df.select(F.col(self.id).alias("id"), *columns).filter("id IS NOT NULL")


def link_tables(
    left: DataFrame,
    left_columns: MatchColumns,
    right: DataFrame,
    right_columns: MatchColumns,
    stop_words: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return the distinct (``left_id``, ``right_id``) pairs matched by the waterfall.

    ``left`` is treated as the client side. Each pair includes its ``stage``, ``score`` and
    ``jaccard_dist``. Values are compared as is, so names should be lowercase. Ids may be of any
    orderable type, and ties are broken by the smallest id.
    """
    (clients, left_ids), (entries, right_ids) = run_concurrently(
        left.sparkSession,
        lambda: _assign_surrogate_ids(left_columns.select(left), CLIENT_ID),
        lambda: _assign_surrogate_ids(right_columns.select(right), ENTRY_ID),
    )
    matches = Waterfall(
        clients, entries, stop_words, _PLACEHOLDER_RUN_TIME, config
    ).matches
    links = materialize(
        matches.select(*PAIR, "stage", "score", "jaccard_dist").distinct(), "links"
    )
    links = lookup_join(links, left_ids.withColumnRenamed("id", "left_id"), [CLIENT_ID])
    links = lookup_join(
        links, right_ids.withColumnRenamed("id", "right_id"), [ENTRY_ID]
    )
    return links.select("left_id", "right_id", "stage", "score", "jaccard_dist")


def _assign_surrogate_ids(
    df: DataFrame, surrogate_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows with order-preserving surrogate ids, and the id mapping."""
    df = materialize(df.distinct(), "records")
    sorted_ids = df.select("id").distinct().orderBy("id")
    id_mapping = materialize(
        sorted_ids.withColumn(surrogate_column, F.monotonically_increasing_id()), "ids"
    )
    return lookup_join(df, id_mapping, ["id"]), id_mapping

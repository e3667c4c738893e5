"""A persisted MinHash index of names that later runs can search without re-encoding them."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.functions.minhash import HASH_FAMILY
from firmweave.functions.similarity import jaccard_distance
from firmweave.functions.text import bigrams
from firmweave.operators.candidates import attach_rows
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.name_search import NameSearch
from firmweave.operators.names import NameCleaner
from firmweave.operators.skew import detail_join, lookup_join
from firmweave.schemas import NAME, RECORD
from firmweave.sources.files import Location, replacing_folders
from firmweave.sources.scratch import materialize

_PARAMETERS_FILE = "parameters.json"


class SignatureIndex:
    """MinHash index in ``folder``: signatures, a record-to-name mapping and encoding parameters."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        parameters = json.loads(
            Location(spark, f"{folder}/{_PARAMETERS_FILE}").read_text()
        )
        if parameters["hash"] != HASH_FAMILY:
            raise ValueError(
                f"{folder} was signed with other hash functions; write it anew"
            )
        self.config = MatchConfig(**parameters["config"])
        self._cleaner = NameCleaner(
            spark.read.parquet(f"{folder}/stop_words"), self.config.legacy_accents
        )
        self._holders = spark.read.parquet(f"{folder}/holders")
        self._names = EncodedNames(
            spark.read.parquet(f"{folder}/names"),
            within=[],
            config=self.config,
            rank_of=parameters["bigram_ranks"],
            left_counts=Counter(),
            right_counts=Counter(parameters["bigram_counts"]),
        )

    @classmethod
    def write(
        cls,
        records_df: DataFrame,
        stop_words_df: DataFrame,
        folder: str,
        config: MatchConfig,
    ) -> SignatureIndex:
        """Index the records' names in ``config.hash_tables`` tables, overwriting ``folder``."""
        spark = records_df.sparkSession
        config = replace(config, approximate=True)
        cleaned_df = NameCleaner(stop_words_df, config.legacy_accents).add_cleaned(
            records_df
        )
        record_names_df = (
            cleaned_df.filter("cleaned IS NOT NULL")
            .select(*RECORD, NAME, "cleaned")
            .distinct()
        )
        with replacing_folders(spark, [folder]) as (staging_path,):
            record_names_df.write.parquet(f"{staging_path}/holders")
            record_names_df = spark.read.schema(record_names_df.schema).parquet(
                f"{staging_path}/holders"
            )
            encoded = EncodedNames.of(record_names_df.limit(0), record_names_df, config)
            encoded.rows.write.parquet(f"{staging_path}/names")
            stop_words_df.write.parquet(f"{staging_path}/stop_words")
            parameters = {
                "hash": HASH_FAMILY,
                "config": asdict(config),
                "bigram_ranks": encoded.rank_of,
                "bigram_counts": encoded.right_counts,
            }
            Location(spark, f"{staging_path}/{_PARAMETERS_FILE}").write_text(
                json.dumps(parameters, indent=2)
            )
        return cls(spark, folder)

    def signatures(self, num_slots: int) -> DataFrame:
        """Return one row per record, indexed name and ``slot`` for the first ``num_slots`` slots."""
        prefix_expr = f"slice(signature, 1, {num_slots}) AS first"
        signatures_df = self._names.rows.selectExpr("name AS cleaned", prefix_expr)
        return (
            lookup_join(self._holders, signatures_df, ["cleaned"], "inner")
            .selectExpr(*RECORD, NAME, "posexplode(first) AS (place, signature)")
            .selectExpr(
                *RECORD, NAME, "place + 1 AS slot", "bigint(signature) AS signature"
            )
        )

    def search(self, queries_df: DataFrame, hash_tables: int) -> DataFrame:
        """Return the indexed records matching each distinct query, with their Jaccard distance.

        ``queries_df`` must contain only the name and ID columns. Increasing ``hash_tables`` yields
        a superset of the matches. Whether two names match depends only on those two names, and a
        matched record's distance is the minimum over all its names.
        """
        if hash_tables > self.config.hash_tables:
            raise ValueError(
                f"the index holds only {self.config.hash_tables} hash tables"
            )
        id_cols = queries_df.drop(NAME).columns
        cleaned_df = (
            self._cleaner.add_cleaned(queries_df)
            .filter("cleaned IS NOT NULL")
            .drop(NAME)
        )
        cleaned_df = materialize(cleaned_df.distinct(), "seekers")
        search_config = replace(self.config, hash_tables=hash_tables)
        name_pairs_df = NameSearch(
            self._names.with_left(cleaned_df), search_config
        ).pairs()

        record_names_df = self._holders.drop(NAME)
        matches_df = attach_rows(name_pairs_df, cleaned_df, record_names_df).select(
            *id_cols, "left_name", *RECORD
        )
        distance = jaccard_distance(bigrams("left_name"), bigrams("cleaned"))
        return (
            detail_join(
                materialize(matches_df.distinct(), "found"), record_names_df, RECORD
            )
            .groupBy(*id_cols, *RECORD)
            .agg(F.min(distance).alias("jaccard_dist"))
        )

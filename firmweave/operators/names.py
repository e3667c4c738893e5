"""Company name cleaning, bigram features, and token and bigram statistics."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.config import Limit
from firmweave.functions.barrier import with_pushdown_barrier
from firmweave.functions.text import to_alphanumeric, bigrams, fold_accents, words
from firmweave.operators.records import count_per_side
from firmweave.operators.skew import Tiling, lookup_join, rows_not_in
from firmweave.schemas import NAME, RECORD


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for jobs with no configured list."""
    default_words = " ".join(StopWordsRemover.loadDefaultStopWords("english"))
    return spark.range(1, numPartitions=1).select(
        F.explode(words(F.lit(default_words))).alias("word")
    )


class NameCleaner:
    """Normalises names for matching: folds case and accents, drops stop words, keeps a-z and 0-9.

    A short stop word list is inlined into a single expression. A longer one is anti-joined.
    """

    def __init__(self, stop_words: DataFrame, legacy_accents: bool = False) -> None:
        limit = Limit.INLINE_WORDS.of(stop_words.sparkSession)
        word_list = [
            row.word for row in stop_words.filter("word IS NOT NULL").take(limit + 1)
        ]
        self._inline_words = word_list if len(word_list) <= limit else None
        self._stop_words = stop_words
        self._folded = fold_accents(F.lower(NAME), legacy_accents)

    def add_cleaned(self, df: DataFrame, barrier: bool = True) -> DataFrame:
        """Add a ``cleaned`` column, which is null if the name is null or too short for a bigram.

        ``barrier`` stops downstream filters from re-evaluating the cleaning expression, but hides
        the row ordering from Spark. Callers that write the rows unfiltered can disable it.
        """
        if self._inline_words is not None:
            cleaned = _null_if_too_short(
                to_alphanumeric(self._folded, self._inline_words)
            )
            return df.withColumn(
                "cleaned", with_pushdown_barrier(cleaned) if barrier else cleaned
            )
        tokens = (
            df.select(NAME)
            .distinct()
            .select(NAME, F.posexplode(words(self._folded)).alias("position", "word"))
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        cleaned_names = (
            rows_not_in(tokens, self._stop_words, ["word"])
            .groupBy(NAME)
            .agg(
                _null_if_too_short(
                    to_alphanumeric(F.concat_ws("", ordered_words))
                ).alias("cleaned")
            )
        )
        return lookup_join(df, cleaned_names, [NAME]).select(*df.columns, "cleaned")


def _null_if_too_short(cleaned: Column) -> Column:
    return F.regexp_substr(cleaned, F.lit("..+"))


def folded_names(records: DataFrame) -> DataFrame:
    """Accent-fold each distinct name with both the corrected and the shifted legacy mapping."""
    return (
        records.select(NAME)
        .dropna()
        .distinct()
        .withColumns(
            {"folded": fold_accents(NAME), "folded_legacy": fold_accents(NAME, True)}
        )
    )


def build_name_features(cleaned_records: DataFrame) -> DataFrame:
    """Return each record's distinct valid names with their sorted bigram sets."""
    return (
        cleaned_records.filter("cleaned IS NOT NULL")
        .select(*RECORD, NAME, "cleaned")
        .distinct()
        .withColumn("bigrams", F.sort_array(bigrams("cleaned")))
        .withColumn("bigram_count", F.size("bigrams"))
    )


def compute_bigram_frequencies(cleaned_records: DataFrame) -> DataFrame:
    """Compute each bigram's id count per side, candidate pair count and IDF weight."""
    valid_records = cleaned_records.filter("cleaned IS NOT NULL")
    total = valid_records.select(RECORD).distinct().count()
    return (
        Tiling.for_lookup(valid_records, RECORD)
        .cluster(valid_records)
        .select(*RECORD, F.explode(bigrams("cleaned")).alias("bigram"))
        .distinct()
        .groupBy("bigram")
        .agg(*count_per_side("ids"))
        .selectExpr(
            "*",
            "client_ids * registry_ids AS pair_load",
            f"ln(1 + {total} / (client_ids + registry_ids)) AS weight",
        )
    )


def find_frequent_tokens(
    records: DataFrame, stop_words: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return tokens found in at least ``min_percent`` of named records, flagging stop words."""
    named_records = records.filter(f"{NAME} IS NOT NULL")
    total = named_records.select(RECORD).distinct().count()
    stop_word_flags = stop_words.selectExpr("word AS token", "true AS listed")
    return (
        Tiling.for_lookup(named_records, RECORD)
        .cluster(named_records)
        .select(*RECORD, F.explode(words(fold_accents(NAME))).alias("word"))
        .select(*RECORD, to_alphanumeric("word").alias("token"))
        .filter("token != ''")
        .distinct()
        .groupBy("token")
        .agg(F.count("*").alias("records"))
        .filter(f"records * 100 >= {total * min_percent}")
        .join(stop_word_flags, "token", "left")
        .selectExpr(
            "token",
            "records",
            f"records / {total} AS share",
            "listed <=> true AS listed",
        )
    )

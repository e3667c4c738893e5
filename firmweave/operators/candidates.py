"""Generate candidate id pairs from a similarity join on their distinct names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.config import MatchConfig
from firmweave.functions.similarity import round_score
from firmweave.functions.text import bigram_code, bigram_lookup, bigrams
from firmweave.operators.name_encoding import EncodedNames
from firmweave.operators.name_search import NameSearch
from firmweave.operators.names import compute_bigram_frequencies
from firmweave.operators.ranking import with_sequence_columns
from firmweave.operators.records import split_sides, find_skewed_ids
from firmweave.operators.scoring import with_name_distance
from firmweave.operators.skew import (
    detail_join,
    many_to_many_join,
    rows_in,
    rows_not_in,
)
from firmweave.operators.summaries import fill_missing_counts
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PAIR, RECORD
from firmweave.sources.scratch import materialize


def select_usable_names(
    records: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Select the id, ``cleaned`` and ``columns`` of client and registry rows that have bigrams."""
    return split_sides(records.filter("cleaned IS NOT NULL"), "cleaned", *columns)


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    config: MatchConfig,
    blocking_columns: Sequence[str] = (),
    names: EncodedNames | None = None,
) -> DataFrame:
    """Join two DataFrames on similar ``cleaned`` names, renamed ``left_name`` and ``right_name``.

    Pass ``names`` to reuse an existing encoding of both inputs.
    """
    search = NameSearch(
        names or EncodedNames.of(left, right, config, blocking_columns), config
    )
    return attach_rows(search.pairs(), left, right, blocking_columns)


def attach_rows(
    name_pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    blocking_columns: Sequence[str] = (),
) -> DataFrame:
    """Join name pairs back to all ``left`` and ``right`` rows with those ``cleaned`` names."""
    name_pairs = materialize(name_pairs, "name-pairs")
    left = left.withColumnRenamed("cleaned", "left_name")
    right = right.withColumnRenamed("cleaned", "right_name")
    # Materialize because the second join reads this twice: to count keys, then to join rows.
    with_left = materialize(
        detail_join(left, name_pairs, [*blocking_columns, "left_name"]), "left-pairs"
    )
    return many_to_many_join(with_left, right, [*blocking_columns, "right_name"])


def _min_distance() -> Column:
    return F.min("jaccard_dist").alias("jaccard_dist")


def name_candidates(
    records: DataFrame, config: MatchConfig, names: EncodedNames | None = None
) -> DataFrame:
    """Return client-entry pairs with similar names and their minimum Jaccard distance."""
    row_pairs = similarity_join(*select_usable_names(records), config, names=names)
    pairs = row_pairs.groupBy(PAIR).agg(_min_distance())
    return (
        recompute_distances(materialize(pairs, "found"), records)
        if config.approximate
        else pairs
    )


def recompute_distances(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pairs from an approximate search with their exact ``jaccard_dist``.

    For an id with multiple names, the search may have found one name and missed a closer one.
    Only pairs involving such ids need to be recomputed.
    """
    names_differ = F.expr(
        "min(xxhash64(cleaned)) < max(xxhash64(cleaned)) AS names_differ"
    )
    multi_name_ids = materialize(
        records.groupBy(RECORD).agg(names_differ).filter("names_differ"),
        "several-names",
    )
    clients, entries = split_sides(multi_name_ids)
    single_name_client_pairs = rows_not_in(pairs, clients, [CLIENT_ID])
    exact_pairs = rows_not_in(single_name_client_pairs, entries, [ENTRY_ID])
    to_recompute = rows_in(pairs, clients, [CLIENT_ID]).union(
        rows_in(single_name_client_pairs, entries, [ENTRY_ID])
    )
    return exact_pairs.unionByName(
        with_name_distance(to_recompute.drop("jaccard_dist"), records)
    )


def split_off_wide_ids(
    records: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the records of non-skewed ids and the candidate pairs involving a skewed (wide) id.

    Some searches cross join an id's names with its other values. The row count would be quadratic
    for a skewed id, so its candidates are found by name only. The pairs are ``None`` if no id is
    skewed.
    """
    skewed_ids = find_skewed_ids(records)
    if skewed_ids.isEmpty():
        return records, None
    skewed_ids = materialize(skewed_ids, "wide-ids")
    non_skewed = materialize(rows_not_in(records, skewed_ids, RECORD), "ordinary")
    skewed_clients, skewed_entries = select_usable_names(
        materialize(rows_in(records, skewed_ids, RECORD), "wide")
    )
    (non_skewed_clients, _), (_, all_entries) = select_usable_names(
        non_skewed
    ), select_usable_names(records)
    row_pairs = similarity_join(skewed_clients, all_entries, config).unionByName(
        similarity_join(non_skewed_clients, skewed_entries, config)
    )
    return non_skewed, materialize(
        row_pairs.groupBy(PAIR).agg(_min_distance()), "wide-pairs"
    )


def _blocking_keys(records: DataFrame) -> DataFrame:
    stack_expr = "stack(2, 'initial', left(cleaned, 1), 'sigle', sigle) AS (blocked_by, shared_value)"
    return (
        records.selectExpr(*RECORD, stack_expr).filter("shared_value != ''").distinct()
    )


def blocked_candidates(records: DataFrame, config: MatchConfig) -> DataFrame:
    """Find candidate pairs, blocking ids on a shared first letter or acronym."""
    blocking_columns = ["blocked_by", "shared_value"]
    non_skewed, skewed_pairs = split_off_wide_ids(records, config)
    names = non_skewed.filter("cleaned IS NOT NULL").select(*RECORD, "cleaned")
    blocked = materialize(names.join(_blocking_keys(non_skewed), RECORD), "blocked")
    pairs = similarity_join(
        *select_usable_names(blocked, *blocking_columns), config, blocking_columns
    )
    if skewed_pairs is not None:
        client_keys, entry_keys = split_sides(
            materialize(_blocking_keys(records), "keys"), *blocking_columns
        )
        with_keys = many_to_many_join(skewed_pairs, client_keys, [CLIENT_ID])
        same_block_pairs = with_keys.join(
            entry_keys, [ENTRY_ID, *blocking_columns], "semi"
        )
        pairs = pairs.select(same_block_pairs.columns).union(same_block_pairs)
    return pairs.groupBy(PAIR).agg(
        _min_distance(),
        F.expr("bool_or(blocked_by = 'initial') AS same_initial"),
        F.expr("bool_or(blocked_by = 'sigle') AS same_sigle"),
    )


def rarity_weighted_candidates(records: DataFrame, config: MatchConfig) -> DataFrame:
    """Rank each client's candidates by Jaccard similarity weighted towards rare bigrams."""
    # Safe to collect: one row per bigram, so at most 1,296 rows.
    weights = dict(
        compute_bigram_frequencies(records).select("bigram", "weight").collect()
    )
    weight_lookup = bigram_lookup(weights, "double")

    def sum_weights(bigram_set: Column) -> Column:
        # Sum in a fixed order so that equal sets give identical floating-point totals.
        ordered = F.sort_array(bigram_set)
        return F.aggregate(
            ordered, F.lit(0.0), lambda acc, b: acc + weight_lookup[bigram_code(b)]
        )

    left = bigrams("left_name")
    right = bigrams("right_name")
    similarity = sum_weights(F.array_intersect(left, right)) / sum_weights(
        F.array_union(left, right)
    )
    pairs = (
        similarity_join(*select_usable_names(records), config)
        .groupBy(PAIR)
        .agg(_min_distance(), F.max(similarity).alias("weighted_sim"))
    )
    order = [round_score("weighted_sim").desc(), ENTRY_ID]
    return with_sequence_columns(
        materialize(pairs, "weighted"), [CLIENT_ID], order
    ).selectExpr(*pairs.columns, "int(position) AS weighted_rank")


def recall_by_distance_band(
    exact: DataFrame, approximate: DataFrame, num_bands: int = 5
) -> DataFrame:
    """Compute the approximate search's recall against the exact search per 0.1 distance band."""
    tagged = exact.withColumn("is_exact", F.lit(True)).unionByName(
        approximate.withColumn("is_exact", F.lit(False))
    )
    band = F.floor(round_score(F.col("jaccard_dist") * 10)).cast("int").alias("band")
    counts = tagged.groupBy(band).agg(
        F.expr("count_if(is_exact) AS true_pairs"),
        F.expr("count_if(NOT is_exact) AS found_pairs"),
    )
    return fill_missing_counts(counts, "band", range(num_bands)).withColumn(
        "recall", F.try_divide("found_pairs", "true_pairs")
    )


def renamed_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the entries whose set of ``cleaned`` names differs between two registry snapshots."""
    tagged = before.selectExpr(ENTRY_ID, "cleaned", "true AS is_old").union(
        after.selectExpr(ENTRY_ID, "cleaned", "false AS is_old")
    )
    in_one_snapshot = F.expr("bool_and(is_old) = bool_or(is_old) AS differs")
    changed_names = (
        tagged.groupBy(ENTRY_ID, "cleaned").agg(in_one_snapshot).filter("differs")
    )
    return changed_names.select(ENTRY_ID).distinct()


def candidate_changes(
    old_pairs: DataFrame,
    clients: DataFrame,
    new_names: DataFrame,
    config: MatchConfig,
    names: EncodedNames | None = None,
) -> DataFrame:
    """Diff the ``old_pairs`` of renamed entries against the candidates for their ``new_names``."""
    row_pairs = similarity_join(clients, new_names, config, names=names)
    new_pairs = row_pairs.groupBy(PAIR).agg(_min_distance())
    return (
        old_pairs.withColumnRenamed("jaccard_dist", "old_dist")
        .join(new_pairs.withColumnRenamed("jaccard_dist", "new_dist"), PAIR, "full")
        .filter("NOT old_dist <=> new_dist")
        .selectExpr(
            *PAIR,
            "CASE WHEN old_dist IS NULL THEN 'added' WHEN new_dist IS NULL THEN 'removed' "
            "ELSE 'changed' END AS change_kind",
            "old_dist",
            "new_dist",
        )
    )

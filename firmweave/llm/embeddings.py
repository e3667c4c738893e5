"""Near-duplicate vector search with a pivot-permutation index (Chávez, Figueroa and Navarro 2008).

A vector's signature is the ordered list of its nearest pivots. Similar vectors have nearly the same
signature, so the index keeps an inverted list for each label and each pair of leading pivots.
Vectors in the same list are candidates if their signatures share enough pivots, and candidates are
verified by cosine similarity. There are no false positives, but a few links may be missed;
:func:`link_recall` measures the recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmweave.llm import arrays
from firmweave.llm.linking import PairPredicate, assign_component_ids
from firmweave.llm.tiles import (
    map_tiles,
    probe_tiles,
    slice_count,
    tile_pairs,
    triangle_tiles,
)
from firmweave.sources.scratch import materialize

_LINKS_SCHEMA = "id long, n_links long, root long"
_BATCH_ROWS = 2_048
_SAMPLE_PER_PIVOT = 4
# Minimum pivot spacing, in multiples of the threshold angle, so noise does not decide their order.
_PIVOT_SEPARATION = 3


@dataclass(frozen=True)
class PivotConfig:
    """Similarity threshold and pivot index parameters.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        pivots: Number of pivots, chosen from a sample four times as large. A label has up to
            ``pivots ** 2 / 2`` inverted lists, so scale this with the square root of the largest
            label's row count.
        depth: Number of pivots in a vector's signature.
        indexed: Number of leading pivots to index. Each pair of them keys an inverted list.
        min_shared: Minimum number of pivots that a candidate pair's signatures must share.
        slice_rows: Number of vectors per slice of an inverted list. Does not affect results.
    """

    threshold: float = 0.98
    pivots: int = 2048
    depth: int = 12
    indexed: int = 5
    min_shared: int = 4
    slice_rows: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 2 <= self.indexed <= self.depth <= self.pivots
        ):
            raise ValueError(
                "need 0 < threshold <= 1 and 2 <= indexed <= depth <= pivots"
            )


def find_similar_vectors(
    vectors_df: DataFrame, config: PivotConfig = PivotConfig()
) -> DataFrame:
    """Find near duplicates within each label for rows of (``vec_id``, ``embedding``, ``label``).

    The result has ``n_links`` (the number of other directly linked vectors), ``component_id`` (the
    minimum id in the connected component) and ``kept`` (whether that id is the row's own).

    A row has no links if its id or label is null, or its vector is null, empty, zero or contains
    a null or non-finite value. A row with a null id has a null component and is kept. Vectors of
    different dimensions are never linked. Rows that share an id count as one, using their minimum
    valid vector, and all of them are returned. Empty input produces an empty result.
    """
    valid_df, distinct_df = _deduplicate_vectors(vectors_df)
    signatures_df = _with_nearest_pivots(
        distinct_df, _choose_pivots(distinct_df, config), config
    )
    links_df = _link_in_tiles(
        _build_inverted_list_tiles(signatures_df, config),
        lambda batch: _make_candidate_predicate(batch, config),
        config,
    )
    links_df = materialize(links_df, "found")

    degrees_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    totals_df = distinct_df.join(degrees_df, "id", "left").selectExpr(
        "digest", "id", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    components_df = assign_component_ids(
        links_df.filter("id != root").selectExpr("root AS a", "id AS b")
    )
    totals_df = totals_df.join(components_df, "id", "left").selectExpr(
        "digest", "n_links", "coalesce(component_id, id) AS component_id"
    )
    totals_by_id_df = valid_df.selectExpr("id AS vec_id", "digest").join(
        materialize(totals_df, "totals"), "digest"
    )
    ids_df = vectors_df.select(F.col("vec_id").cast("long"))
    return ids_df.join(totals_by_id_df, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def link_recall(
    vectors_df: DataFrame,
    results_df: DataFrame,
    is_query: Column,
    config: PivotConfig = PivotConfig(),
) -> float:
    """Return the fraction of the query rows' true links that ``results_df`` contains.

    ``results_df`` is the output of :func:`find_similar_vectors`, and ``is_query`` is a condition on
    ``vec_id``. Query rows are compared with every row of the same label by brute force, in tiles.
    If they have no true links, the recall is 1.
    """
    valid_df = _filter_valid_vectors(vectors_df).selectExpr(
        "id", "id AS vec_id", "label AS group", "vector", "1L AS copies", "1L AS weight"
    )
    valid_df = materialize(valid_df.withColumn("is_query", is_query), "vectors")
    probe_slices = (
        F.ceil(F.count_if("is_query") / config.slice_rows)
        .cast("int")
        .alias("probe_slices")
    )
    groups_df = valid_df.groupBy("group").agg(
        slice_count(config.slice_rows).alias("slices"), probe_slices
    )
    valid_df = valid_df.join(
        materialize(groups_df.filter("probe_slices > 0"), "groups"), "group"
    )

    def make_distinct_id_predicate(batch: pa.RecordBatch) -> PairPredicate:
        ids = batch["id"].to_numpy()
        return lambda left, right: ids[left] != ids[right]

    exact_links_df = _link_in_tiles(
        probe_tiles(valid_df, F.col("is_query")), make_distinct_id_predicate, config
    )
    num_true_links = (exact_links_df.agg(F.sum("n_links")).first()[0] or 0) / 2
    return (
        results_df.filter(is_query).distinct().agg(F.sum("n_links")).first()[0]
        / num_true_links
        if num_true_links
        else 1.0
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return one valid row per ``id``, with its ``label`` prefixed by the vector's dimension."""
    is_finite_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    row_struct = F.expr(
        "struct(embedding AS vector, size(embedding) || ':' || string(label) AS label)"
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.min(row_struct).alias("row")).select("id", "row.*")


def _deduplicate_vectors(vectors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with a ``digest``, and one row per digest with a ``copies`` count."""
    digest = F.expr(
        "struct(xxhash64(label, vector) AS high, xxhash64(0, vector, label) AS low)"
    )
    valid_df = materialize(
        _filter_valid_vectors(vectors_df).withColumn("digest", digest), "vectors"
    )
    first_aggs = [F.first(name).alias(name) for name in ("label", "vector")]
    distinct_df = valid_df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_aggs
    )
    return valid_df, materialize(distinct_df, "distinct")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each vector dimension, with their unit vectors in double precision."""
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        yield rows, _l2_normalize(
            arrays.to_ragged(rows["vector"])[0].astype(float).reshape(-1, dim)
        )


def _choose_pivots(
    distinct_df: DataFrame, config: PivotConfig
) -> dict[int, np.ndarray]:
    """Sample well-separated pivots per vector dimension, so a dense cluster yields only one."""
    sort_key = F.xxhash64("id", F.lit(config.seed))
    sample_df = (
        distinct_df.orderBy(sort_key)
        .limit(config.pivots * _SAMPLE_PER_PIVOT)
        .select("vector")
    )
    max_similarity = math.cos(
        min(_PIVOT_SEPARATION * math.acos(config.threshold), math.pi / 3)
    )
    pivots_by_dim = {}
    for batch in sample_df.toArrow().combine_chunks().to_batches():
        for _, unit_vectors in _group_by_dimension(batch):
            unit_vectors, is_eligible, selected = (
                unit_vectors.astype(np.float32),
                np.ones(len(unit_vectors), bool),
                [],
            )
            while is_eligible.any() and len(selected) < config.pivots:
                selected.append(is_eligible.argmax())
                is_eligible &= (
                    unit_vectors @ unit_vectors[selected[-1]] < max_similarity
                )
                is_eligible[selected[-1]] = False
            pivots_by_dim[unit_vectors.shape[1]] = unit_vectors[selected]
    return pivots_by_dim


def _with_nearest_pivots(
    distinct_df: DataFrame, pivots_by_dim: dict[int, np.ndarray], config: PivotConfig
) -> DataFrame:
    """Add each vector's ``nearest`` pivots, using random directions if too few were sampled."""

    def get_pivots(dim: int) -> np.ndarray:
        sampled_pivots = pivots_by_dim.get(dim, np.empty((0, dim)))
        random_pivots = np.random.default_rng(config.seed).normal(
            size=(config.pivots - len(sampled_pivots), dim)
        )
        return np.vstack([sampled_pivots, _l2_normalize(random_pivots)])

    def append_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                for rows, unit_vectors in _group_by_dimension(
                    batch.slice(start, _BATCH_ROWS)
                ):
                    distances = -unit_vectors @ get_pivots(unit_vectors.shape[1]).T
                    nearest = distances.argpartition(config.depth - 1, axis=1)[
                        :, : config.depth
                    ]
                    order = np.take_along_axis(distances, nearest, axis=1).argsort(
                        axis=1
                    )
                    nearest = np.take_along_axis(nearest, order, axis=1).astype(
                        np.int32
                    )
                    offsets = np.arange(len(unit_vectors) + 1) * config.depth
                    yield rows.append_column(
                        "nearest", arrays.to_list_array(nearest.ravel(), offsets)
                    )

    vectors_df = distinct_df.drop("digest")
    schema = f"{vectors_df.schema.toDDL()}, nearest array<int>"
    return materialize(
        vectors_df.mapInArrow(append_nearest_pivots, schema), "described"
    )


def _build_inverted_list_tiles(
    signatures_df: DataFrame, config: PivotConfig
) -> DataFrame:
    """Build and tile the inverted lists. Vectors are not shuffled to single-member lists."""
    pair_exprs = [
        f"sort_array(array(nearest[{i}], nearest[{j}]))"
        for i, j in combinations(range(config.indexed), 2)
    ]
    postings_df = signatures_df.selectExpr(
        "id", "label", f"explode(array({', '.join(pair_exprs)})) AS pair"
    )
    postings_df = postings_df.selectExpr(
        "concat_ws(':', pair[0], pair[1], label) AS group",
        "id",
        "pair[1] AS last",
        "1L AS weight",
    )
    lists_df = postings_df.groupBy("group").agg(
        slice_count(config.slice_rows).alias("slices"), F.count("*").alias("size")
    )
    lists_df = materialize(lists_df.filter("size > 1").drop("size"), "lists")
    members_df = (
        postings_df.drop("weight")
        .join(lists_df, "group")
        .join(signatures_df.drop("label"), "id")
    )
    return triangle_tiles(members_df)


def _make_candidate_predicate(
    batch: pa.RecordBatch, config: PivotConfig
) -> PairPredicate:
    """Build a predicate that accepts pairs with enough shared pivots.

    To avoid double counting, a pair is accepted only in the inverted list keyed by its two
    lowest-numbered shared leading pivots.
    """
    nearest = (
        arrays.to_ragged(batch["nearest"])[0].reshape(batch.num_rows, config.depth).T
    )
    leading_pivots = nearest[: config.indexed]
    lower_pivots = np.where(
        leading_pivots < batch["last"].to_numpy(), leading_pivots, -1
    )

    def count_shared(left_pivots: np.ndarray, right_pivots: np.ndarray) -> np.ndarray:
        return sum(
            (right_pivots == pivot).any(axis=0).view(np.uint8) for pivot in left_pivots
        )

    def predicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = (
            count_shared(
                lower_pivots.take(left, axis=1), leading_pivots.take(right, axis=1)
            )
            == 1
        )
        left_pivots = nearest.take(left[mask], axis=1)
        right_pivots = nearest.take(right[mask], axis=1)
        mask[mask] = count_shared(left_pivots, right_pivots) >= config.min_shared
        return mask

    return predicate


def _link_in_tiles(
    tiles_df: DataFrame,
    predicate_factory: Callable[[pa.RecordBatch], PairPredicate],
    config: PivotConfig,
) -> DataFrame:
    """Return each linked ``id`` per tile, with its link count and union-find ``root``."""

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _group_by_dimension(batch):
            is_candidate = predicate_factory(rows)
            copies = rows["copies"].to_numpy()
            link_counts = np.zeros(len(unit_vectors), np.int64)
            roots = np.arange(len(unit_vectors))
            for left, right in tile_pairs(rows):
                candidate_mask = is_candidate(left, right)
                left = left[candidate_mask]
                right = right[candidate_mask]
                link_mask = (
                    np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                    >= config.threshold
                )
                left, right = left[link_mask], right[link_mask]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                arrays.union_roots(roots, left, right)
            columns = {
                "id": rows["id"],
                "n_links": link_counts,
                "root": rows["id"].take(roots),
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    return map_tiles(tiles_df, verify_candidates, _LINKS_SCHEMA)

"""Similarity join of names on the Jaccard distance of their bigram sets.

There are only 36 x 36 bigrams, so an index on single bigrams would compare a fixed fraction of all
pairs. This search instead splits blocks until comparing is cheaper than splitting further:

1. Names are deduplicated, and each name's bigrams are ranked by ascending frequency.
2. A name's *slack* is the maximum number of its bigrams that a similar name can lack. The first
   bigram that two similar names share therefore lies within the slack of both (prefix filtering,
   Chaudhuri et al. 2006), and a name gets one *posting* in the block of each such bigram.
3. The same holds for their second shared bigram, and so on. A skewed block is split into one
   sub-block per next bigram wherever row counts show that this lowers the cost. Splitting
   multiplies the postings, so it runs after the shuffle, in the task that holds the block. Only
   blocks that exceed the per-task row limit are split before the shuffle.
4. A block that remains oversized, because its names really are similar, is partitioned into tiles.
5. Within a block, one bit count on a 64-bit sketch prunes nearly all pairs (Sandes et al. 2020).
   A pair's distance is computed only in the block of its first shared bigrams, hence only once.

All of these steps are lossless. The approximate search replaces step 2 with MinHash buckets, which
may miss pairs. Non-skewed buckets receive only ids, sizes and sketches, and candidate pairs are
deduplicated across buckets before scoring. Skewed buckets are split losslessly as in steps 3 to 5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.config import Limit, MatchConfig
from firmweave.functions import narrowing
from firmweave.functions.barrier import with_pushdown_barrier
from firmweave.functions.minhash import lsh_bucket_sql
from firmweave.operators.name_encoding import SKETCH_WORDS, EncodedNames
from firmweave.operators.skew import Tiling, broadcast_if_small, task_count
from firmweave.session import register_module_by_value
from firmweave.sources.scratch import materialize

register_module_by_value(narrowing)

_LONG_NAME_BIGRAMS = 48
# Expected number of sampled pairs for a block that is exactly at the density threshold.
_SAMPLED_PAIRS = 400
_TASKS_PER_CORE = 4
_COMPARISONS = "double(left_rows) * right_rows"
_SIDES = {"a": "is_left", "b": "NOT is_left"}
_DIFFERING_BITS = " + ".join(f"bit_count(a.{word} ^ b.{word})" for word in SKETCH_WORDS)
_SKETCH_FILTER = f"{_DIFFERING_BITS} <= tolerance"


class NameSearch:
    """Plans the blocking used to find pairs at a distance strictly below ``config.max_distance``.

    Attributes:
        is_dense: Whether thousands of names are too similar for blocking to separate them.
    """

    def __init__(self, names: EncodedNames, config: MatchConfig) -> None:
        self._spark = spark = names.rows.sparkSession
        self._config = config
        self._within = names.within
        self._names = _with_slack(names.rows, config.max_distance)
        self._ranks = narrowing.build_rank_table(names.rank_of)
        self._differing_share = config.max_distance / (2 - config.max_distance) + 1e-9
        self._crowded_roots: DataFrame | None = None
        self._parted_blocks: list[DataFrame] = []
        self._tiling = Tiling(["block"])
        self._tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        self.is_dense = False

        # Broadcast a small left side, such as a micro-batch, to avoid shuffling the right side.
        max_group_size = max(
            (names.left_counts & names.right_counts).values(), default=0
        )
        self._broadcasts_left = (
            not config.approximate
            and names.left_counts.total() <= Limit.BROADCAST_POSTINGS.of(spark)
            and max_group_size**2 <= Limit.COMPARISONS_UNCHECKED.of(spark)
        )
        if not self._broadcasts_left:
            self._plan_blocks()

    def pairs(self, resolved_names: DataFrame | None = None) -> DataFrame:
        """Return one row per pair: ``within`` columns, ``left_name``, ``right_name`` and distance.

        Left names listed in ``resolved_names`` are excluded from the search.
        """
        names = self._names
        if resolved_names is not None:
            skipped = resolved_names.selectExpr(
                "true AS is_left", "left_name AS name", *self._within
            )
            names = names.join(skipped, skipped.columns, "anti")
        postings = self._first_postings(names)
        approximate = self._config.approximate
        skewed_roots = self._crowded_roots
        non_skewed = (
            postings
            if skewed_roots is None
            else postings.join(skewed_roots, "block", "anti")
        )
        matches = (
            self._compare_by_id(non_skewed, names)
            if approximate
            else self._compare(non_skewed)
        )
        if skewed_roots is None:
            return matches
        matches = matches.union(
            self._compare_crowded(postings, self._tasks).drop("block")
        )
        return matches.distinct() if approximate else matches

    def _narrowed(self, postings: DataFrame) -> DataFrame:
        for blocks in self._parted_blocks:
            flagged = postings.join(blocks, "block", "left")
            postings = _expand_postings(flagged, "pays").drop("pays")
        return postings

    def _first_postings(self, names: DataFrame) -> DataFrame:
        if self._config.approximate:
            table_ids = f"sequence(0, {self._config.hash_tables - 1})"
            bucket_expr = lsh_bucket_sql("signature", "root", self._config.band_width)
            return self._post(names, table_ids, "false", bucket_expr).drop("signature")
        # Long names have a large slack and fan out quickly when their blocks are split, so they
        # get separate blocks and join those of short names only if a short name could match.
        is_long, matches_only_long = (
            f"{n} >= {_LONG_NAME_BIGRAMS}" for n in ("size", "size - slack")
        )
        length_classes = f"array_distinct(array({is_long}, {matches_only_long}))"
        return _expand_postings(
            self._post(names, length_classes, is_guest=f"{is_long} AND NOT root")
        )

    def _post(
        self, names: DataFrame, roots: str, is_guest: str, *key: str
    ) -> DataFrame:
        return names.selectExpr("*", f"explode({roots}) AS root").selectExpr(
            "* EXCEPT (root)",
            f"xxhash64({', '.join(['root', *key, *self._within])}) AS block",
            f"{is_guest} AS is_guest",
            "0 AS position",
            "CAST(array() AS array<smallint>) AS skipped",
        )

    def _plan_blocks(self) -> None:
        """Detect skewed blocks and split those with too many names or pairs for one task."""
        max_comparisons = Limit.COMPARISONS_UNCHECKED.of(self._spark)
        tile_size = Limit.NAMES_PER_TILE.of(self._spark)
        rows_per_task = Limit.ROWS_PER_TASK.of(self._spark)
        is_skewed = f"{_COMPARISONS} > {max_comparisons} OR greatest(left_rows, right_rows) > {tile_size}"
        postings = self._first_postings(self._names)
        skewed = materialize(
            _count_rows_per_block(postings).filter(is_skewed), "crowded-blocks"
        )
        block_count, row_count = skewed.selectExpr(
            "count(*)", "sum(left_rows + right_rows)"
        ).first()
        if not block_count:
            return
        self._crowded_roots = broadcast_if_small(skewed.select("block"), block_count)
        unsplit_blocks = self._narrow_blocks(
            postings, skewed, f"left_rows + right_rows > {rows_per_task}"
        )
        dense = materialize(self._dense_blocks(max_comparisons), "dense-blocks")
        estimated_pairs = dense.selectExpr("coalesce(sum(pairs), 0)").first()[0]
        self.is_dense = estimated_pairs > 0
        if unsplit_blocks or self.is_dense:
            self._tiling = self._tiles(unsplit_blocks, dense)
            self._tasks = max(self._tasks, task_count(self._spark))
        self._tasks = max(self._tasks, math.ceil(row_count / rows_per_task))

    def _narrow_blocks(
        self, postings: DataFrame, block_sizes: DataFrame, is_oversized: str
    ) -> list[DataFrame]:
        """Choose which oversized blocks to split at each depth, and return those left unsplit.

        Only counts are shuffled.
        """
        oversized = block_sizes.filter(is_oversized)
        oversized_count = oversized.count()
        unsplit_blocks = []
        while oversized_count:
            parents = broadcast_if_small(
                oversized.selectExpr("block", "block AS parent"), oversized_count
            )
            children = _expand_postings(postings.join(parents, "block"))
            split_costs = materialize(
                self._weigh_narrowing(oversized, children, is_oversized), "verdicts"
            )
            split_count, oversized_count = split_costs.selectExpr(
                "count_if(pays)", "sum(if(pays, size(heavy), 0))"
            ).first()
            to_split = split_costs.filter("pays")
            if split_count:
                blocks = broadcast_if_small(
                    to_split.select("block", "pays"), split_count
                )
                self._parted_blocks.append(blocks)
            unsplit_blocks.append(split_costs.filter("NOT pays"))
            postings = children.drop("parent")
            oversized = to_split.select(F.inline("heavy"))
        return unsplit_blocks

    def _dense_blocks(self, max_pairs: int) -> DataFrame:
        """Return the blocks estimated, from a sample of names, to yield over ``max_pairs`` pairs.

        The estimate affects only how the work is partitioned, not which pairs are found.
        """
        sample_modulus = max(math.isqrt(max_pairs // _SAMPLED_PAIRS), 1)
        sample = self._names.filter(
            f"pmod(xxhash64(is_left, name), {sample_modulus}) = 0"
        )
        num_cores = self._spark.sparkContext.defaultParallelism
        matches = self._compare_crowded(self._first_postings(sample), num_cores)
        estimates = matches.groupBy("block").agg(
            F.expr(f"count(*) * {sample_modulus**2} AS pairs")
        )
        return estimates.filter(f"pairs > {max_pairs}")

    def _weigh_narrowing(
        self, parents: DataFrame, children: DataFrame, is_oversized: str
    ) -> DataFrame:
        """Return, per parent block, whether splitting is cheaper and its oversized children."""
        row_cost = Limit.COMPARISONS_PER_ROW.of(self._spark)
        return (
            _count_rows_per_block(children, "parent")
            .groupBy("parent")
            .agg(
                F.expr(f"sum({_COMPARISONS}) AS comparisons"),
                F.expr("sum(left_rows + right_rows) AS postings"),
                # A block has at most one child per bigram, which bounds the list size.
                F.expr(
                    f"collect_list(if({is_oversized}, (block, left_rows, right_rows), NULL)) heavy"
                ),
            )
            .withColumnRenamed("parent", "block")
            .join(parents, "block")
            .selectExpr(
                "*", f"comparisons + {row_cost} * postings < {_COMPARISONS} AS pays"
            )
        )

    def _tiles(self, oversized: list[DataFrame], dense: DataFrame) -> Tiling:
        """Build tiles that cap the names of ``oversized`` blocks and pairs of ``dense`` blocks."""
        tile_size = Limit.NAMES_PER_TILE.of(self._spark)
        rows_per_task = Limit.ROWS_PER_TASK.of(self._spark)
        sides = ("left", "right")
        by_names = [
            "block",
            *(f"{side}_rows / {tile_size} AS {side}_slices" for side in sides),
        ]
        by_pairs = [
            "block",
            *(f"sqrt(pairs / {rows_per_task}) AS {side}_slices" for side in sides),
        ]
        slice_counts = [
            dense.selectExpr(*by_pairs),
            *(blocks.selectExpr(*by_names) for blocks in oversized),
        ]
        per_block = reduce(DataFrame.union, slice_counts).groupBy(
            F.expr("xxhash64(block) AS key_hash")
        )
        max_slices = [F.expr(f"max({side}_slices) AS {side}_slices") for side in sides]
        return Tiling.from_slices(["block"], per_block.agg(*max_slices))

    def _compare_crowded(self, postings: DataFrame, num_partitions: int) -> DataFrame:
        """Return the pairs in skewed blocks with their ``block``. Names are shuffled unencoded."""
        ranks = self._ranks
        max_diff_ratio = self._differing_share
        max_distance = self._config.max_distance
        block_keys = ["block", *self._within]

        def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            for matches in narrowing.SkewedBlock(tile, ranks, max_diff_ratio).pairs(
                max_distance
            ):
                count = len(matches["jaccard_dist"])
                yield pa.record_batch(
                    {c: pa.repeat(tile[c][0], count) for c in block_keys} | matches
                )

        keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in block_keys)
        skewed = postings.filter(keys_not_null).join(
            self._crowded_roots, "block", "semi"
        )
        skewed = self._narrowed(skewed).selectExpr(
            *block_keys,
            "is_left",
            "is_guest",
            "position",
            "size(skipped) AS skips",
            "slack",
            "name",
        )
        tiled, tile_keys = self._tiling.cut_stacked(skewed, "is_left")
        pair_schema = "left_name string, right_name string, jaccard_dist double"
        return (
            tiled.repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys, *self._within)
            .applyInArrow(
                compare_tile,
                f"{skewed.select(block_keys).schema.toDDL()}, {pair_schema}",
            )
        )

    def _compare_by_id(self, postings: DataFrame, names: DataFrame) -> DataFrame:
        """Find distinct candidate id pairs in non-skewed blocks, then join names and score them."""
        left, right = _split_postings_by_side(postings, ["name_id"], skipped="0")
        candidate_id_expr = f"if({_SKETCH_FILTER}, array(b.name_id), NULL)"
        candidates = (
            self._with_close_sketches(left, right)
            .selectExpr("a.name_id AS a_id", f"explode({candidate_id_expr}) AS b_id")
            .distinct()
        )
        payload_cols = ", ".join(["name", "ranks", *self._within])
        for side, condition in _SIDES.items():
            columns = (
                f"name_id AS {side}_id",
                f"size AS {side}_size",
                f"({payload_cols}) AS {side}",
            )
            candidates = candidates.join(
                names.filter(condition).selectExpr(*columns), f"{side}_id"
            )
        same_group = " AND ".join(
            ["true", *(f"a.{column} = b.{column}" for column in self._within)]
        )
        overlap = with_pushdown_barrier(F.size(F.array_intersect("a.ranks", "b.ranks")))
        return self._within_distance(
            candidates.filter(same_group).withColumn("shared", overlap)
        )

    def _compare(self, postings: DataFrame) -> DataFrame:
        payload_cols = [
            "name",
            "is_guest",
            "skipped",
            "slice(ranks, position + 1, size) AS rest",
        ]
        left, right = _split_postings_by_side(
            postings, [*payload_cols, *self._within], skipped="size(skipped)"
        )
        should_score = " AND ".join(
            [
                _SKETCH_FILTER,
                "NOT (a.is_guest AND b.is_guest)",
                "NOT arrays_overlap(a.skipped, b.skipped)",
                *(f"a.{column} = b.{column}" for column in self._within),
            ]
        )
        prefix_overlap = "a_size - size(a.skipped) - size(a.rest)"
        overlap = f"{prefix_overlap} + size(array_intersect(a.rest, b.rest))"
        candidates = self._with_close_sketches(left, right)
        # A generator keeps the expensive checks out of the join's inner loop and runs them once.
        return self._within_distance(
            candidates.selectExpr(
                "*", f"explode(if({should_score}, array({overlap}), NULL)) AS shared"
            )
        )

    def _within_distance(self, pairs: DataFrame) -> DataFrame:
        return pairs.selectExpr(
            *(f"a.{column}" for column in self._within),
            "a.name AS left_name",
            "b.name AS right_name",
            "1 - shared / (a_size + b_size - shared) AS jaccard_dist",
        ).filter(f"jaccard_dist < {self._config.max_distance!r}D")

    def _with_close_sketches(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join postings in the same block whose sketches differ in at most ``tolerance`` bits.

        ``tolerance`` is the largest symmetric difference that two similar bigram sets of those
        sizes can have.
        """
        tolerance = f"int((a_size + b_size) * {self._differing_share!r}D) AS tolerance"
        within_tolerance = "bit_count(a_sketch ^ b_sketch) <= tolerance"
        if self._broadcasts_left:
            return (
                right.join(F.broadcast(left), "block")
                .selectExpr("*", tolerance)
                .filter(within_tolerance)
            )

        # Collect the right names into one row per block and size. Scanning an array of sketches
        # is several times faster than scanning rows, and sizes that cannot match are pruned.
        left = left.repartition("block")
        right = right.repartition("block")
        grouped_right = (
            right.groupBy("block", "b_size")
            .agg(F.expr("collect_list((b_sketch, b)) AS pack"))
            .selectExpr(
                "block", "b_size", "pack.b_sketch AS sketches", "pack.b AS details"
            )
        )
        min_difference = "greatest(a_size - b_size, b_size - a_size + 2 * a_skipped)"
        return (
            # Force a sort-merge join: size estimates ignore posting fan-out, risking a broadcast.
            left.join(grouped_right.hint("merge"), "block")
            .selectExpr("*", tolerance)
            .filter(f"{min_difference} <= tolerance")
            .selectExpr("*", "posexplode(sketches) AS (place, b_sketch)")
            .filter(within_tolerance)
            .selectExpr("*", "details[place] AS b")
        )


def _with_slack(names: DataFrame, max_distance: float) -> DataFrame:
    # The threshold is exclusive, so subtract one from a slack that reaches it exactly.
    upper_bound = f"int(size * {max_distance!r}D + 1e-9)"
    at_threshold = f"1 - (size - {upper_bound}) / size >= {max_distance!r}D"
    return names.selectExpr("*", f"{upper_bound} - int({at_threshold}) AS slack")


def _split_postings_by_side(
    postings: DataFrame, payload_cols: list[str], skipped: str
) -> tuple[DataFrame, DataFrame]:
    """Return the left and right postings for comparison, with columns named ``a`` and ``b``."""
    # Pack the payload into one struct, as the JVM will not optimise code that passes many values.
    left, right = (
        postings.filter(condition).selectExpr(
            "block",
            f"size AS {side}_size",
            f"{skipped} AS {side}_skipped",
            f"{' | '.join(SKETCH_WORDS)} AS {side}_sketch",
            f"struct({', '.join([*payload_cols, *SKETCH_WORDS])}) AS {side}",
        )
        for side, condition in _SIDES.items()
    )
    return left, right.drop("b_skipped")


def _expand_postings(postings: DataFrame, condition: str = "true") -> DataFrame:
    """Explode each posting that meets ``condition`` into one per possible next shared bigram.

    Each skipped bigram consumes slack and is recorded in ``skipped``. A name that can skip all its
    remaining bigrams is also posted to a block for pairs with no further overlap.
    """
    skip_counts = f"if({condition}, sequence(0, least(slack, size - position)), NULL)"
    updates = {
        "block": "xxhash64(block, coalesce(get(ranks, position + passed), -1))",
        "position": "least(position + passed + 1, size)",
        "slack": "slack - passed",
        "skipped": "concat(skipped, slice(ranks, position + 1, passed))",
    }
    return postings.selectExpr(
        "*", f"explode_outer({skip_counts}) AS passed"
    ).selectExpr(
        f"* EXCEPT (passed, {', '.join(updates)})",
        *(
            f"if(passed IS NULL, {name}, {value}) AS {name}"
            for name, value in updates.items()
        ),
    )


def _count_rows_per_block(postings: DataFrame, *parent_cols: str) -> DataFrame:
    return postings.groupBy(*parent_cols, "block").agg(
        F.expr("count_if(is_left) AS left_rows"),
        F.expr("count_if(NOT is_left) AS right_rows"),
    )

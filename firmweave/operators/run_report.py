"""Report the input, matched and remaining counts for each step of a matching run."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.operators.exact import KEY_STAGES
from firmweave.operators.waterfall import NAME_STAGE, Waterfall
from firmweave.schemas import CLIENT, CLIENT_ID, PAIR, RECORD, REGISTRY
from firmweave.session import run_concurrently

log = logging.getLogger(__name__)

FILTER_STEP = "filter"

_REPORT_SCHEMA = (
    "step_no int, step string, clients_in bigint, entries_in bigint, candidate_pairs bigint, "
    "match_rows bigint, match_pairs bigint, clients_left bigint, entries_left bigint"
)
_LOG_FORMAT = (
    "step %d (%s): %d clients and %d entries in, %d candidates, %d match rows of %d pairs, "
    "%d clients and %d entries left"
)


def build_run_report(
    clients: DataFrame, waterfall: Waterfall, matches: DataFrame
) -> DataFrame:
    """Build and log a report with one row for the test-account filter and one per stage.

    ``clients`` are the prepared clients passed to ``waterfall``, and ``matches`` are its
    materialized matches.
    """
    stage_counts = matches.groupBy("stage").agg(F.count("*"), F.count_distinct(*PAIR))
    # Safe to collect: each action returns a scalar or at most one row per side and stage.
    client_count, candidate_count, id_counts, match_counts = run_concurrently(
        waterfall.spark,
        clients.select(CLIENT_ID).dropna().distinct().count,
        waterfall.candidates.count,
        waterfall.records.select(*RECORD, "stage")
        .distinct()
        .groupBy("side", "stage")
        .count()
        .collect,
        stage_counts.collect,
    )
    match_counts = {
        stage: (row_count, pair_count) for stage, row_count, pair_count in match_counts
    }
    remaining, removed = Counter(), Counter()
    for side, stage, count in id_counts:
        remaining[side] += count
        removed[side, stage] = count
    removed[CLIENT, FILTER_STEP], remaining[CLIENT] = (
        client_count - remaining[CLIENT],
        client_count,
    )
    # Name matches are one-to-one, so each match removes one id from each side.
    removed[CLIENT, NAME_STAGE] = removed[REGISTRY, NAME_STAGE] = match_counts.get(
        NAME_STAGE, (0, 0)
    )[1]

    report = []
    for step_no, step in enumerate([FILTER_STEP, *KEY_STAGES, NAME_STAGE], 1):
        input_counts = remaining[CLIENT], remaining[REGISTRY]
        remaining.subtract({side: removed[side, step] for side in (CLIENT, REGISTRY)})
        result_counts = candidate_count if step == NAME_STAGE else 0, *match_counts.get(
            step, (0, 0)
        )
        report.append(
            (
                step_no,
                step,
                *input_counts,
                *result_counts,
                remaining[CLIENT],
                remaining[REGISTRY],
            )
        )
        log.info(_LOG_FORMAT, *report[-1])
    return waterfall.spark.createDataFrame(report, _REPORT_SCHEMA)

"""Incremental matching based on the match history and failed attempts of previous runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmweave.functions.dates import timestamp_literal
from firmweave.operators.skew import Tiling, rows_not_in
from firmweave.schemas import CLIENT_ID, ENTRY_ID, PAIR


def exclude_matched(
    raw_clients: DataFrame, raw_registry: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter already matched ids out of both raw tables, keeping all columns."""
    return (
        rows_not_in(raw_clients, history, [CLIENT_ID]),
        rows_not_in(raw_registry, history, [ENTRY_ID]),
    )


def registry_is_recent(raw_registry: DataFrame, as_of: date) -> bool:
    """Return whether any registry row is dated in the UTC calendar month of ``as_of``."""
    start = datetime(as_of.year, as_of.month, 1, tzinfo=timezone.utc)
    end = (start + timedelta(days=31)).replace(day=1)
    delivered_at = F.col("date_technique")
    in_month = (delivered_at >= timestamp_literal(start)) & (
        delivered_at < timestamp_literal(end)
    )
    return not raw_registry.filter(in_month).isEmpty()


def filter_clients_by_recency(
    clients: DataFrame, trace: DataFrame, is_recent: bool
) -> DataFrame:
    """Return all clients if the registry is recent, otherwise only those with no prior attempt."""
    return clients if is_recent else rows_not_in(clients, trace, [CLIENT_ID])


def recency_filter_report(
    raw_clients: DataFrame,
    raw_registry: DataFrame,
    history: DataFrame,
    trace: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Report the unmatched clients eligible on each of ``run_dates``, with their raw row counts."""
    row_counts = raw_clients.groupBy(CLIENT_ID).agg(F.count("*").alias("raw_rows"))
    clients, registry = exclude_matched(row_counts, raw_registry, history)

    def get_eligible_clients(as_of: date) -> DataFrame:
        is_recent = registry_is_recent(registry, as_of)
        return filter_clients_by_recency(clients, trace, is_recent).selectExpr(
            f"DATE '{as_of}' AS as_of",
            CLIENT_ID,
            f"{is_recent} AS registry_is_recent",
            "raw_rows",
        )

    return reduce(DataFrame.union, map(get_eligible_clients, run_dates))


def trace_changes(
    trace: DataFrame,
    candidates: DataFrame,
    matched_clients: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return every traced or attempted pair with its post-run values and change type.

    ``change_kind`` is ``matched`` if the client was matched to an entry, otherwise ``new``,
    ``retried`` or ``unchanged``.
    """
    attempts = candidates.groupBy(PAIR).agg(
        F.expr("max(1 - jaccard_dist) AS new_score")
    )
    matched = matched_clients.selectExpr(CLIENT_ID, "true AS is_matched").distinct()
    was_attempted = F.col("new_score").isNotNull()
    # A run adds only a few attempts per client, so the trace is enough to detect skewed client ids.
    return (
        Tiling.for_lookup(trace, [CLIENT_ID])
        .join(trace.join(attempts, PAIR, "full"), matched, "left")
        .withColumn("run_time", F.when(was_attempted, timestamp_literal(run_time)))
        .selectExpr(
            *PAIR,
            "coalesce(attempts_count, 0) + int(new_score IS NOT NULL) AS attempts_count",
            "greatest(new_score, coalesce(similarity_score, 0)) AS similarity_score",
            "coalesce(run_time, last_attempt_date) AS last_attempt_date",
            "CASE WHEN is_matched THEN 'matched' WHEN new_score IS NULL THEN 'unchanged' "
            "WHEN attempts_count IS NULL THEN 'new' ELSE 'retried' END AS change_kind",
        )
    )


def merge_trace(
    trace: DataFrame,
    candidates: DataFrame,
    matched_clients: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Upsert a run's attempts into the trace and remove all rows of matched clients."""
    changes = trace_changes(trace, candidates, matched_clients, run_time)
    return changes.filter("change_kind != 'matched'").drop("change_kind")


def retry_queue(
    trace: DataFrame,
    history: DataFrame,
    raw_clients: DataFrame,
    raw_registry: DataFrame,
) -> DataFrame:
    """Return failed pairs with both sides unmatched and either updated since the last attempt."""
    pairs = trace
    for raw_df, id_column, time_column in (
        (raw_clients, CLIENT_ID, "record_time"),
        (raw_registry, ENTRY_ID, "date_technique"),
    ):
        tiling = Tiling.for_lookup(trace, [id_column])
        pairs = tiling.join(pairs, history.select(id_column).distinct(), "anti")
        pairs = tiling.join(
            pairs,
            raw_df.groupBy(id_column).agg(F.max(time_column).alias(time_column)),
            "left",
        )
    return pairs.selectExpr(
        *PAIR,
        "attempts_count",
        "last_attempt_date",
        "coalesce(record_time > last_attempt_date, false) AS client_touched",
        "coalesce(date_technique > last_attempt_date, false) AS registry_touched",
        "greatest(record_time, date_technique) AS newest_data",
    ).filter("client_touched OR registry_touched")

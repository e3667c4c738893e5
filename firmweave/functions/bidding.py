"""Auction algorithm for one group of candidate pairs, run within a task."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

# Client id, entry id, score, name distance, and a per-client tie-breaker.
CandidateRow = tuple[int, int, float, float, int]


def auction_group(lots: Iterable[CandidateRow], tolerance: float) -> list[CandidateRow]:
    """Return the winning candidate pairs from ``lots``, which must be sorted by client.

    Clients bid simultaneously in each round. The arithmetic and tie-breaking rules match
    :func:`firmweave.operators.assignment.auction`, so both produce the same assignment.
    """
    candidates = {client: list(rows) for client, rows in groupby(lots, itemgetter(0))}
    prices: dict[int, float] = {}
    matches: dict[int, CandidateRow] = {}
    bidders = list(candidates)
    while bidders:
        bids = []
        for client in bidders:
            rows = candidates[client]
            costs = sorted(
                (prices.get(row[1], 0.0) - row[2], row[4], row) for row in rows
            )
            (best_cost, _, row), second_best_cost = costs[0], (
                costs[1][0] if costs[1:] else 0.0
            )
            if best_cost < 0:
                bids.append(
                    (row[2] * (1 + tolerance) + min(second_best_cost, 0.0), row)
                )
        bidders = []
        for bid, row in bids:
            client, entry = row[:2]
            current_match = matches.get(entry)
            if current_match and (prices[entry], client) > (bid, current_match[0]):
                bidders.append(client)
                continue
            prices[entry], matches[entry] = bid, row
            bidders += [current_match[0]] if current_match else []
    return list(matches.values())

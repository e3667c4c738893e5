"""Maximum-weight bipartite matching for a small group of candidate pairs, run within a task."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

_OUTPUT_BATCH_ROWS = 10_000

# Client id, entry id, score, and any pass-through columns.
Pair = tuple[int, int, float, *tuple[object, ...]]


def best_assignment(pairs: Iterable[Pair]) -> list[Pair]:
    """Return the one-to-one subset of ``pairs`` with the highest total score.

    ``pairs`` must be sorted by client. Clients are added one at a time along the shortest
    augmenting path (the Hungarian algorithm). Entry prices (dual variables) keep every matched
    client on its highest-value entry, so reduced costs are non-negative and Dijkstra's algorithm
    finds the shortest path.
    """
    candidates = {
        client: list(group) for client, group in groupby(pairs, itemgetter(0))
    }
    prices: dict[int, float] = {}
    matches: dict[int, Pair] = {}
    for new_client in candidates:
        # Heap items are (path cost, whether the client ends up unmatched, pair, previous entry).
        heap: list[tuple[float, bool, Pair, tuple[int, ...]]] = []
        visited: dict[int, tuple[float, Pair, tuple[int, ...]]] = {}
        client, dist, prev = new_client, 0.0, ()
        while True:
            heapq.heappush(heap, (dist, True, candidates[client][0], prev))
            for pair in candidates[client]:
                heapq.heappush(
                    heap, (dist - pair[2] + prices.get(pair[1], 0), False, pair, prev)
                )
            cost, is_unmatched, pair, prev = heapq.heappop(heap)
            while not is_unmatched and pair[1] in visited:
                cost, is_unmatched, pair, prev = heapq.heappop(heap)
            if is_unmatched or pair[1] not in matches:
                break
            entry = pair[1]
            visited[entry] = (cost, pair, prev)
            client, _, matched_score, *_ = matches[entry]
            dist = cost + matched_score - prices.get(entry, 0)
            prev = (entry,)

        for entry, (entry_cost, _, _) in visited.items():
            prices[entry] = prices.get(entry, 0) + cost - entry_cost
        if not is_unmatched:
            matches[pair[1]] = pair
        while prev:
            _, pair, prev = visited[prev[0]]
            matches[pair[1]] = pair
    return list(matches.values())


def assign_components(
    solve: Callable[[Iterable[Pair]], list[Pair]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``solve`` to each group of consecutive rows with the same component id.

    The first column is the component id, and the remaining columns form a :data:`Pair`.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    rows = chain.from_iterable(
        zip(*b.to_pydict().values()) for b in chain([first_batch], batches)
    )
    matches = chain.from_iterable(
        solve(row[1:] for row in component)
        for _, component in groupby(rows, itemgetter(0))
    )
    while pairs := list(islice(matches, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(
            list(map(list, zip(*pairs))), schema=first_batch.schema.remove(0)
        )

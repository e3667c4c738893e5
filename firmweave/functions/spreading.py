"""Breadth-first search over one small connected component, run within a task."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

# Prefix for labels that represent a union of other labelled sets.
UNION_PREFIX = "+"

PROPAGATION_SCHEMA = "node string, label string, hops int, part string"


def spread_labels(seeds: pa.Table, edges: pa.Table) -> pa.Table:
    """Propagate labels along edges (``node``, ``neighbour``) to each node from its nearest seeds.

    ``seeds`` has one row per ``node`` with its ``label`` and ``hops``; all seeds must have the same
    ``hops``. The result has a row with those columns for each reachable non-seed node. When several
    labels reach a node in the same hop, their union gets a new label, and each member is listed
    as ``part`` in a row with a null ``node``.
    """
    neighbours = defaultdict(list)
    for node, neighbour in zip(
        edges["node"].to_pylist(), edges["neighbour"].to_pylist()
    ):
        neighbours[node].append(neighbour)
    frontier = dict(zip(seeds["node"].to_pylist(), seeds["label"].to_pylist()))
    members_by_label = {label: frozenset([label]) for label in frontier.values()}
    label_by_members = {members: label for label, members in members_by_label.items()}

    hops = seeds["hops"][0].as_py() if frontier else 0
    visited, rows = set(frontier), []
    while frontier:
        incoming_labels = defaultdict(set)
        for node, label in frontier.items():
            for neighbour in neighbours[node]:
                if neighbour not in visited:
                    incoming_labels[neighbour].add(label)
        hops, frontier = hops + 1, {}
        for node, labels in sorted(incoming_labels.items()):
            label = min(labels)
            if len(labels) > 1:
                members = frozenset().union(*map(members_by_label.get, labels))
                label = label_by_members.setdefault(members, UNION_PREFIX + node)
                if label not in members_by_label:
                    members_by_label[label] = members
                    rows += [{"label": label, "part": member} for member in members]
            frontier[node] = label
            rows.append({"node": node, "label": label, "hops": hops})
        visited.update(frontier)
    columns = {
        "node": pa.string(),
        "label": pa.string(),
        "hops": pa.int32(),
        "part": pa.string(),
    }
    return pa.Table.from_pylist(rows, pa.schema(columns))

"""Catalog of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmweave.plans import (
    directory,
    entities,
    jobs,
    keys,
    learning,
    matching,
    names,
    preparation,
    quality,
    registry,
    streams,
)

_MODULES = (
    preparation,
    registry,
    keys,
    names,
    matching,
    directory,
    entities,
    quality,
    learning,
    jobs,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

"""Prevent the optimiser from evaluating an expensive expression more than once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so it is not inlined into downstream filters."""
    return F.explode(F.array(column))

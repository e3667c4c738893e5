"""Column expressions for similarity and distance metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmweave.functions.text import bigrams

SCORE_DECIMALS = 9


def jaccard_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard distance between two arrays of distinct values; null if either is null."""
    overlap = F.array_size(F.array_intersect(left, right))
    return 1.0 - F.try_divide(
        overlap, F.array_size(left) + F.array_size(right) - overlap
    )


def bigram_distance(left: Column | str, right: Column | str) -> Column:
    """Return the bigram Jaccard distance between two cleaned names; null if either is null."""
    return jaccard_distance(bigrams(left), bigrams(right))


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - Levenshtein distance / max length``; 0 if either value is null or empty."""
    max_length = F.greatest(F.length(left), F.length(right))
    return F.coalesce(
        1.0 - F.try_divide(F.levenshtein(left, right), max_length), F.lit(0.0)
    )


def round_score(score: Column | str) -> Column:
    """Round a score for ranking, so that floating-point error does not break ties."""
    return F.round(score, SCORE_DECIMALS)

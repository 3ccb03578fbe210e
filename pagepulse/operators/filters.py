"""Predicates on flattened transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERACTION = "user-interaction"
SLOW_THRESHOLD_MS = 200


def is_interaction(type_col: str = "transactionType") -> Column:
    """Exact, case- and blank-sensitive match of the interaction type."""
    return F.col(type_col) == F.lit(INTERACTION)


def is_slow(threshold: int = SLOW_THRESHOLD_MS, duration: str = "duration") -> Column:
    return F.col(duration) > F.lit(threshold)


def is_normal(threshold: int = SLOW_THRESHOLD_MS, duration: str = "duration") -> Column:
    """Exact complement of ``is_slow``; a missing duration counts as 0."""
    return F.coalesce(F.col(duration), F.lit(0)) <= F.lit(threshold)


def interactions(flat: DataFrame) -> DataFrame:
    return flat.where(is_interaction())


def slow(flat: DataFrame, threshold: int = SLOW_THRESHOLD_MS) -> DataFrame:
    return flat.where(is_interaction() & is_slow(threshold))


def normal(flat: DataFrame, threshold: int = SLOW_THRESHOLD_MS) -> DataFrame:
    return flat.where(is_interaction() & is_normal(threshold))

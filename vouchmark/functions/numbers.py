"""Null-safe arithmetic and boolean expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false, so that its negation is true rather than null."""
    return coalesce(condition, lit(False))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))

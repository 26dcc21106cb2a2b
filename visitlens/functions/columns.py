"""Small column helpers shared by features, metrics and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cross(left: str, right: str) -> Column:
    """``left_right`` text; null when either side is null (unlike concat_ws)."""
    return F.concat(F.col(left), F.lit("_"), F.col(right))


def log1p_filled(col: str | Column) -> Column:
    """ln(1 + x) as double, a null counting as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.log1p(F.coalesce(c.cast("double"), F.lit(0.0)))


def clip_at_zero(col: str | Column) -> Column:
    """Negative values become 0; null stays null (``greatest`` would not keep it)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that yields null for a zero or null divisor instead of failing."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

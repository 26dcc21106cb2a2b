"""Per-visitor revenue and engagement summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.indexing import with_row_index
from visitlens.schema import REVENUE, VISITOR_ID


def visitor_revenue(sessions: DataFrame, revenue: str = REVENUE, visitor: str = VISITOR_ID) -> DataFrame:
    """Revenue summed per visitor (0 when none) and its natural log of 1 + sum."""
    total = F.coalesce(F.sum(F.col(revenue).cast("double")), F.lit(0.0))
    return sessions.groupBy(visitor).agg(total.alias("revenue_sum")).select(
        visitor, "revenue_sum", F.log1p("revenue_sum").alias("log_revenue"))


# Aggregates per counter in the visitor summary.
FULL_SUMMARY = ("sum", "min", "max", "mean", "median")
SHORT_SUMMARY = ("sum", "mean", "median")
DEFAULT_SUMMARY = {
    "totals_hits": FULL_SUMMARY,
    "totals_pageviews": FULL_SUMMARY,
    "totals_bounces": SHORT_SUMMARY,
    "totals_newVisits": SHORT_SUMMARY,
}

_AGGS = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    # Exact median with interpolation. Its buffer counts distinct values, and
    # partial buffers merge before the shuffle, so a visitor with a huge
    # number of sessions costs memory per distinct counter value, not per row.
    "median": F.median,
}


def visitor_aggregates(sessions: DataFrame, summary=None, revenue: str | None = REVENUE,
                       visitor: str = VISITOR_ID) -> DataFrame:
    """Engagement summary per visitor: ``{column}_{aggregate}`` columns.

    With a revenue column the target ``log_revenue`` = ln(1 + revenue sum)
    is added; without one it is left out.
    """
    summary = DEFAULT_SUMMARY if summary is None else summary
    aggs = []
    for col, names in summary.items():
        if col not in sessions.columns:
            continue
        for name in names:
            aggs.append(_AGGS[name](F.col(col)).alias(f"{col}_{name}"))
    if revenue and revenue in sessions.columns:
        aggs.append(F.log1p(F.coalesce(F.sum(F.col(revenue)), F.lit(0.0))).alias("log_revenue"))
    return sessions.groupBy(visitor).agg(*aggs)


def revenue_curve(visitor_totals: DataFrame, visitor: str = VISITOR_ID,
                  order: Sequence[str] = ("log_revenue",)) -> DataFrame:
    """Visitors in ascending log revenue (ties by id) with a 0-based position."""
    indexed = with_row_index(visitor_totals.select(visitor, *order), [*order, visitor])
    return indexed.select("position", visitor, *order)

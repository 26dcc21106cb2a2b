"""Approximate profile jobs (sketch-based)."""

from __future__ import annotations

from visitlens.operators import approx, group_features as gf
from visitlens.plans.cleaning_jobs import clean, flat
from visitlens.sources.exports import TEST, TRAIN, UNLABELED, read_export


def approx_calendar_unique_visitors(spark, tables_dir):
    """Estimated distinct visitors per calendar part value of the training export."""
    base = gf.with_calendar_parts(gf.with_timestamp(clean(spark, tables_dir)))
    return approx.approx_unique_visitors_by_part(base)


def approx_dimension_top_k(spark, tables_dir):
    """Estimated top values of the profiled dimensions."""
    return approx.approx_top_values(flat(spark, tables_dir))


def approx_visitor_overlap(spark, tables_dir):
    """Estimated training visitors returning in each later export."""
    return approx.approx_overlap(read_export(spark, tables_dir, TRAIN), {
        "test": read_export(spark, tables_dir, TEST),
        "unlabeled": read_export(spark, tables_dir, UNLABELED),
    })

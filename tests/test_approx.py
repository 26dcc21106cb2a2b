"""Sketch estimates stay within their stated error of the exact counts."""

from pyspark.sql import functions as F

from visitlens.operators import approx, group_features as gf, profiling
from visitlens.plans import approx_jobs, cleaning_jobs
from visitlens.plans.cleaning_jobs import clean, flat


def test_calendar_estimates_within_five_percent(spark, sf001):
    est = {(r.part, r.value): r.visitors for r in approx_jobs.approx_calendar_unique_visitors(spark, sf001).collect()}
    base = gf.with_calendar_parts(gf.with_timestamp(clean(spark, sf001)))
    exact = {(r.part, r.value): r.visitors for r in gf.unique_visitors_by_part(base).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_values_within_half_percent(spark, odd):
    table = flat(spark, odd)
    est = approx.approx_top_values(table).collect()
    prof = profiling.dimension_profile(table).collect()
    true = {(r.dimension, r.value): r.sessions for r in prof}
    n = {d: sum(r.sessions for r in prof if r.dimension == d) for d in profiling.PROFILED_DIMENSIONS}
    for r in est:
        assert abs(r.sessions - true[(r.dimension, r.value)]) <= 0.005 * n[r.dimension]
    for d, k in profiling.PROFILED_DIMENSIONS.items():
        listed = {r.value for r in est if r.dimension == d}
        counts = sorted((c for (dd, _), c in true.items() if dd == d), reverse=True)
        if k is None or len(counts) <= k:
            assert listed == {v for (dd, v) in true if dd == d}
            continue
        kth = counts[k - 1]
        must = {v for (dd, v), c in true.items() if dd == d and c > kth + 0.01 * n[d]}
        assert must <= listed and len(listed) <= k


def test_overlap_estimate_within_bounds(spark, sf001):
    est = {r.right_dataset: r.common_visitors for r in approx_jobs.approx_visitor_overlap(spark, sf001).collect()}
    exact = {r.right_dataset: r.common_visitors for r in cleaning_jobs.visitor_overlap(spark, sf001).collect()}
    distinct = {r.dataset: r.visitors for r in cleaning_jobs.visitor_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        smaller = min(distinct["train"], distinct[k])
        assert abs(est[k] - v) <= max(0.05 * v, 0.01 * smaller)


def test_frequent_items_estimates_are_counts(spark):
    df = spark.range(5000).select((F.col("id") % 7).cast("string").alias("device_browser"))
    rows = approx.approx_top_values(df, {"device_browser": 3}).collect()
    assert [r.rank for r in rows] == [1, 2, 3]


def test_calendar_estimates_on_odd_rows(spark, odd):
    est = {(r.part, r.value): r.visitors for r in approx_jobs.approx_calendar_unique_visitors(spark, odd).collect()}
    base = gf.with_calendar_parts(gf.with_timestamp(clean(spark, odd)))
    exact = {(r.part, r.value): r.visitors for r in gf.unique_visitors_by_part(base).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

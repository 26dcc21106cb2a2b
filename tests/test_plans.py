"""Physical plans stay on the JVM and never funnel a table through one partition."""

import pytest

from visitlens.operators import group_features
from visitlens.plans import cleaning_jobs, feature_jobs

QUERIES = [
    cleaning_jobs.clean_sessions, cleaning_jobs.visitor_aggregates, cleaning_jobs.conversion_rates,
    cleaning_jobs.dimension_top_k, cleaning_jobs.daily_profile, cleaning_jobs.missing_values,
    feature_jobs.session_features, feature_jobs.visitor_day_sequence, feature_jobs.geo_repair,
    feature_jobs.group_kfold, feature_jobs.sequential_kfold, feature_jobs.category_codes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_single_partition(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only aggregated rows (one per group or partition) may meet in one task.
            assert "Aggregate" in lines[i + 1], "\n".join(lines[i - 2:i + 3])


def test_scan_is_pruned_to_the_needed_columns(spark, sf001):
    plan = _plan(cleaning_jobs.parse_compact_date(spark, sf001))
    assert "device" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(cleaning_jobs.dimension_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_group_statistics_are_aggregated_once(spark, sf001):
    """Joins read stored statistics; only the one-row mean is aggregated from them."""
    features = group_features.session_features(cleaning_jobs.clean(spark, sf001))
    assert features._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") <= 1

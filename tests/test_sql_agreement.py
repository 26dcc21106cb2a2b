"""Queries agree with an independent SQL statement of their result."""

import pytest

from tests.agreement import assert_same_rows
from visitlens.plans import cleaning_jobs, feature_jobs
from visitlens.plans import feature_sql, session_sql

CASES = [
    (cleaning_jobs.visitor_revenue, session_sql.VISITOR_REVENUE_SQL),
    (cleaning_jobs.visitor_aggregates, session_sql.VISITOR_AGGREGATES_SQL),
    (cleaning_jobs.conversion_rates, session_sql.CONVERSION_RATES_SQL),
    (cleaning_jobs.visitor_counts, session_sql.VISITOR_COUNTS_SQL),
    (cleaning_jobs.visitor_overlap, session_sql.VISITOR_OVERLAP_SQL),
    (cleaning_jobs.dimension_profile, session_sql.DIMENSION_PROFILE_SQL),
    (cleaning_jobs.dimension_top_k, session_sql.DIMENSION_TOP_K_SQL),
    (cleaning_jobs.daily_profile, session_sql.DAILY_PROFILE_SQL),
    (cleaning_jobs.revenue_curve, session_sql.REVENUE_CURVE_SQL),
    (cleaning_jobs.parse_compact_date, session_sql.PARSE_COMPACT_DATE_SQL),
    (cleaning_jobs.clean_sessions, session_sql.CLEAN_SESSIONS_SQL),
    (cleaning_jobs.json_flatten, session_sql.JSON_FLATTEN_SQL),
    (cleaning_jobs.dtype_profile, session_sql.DTYPE_PROFILE_SQL),
    (cleaning_jobs.constant_columns, session_sql.CONSTANT_COLUMNS_SQL),
    (cleaning_jobs.fill_defaults, session_sql.FILL_DEFAULTS_SQL),
    (cleaning_jobs.cast_columns, session_sql.CAST_COLUMNS_SQL),
    (cleaning_jobs.table_checkpoint, session_sql.TABLE_CHECKPOINT_SQL),
    (cleaning_jobs.null_sentinels, session_sql.NULL_SENTINELS_SQL),
    (cleaning_jobs.drop_columns, session_sql.DROP_COLUMNS_SQL),
    (cleaning_jobs.union_by_name, session_sql.UNION_BY_NAME_SQL),
    (cleaning_jobs.align_columns, session_sql.ALIGN_COLUMNS_SQL),
    (cleaning_jobs.missing_values, session_sql.MISSING_VALUES_SQL),
    (cleaning_jobs.schema_difference, session_sql.SCHEMA_DIFFERENCE_SQL),
    (cleaning_jobs.row_limit, session_sql.ROW_LIMIT_SQL),
    (feature_jobs.sequential_kfold, session_sql.SEQUENTIAL_KFOLD_SQL),
    *[(getattr(feature_jobs, n), getattr(feature_sql, n.upper() + "_SQL")) for n in feature_sql.CHECKED],
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)

"""SQL statements (DuckDB dialect) of what the cleaning, profile and visitor queries return.

They run over the raw exports registered as views ``visit_log``,
``visit_log_test`` and ``visit_log_unlabeled`` and serve as independent
statements of each result for tests. The flattened and cleaned tables are
written out once as common table expressions built from the documented
JSON keys.
"""

from __future__ import annotations

from visitlens.schema import (
    COUNTER_TYPES,
    FLAG_FILLS,
    NULL_SENTINELS,
    flattened_layout,
)

_TOP_NEW = ["fullVisitorId", "channelGrouping", "date", "socialEngagementType", "visitId",
            "visitNumber", "visitStartTime", "customDimensions"]
_TOP_OLD = ["fullVisitorId", "channelGrouping", "date", "sessionId", "socialEngagementType", "visitId",
            "visitNumber", "visitStartTime"]
_PARENTS = ("device", "geoNetwork", "totals", "trafficSource")
_SENTINELS = ", ".join("'" + s.replace("'", "''") + "'" for s in NULL_SENTINELS)
_TEXT_TOP = {"fullVisitorId", "channelGrouping", "socialEngagementType", "customDimensions", "sessionId"}


def _leaf(parent: str, path, is_bool: bool) -> str:
    jp = "$." + ".".join(path)
    if is_bool:
        return f"CAST(json_extract({parent}, '{jp}') AS BOOLEAN)"
    return f"json_extract_string({parent}, '{jp}')"


def _flat_select(top, layout_filter=None) -> str:
    cols = list(top)
    for p in _PARENTS:
        for name, path, is_bool in flattened_layout(p):
            if layout_filter and not layout_filter(name):
                continue
            cols.append(f"{_leaf(p, path, is_bool)} AS {name}")
    return ",\n  ".join(cols)


def _clean_select(top, layout_filter=None) -> str:
    cols = []
    for c in top:
        cols.append(f"CASE WHEN {c} IN ({_SENTINELS}) THEN NULL ELSE {c} END AS {c}" if c in _TEXT_TOP else c)
    for p in _PARENTS:
        for name, path, is_bool in flattened_layout(p):
            if name == "trafficSource_campaignCode" or (layout_filter and not layout_filter(name)):
                continue
            raw = _leaf(p, path, is_bool)
            if is_bool:
                expr = raw if name not in FLAG_FILLS else f"coalesce({raw}, {str(FLAG_FILLS[name]).lower()})"
            else:
                nulled = f"CASE WHEN {raw} IN ({_SENTINELS}) THEN NULL ELSE {raw} END"
                if name in COUNTER_TYPES:
                    sql_type = "BIGINT" if COUNTER_TYPES[name] == "bigint" else "DOUBLE"
                    expr = f"CAST(coalesce({nulled}, '0') AS {sql_type})"
                else:
                    expr = nulled
            cols.append(f"{expr} AS {name}")
    return ",\n  ".join(cols)



_OLD_LAYOUT_ABSENT = {"totals_sessionQualityDim", "totals_transactions", "totals_transactionRevenue",
                      "totals_totalTransactionRevenue", "trafficSource_campaignCode"}


def _old_layout(name: str) -> bool:
    return name not in _OLD_LAYOUT_ABSENT


def _nulled_select(top, layout_filter=None) -> str:
    cols = []
    for c in top:
        cols.append(f"CASE WHEN {c} IN ({_SENTINELS}) THEN NULL ELSE {c} END AS {c}" if c in _TEXT_TOP else c)
    for p in _PARENTS:
        for name, path, is_bool in flattened_layout(p):
            if layout_filter and not layout_filter(name):
                continue
            raw = _leaf(p, path, is_bool)
            cols.append(f"{raw} AS {name}" if is_bool else
                        f"CASE WHEN {raw} IN ({_SENTINELS}) THEN NULL ELSE {raw} END AS {name}")
    return ",\n  ".join(cols)


FLAT_TRAIN_CTE = f"flat AS (SELECT\n  {_flat_select(_TOP_NEW)}\nFROM visit_log)"
CLEAN_TRAIN_CTE = f"clean AS (SELECT\n  {_clean_select(_TOP_NEW)}\nFROM visit_log)"
CLEAN_TEST_CTE = f"clean_test AS (SELECT\n  {_clean_select(_TOP_NEW)}\nFROM visit_log_test)"

VISITOR_REVENUE_SQL = f"""WITH {CLEAN_TRAIN_CTE}
SELECT fullVisitorId, CAST(sum(totals_transactionRevenue) AS DOUBLE) AS revenue_sum,
       ln(1 + sum(totals_transactionRevenue)) AS log_revenue
FROM clean GROUP BY fullVisitorId"""

VISITOR_AGGREGATES_SQL = f"""WITH {CLEAN_TRAIN_CTE}
SELECT fullVisitorId,
  CAST(sum(totals_hits) AS BIGINT) AS totals_hits_sum, min(totals_hits) AS totals_hits_min,
  max(totals_hits) AS totals_hits_max, avg(totals_hits) AS totals_hits_mean,
  CAST(quantile_cont(totals_hits, 0.5) AS DOUBLE) AS totals_hits_median,
  CAST(sum(totals_pageviews) AS BIGINT) AS totals_pageviews_sum, min(totals_pageviews) AS totals_pageviews_min,
  max(totals_pageviews) AS totals_pageviews_max, avg(totals_pageviews) AS totals_pageviews_mean,
  CAST(quantile_cont(totals_pageviews, 0.5) AS DOUBLE) AS totals_pageviews_median,
  CAST(sum(totals_bounces) AS BIGINT) AS totals_bounces_sum, avg(totals_bounces) AS totals_bounces_mean,
  CAST(quantile_cont(totals_bounces, 0.5) AS DOUBLE) AS totals_bounces_median,
  CAST(sum(totals_newVisits) AS BIGINT) AS totals_newVisits_sum, avg(totals_newVisits) AS totals_newVisits_mean,
  CAST(quantile_cont(totals_newVisits, 0.5) AS DOUBLE) AS totals_newVisits_median,
  ln(1 + sum(totals_transactionRevenue)) AS log_revenue
FROM clean GROUP BY fullVisitorId"""

CONVERSION_RATES_SQL = f"""WITH {FLAT_TRAIN_CTE},
v AS (SELECT fullVisitorId, count(*) AS n, count(CAST(totals_transactionRevenue AS DOUBLE)) AS rn,
             sum(CAST(totals_transactionRevenue AS DOUBLE)) AS s FROM flat GROUP BY fullVisitorId)
SELECT CAST(sum(n) AS BIGINT) AS sessions, CAST(sum(rn) AS BIGINT) AS revenue_sessions,
       sum(rn) / sum(n) AS session_share, count(*) AS visitors,
       count_if(s > 0) AS revenue_visitors, count_if(s > 0) / count(*) AS visitor_share
FROM v"""

VISITOR_COUNTS_SQL = """SELECT 'train' AS dataset, count(*) AS rows, count(DISTINCT fullVisitorId) AS visitors FROM visit_log
UNION ALL SELECT 'test', count(*), count(DISTINCT fullVisitorId) FROM visit_log_test
UNION ALL SELECT 'unlabeled', count(*), count(DISTINCT fullVisitorId) FROM visit_log_unlabeled"""

VISITOR_OVERLAP_SQL = """SELECT 'train' AS left_dataset, 'test' AS right_dataset,
  (SELECT count(*) FROM (SELECT DISTINCT fullVisitorId FROM visit_log
                         INTERSECT SELECT DISTINCT fullVisitorId FROM visit_log_test)) AS common_visitors
UNION ALL SELECT 'train', 'unlabeled',
  (SELECT count(*) FROM (SELECT DISTINCT fullVisitorId FROM visit_log
                         INTERSECT SELECT DISTINCT fullVisitorId FROM visit_log_unlabeled))"""

_DIMENSIONS = ("device_browser", "device_deviceCategory", "device_operatingSystem", "geoNetwork_continent",
               "geoNetwork_subContinent", "geoNetwork_networkDomain", "trafficSource_source",
               "trafficSource_medium", "totals_pageviews", "totals_hits")
_DIM_UNION = "\n  UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS value, CAST(totals_transactionRevenue AS DOUBLE) AS rev FROM flat"
    for d in _DIMENSIONS)

DIMENSION_PROFILE_SQL = f"""WITH {FLAT_TRAIN_CTE},
long AS ({_DIM_UNION})
SELECT dimension, value, count(*) AS sessions, count(rev) AS revenue_sessions, avg(rev) AS mean_revenue
FROM long WHERE value IS NOT NULL GROUP BY dimension, value"""

DIMENSION_TOP_K_SQL = f"""WITH {FLAT_TRAIN_CTE},
long AS ({_DIM_UNION}),
prof AS (SELECT dimension, value, count(*) AS sessions, count(rev) AS revenue_sessions, avg(rev) AS mean_revenue
         FROM long WHERE value IS NOT NULL GROUP BY dimension, value),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY sessions DESC, value) AS INTEGER) AS rank
           FROM prof)
SELECT dimension, rank, value, sessions, revenue_sessions, mean_revenue FROM ranked
WHERE dimension IN ('geoNetwork_subContinent', 'trafficSource_medium')
   OR (dimension IN ('totals_pageviews', 'totals_hits') AND rank <= 60)
   OR rank <= 10"""

DAILY_PROFILE_SQL = """SELECT 'train' AS dataset, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day,
       count(*) AS sessions, count(json_extract_string(totals, '$.transactionRevenue')) AS revenue_sessions
FROM visit_log GROUP BY 2
UNION ALL
SELECT 'test', strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE, count(*), CAST(NULL AS BIGINT)
FROM visit_log_unlabeled GROUP BY 2"""

REVENUE_CURVE_SQL = f"""WITH {CLEAN_TRAIN_CTE},
v AS (SELECT fullVisitorId, ln(1 + sum(totals_transactionRevenue)) AS log_revenue FROM clean GROUP BY fullVisitorId)
SELECT row_number() OVER (ORDER BY log_revenue, fullVisitorId) - 1 AS position, fullVisitorId, log_revenue FROM v"""

PARSE_COMPACT_DATE_SQL = """SELECT fullVisitorId, visitId, visitStartTime, date,
       strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day FROM visit_log"""

CLEAN_SESSIONS_SQL = f"""WITH {CLEAN_TRAIN_CTE}
SELECT * FROM clean"""


JSON_FLATTEN_SQL = f"""WITH {FLAT_TRAIN_CTE}
SELECT * FROM flat"""

NULL_SENTINELS_SQL = f"""SELECT
  {_nulled_select(_TOP_NEW)}
FROM visit_log"""

DROP_COLUMNS_SQL = f"""SELECT
  {_flat_select([c for c in _TOP_OLD if c != "sessionId"], _old_layout)}
FROM visit_log_unlabeled"""

CLEAN_UNLABELED_CTE = f"clean_unlabeled AS (SELECT\n  {_clean_select(_TOP_OLD, _old_layout)}\nFROM visit_log_unlabeled)"

_TRAIN_CLEAN_COLUMNS = [*_TOP_NEW] + [n for p in _PARENTS for n, _, _ in flattened_layout(p)
                                      if n != "trafficSource_campaignCode"]
_SHARED = [c for c in _TRAIN_CLEAN_COLUMNS if c != "customDimensions" and _old_layout(c)]

# Types of the cleaned training columns the older layout lacks.
_TRAIN_ONLY_TYPES = {
    "customDimensions": "VARCHAR",
    "totals_sessionQualityDim": "VARCHAR",
    "totals_transactions": "BIGINT",
    "totals_transactionRevenue": "DOUBLE",
    "totals_totalTransactionRevenue": "VARCHAR",
}
_UNLABELED_AS_TRAIN = ", ".join(
    c if c in _SHARED else f"CAST(NULL AS {_TRAIN_ONLY_TYPES[c]}) AS {c}" for c in _TRAIN_CLEAN_COLUMNS)

UNION_BY_NAME_SQL = f"""WITH {CLEAN_TRAIN_CTE}, {CLEAN_UNLABELED_CTE}
SELECT *, CAST(NULL AS VARCHAR) AS sessionId FROM clean
UNION ALL
SELECT {_UNLABELED_AS_TRAIN}, sessionId
FROM clean_unlabeled"""

ALIGN_COLUMNS_SQL = f"""WITH {CLEAN_TRAIN_CTE}, {CLEAN_UNLABELED_CTE}
SELECT 'train' AS dataset, {", ".join(_SHARED)} FROM clean
UNION ALL
SELECT 'test', {", ".join(_SHARED)} FROM clean_unlabeled"""

SEQUENTIAL_KFOLD_SQL = """WITH o AS (
  SELECT fullVisitorId, visitId, visitStartTime,
         row_number() OVER (ORDER BY visitStartTime, fullVisitorId, visitId) - 1 AS pos,
         count(*) OVER () AS n FROM visit_log),
s AS (SELECT *, n // 10 AS q, n % 10 AS r FROM o)
SELECT fullVisitorId, visitId, visitStartTime,
       CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1)
                 ELSE r + (pos - r * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM s"""

_FLAT_NAMES = [*_TOP_NEW] + [n for p in _PARENTS for n, _, _ in flattened_layout(p)]
_MISSING_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS missing_count FROM nulled" for c in _FLAT_NAMES)

MISSING_VALUES_SQL = f"""WITH nulled AS (SELECT
  {_nulled_select(_TOP_NEW)}
FROM visit_log),
m AS ({_MISSING_UNION})
SELECT column_name, missing_count,
       round_even(missing_count * 100.0 / (SELECT count(*) FROM visit_log), 1) AS missing_percent
FROM m WHERE missing_count > 0"""

_ONLY_TRAIN = ["customDimensions", "totals_sessionQualityDim", "totals_transactions", "totals_transactionRevenue",
               "totals_totalTransactionRevenue", "trafficSource_campaignCode"]

SCHEMA_DIFFERENCE_SQL = f"""WITH {FLAT_TRAIN_CTE}
""" + "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, count({c}) AS filled_rows FROM flat" for c in _ONLY_TRAIN)

ROW_LIMIT_SQL = """SELECT * FROM visit_log
ORDER BY visitStartTime, fullVisitorId, visitId, date, channelGrouping, socialEngagementType, visitNumber,
         device, geoNetwork, totals, trafficSource, hits, customDimensions
LIMIT 5000"""


def _filled_select(top, cast: bool) -> str:
    """Placeholders nulled, counters filled with '0' (cast to numbers when ``cast``), flags filled."""
    cols = []
    for c in top:
        cols.append(f"CASE WHEN {c} IN ({_SENTINELS}) THEN NULL ELSE {c} END AS {c}" if c in _TEXT_TOP else c)
    tail = []
    for p in _PARENTS:
        for name, path, is_bool in flattened_layout(p):
            raw = _leaf(p, path, is_bool)
            if is_bool:
                expr = raw if name not in FLAG_FILLS else f"coalesce({raw}, {str(FLAG_FILLS[name]).lower()})"
            else:
                nulled = f"CASE WHEN {raw} IN ({_SENTINELS}) THEN NULL ELSE {raw} END"
                if name in COUNTER_TYPES:
                    expr = f"coalesce({nulled}, '0')"
                    if cast:
                        expr = f"CAST({expr} AS {'BIGINT' if COUNTER_TYPES[name] == 'bigint' else 'DOUBLE'})"
                else:
                    expr = nulled
            # The cast query shows the one-off campaign code last.
            (tail if cast and name == "trafficSource_campaignCode" else cols).append(f"{expr} AS {name}")
    return ",\n  ".join(cols + tail)


FILL_DEFAULTS_SQL = f"""SELECT
  {_filled_select(_TOP_NEW, cast=False)}
FROM visit_log"""

CAST_COLUMNS_SQL = f"""SELECT
  {_filled_select(_TOP_NEW, cast=True)}
FROM visit_log"""

# A stored and re-read cleaned table equals the cleaned table.
TABLE_CHECKPOINT_SQL = CLEAN_SESSIONS_SQL


def _clean_types() -> dict[str, str]:
    """SQL type name of every cleaned training column, in table order."""
    types = {}
    for c in _TOP_NEW:
        types[c] = {"date": "int", "visitId": "bigint", "visitNumber": "bigint",
                    "visitStartTime": "bigint"}.get(c, "string")
    for p in _PARENTS:
        for name, _, is_bool in flattened_layout(p):
            if name == "trafficSource_campaignCode":
                continue
            types[name] = "boolean" if is_bool else COUNTER_TYPES.get(name, "string")
    return types


_TYPES = _clean_types()
_BY_TYPE: dict[str, list[str]] = {}
for _c, _t in _TYPES.items():
    _BY_TYPE.setdefault(_t, []).append(_c)

DTYPE_PROFILE_SQL = f"""WITH {CLEAN_TRAIN_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS dtype, CAST({len(cols)} AS BIGINT) AS columns, "
    f"CAST({' + '.join(f'count({c})' for c in cols)} AS BIGINT) AS filled_cells FROM clean"
    for t, cols in _BY_TYPE.items())

CONSTANT_COLUMNS_SQL = f"""WITH {CLEAN_TRAIN_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) > 0 AND (count({c}) = 0 OR "
    f"(count({c}) = count(*) AND min({c}) = max({c}))) AS is_constant FROM clean"
    for c in _TYPES)

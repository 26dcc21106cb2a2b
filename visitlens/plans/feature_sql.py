"""SQL statements (DuckDB dialect) of what the feature, split and repair queries return."""

from __future__ import annotations

from visitlens.plans.session_sql import CLEAN_TRAIN_CTE
from visitlens.schema import GEO_COLUMNS
from visitlens.operators.splits import BACKTEST_WINDOWS

_TS = "make_timestamp(visitStartTime * 1000000)"
_LOGGED_CTE = f"""{CLEAN_TRAIN_CTE},
logged AS (SELECT * REPLACE (ln(1 + CAST(visitNumber AS DOUBLE)) AS visitNumber,
                              ln(1 + CAST(totals_hits AS DOUBLE)) AS totals_hits,
                              ln(1 + CAST(totals_pageviews AS DOUBLE)) AS totals_pageviews) FROM clean)"""
_IDS = "fullVisitorId, visitId, visitStartTime"

EPOCH_TO_TIMESTAMP_SQL = f"""WITH {CLEAN_TRAIN_CTE}
SELECT {_IDS}, {_TS} AS date FROM clean"""

CALENDAR_PARTS_SQL = f"""SELECT {_IDS}, CAST(year({_TS}) AS INTEGER) AS year, CAST(month({_TS}) AS INTEGER) AS month,
  CAST(day({_TS}) AS INTEGER) AS day, CAST(isodow({_TS}) - 1 AS INTEGER) AS weekday,
  CAST(week({_TS}) AS INTEGER) AS weekofyear FROM visit_log"""

CATEGORY_CROSSES_SQL = f"""WITH {CLEAN_TRAIN_CTE}
SELECT {_IDS}, device_browser || '_' || device_deviceCategory AS browser_category,
       device_browser || '_' || device_operatingSystem AS browser_operatingSystem FROM clean"""

LOG_TRANSFORM_SQL = f"""WITH {CLEAN_TRAIN_CTE}
SELECT {_IDS}, ln(1 + CAST(visitNumber AS DOUBLE)) AS visitNumber, ln(1 + CAST(totals_hits AS DOUBLE)) AS totals_hits,
       ln(1 + CAST(totals_pageviews AS DOUBLE)) AS totals_pageviews, ln(1 + totals_transactionRevenue) AS target
FROM clean"""

_PARTS = {"month": "month", "day": "day", "weekday": "isodow", "weekofyear": "week"}
_PART_CTES = ",\n".join(
    f"u_{p} AS (SELECT {fn}({_TS}) AS k, count(DISTINCT fullVisitorId) AS n FROM clean GROUP BY 1)"
    for p, fn in _PARTS.items())

CALENDAR_UNIQUE_VISITORS_SQL = f"""WITH {CLEAN_TRAIN_CTE},
{_PART_CTES}
SELECT {_IDS},
  (SELECT n FROM u_month WHERE k = month({_TS})) AS month_unique_user_count,
  (SELECT n FROM u_day WHERE k = day({_TS})) AS day_unique_user_count,
  (SELECT n FROM u_weekday WHERE k = isodow({_TS})) AS weekday_unique_user_count,
  (SELECT n FROM u_weekofyear WHERE k = week({_TS})) AS weekofyear_unique_user_count
FROM clean"""


def _group(agg: str, col: str, key: str) -> str:
    return f"CASE WHEN {key} IS NULL THEN NULL ELSE {agg}({col}) OVER (PARTITION BY {key}) END"


def _stats(key: str, suffix: str, measures) -> str:
    cols = []
    for m in measures:
        short = m.replace("totals_", "")
        cols += [f"{_group('sum', m, key)} AS sum_{short}_per_{suffix}",
                 f"{_group('count', m, key)} AS count_{short}_per_{suffix}",
                 f"{_group('avg', m, key)} AS mean_{short}_per_{suffix}"]
    return ",\n  ".join(cols)


DOMAIN_STATS_SQL = f"""WITH {_LOGGED_CTE}
SELECT {_IDS},
  {_stats('geoNetwork_networkDomain', 'network_domain', ['totals_pageviews', 'totals_hits'])}
FROM logged"""

DAY_STATS_SQL = f"""WITH {_LOGGED_CTE}
SELECT {_IDS}, avg(totals_hits) OVER (PARTITION BY day({_TS})) AS mean_hits_per_day,
       sum(totals_hits) OVER (PARTITION BY day({_TS})) AS sum_hits_per_day FROM logged"""

REGION_STATS_SQL = f"""WITH {_LOGGED_CTE}
SELECT {_IDS},
  {_stats('geoNetwork_region', 'region', ['totals_pageviews', 'totals_hits'])}
FROM logged"""

COUNTRY_STATS_SQL = f"""WITH {_LOGGED_CTE}
SELECT {_IDS},
  {_stats('geoNetwork_country', 'country', ['totals_hits'])}
FROM logged"""

VISITOR_STATS_SQL = f"""WITH {_LOGGED_CTE}
SELECT {_IDS},
  sum(totals_pageviews) OVER (PARTITION BY fullVisitorId) AS user_pageviews_sum,
  sum(totals_hits) OVER (PARTITION BY fullVisitorId) AS user_hits_sum,
  count(totals_pageviews) OVER (PARTITION BY fullVisitorId) AS user_pageviews_count,
  count(totals_hits) OVER (PARTITION BY fullVisitorId) AS user_hits_count
FROM logged"""

RATIO_TO_GLOBAL_MEAN_SQL = f"""WITH {_LOGGED_CTE},
u AS (SELECT {_IDS}, sum(totals_pageviews) OVER (PARTITION BY fullVisitorId) AS pv,
             sum(totals_hits) OVER (PARTITION BY fullVisitorId) AS h FROM logged)
SELECT {_IDS}, pv / nullif(avg(pv) OVER (), 0) AS user_pageviews_sum_to_mean,
       h / nullif(avg(h) OVER (), 0) AS user_hits_sum_to_mean FROM u"""

RATIO_TO_REGION_MEAN_SQL = f"""WITH {_LOGGED_CTE},
u AS (SELECT {_IDS}, sum(totals_pageviews) OVER (PARTITION BY fullVisitorId) AS pv,
             sum(totals_hits) OVER (PARTITION BY fullVisitorId) AS h,
             {_group('avg', 'totals_pageviews', 'geoNetwork_region')} AS rpv,
             {_group('avg', 'totals_hits', 'geoNetwork_region')} AS rh FROM logged)
SELECT {_IDS}, pv / nullif(rpv, 0) AS user_pageviews_to_region, h / nullif(rh, 0) AS user_hits_to_region FROM u"""

_GEO_LEVELS_CTE = f"""{CLEAN_TRAIN_CTE},
lv AS (SELECT *, coalesce(geoNetwork_city, 'N/A') AS c, coalesce(geoNetwork_region, 'N/A') AS r,
              coalesce(geoNetwork_country, 'N/A') AS k FROM clean),
cnt AS (SELECT c, r, k, count(*) AS n FROM lv GROUP BY c, r, k),
maj AS (SELECT c, r, k AS majority, n AS majority_rows, pair_rows FROM (
          SELECT *, row_number() OVER (PARTITION BY c, r ORDER BY n DESC, k) AS rk,
                 sum(n) OVER (PARTITION BY c, r) AS pair_rows FROM cnt) WHERE rk = 1),
repaired AS (SELECT {_IDS}, geoNetwork_city, geoNetwork_region, geoNetwork_country AS country_recorded,
       CASE WHEN geoNetwork_city IS NOT NULL OR geoNetwork_region IS NOT NULL
            THEN nullif(maj.majority, 'N/A') ELSE geoNetwork_country END AS geoNetwork_country
  FROM lv JOIN maj USING (c, r))"""

GEO_REPAIR_SQL = f"""WITH {_GEO_LEVELS_CTE}
SELECT * FROM repaired"""

GEO_CONFLICTS_SQL = f"""WITH {_GEO_LEVELS_CTE}
SELECT * FROM repaired WHERE (geoNetwork_city IS NOT NULL OR geoNetwork_region IS NOT NULL)
  AND geoNetwork_country IS DISTINCT FROM country_recorded"""

GEO_UNCERTAIN_SQL = f"""WITH {_GEO_LEVELS_CTE}
SELECT geoNetwork_city, geoNetwork_region, geoNetwork_country, count(*) AS sessions
FROM lv JOIN maj USING (c, r)
WHERE geoNetwork_city IS NOT NULL AND geoNetwork_region IS NOT NULL AND majority_rows < 0.95 * pair_rows
GROUP BY geoNetwork_city, geoNetwork_region, geoNetwork_country"""

TIME_SLICES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS slice, {_IDS} FROM visit_log WHERE {_TS} BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'"
    for n, lo, hi in BACKTEST_WINDOWS)

TIME_HOLDOUT_SQL = f"""SELECT {_IDS}, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day,
       strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE > DATE '2017-05-31' AS is_validation FROM visit_log"""

_LEVEL_UNION = "\n  UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM clean WHERE {c} IS NOT NULL" for c in GEO_COLUMNS)

CATEGORY_CODES_SQL = f"""WITH {CLEAN_TRAIN_CTE},
v AS ({_LEVEL_UNION}),
coded AS (SELECT column_name, value,
                 CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v)
SELECT * FROM coded
UNION ALL
SELECT column_name, 'N/A', CAST(count(*) AS INTEGER) FROM coded GROUP BY column_name"""

# Queries in this module with a statement above, by query name.
CHECKED = ("epoch_to_timestamp", "calendar_parts", "category_crosses", "log_transform",
           "calendar_unique_visitors", "domain_stats", "day_stats", "region_stats", "country_stats",
           "visitor_stats", "ratio_to_global_mean", "ratio_to_region_mean", "geo_repair", "geo_conflicts",
           "geo_uncertain", "time_slices", "time_holdout", "category_codes", "visitor_day_sequence")

VISITOR_DAY_SEQUENCE_SQL = f"""SELECT {_IDS}, date,
  row_number() OVER (PARTITION BY fullVisitorId, date ORDER BY visitStartTime, visitId) AS user_cumcnt_per_day,
  count(*) OVER (PARTITION BY fullVisitorId, date) AS user_sum_per_day,
  row_number() OVER (PARTITION BY fullVisitorId, date ORDER BY visitStartTime, visitId)
    / count(*) OVER (PARTITION BY fullVisitorId, date) AS user_cumcnt_sum_ratio_per_day
FROM visit_log"""

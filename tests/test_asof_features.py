"""Features as of a day against a plain loop over the sessions of earlier days."""

from datetime import timezone

import pytest

from visitlens.operators.asof_features import asof_session_features
from visitlens.operators.group_features import ADDED_FEATURES
from visitlens.plans import feature_jobs
from visitlens.plans.cleaning_jobs import clean

KEYS = {"network_domain": "geoNetwork_networkDomain", "region": "geoNetwork_region", "country": "geoNetwork_country"}


def plain_features(rows, row):
    """The statistics of one session, read off all sessions of earlier days."""
    earlier = [r for r in rows if r["utc_day"] < row["utc_day"]]
    found = {}
    for part in ("month", "day", "weekday", "weekofyear"):
        found[f"{part}_unique_user_count"] = len({r["fullVisitorId"] for r in earlier if r[part] == row[part]}) or None

    def stats(group, measure):
        values = [r[f"totals_{measure}"] for r in group]
        return (sum(values), len(values), sum(values) / len(values)) if values else (None, None, None)

    for suffix, key in KEYS.items():
        group = [r for r in earlier if row[key] is not None and r[key] == row[key]]
        for measure in ("hits",) if suffix == "country" else ("pageviews", "hits"):
            for name, value in zip(("sum", "count", "mean"), stats(group, measure), strict=True):
                found[f"{name}_{measure}_per_{suffix}"] = value
    found["sum_hits_per_day"], _, found["mean_hits_per_day"] = stats([r for r in earlier if r["day"] == row["day"]], "hits")
    for measure in ("pageviews", "hits"):
        totals = {}
        for r in earlier:
            totals[r["fullVisitorId"]] = totals.get(r["fullVisitorId"], 0) + r[f"totals_{measure}"]
        total, n, _ = stats([r for r in earlier if r["fullVisitorId"] == row["fullVisitorId"]], measure)
        mean = sum(totals[r["fullVisitorId"]] for r in earlier) / len(earlier) if earlier else None
        region = stats([r for r in earlier if row[KEYS["region"]] is not None and r[KEYS["region"]] == row[KEYS["region"]]], measure)[2]
        found |= {f"user_{measure}_sum": total, f"user_{measure}_count": n,
                  f"user_{measure}_sum_to_mean": total / mean if total is not None and mean else None,
                  f"user_{measure}_to_region": total / region if total is not None and region else None}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_equal_a_loop_over_earlier_days(spark, sf001, odd, folder):
    table = clean(spark, {"sf0.001": sf001, "odd": odd}[folder])
    if folder == "odd":
        table = table.where("visitStartTime < 1475000000")  # two months, to keep the plain loop short
    rows = [r.asDict() for r in asof_session_features(table).collect()]
    assert len(rows) == table.count()
    for r in rows:
        r["utc_day"] = r["date"].astimezone(timezone.utc).date()
    for r in rows:
        for name, value in plain_features(rows, r).items():
            assert name in ADDED_FEATURES
            assert r[name] == value if value is None or isinstance(value, int) else abs(r[name] - value) <= 1e-9 * max(1, abs(value)), name


def test_a_later_day_changes_nothing_before_it(spark, sf001):
    table = clean(spark, sf001)
    last = 1490000000
    shown = ["fullVisitorId", "visitId", "date", *ADDED_FEATURES]

    def rows(df):
        return sorted(repr([round(x, 6) if isinstance(x, float) else x for x in r]) for r in df.where(f"visitStartTime < {last}").select(shown).collect())

    assert rows(asof_session_features(table)) == rows(asof_session_features(table.where(f"visitStartTime < {last} or visitId % 2 = 0")))


def test_the_job_writes_all_columns(spark, sf001):
    found = feature_jobs.asof_session_features(spark, sf001)
    assert found.columns == feature_jobs.session_features(spark, sf001).columns
    assert dict(found.dtypes) == dict(feature_jobs.session_features(spark, sf001).dtypes)

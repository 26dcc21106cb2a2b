"""Session features as of each session's day: statistics see earlier days only.

Every statistic is summed per group and UTC day once; running totals over a group's earlier
days then give its value as of each day. A session's own group and day are always among those
sums, so the totals are joined by equality. What depends on the day alone (calendar parts and
means over the whole table) goes into one small table with a row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.columns import ratio
from visitlens.operators import group_features as gf
from visitlens.schema import HITS, PAGEVIEWS, VISITOR_ID
from visitlens.session import fresh_path
from visitlens.sources.store import checkpoint_table

START_DAY = "start_day"
GROUPS = {"geoNetwork_networkDomain": "network_domain", "geoNetwork_region": "region", "geoNetwork_country": "country"}


def earlier_totals(daily: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sums of ``columns`` over each group's earlier days, one row per group and day; null on its first day."""
    earlier = Window.partitionBy(*group).orderBy(START_DAY).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*group, START_DAY, *[F.sum(c).over(earlier).alias(c) for c in columns])


def visitors_before(base: DataFrame, days: DataFrame, visitor: str = VISITOR_ID) -> DataFrame:
    """Per day, the distinct visitors that earlier days with the same month, day of month, weekday or ISO week had."""
    def by_part(df: DataFrame, *keep: str) -> DataFrame:
        parts = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("value")) for p in gf.UNIQUE_VISITOR_PARTS]))
        return df.select(START_DAY, *keep, parts.alias("p")).select(START_DAY, *keep, "p.*")

    # A visitor counts from the first day on which it shows up under a part's value.
    new = (by_part(base, visitor).groupBy("part", "value", visitor).agg(F.min(START_DAY).alias(START_DAY))
           .groupBy("part", "value", START_DAY).agg(F.count(F.lit(1)).alias("visitors")))
    daily = by_part(days).join(new, ["part", "value", START_DAY], "left").fillna(0, ["visitors"])
    counts = earlier_totals(daily, ["part", "value"], ["visitors"])
    return counts.groupBy(START_DAY).agg(*[F.max(F.when(F.col("part") == p, F.col("visitors"))).alias(f"{p}_unique_user_count")
                                           for p in gf.UNIQUE_VISITOR_PARTS])


def visitor_history(base: DataFrame, visitor: str = VISITOR_ID) -> tuple[DataFrame, DataFrame]:
    """Each visitor's totals before each of its days, and per day the mean of those totals over all earlier rows.

    The mean weighs a visitor by its rows, so it needs the sum of rows x total over all visitors.
    That sum only changes with the visitors of a day, so the changes are added up instead.
    """
    daily = checkpoint_table(gf.visitor_totals(base, [visitor, START_DAY]), fresh_path(base.sparkSession, "visitor-days"))
    totals = [c for c in daily.columns if c not in (visitor, START_DAY)]
    before = earlier_totals(daily, [visitor], totals)
    known = before.join(daily.select(visitor, START_DAY, *[F.col(c).alias(f"now_{c}") for c in totals]), [visitor, START_DAY])

    def change(name: str) -> F.Column:
        was, now = (F.coalesce(F.col(c), F.lit(0)) for c in (name, f"now_{name}"))
        rows, new_rows = F.coalesce("__rows", F.lit(0)), F.col("now___rows")
        return F.sum((rows + new_rows) * (was + now) - rows * was)

    changes = known.groupBy(START_DAY).agg(change("user_pageviews_sum").alias("pageviews"), change("user_hits_sum").alias("hits"),
                                           F.sum("now___rows").alias("rows"))
    # One row per day, whatever the number of sessions.
    means = earlier_totals(changes, [], ["pageviews", "hits", "rows"]).select(
        START_DAY, ratio(F.col("pageviews"), F.col("rows")).alias("mean_user_pageviews"), ratio(F.col("hits"), F.col("rows")).alias("mean_user_hits"))
    return before.drop("__rows"), means


def group_history(base: DataFrame, key: str, suffix: str) -> DataFrame:
    """Sum, count and mean of log page views and hits over each group's earlier days."""
    sums = {f"{fn}_{short}_per_{suffix}": {"sum": F.sum, "count": F.count}[fn](measure)
            for measure, short in ((PAGEVIEWS, "pageviews"), (HITS, "hits")) for fn in ("sum", "count")}
    daily = base.where(F.col(key).isNotNull()).groupBy(key, START_DAY).agg(*[c.alias(name) for name, c in sums.items()])
    return earlier_totals(daily, [key], list(sums)).withColumns({
        f"mean_{short}_per_{suffix}": ratio(F.col(f"sum_{short}_per_{suffix}"), F.col(f"count_{short}_per_{suffix}"))
        for short in ("pageviews", "hits")})


def asof_session_features(clean: DataFrame, visitor: str = VISITOR_ID) -> DataFrame:
    """The columns of ``session_features``, with every group statistic taken over earlier UTC days only.

    Statistics of a group, visitor or table that earlier days lack are null, counts included. No row
    sees its own day, so a day's sessions never change their own or earlier statistics.
    """
    base = gf.with_crosses(gf.with_calendar_parts(gf.with_timestamp(gf.log_counters(clean)))).withColumn(START_DAY, F.to_date("date"))
    base = checkpoint_table(base, fresh_path(clean.sparkSession, "dated-sessions"))
    days = base.select(START_DAY, *gf.UNIQUE_VISITOR_PARTS).distinct()
    of_day = base.groupBy("day", START_DAY).agg(F.sum(HITS).alias("sum_hits_per_day"), F.count(HITS).alias("n"))
    of_day = earlier_totals(of_day, ["day"], ["sum_hits_per_day", "n"]).select(
        START_DAY, "sum_hits_per_day", ratio(F.col("sum_hits_per_day"), F.col("n")).alias("mean_hits_per_day"))
    visitors, means = visitor_history(base, visitor)
    per_day = checkpoint_table(visitors_before(base, days, visitor).join(of_day, START_DAY).join(means, START_DAY),
                               fresh_path(clean.sparkSession, "day-statistics"))
    out = base.join(F.broadcast(per_day), START_DAY, "left").join(visitors, [visitor, START_DAY], "left")
    for key, suffix in GROUPS.items():
        out = out.join(group_history(base, key, suffix), [key, START_DAY], "left")
    out = gf.add_region_ratios(out).withColumns({
        f"user_{short}_sum_to_mean": ratio(F.col(f"user_{short}_sum"), F.col(f"mean_user_{short}")) for short in ("pageviews", "hits")})
    return out.select(*clean.columns, *gf.ADDED_FEATURES)

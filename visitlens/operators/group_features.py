"""Per-session features: calendar parts, crosses, log counters and group statistics.

Group statistics are computed as an aggregate per key joined back to the
sessions, never as a window: a window by weekday or region would put each
key's rows into one task. Aggregates over keys with a known small domain
(calendar parts) are broadcast; the others are joined by key and left to
adaptive execution, which broadcasts them when their measured size is small
and splits skewed keys (such as one very busy visitor) otherwise. A null key
matches nothing, so its rows get null statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.calendar import calendar_parts, epoch_timestamp
from visitlens.functions.columns import cross, log1p_filled, ratio
from visitlens.operators.indexing import with_row_index
from visitlens.schema import HITS, PAGEVIEWS, VISITOR_ID
from visitlens.session import fresh_path
from visitlens.sources.store import checkpoint_table

ID_COLUMNS = ("fullVisitorId", "visitId", "visitStartTime")
CALENDAR_PARTS = ("year", "month", "day", "weekday", "weekofyear")
UNIQUE_VISITOR_PARTS = ("month", "day", "weekday", "weekofyear")


def _stored(stats: DataFrame) -> DataFrame:
    """Aggregate once: several joins read the stored result, whose size Spark then knows."""
    return checkpoint_table(stats, fresh_path(stats.sparkSession, "group-stats"))


def log_counters(clean: DataFrame, revenue_target: str | None = None) -> DataFrame:
    """Replace visitNumber, hits and page views by ln(1 + x) (null as 0)."""
    cols = {c: log1p_filled(c) for c in ("visitNumber", HITS, PAGEVIEWS) if c in clean.columns}
    out = clean.withColumns(cols)
    if revenue_target:
        out = out.withColumn(revenue_target, log1p_filled("totals_transactionRevenue"))
    return out


def with_timestamp(clean: DataFrame) -> DataFrame:
    """Replace the compact ``date`` with the UTC start timestamp."""
    return clean.withColumn("date", epoch_timestamp("visitStartTime"))


def with_calendar_parts(df: DataFrame, ts_col: str = "date") -> DataFrame:
    return df.withColumns(calendar_parts(F.col(ts_col)))


def with_crosses(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "browser_category": cross("device_browser", "device_deviceCategory"),
        "browser_operatingSystem": cross("device_browser", "device_operatingSystem"),
    })


def unique_visitors_by_part(df: DataFrame, parts=UNIQUE_VISITOR_PARTS,
                            visitor: str = VISITOR_ID) -> DataFrame:
    """Distinct visitors per calendar part value, as rows (part, value, visitors).

    One scan: each row is expanded to its (part, value) pairs and
    de-duplicated with the visitor id (map-side first), then counted.
    """
    long = df.select(F.col(visitor), F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), F.col(p).cast("int").alias("value")) for p in parts
    ])).alias("s")).select("s.part", "s.value", visitor)
    return long.distinct().groupBy("part", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("visitors"))


def add_unique_visitor_counts(df: DataFrame, parts=UNIQUE_VISITOR_PARTS,
                              visitor: str = VISITOR_ID, source: DataFrame | None = None) -> DataFrame:
    """``{part}_unique_user_count`` for month, day, weekday and ISO week (any year).

    ``source`` (default ``df``) is the table the counts are taken from.
    """
    counts = _stored(unique_visitors_by_part(df if source is None else source, parts, visitor))
    out = df
    for p in parts:
        # At most 53 values per part: a bounded broadcast.
        one = counts.filter(F.col("part") == p).select(
            F.col("value").alias(p), F.col("visitors").alias(f"{p}_unique_user_count"))
        out = out.join(F.broadcast(one), p, "left")
    return out


def _stats(df: DataFrame, key: str, measures: dict[str, tuple[str, ...]], suffix: str) -> DataFrame:
    aggs = []
    for measure, names in measures.items():
        short = measure.replace("totals_", "")
        for name in names:
            fn = {"sum": F.sum, "count": F.count, "mean": F.avg}[name]
            out = fn(F.col(measure))
            if name == "count":
                out = out.cast("bigint")
            aggs.append(out.alias(f"{name}_{short}_per_{suffix}"))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


SUM_COUNT_MEAN = ("sum", "count", "mean")


def add_domain_stats(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Sum, count and mean of log page views and log hits per network domain."""
    stats = _stats(df if source is None else source, "geoNetwork_networkDomain",
                   {PAGEVIEWS: SUM_COUNT_MEAN, HITS: SUM_COUNT_MEAN}, "network_domain")
    return df.join(stats, "geoNetwork_networkDomain", "left")


def add_day_stats(df: DataFrame, day_col: str = "day", source: DataFrame | None = None) -> DataFrame:
    """Mean and sum of log hits per day of month (31 keys: broadcast)."""
    stats = (df if source is None else source).groupBy(day_col).agg(
        F.avg(HITS).alias("mean_hits_per_day"), F.sum(HITS).alias("sum_hits_per_day"))
    return df.join(F.broadcast(stats), day_col, "left")


def add_region_stats(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Sum, count and mean of log page views and log hits per region."""
    stats = _stats(df if source is None else source, "geoNetwork_region", {PAGEVIEWS: SUM_COUNT_MEAN, HITS: SUM_COUNT_MEAN}, "region")
    return df.join(stats, "geoNetwork_region", "left")


def add_country_stats(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Sum, count and mean of log hits per recorded country."""
    stats = _stats(df if source is None else source, "geoNetwork_country", {HITS: SUM_COUNT_MEAN}, "country")
    return df.join(stats, "geoNetwork_country", "left")


# Statistics per key that share one aggregate: (key column, name suffix, measures, aggregates).
KEYED_STATS = (
    ("geoNetwork_networkDomain", "network_domain", (PAGEVIEWS, HITS), SUM_COUNT_MEAN),
    ("day", "day", (HITS,), ("mean", "sum")),
    ("geoNetwork_region", "region", (PAGEVIEWS, HITS), SUM_COUNT_MEAN),
    ("geoNetwork_country", "country", (HITS,), SUM_COUNT_MEAN),
)


def add_keyed_stats(df: DataFrame, source: DataFrame | None = None, specs=KEYED_STATS) -> DataFrame:
    """Domain, day, region and country statistics from a single grouping-sets aggregate.

    One scan and one shuffle compute the sums, counts and means for every
    key; each key's rows are then picked out of that stored result and joined
    back. A null key matches nothing, so its rows get null statistics.
    """
    src = df if source is None else source
    keys = [k for k, *_ in specs]
    measures = sorted({m for _, _, ms, _ in specs for m in ms})
    aggs = [F.grouping(k).alias(f"__g{i}") for i, k in enumerate(keys)]
    for m in measures:
        aggs += [F.sum(m).alias(f"__sum_{m}"), F.count(m).cast("bigint").alias(f"__count_{m}"),
                 F.avg(m).alias(f"__mean_{m}")]
    combined = _stored(src.groupingSets([[k] for k in keys], *keys).agg(*aggs))
    out = df
    for i, (key, suffix, ms, names) in enumerate(specs):
        cols = [F.col(f"__{n}_{m}").alias(f"{n}_{m.replace('totals_', '')}_per_{suffix}") for m in ms for n in names]
        stats = combined.filter((F.col(f"__g{i}") == 0) & F.col(key).isNotNull()).select(key, *cols)
        out = out.join(stats, key, "left")
    return out


def visitor_totals(df: DataFrame, visitor: str | list[str] = VISITOR_ID) -> DataFrame:
    """Per visitor, or per visitor and more columns: sums and non-null counts of log page views and hits, and rows."""
    return df.groupBy(visitor).agg(
        F.sum(PAGEVIEWS).alias("user_pageviews_sum"),
        F.sum(HITS).alias("user_hits_sum"),
        F.count(PAGEVIEWS).cast("bigint").alias("user_pageviews_count"),
        F.count(HITS).cast("bigint").alias("user_hits_count"),
        F.count(F.lit(1)).alias("__rows"),
    )


def add_visitor_stats(df: DataFrame, visitor: str = VISITOR_ID, with_global_ratio: bool = True,
                      source: DataFrame | None = None) -> DataFrame:
    """Visitor sums and counts on every session, and their ratio to the row mean.

    The mean of a visitor sum over session rows is sum(rows x sum) / rows,
    taken from the per-visitor table; that single row is broadcast.
    """
    totals = visitor_totals(df if source is None else source, visitor)
    if not with_global_ratio:
        return df.join(totals.drop("__rows"), visitor, "left")
    totals = _stored(totals)
    means = totals.agg(
        ratio(F.sum(F.col("__rows") * F.col("user_pageviews_sum")), F.sum("__rows")).alias("__pv_mean"),
        ratio(F.sum(F.col("__rows") * F.col("user_hits_sum")), F.sum("__rows")).alias("__hits_mean"),
    )
    joined = df.join(totals.drop("__rows"), visitor, "left").crossJoin(F.broadcast(means))  # one row
    return joined.select(
        *[c for c in joined.columns if c not in ("__pv_mean", "__hits_mean")],
        ratio(F.col("user_pageviews_sum"), F.col("__pv_mean")).alias("user_pageviews_sum_to_mean"),
        ratio(F.col("user_hits_sum"), F.col("__hits_mean")).alias("user_hits_sum_to_mean"),
    )


def add_region_ratios(df: DataFrame) -> DataFrame:
    """Visitor sums over the regional means (null for a null region or zero mean)."""
    return df.withColumns({
        "user_pageviews_to_region": ratio(F.col("user_pageviews_sum"), F.col("mean_pageviews_per_region")),
        "user_hits_to_region": ratio(F.col("user_hits_sum"), F.col("mean_hits_per_region")),
    })


ADDED_FEATURES = (
    "year", "month", "day", "weekday", "weekofyear",
    "month_unique_user_count", "day_unique_user_count", "weekday_unique_user_count",
    "weekofyear_unique_user_count",
    "browser_category", "browser_operatingSystem",
    "sum_pageviews_per_network_domain", "count_pageviews_per_network_domain",
    "mean_pageviews_per_network_domain", "sum_hits_per_network_domain",
    "count_hits_per_network_domain", "mean_hits_per_network_domain",
    "mean_hits_per_day", "sum_hits_per_day",
    "sum_pageviews_per_region", "count_pageviews_per_region", "mean_pageviews_per_region",
    "sum_hits_per_region", "count_hits_per_region", "mean_hits_per_region",
    "sum_hits_per_country", "count_hits_per_country", "mean_hits_per_country",
    "user_pageviews_sum", "user_hits_sum", "user_pageviews_count", "user_hits_count",
    "user_pageviews_sum_to_mean", "user_hits_sum_to_mean",
    "user_pageviews_to_region", "user_hits_to_region",
)


def session_features(clean: DataFrame, visitor: str = VISITOR_ID) -> DataFrame:
    """The full per-session feature table of a cleaned export.

    Every cleaned column in order (``date`` becomes the UTC start timestamp;
    visitNumber, hits and page views become ln(1 + x)) followed by the 36
    added features. Statistics see every row of the table, later sessions
    included; row count is preserved.
    """
    cleaned_cols = clean.columns
    base = with_crosses(with_calendar_parts(with_timestamp(log_counters(clean))))
    # Every statistic is aggregated from the base table itself, never from
    # the frame with earlier statistics joined on, so no join is re-run.
    out = add_unique_visitor_counts(base, visitor=visitor, source=base)
    out = add_keyed_stats(out, source=base)
    out = add_visitor_stats(out, visitor, source=base)
    out = add_region_ratios(out)
    return out.select(*cleaned_cols, *ADDED_FEATURES)


def visitor_day_sequence(raw: DataFrame, visitor: str = VISITOR_ID, day: str = "date") -> DataFrame:
    """1-based session number within (visitor, day), the day's total, and their ratio.

    Positions come from a distributed row index over (visitor, day, start,
    session id): a session's number is its global position minus its
    group's first position. Group starts and sizes are a partial aggregate
    per (visitor, day), so even a visitor with a huge number of sessions on
    one day is never gathered into a single task.
    """
    order = [visitor, day, "visitStartTime", "visitId"]
    indexed = with_row_index(raw.select(*ID_COLUMNS, day), order, name="__pos")
    groups = indexed.groupBy(visitor, day).agg(
        F.min("__pos").alias("__start"), F.count(F.lit(1)).cast("bigint").alias("user_sum_per_day"))
    return (indexed.join(groups, [visitor, day])
            .withColumn("user_cumcnt_per_day", (F.col("__pos") - F.col("__start") + 1).cast("bigint"))
            .withColumn("user_cumcnt_sum_ratio_per_day",
                        F.col("user_cumcnt_per_day") / F.col("user_sum_per_day"))
            .select(*ID_COLUMNS, day, "user_cumcnt_per_day", "user_sum_per_day",
                    "user_cumcnt_sum_ratio_per_day"))

"""Table profiles: missing cells, types, constant columns, revenue shares, dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.schema import REVENUE, VISITOR_ID


def missing_values(df: DataFrame) -> DataFrame:
    """Null cells per column and their share of rows, for columns with any null.

    One aggregate over every column in a single scan. Percent is rounded to
    one decimal half to even; rows come in descending percent, ties by name.
    """
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    long = stats.select(
        "__rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
            for i, c in enumerate(cols)
        ])).alias("s"),
    ).select("__rows", "s.column_name", "s.missing_count")
    return (
        long.filter(F.col("missing_count") > 0)
        .select(
            "column_name",
            F.col("missing_count").cast("bigint").alias("missing_count"),
            F.bround(F.col("missing_count") * 100.0 / F.col("__rows"), 1).alias("missing_percent"),
        )
        .orderBy(F.col("missing_percent").desc(), F.col("column_name"))
    )


def dtype_profile(df: DataFrame) -> DataFrame:
    """Columns and filled (non-null) cells per Spark SQL type name, in one scan."""
    types = dict(df.dtypes)
    cols = df.columns
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(types[c]).alias("dtype"), F.col(f"n{i}").alias("filled"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.dtype", "s.filled")
    return long.groupBy("dtype").agg(
        F.count(F.lit(1)).cast("bigint").alias("columns"),
        F.sum("filled").cast("bigint").alias("filled_cells"),
    )


def constant_flags(df: DataFrame) -> DataFrame:
    """Whether each column holds exactly one value, null counting as a value.

    All-null is constant; a value plus nulls is not; an empty table has no
    constant column. One aggregate: row count, and per column the non-null
    count with its minimum and maximum (exact byte comparison for text).
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.min(F.col(c)).alias(f"lo{i}"),
                 F.max(F.col(c)).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = F.col("__rows")
    flags = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        same = (n == rows) & (F.col(f"lo{i}") == F.col(f"hi{i}"))
        flags.append(F.struct(
            F.lit(c).alias("column_name"),
            ((rows > 0) & ((n == 0) | same)).alias("is_constant"),
        ))
    return stats.select(F.explode(F.array(*flags)).alias("s")).select("s.column_name", "s.is_constant")


def constant_columns(df: DataFrame) -> list[str]:
    """Names of the constant columns, in table order (a one-row aggregate)."""
    flags = {r["column_name"]: r["is_constant"] for r in constant_flags(df).collect()}
    return [c for c in df.columns if flags.get(c)]


def conversion_rates(flat: DataFrame, revenue: str = REVENUE, visitor: str = VISITOR_ID) -> DataFrame:
    """Sessions and visitors that bring revenue, as counts and shares.

    Runs on the uncleaned table: a session brings revenue when the cell is
    non-null (zero included); a visitor when its revenue sum is above 0.
    Sessions are first combined per visitor, so a busy visitor is reduced
    map-side before the shuffle.
    """
    rev = F.col(revenue).cast("double")
    per_visitor = flat.groupBy(visitor).agg(
        F.count(F.lit(1)).alias("n"), F.count(rev).alias("rn"), F.sum(rev).alias("s"))
    return per_visitor.agg(
        F.sum("n").cast("bigint").alias("sessions"),
        F.sum("rn").cast("bigint").alias("revenue_sessions"),
        F.count(F.lit(1)).cast("bigint").alias("visitors"),
        F.count_if(F.col("s") > 0).cast("bigint").alias("revenue_visitors"),
    ).select(
        "sessions", "revenue_sessions",
        F.try_divide(F.col("revenue_sessions"), F.col("sessions")).cast("double").alias("session_share"),
        "visitors", "revenue_visitors",
        F.try_divide(F.col("revenue_visitors"), F.col("visitors")).cast("double").alias("visitor_share"),
    )


def visitor_counts(tables: Mapping[str, DataFrame], visitor: str = VISITOR_ID) -> DataFrame:
    """Rows and distinct visitor ids per named table.

    Counted per (table, visitor) first, so repeated ids combine map-side.
    """
    parts = [t.select(F.lit(name).alias("dataset"), F.col(visitor)) for name, t in tables.items()]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    per_visitor = tagged.groupBy("dataset", visitor).agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("dataset").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("visitors"),
    )


# Dimensions profiled in the exploration, with the number of top values shown
# per dimension (None shows all values).
PROFILED_DIMENSIONS = {
    "device_browser": 10,
    "device_deviceCategory": 10,
    "device_operatingSystem": 10,
    "geoNetwork_continent": 10,
    "geoNetwork_subContinent": None,
    "geoNetwork_networkDomain": 10,
    "trafficSource_source": 10,
    "trafficSource_medium": None,
    "totals_pageviews": 60,
    "totals_hits": 60,
}


def dimension_profile(flat: DataFrame, dimensions: Sequence[str] = tuple(PROFILED_DIMENSIONS),
                      revenue: str = REVENUE) -> DataFrame:
    """Sessions, sessions with revenue and mean revenue per dimension value.

    Values are the cell text as it is (sentinels kept, counters as text);
    null values are left out. One scan: the dimensions are unpivoted and
    aggregated together, with partial aggregation before the shuffle.
    """
    dims = [d for d in dimensions if d in flat.columns]
    rev = F.col(revenue).cast("double") if revenue in flat.columns else F.lit(None).cast("double")
    long = flat.select(
        rev.alias("__rev"),
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
            for d in dims
        ])).alias("s"),
    ).select("s.dimension", "s.value", "__rev").filter(F.col("value").isNotNull())
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count("__rev").cast("bigint").alias("revenue_sessions"),
        F.avg("__rev").alias("mean_revenue"),
    )


def top_k_per_group(df: DataFrame, group: str, order: Sequence, limits: Mapping[str, int | None],
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``limits[group]`` rows of each group by ``order``.

    Groups sharing a limit are ranked together with a literal
    ``row_number() <= k``, which lets Spark insert a per-partition group
    limit before the shuffle, so no task receives more than k rows per group
    and partition however many values a group has. Groups without a limit
    (small, known domains) keep every row.
    """
    w = Window.partitionBy(group).orderBy(*order)
    by_limit: dict[int | None, list[str]] = {}
    for g, k in limits.items():
        by_limit.setdefault(k, []).append(g)
    parts = []
    for k, groups in by_limit.items():
        ranked = df.filter(F.col(group).isin(groups)).withColumn(rank_name, F.row_number().over(w))
        parts.append(ranked if k is None else ranked.filter(F.col(rank_name) <= F.lit(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_top_k(profile: DataFrame, limits: Mapping[str, int | None] = PROFILED_DIMENSIONS) -> DataFrame:
    """The most visited values of each dimension (ties by value), with their measures."""
    top = top_k_per_group(
        profile, "dimension", [F.col("sessions").desc(), F.col("value").asc()], limits)
    return top.select("dimension", F.col("rank").cast("int"), "value", "sessions",
                      "revenue_sessions", "mean_revenue")


def compact_day(col: str = "date"):
    return F.to_date(F.col(col).cast("string"), "yyyyMMdd")


def daily_profile(labelled: DataFrame, unlabelled: DataFrame | None = None,
                  revenue: str = REVENUE, labelled_name: str = "train",
                  unlabelled_name: str = "test") -> DataFrame:
    """Sessions per calendar day, with revenue sessions for the labelled table.

    Days with no session are absent. The unlabelled table gets sessions only
    (its revenue count is null).
    """
    train = labelled.groupBy(compact_day().alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count(F.col(revenue)).cast("bigint").alias("revenue_sessions"),
    ).select(F.lit(labelled_name).alias("dataset"), "day", "sessions", "revenue_sessions")
    if unlabelled is None:
        return train
    test = unlabelled.groupBy(compact_day().alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
    ).select(F.lit(unlabelled_name).alias("dataset"), "day", "sessions",
             F.lit(None).cast("bigint").alias("revenue_sessions"))
    return train.unionByName(test)


def visitor_overlap(left: DataFrame, others: Mapping[str, DataFrame], left_name: str = "train",
                    visitor: str = VISITOR_ID) -> DataFrame:
    """Distinct visitor ids of ``left`` also present in each other table.

    Each side is reduced to distinct ids before the join, so a visitor with
    many sessions costs one row.
    """
    left_ids = left.select(visitor).distinct()
    tagged = None
    for name, t in others.items():
        part = t.select(F.lit(name).alias("right_dataset"), F.col(visitor)).distinct()
        tagged = part if tagged is None else tagged.unionByName(part)
    common = tagged.join(left_ids, visitor, "inner").groupBy("right_dataset").agg(
        F.count(F.lit(1)).alias("common_visitors"))
    names = left.sparkSession.createDataFrame([(n,) for n in others], "right_dataset string")
    return names.join(F.broadcast(common), "right_dataset", "left").select(
        F.lit(left_name).alias("left_dataset"), "right_dataset",
        F.coalesce(F.col("common_visitors"), F.lit(0)).cast("bigint").alias("common_visitors"))


def schema_difference(first: DataFrame, second: DataFrame) -> DataFrame:
    """Columns of ``first`` missing from ``second``, with non-null cells in ``first``."""
    missing = [c for c in first.columns if c not in set(second.columns)]
    if not missing:
        return first.sparkSession.createDataFrame([], "column_name string, filled_rows bigint")
    counts = first.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(missing)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("filled_rows"))
        for i, c in enumerate(missing)
    ])).alias("s")).select("s.column_name", "s.filled_rows")

"""Approximate counts for tables too large for exact distinct counts.

Each uses a mergeable sketch: partial sketches are built per partition and
merged after the shuffle, so memory per group is the sketch size whatever
the number of rows or distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.profiling import PROFILED_DIMENSIONS
from visitlens.schema import VISITOR_ID

# HLL precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Theta sketch size: 2^16 retained hashes, exact below that many distinct ids.
THETA_LG_K = 16
# Frequent-items sketch: values tracked per dimension.
TOP_K_TRACKED = 8192


def approx_unique_visitors_by_part(df: DataFrame, parts=("month", "day", "weekday", "weekofyear"),
                                   visitor: str = VISITOR_ID) -> DataFrame:
    """Estimated distinct visitors per (calendar part, value), any year."""
    long = df.select(F.col(visitor), F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), F.col(p).cast("int").alias("value")) for p in parts
    ])).alias("s")).select("s.part", "s.value", visitor)
    return long.groupBy("part", "value").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(visitor), HLL_LG_K)).cast("double").alias("visitors"))


def approx_top_values(flat: DataFrame, limits: Mapping[str, int | None] = PROFILED_DIMENSIONS,
                      tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Estimated most frequent non-null values per dimension with session estimates.

    One frequent-items sketch per dimension over an unpivoted scan; the
    sketch keeps ``tracked`` values, so its count error is a small share of
    the dimension's rows. Dimensions without a limit list every value, so those are counted exactly.
    """
    dims = [d for d in limits if d in flat.columns]
    limited = [d for d in dims if limits[d] is not None]
    widest = max((limits[d] for d in limited), default=10)
    long = flat.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims
    ])).alias("s")).select("s.dimension", "s.value").filter(F.col("value").isNotNull())
    counted = (long.filter(~F.col("dimension").isin(limited)).groupBy("dimension", "value")
               .agg(F.count(F.lit(1)).alias("sessions")))
    by_count = Window.partitionBy("dimension").orderBy(F.desc("sessions"), "value")
    counted = counted.select("dimension", "value", "sessions", F.row_number().over(by_count).alias("rank"))
    sketches = long.filter(F.col("dimension").isin(limited)).groupBy("dimension").agg(
        F.expr(f"approx_top_k(value, {widest}, {tracked})").alias("top"))
    limit = F.coalesce(*[F.when(F.col("dimension") == d, F.lit(limits[d])) for d in limited], F.lit(0))
    estimated = sketches.select("dimension", F.posexplode("top").alias("pos", "item")).select(
        "dimension", F.col("item.item").alias("value"), F.col("item.count").cast("bigint").alias("sessions"),
        (F.col("pos") + 1).cast("int").alias("rank")).filter(F.col("rank") <= limit)
    return estimated.unionByName(counted)


def approx_overlap(left: DataFrame, others: Mapping[str, DataFrame], left_name: str = "train",
                   visitor: str = VISITOR_ID) -> DataFrame:
    """Estimated distinct visitors shared by ``left`` and each other table (theta sketches)."""
    left_sketch = left.agg(F.theta_sketch_agg(F.col(visitor), THETA_LG_K).alias("__l"))
    parts = None
    for name, t in others.items():
        part = t.agg(F.theta_sketch_agg(F.col(visitor), THETA_LG_K).alias("__r")).select(
            F.lit(name).alias("right_dataset"), "__r")
        parts = part if parts is None else parts.unionByName(part)
    return parts.crossJoin(left_sketch).select(  # one sketch per side: single rows
        F.lit(left_name).alias("left_dataset"), "right_dataset",
        F.theta_sketch_estimate(F.theta_intersection("__l", "__r")).cast("double").alias("common_visitors"))

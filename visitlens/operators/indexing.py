"""Distributed row positions in a total order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import shared_root

_PID = "__range_part"


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order``.

    The table is range-partitioned on the order, frozen with a reliable
    checkpoint (range bounds are sampled, so the split must not change
    between the passes below), counted per partition, and each row gets its
    partition's offset plus its local rank. Only one row per partition
    reaches the offset step, so no task ever holds more than one range.
    Rows equal in every order column may take either of their positions.
    """
    spark = df.sparkSession
    shared_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(_PID).orderBy(*order_cols)))
    # offsets has one row per range partition: a bounded broadcast.
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("__offset") + F.col("__local") - 1).cast("bigint"))
            .drop(_PID, "__offset", "__local"))

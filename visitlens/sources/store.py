"""Store tables between stages and read them back with rows and types intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write as Parquet, replacing whatever the location held (reruns never append).

    Parquet keeps column order, names and types (booleans, bigints, text ids
    with leading zeros, nulls); each task writes its own files, so the write
    scales with the cluster and a lost task is simply retried.
    """
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the stored copy.

    Cuts the lineage: later stages read the compact columnar copy (with
    column pruning and filter pushdown) instead of recomputing the chain.
    """
    write_table(df, path)
    return read_table(df.sparkSession, path)

"""Properties that hold whatever the data: positions, partitioning, early stopping."""

from pyspark.sql import functions as F
from visitlens.operators.indexing import with_row_index
from visitlens.operators.profiling import dimension_profile


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = with_row_index(df, ["k"], num_partitions=5).collect()
    assert sorted(r.position for r in rows) == list(range(5000))
    assert all(r.position == r.k for r in rows)


def test_profile_does_not_depend_on_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 13).cast("string").alias("device_browser"),
                                  F.when(F.col("id") % 5 == 0, F.lit("10")).alias("totals_transactionRevenue"))
    a = sorted(dimension_profile(df.repartition(1), ["device_browser"]).collect())
    b = sorted(dimension_profile(df.repartition(9), ["device_browser"]).collect())
    assert a == b


def test_row_index_of_empty_table(spark):
    empty = spark.range(0).select(F.col("id").alias("k"))
    assert with_row_index(empty, ["k"]).count() == 0


def test_day_positions_do_not_depend_on_partitioning(spark, sf001):
    from visitlens.operators.group_features import visitor_day_sequence
    from visitlens.sources.exports import read_export

    raw = read_export(spark, sf001, "visit_log")
    a = sorted(tuple(r) for r in visitor_day_sequence(raw.repartition(1)).collect())
    b = sorted(tuple(r) for r in visitor_day_sequence(raw.repartition(11)).collect())
    assert a == b

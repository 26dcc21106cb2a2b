"""Connected components of an edge table, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component as ``root``, for edges ``a``, ``b`` of any direction.

    Every node links its larger neighbours to its smallest one, then all its neighbours and
    itself to that one, in turns, until nothing changes; the number of turns grows with the
    logarithm of the component's size. Each turn is written to the shared folder.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
                   "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        links = stored(small.select("node", F.col("low").alias("root"))
                       .unionByName(small.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root")))
                       .distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return links
        state = now

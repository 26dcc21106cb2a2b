"""Exact deduplication of a growing folder of documents with a stateful stream.

The stream keeps one entry per distinct text in disk-backed state that never expires: the
digest of the text without white space, how many rows had it, and which of them stays with
the file that holds it. New files only touch the entries of their own texts. Where rows
share a digest, their full texts are compared before one of them is called a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: State lies on disk; many small stores don't reserve space ahead, which takes megabytes each.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def normalised(text: str | Column) -> Column:
    """The text without spaces, tabs and line breaks; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _contents(docs: DataFrame, key: str, text: str, digest: Callable[[Column], Column], *more: Column) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
                       normalised(F.col(text)).alias("content"), *more).withColumn("digest", digest(F.col("content")))


def _stays() -> Column:
    """Of equal texts, the row with the most characters stays; of those, the one with the smallest key."""
    return F.min(F.struct((-F.col("n_chars")).alias("rank"), "key"))


def update_groups(spark: SparkSession, folder: str, groups: str, progress: str, key: str = "doc_id", text: str = "text",
                  digest: Callable[[Column], Column] = sha256) -> None:
    """Take in the Parquet files of ``folder`` that are new since the last call.

    Writes the changed entries of each batch under ``groups``; ``progress`` holds the
    stream's state. A batch that is repeated after a failure replaces its own entries.
    """
    rows = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    entries = (_contents(rows, key, text, digest, F.col("_metadata.file_path").alias("file")).groupBy("digest")
               .agg(F.count(F.lit(1)).alias("group_size"),
                    F.min(F.struct((-F.col("n_chars")).alias("rank"), "key", "file")).alias("stays")))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{groups}/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (entries.writeStream.outputMode("update").option("checkpointLocation", progress)
         .trigger(availableNow=True).foreachBatch(keep).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def current_groups(spark: SparkSession, groups: str) -> DataFrame:
    """The latest entry of every digest: ``group_size``, the key that stays, and the file that holds it."""
    rows = spark.read.parquet(groups)
    latest = rows.groupBy("digest").agg(F.max(F.struct("batch", "group_size", "stays")).alias("last"))
    return latest.select("digest", "last.group_size", F.col("last.stays.key").alias("keep_key"),
                         F.col("last.stays.file").alias("file"))


def resolve(docs: DataFrame, groups: DataFrame, key: str = "doc_id", text: str = "text",
            digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each document's group: ``keep_id``, ``group_size``, ``kept`` and the text's digest.

    Full texts are compared first: equal ones meet on their way to the shuffle, so a text
    with very many copies crosses it once per task. Different texts with one digest are
    then grouped by their content instead. Null and blank texts are equal to each other.
    Of rows that repeat a kept key, every one counts as kept.
    """
    rows = _contents(docs, key, text, digest)
    texts = rows.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"))
    clashes = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    found = rows.drop("content", "n_chars").join(groups.select("digest", "keep_key", "group_size"), "digest")
    if not clashes.isEmpty():
        mixed = rows.join(clashes, "digest", "left_semi")
        apart = mixed.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("group_size"), _stays().alias("stays"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            mixed.join(apart, ["digest", "content"]).select("digest", "key", F.col("stays.key").alias("keep_key"), "group_size"))
    return found.select(F.col("key").alias(key), F.col("keep_key").alias("keep_id"), "group_size",
                        F.col("key").eqNullSafe(F.col("keep_key")).alias("kept"), F.col("digest").alias("text_sha256"))

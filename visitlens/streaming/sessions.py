"""Streaming ingest and running profiles of session exports.

Sources are folders that receive export files (Parquet with the raw
layout). Each job keeps its progress and state in a checkpoint folder, so a
stop and restart at any point neither loses nor repeats rows: the file
source records which files each micro-batch consumed, the state store holds
the running aggregates, and every sink write is tied to its batch id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.operators.cleaning import clean_sessions
from visitlens.plans.stages import exists
from visitlens.schema import RAW_SCHEMA, REVENUE, VISITOR_ID
from visitlens.session import configure
from visitlens.sources.json_flatten import documented_records


def session_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                   schema=RAW_SCHEMA) -> DataFrame:
    """Rows of export files arriving in ``source_dir``, with the declared schema."""
    configure(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_sessions(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None, available_now: bool = True,
                    interval: str = "1 minute") -> StreamingQuery:
    """Clean arriving sessions into an append-only Parquet table.

    The JSON key set is fixed up front to the documented keys, so every
    batch yields the same columns; a malformed JSON cell fails the batch.
    The file sink commits each batch once, so restarts never duplicate rows.
    """
    rows = session_stream(spark, source_dir, files_per_batch)
    cleaned = clean_sessions(rows, records=documented_records())
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", target_dir))
    return _run(writer, available_now, interval)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_profile_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Running sessions and revenue sessions per compact day.

    No watermark: a day's count stays open, so rows arriving any number of
    days late still count. The state has one row per day, so each batch
    rewrites the whole (small) result table, which makes a replayed batch
    idempotent.
    """
    rows = session_stream(spark, source_dir, files_per_batch)
    revenue = F.get_json_object("totals", "$.transactionRevenue")
    counts = rows.groupBy(F.to_date(F.col("date").cast("string"), "yyyyMMdd").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count(revenue).cast("bigint").alias("revenue_sessions"),
    )
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_overwrite_each_batch(target_dir)))
    return _run(writer, available_now, interval)


def _current_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each bucket's current rows, by the table's log of switches."""
    if not exists(spark, f"{path}/switches"):
        return {}
    latest = spark.read.parquet(f"{path}/switches").groupBy("bucket").agg(F.max(F.struct("batch", "folder")).alias("last"))
    return {r["bucket"]: r["last"]["folder"] for r in latest.collect()}  # at most one row per bucket


def _switch(spark: SparkSession, path: str, batch_id: int, folders: dict[int, str]) -> None:
    """Make these folders current. All of a batch's rows are one file, so they appear together or not at all."""
    rows = spark.createDataFrame([(batch_id, b, f) for b, f in folders.items()], "batch long, bucket int, folder string")
    rows.coalesce(1).write.mode("append").parquet(f"{path}/switches")


def _delete(spark: SparkSession, folder: str) -> None:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(conf).delete(place, True)


def _upsert_each_batch(path: str, buckets: int):
    """Replace the rows of changed visitors in a table cut into buckets by a hash of the visitor.

    A bucket with a change is written anew beside its current folder, and a last small write
    switches all of them over. A batch that stops before that leaves the table as it was. The rows
    hold totals, not differences, so replaying a batch leaves the same table. Folders made by this
    stream are deleted one switch after they were replaced, when no reader needs them any more.
    """
    made: set[str] = set()
    replaced: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("bucket", F.pmod(F.hash(VISITOR_ID), F.lit(buckets))).persist()
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        current = _current_buckets(spark, path)
        merged, old = changed, [current[b] for b in touched if b in current]
        if old:
            before = spark.read.schema(batch.schema).parquet(*old).withColumn("bucket", F.pmod(F.hash(VISITOR_ID), F.lit(buckets)))
            merged = before.join(changed, before[VISITOR_ID].eqNullSafe(changed[VISITOR_ID]), "left_anti").unionByName(changed)
        root = f"{path}/rows/{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(root)
        folders = {b: f"{root}/bucket={b}" for b in touched}
        _switch(spark, path, batch_id, folders)
        changed.unpersist()
        for folder in replaced:
            _delete(spark, folder)
        replaced[:] = made.intersection(old)
        made.difference_update(replaced)
        made.update(folders.values())

    return write


def visitor_revenue_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, available_now: bool = True,
                           interval: str = "1 minute", buckets: int = 32) -> StreamingQuery:
    """Running revenue total per visitor and its log, upserted as sessions arrive.

    The state store keeps one running sum per visitor, partitioned across the cluster. Each
    batch emits only the visitors it changed; the result table has one row per visitor.
    Choose ``buckets`` so that one holds some hundred megabytes; a table keeps its number.
    """
    rows = session_stream(spark, source_dir, files_per_batch)
    cleaned = clean_sessions(rows, records=documented_records())
    totals = cleaned.groupBy(VISITOR_ID).agg(F.sum(REVENUE).alias("revenue_sum")).withColumn("log_revenue", F.log1p("revenue_sum"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_upsert_each_batch(target_dir, buckets)))
    return _run(writer, available_now, interval)


def current_visitor_revenue(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored running total of each visitor."""
    folders = list(_current_buckets(spark, target_dir).values())
    schema = f"{VISITOR_ID} string, revenue_sum double, log_revenue double"
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

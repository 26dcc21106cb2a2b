"""Streaming jobs survive a stop and restart without losing or repeating rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from visitlens.operators.cleaning import clean_sessions
from visitlens.sources.exports import read_export
from visitlens.sources.json_flatten import documented_records
from visitlens.streaming import sessions


def test_ingest_restart_keeps_every_row_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    raw = read_export(spark, sf001, "visit_log").withColumn("__part", F.xxhash64("visitId") % 2)
    raw.filter("__part = 0").drop("__part").write.parquet(os.path.join(source, "first"))
    sessions.ingest_sessions(spark, os.path.join(source, "*"), target, ckpt).awaitTermination()
    raw.filter("__part != 0").drop("__part").write.parquet(os.path.join(source, "second"))
    sessions.ingest_sessions(spark, os.path.join(source, "*"), target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    expected = clean_sessions(read_export(spark, sf001, "visit_log"), records=documented_records())
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_visitor_revenue_stream_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    read_export(spark, sf001, "visit_log").repartition(3).write.parquet(source)
    sessions.visitor_revenue_stream(spark, source, target, ckpt, files_per_batch=1).awaitTermination()
    stored = sessions.current_visitor_revenue(spark, target).collect()
    got = {r.fullVisitorId: r.revenue_sum for r in stored}
    assert len(stored) == len(got)
    raw = read_export(spark, sf001, "visit_log")
    rev = F.coalesce(F.get_json_object("totals", "$.transactionRevenue").cast("double"), F.lit(0.0))
    want = {r[0]: r[1] for r in raw.groupBy("fullVisitorId").agg(F.sum(rev)).collect()}
    assert got == want


def test_visitor_revenue_stream_restart_counts_each_row_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    raw = read_export(spark, sf001, "visit_log").withColumn("__part", F.xxhash64("visitId") % 2)
    raw.filter("__part = 0").drop("__part").write.parquet(os.path.join(source, "first"))
    sessions.visitor_revenue_stream(spark, os.path.join(source, "*"), target, ckpt).awaitTermination()
    raw.filter("__part != 0").drop("__part").write.parquet(os.path.join(source, "second"))
    sessions.visitor_revenue_stream(spark, os.path.join(source, "*"), target, ckpt).awaitTermination()
    got = {r.fullVisitorId: r.revenue_sum for r in sessions.current_visitor_revenue(spark, target).collect()}
    rev = F.coalesce(F.get_json_object("totals", "$.transactionRevenue").cast("double"), F.lit(0.0))
    want = {r[0]: r[1] for r in read_export(spark, sf001, "visit_log").groupBy("fullVisitorId").agg(F.sum(rev)).collect()}
    assert got == want


def test_daily_stream_restart_counts_each_row_once(spark, sf001):
    from visitlens.plans import cleaning_jobs

    work = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    raw = read_export(spark, sf001, "visit_log").withColumn("__part", F.xxhash64("visitId") % 2)
    raw.filter("__part = 0").drop("__part").write.parquet(os.path.join(source, "first"))
    sessions.daily_profile_stream(spark, os.path.join(source, "*"), target, ckpt).awaitTermination()
    raw.filter("__part != 0").drop("__part").write.parquet(os.path.join(source, "second"))
    sessions.daily_profile_stream(spark, os.path.join(source, "*"), target, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    batch = cleaning_jobs.daily_profile(spark, sf001).filter(F.col("dataset") == "train").drop("dataset")
    assert got == sorted(tuple(r) for r in batch.collect())


def test_an_upsert_stopped_half_way_loses_no_visitor(spark, tmp_path, monkeypatch):
    """Made-up totals; the second batch stops after its rows are written and before they become current."""
    path, schema = str(tmp_path / "t"), "fullVisitorId string, revenue_sum double, log_revenue double"

    def table():
        return {r.fullVisitorId: r.revenue_sum for r in sessions.current_visitor_revenue(spark, path).collect()}

    first = {f"v{i}": float(i) for i in range(40)} | {None: 7.0}
    changed = {"v1": 100.0, None: 8.0, "new": 5.0}
    batches = [spark.createDataFrame([(v, x, 0.0) for v, x in b.items()], schema) for b in (first, changed)]
    write = sessions._upsert_each_batch(path, 4)
    assert table() == {}
    write(batches[0], 0)
    with monkeypatch.context() as broken:
        broken.setattr(sessions, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write(batches[1], 1)
    assert table() == first
    restarted = sessions._upsert_each_batch(path, 4)
    for batch_id in (1, 1, 2, 3):  # a replay, and later batches that delete what they replaced
        restarted(batches[1], batch_id)
        assert table() == first | changed
    assert len(list((tmp_path / "t" / "rows").glob("*/bucket=*/*.parquet"))) < 20

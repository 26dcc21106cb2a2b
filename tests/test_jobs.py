"""Stored tables keep rows and types; reruns replace; streams end where batches do."""

import os
import tempfile

from pyspark.sql import functions as F

from visitlens.operators import profiling
from visitlens.plans import cleaning_jobs, feature_jobs
from visitlens.sources.exports import read_export
from visitlens.streaming import sessions


def test_prepare_tables_rerun_replaces(spark, sf001):
    out = tempfile.mkdtemp(prefix="prepare-test-")
    first = cleaning_jobs.prepare_tables(spark, sf001, out_dir=out).count()
    second = cleaning_jobs.prepare_tables(spark, sf001, out_dir=out).count()
    rows = read_export(spark, sf001, "visit_log").count() + read_export(spark, sf001, "visit_log_test").count()
    assert first == second == rows


def test_prepare_tables_drops_training_constants_only(spark, sf001):
    out = tempfile.mkdtemp(prefix="prepare-test-")
    both = cleaning_jobs.prepare_tables(spark, sf001, out_dir=out)
    constants = profiling.constant_columns(cleaning_jobs.clean(spark, sf001))
    assert constants and not set(constants) & set(both.columns)


def test_table_checkpoint_keeps_types_and_rows(spark, sf001):
    stored = cleaning_jobs.table_checkpoint(spark, sf001)
    cleaned = cleaning_jobs.clean(spark, sf001)
    assert stored.dtypes == cleaned.dtypes
    assert stored.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(stored).count() == 0


def test_daily_stream_matches_batch_profile(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, target, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    read_export(spark, sf001, "visit_log").repartition(3).write.parquet(source)
    sessions.daily_profile_stream(spark, source, target, ckpt, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    batch = cleaning_jobs.daily_profile(spark, sf001).filter(F.col("dataset") == "train").drop("dataset")
    assert got == sorted(tuple(r) for r in batch.collect())


def test_constant_training_columns_leave_the_later_export(spark, sf001):
    kept, later = cleaning_jobs.drop_constant_columns(spark, sf001), cleaning_jobs.clean(spark, sf001, "visit_log_test")
    gone = set(later.columns) - set(kept.columns)
    assert {"socialEngagementType", "totals_visits", "geoNetwork_cityId", "device_screenResolution"} <= gone
    assert not gone & {"fullVisitorId", "totals_hits", "device_isMobile"}
    assert kept.exceptAll(later.select(kept.columns)).isEmpty() and kept.count() == later.count()


def test_selected_features_follow_the_feature_table(spark, sf001):
    rows = [r.feature for r in feature_jobs.select_features(spark, sf001).orderBy("position").collect()]
    left_out = {"visitNumber", "date", "fullVisitorId", "sessionId", "visitId", "visitStartTime", "totals_transactionRevenue",
                "trafficSource_referralPath", "trafficSource_campaignCode"}
    assert rows == [c for c in feature_jobs.full_features(spark, sf001).columns if c not in left_out]
    assert rows[0] == "channelGrouping" and rows[-1] == "user_hits_to_region"

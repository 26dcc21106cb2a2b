"""Jobs follow their input files, and keep the results of different inputs apart."""

import os

import pytest
from pyspark.sql import functions as F

from visitlens.operators import approx
from visitlens.plans import cleaning_jobs, feature_jobs


@pytest.fixture
def exports(spark, sf001, tmp_path):
    def write(name, rows):
        for table in ("visit_log", "visit_log_test"):
            source = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).coalesce(1)
            source.orderBy("visitStartTime").limit(rows).write.mode("overwrite").parquet(str(tmp_path / name / f"{table}.parquet"))
        return str(tmp_path / name)

    return write


def test_a_replaced_export_gives_its_new_rows(spark, exports, tmp_path):
    folder = exports("a", 60)
    assert cleaning_jobs.prepare_tables(spark, folder).count() == 120
    files = {t: next((tmp_path / "a" / t).glob("part-*")) for t in ("visit_log.parquet", "visit_log_test.parquet")}
    other = exports("b", 90)
    for table, file in files.items():  # same file name, other content
        file.write_bytes(next((tmp_path / "b" / table).glob("part-*")).read_bytes())
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    assert cleaning_jobs.prepare_tables(spark, folder).count() == 180
    assert feature_jobs.session_features(spark, folder).count() == 90
    assert other != folder


def test_results_of_two_exports_live_side_by_side(spark, exports):
    small, large = exports("small", 50), exports("large", 80)
    first, prepared = feature_jobs.geo_repair(spark, small), cleaning_jobs.prepare_tables(spark, small)
    assert feature_jobs.geo_repair(spark, large).count() == 80
    assert cleaning_jobs.prepare_tables(spark, large).count() == 160
    assert first.count() == 50 and prepared.count() == 100


def test_csv_exports_give_the_rows_of_parquet_exports(spark, exports, tmp_path):
    folder = exports("tables", 70)
    for table in ("visit_log", "visit_log_test"):
        (spark.read.parquet(f"{folder}/{table}.parquet").write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / "csv" / f"{table}.csv")))
    want, got = (cleaning_jobs.prepare_tables(spark, f) for f in (folder, str(tmp_path / "csv")))
    assert got.schema == want.schema and got.count() == 140
    assert got.exceptAll(want).isEmpty()


def test_dimensions_without_a_limit_list_every_value(spark):
    df = spark.range(15_000).select((F.col("id") % 5_000).cast("string").alias("trafficSource_medium"))
    rows = approx.approx_top_values(df, {"trafficSource_medium": None}).collect()
    assert len(rows) == 5_000 and {r.sessions for r in rows} == {3}

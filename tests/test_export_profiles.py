"""Profiles merged from partial ones against profiles of all files so far."""

from pyspark.sql import functions as F

from visitlens.operators.cleaning import null_sentinels
from visitlens.plans import export_profiles
from visitlens.sources.exports import read_export
from visitlens.sources.json_flatten import flatten_sessions


def test_merged_profiles_equal_full_ones_and_files_are_read_once(spark, sf001, tmp_path):
    landing, store = str(tmp_path / "in"), str(tmp_path / "profiles")
    parts = read_export(spark, sf001, "visit_log").withColumn("part", F.expr("date div 10000"))

    def arrive(condition):
        parts.where(condition).repartition("part").write.mode("append").partitionBy("part").parquet(landing)
        return export_profiles.update_profiles(spark, landing + "/*", store)

    assert [("part=2016" in f) for f in arrive("part = 2016")] == [True]
    assert len(arrive("part > 2016")) == 2
    assert export_profiles.update_profiles(spark, landing + "/*", store) == []
    found = export_profiles.profiles_over_time(spark.read.parquet(store)).collect()
    for year in (2016, 2017, 2018):
        table = null_sentinels(flatten_sessions(parts.where(f"part <= {year}").drop("part"))).toPandas()
        want = {c: (len(table), int(table[c].isna().sum()), table[c].nunique(dropna=False) == 1) for c in table.columns}
        got = {r.column_name: (r.rows, r.missing_count, r.is_constant) for r in found if f"part={year}" in r[export_profiles.FILE]}
        assert got == want
    assert all(r.missing_percent == round(r.missing_percent, 1) for r in found)

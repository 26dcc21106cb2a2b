"""Hand-worked cases for nulls, ties, zero divisors and boundaries."""

import math

import pytest
from pyspark.sql import functions as F
from visitlens.operators import cleaning, encoding, group_features as gf, profiling, visitors
from visitlens.sources.json_flatten import array_items, documented_records, flatten_sessions


def test_visitor_id_keeps_leading_zeros_and_absent_keys_are_null(spark):
    raw = spark.createDataFrame([("007", '{"hits": "4"}')], "fullVisitorId string, totals string")
    flat = flatten_sessions(raw, parents=["totals"])
    assert flat.columns == ["fullVisitorId", "totals_hits"]
    assert flat.first().asDict() == {"fullVisitorId": "007", "totals_hits": "4"}
    declared = flatten_sessions(raw, records={"totals": documented_records(["totals"])["totals"]},
                                parents=["totals"]).first()
    assert declared["totals_hits"] == "4" and declared["totals_pageviews"] is None


def test_malformed_json_fails(spark):
    raw = spark.createDataFrame([("1", '{"hits": "4"'), ("2", '{"hits": "1"}')], "fullVisitorId string, totals string")
    with pytest.raises(Exception):
        flatten_sessions(raw, parents=["totals"]).collect()


def test_records_of_any_depth_become_columns(spark):
    raw = spark.createDataFrame([("1", '{"a": {"b": {"c": "x", "d": {"e": true}}, "f": 2}}'), ("2", '{"a": {"b": {"g": [1, 2]}}}'),
                                 ("3", None)], "fullVisitorId string, device string")
    rows = {r["fullVisitorId"]: r.asDict() for r in flatten_sessions(raw, parents=["device"]).collect()}
    assert rows["1"] == {"fullVisitorId": "1", "device_a_b_c": "x", "device_a_b_d_e": True, "device_a_b_g": None, "device_a_f": "2"}
    assert rows["2"]["device_a_b_g"] == "[1,2]" and rows["2"]["device_a_b_c"] is None
    assert set(rows["3"].values()) == {"3", None}


def test_arrays_of_objects_become_child_tables(spark):
    raw = spark.createDataFrame([("1", '{"cart": {"items": [{"sku": "p", "price": {"usd": 3}}, null, {"sku": "q"}]}}'),
                                 ("2", '{"cart": {"items": []}}'), ("3", '{}'), ("4", None)], "fullVisitorId string, totals string")
    items = array_items(raw, "totals", ["cart", "items"], ["fullVisitorId"])
    assert items.columns == ["fullVisitorId", "item_no", "totals_cart_items_price_usd", "totals_cart_items_sku"]
    assert sorted(map(tuple, items.collect())) == [("1", 0, "3", "p"), ("1", 1, None, None), ("1", 2, None, "q")]
    with pytest.raises(ValueError, match="clash"):
        array_items(raw.withColumn("totals_cart_items_sku", F.lit(1)), "totals", ["cart", "items"], ["totals_cart_items_sku"])


def test_flattened_name_clash_is_rejected(spark):
    raw = spark.createDataFrame([("1", '{"hits": "4"}', "x")], "fullVisitorId string, totals string, totals_hits string")
    with pytest.raises(ValueError):
        flatten_sessions(raw, parents=["totals"])


def test_non_numeric_counter_fails(spark):
    df = spark.createDataFrame([("abc",)], "totals_hits string")
    with pytest.raises(Exception):
        cleaning.cast_columns(df).collect()


def test_sentinels_match_whole_cell_case_sensitive(spark):
    df = spark.createDataFrame([("(not set)",), ("(Not Set)",), ("unknown.unknown",), (" (not set)",)], "c string")
    out = [r.c for r in cleaning.null_sentinels(df).collect()]
    assert out == [None, "(Not Set)", "unknown.unknown", " (not set)"]


def test_flag_defaults(spark):
    df = spark.createDataFrame([(None, None)], "trafficSource_adwordsClickInfo_isVideoAd boolean, trafficSource_isTrueDirect boolean")
    r = cleaning.fill_defaults(df).first()
    assert r[0] is True and r[1] is False


def test_missing_values_rounds_half_even(spark):
    df = spark.createDataFrame([(None,)] + [(1,)] * 15, "c int")
    r = profiling.missing_values(df).first()
    assert (r.column_name, r.missing_count, r.missing_percent) == ("c", 1, 6.2)


def test_constant_columns_count_null_as_value(spark):
    df = spark.createDataFrame([("a", None, "a"), ("a", None, None)], "x string, y string, z string")
    assert profiling.constant_columns(df) == ["x", "y"]
    assert profiling.constant_columns(df.limit(0)) == []


def test_visitor_revenue_without_purchases_is_zero(spark):
    df = spark.createDataFrame([("u", None), ("u", None)], "fullVisitorId string, totals_transactionRevenue double")
    r = visitors.visitor_revenue(df).first()
    assert (r.revenue_sum, r.log_revenue) == (0.0, 0.0)


def test_visitor_aggregates_example(spark):
    df = spark.createDataFrame([("u", h) for h in (1, 2, 3, 10)], "fullVisitorId string, totals_hits bigint")
    r = visitors.visitor_aggregates(df, revenue=None).first()
    assert (r.totals_hits_sum, r.totals_hits_min, r.totals_hits_max, r.totals_hits_mean,
            r.totals_hits_median) == (16, 1, 10, 4.0, 2.5)


def test_dimension_profile_counts_zero_revenue(spark):
    df = spark.createDataFrame([("a", None), ("a", "0"), ("a", "10")], "device_browser string, totals_transactionRevenue string")
    r = profiling.dimension_profile(df, ["device_browser"]).first()
    assert (r.sessions, r.revenue_sessions, r.mean_revenue) == (3, 2, 5.0)


def test_calendar_parts_example(spark):
    df = spark.createDataFrame([(1483228800,)], "visitStartTime bigint")
    r = gf.with_calendar_parts(gf.with_timestamp(df.withColumn("date", F.lit(0)))).first()
    assert (r.year, r.month, r.day, r.weekday, r.weekofyear) == (2017, 1, 1, 6, 52)


def test_cross_with_null_side_is_null(spark):
    df = spark.createDataFrame([("Chrome", None, "Linux")], "device_browser string, device_deviceCategory string, device_operatingSystem string")
    r = gf.with_crosses(df).first()
    assert r.browser_category is None and r.browser_operatingSystem == "Chrome_Linux"


def test_region_stats_null_key(spark):
    df = spark.createDataFrame([(0, "a", 1.0, 1.0), (1, None, 2.0, 2.0), (2, "a", 3.0, 3.0)],
                               "i int, geoNetwork_region string, totals_pageviews double, totals_hits double")
    rows = sorted(gf.add_region_stats(df).collect(), key=lambda r: r.i)
    assert [r.sum_hits_per_region for r in rows] == [4.0, None, 4.0]
    assert [r.count_hits_per_region for r in rows] == [2, None, 2]


def test_ratio_to_row_mean(spark):
    df = spark.createDataFrame([(0, "u", 1.0), (1, "u", 1.0), (2, "w", 5.0)],
                               "i int, fullVisitorId string, totals_hits double").withColumn("totals_pageviews", F.col("totals_hits"))
    rows = sorted(gf.add_visitor_stats(df).collect(), key=lambda r: r.i)
    assert [round(r.user_hits_sum_to_mean, 9) for r in rows] == [round(2 / 3, 9), round(2 / 3, 9), round(5 / 3, 9)]


def test_region_ratio_zero_mean_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "user_pageviews_sum double, mean_pageviews_per_region double") \
        .withColumn("user_hits_sum", F.lit(1.0)).withColumn("mean_hits_per_region", F.lit(0.0))
    r = gf.add_region_ratios(df).first()
    assert r.user_pageviews_to_region is None and r.user_hits_to_region is None


def test_label_codes_joint_string_order(spark):
    train = spark.createDataFrame([("b",), (None,), ("10",)], "c string")
    test = spark.createDataFrame([("9",), ("z",)], "c string")
    d = encoding.label_dictionary([train, test], ["c"])
    indexed = train.withColumn("i", F.monotonically_increasing_id())
    assert [r.c for r in encoding.apply_dictionary(indexed, d, ["c"]).orderBy("i").collect()] == [2, 3, 0]
    assert sorted(r.c for r in encoding.apply_dictionary(test, d, ["c"]).collect()) == [1, 4]


def test_first_appearance_codes(spark):
    fit = spark.createDataFrame([(i, v) for i, v in enumerate(["b", None, "a", "b"])], "visitStartTime int, c string") \
        .withColumn("fullVisitorId", F.lit("u")).withColumn("visitId", F.lit(1))
    d = encoding.first_appearance_dictionary(fit, ["c"])
    coded = encoding.apply_first_appearance(fit, d, ["c"]).orderBy("visitStartTime").collect()
    assert [r.c for r in coded] == [0, -1, 1, 0]
    apply = spark.createDataFrame([(0, "a"), (1, "c"), (2, None)], "i int, c string")
    assert [r.c for r in encoding.apply_first_appearance(apply, d, ["c"]).orderBy("i").collect()] == [1, -1, -1]


def test_one_hot_two_values(spark):
    df = spark.createDataFrame([(0, "x"), (1, "y"), (2, "x")], "i int, c string")
    rows = encoding.one_hot(df, ["c"], keep=["i"]).orderBy("i").collect()
    assert [r.c_0 for r in rows] == [1, 0, 1] and [r.c_1 for r in rows] == [0, 1, 0]


def test_levels_round_trip_with_missing_level(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    levels = encoding.level_dictionary(df, ["c"])
    assert {(r.value, r.code) for r in levels.collect()} == {("a", 0), ("b", 1), ("N/A", 2)}
    back = encoding.decode_levels(encoding.encode_levels(df, levels, ["c"]), levels, ["c"])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_visitor_day_sequence_positions(spark):
    rows = [("u", 1, 10, 20170101), ("u", 2, 5, 20170101), ("u", 2, 5, 20170101), ("u", 3, 7, 20170102),
            ("w", 1, 1, 20170101)]
    df = spark.createDataFrame(rows, "fullVisitorId string, visitId bigint, visitStartTime bigint, date int")
    out = sorted(gf.visitor_day_sequence(df).collect(),
                 key=lambda r: (r.fullVisitorId, r.date, r.user_cumcnt_per_day))
    got = [(r.fullVisitorId, r.visitStartTime, r.user_cumcnt_per_day, r.user_sum_per_day) for r in out]
    assert got == [("u", 5, 1, 3), ("u", 5, 2, 3), ("u", 10, 3, 3), ("u", 7, 1, 1), ("w", 1, 1, 1)]
    assert out[0].user_cumcnt_sum_ratio_per_day == 1 / 3


def _features_one_key_at_a_time(clean):
    base = gf.with_crosses(gf.with_calendar_parts(gf.with_timestamp(gf.log_counters(clean))))
    out = gf.add_unique_visitor_counts(base, source=base)
    out = gf.add_domain_stats(out, source=base)
    out = gf.add_day_stats(out, source=base)
    out = gf.add_region_stats(out, source=base)
    out = gf.add_country_stats(out, source=base)
    out = gf.add_region_ratios(gf.add_visitor_stats(out, source=base))
    return out.select(*clean.columns, *gf.ADDED_FEATURES)


def test_shared_aggregate_equals_one_key_at_a_time(spark, odd):
    from visitlens.plans.cleaning_jobs import clean
    table = clean(spark, odd)
    combined = gf.session_features(table)
    single = _features_one_key_at_a_time(table)
    assert combined.columns == single.columns

    def rounded(df):
        # Sums may add in another order, so compare doubles to 9 places.
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(combined), rounded(single)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_hot_vectors_one_slot_per_value(spark):
    df = spark.createDataFrame([(0, "x", "p"), (1, "y", None), (2, "x", "q")], "i int, a string, b string")
    rows = encoding.one_hot_vectors(df, ["a", "b"]).orderBy("i").collect()
    assert [list(r.one_hot.toArray()) for r in rows] == [
        [1.0, 0.0, 0.0, 1.0, 0.0], [0.0, 1.0, 1.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0, 1.0]]

"""Feature, encoding, split and repair jobs over the cleaned exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.calendar import calendar_parts as calendar_columns
from visitlens.functions.calendar import epoch_timestamp
from visitlens.functions.columns import log1p_filled
from visitlens.operators import asof_features, encoding, geo, group_features as gf, profiling, splits
from visitlens.operators.cleaning import drop_listed
from visitlens.plans import stages
from visitlens.plans.cleaning_jobs import clean, staged_clean
from visitlens.plans.stages import exists, exports_version, files_version, output_path, stage_key
from visitlens.schema import GEO_COLUMNS, NON_FEATURE_COLUMNS
from visitlens.session import job_path
from visitlens.sources.exports import TEST, TRAIN, UNLABELED, read_export
from visitlens.sources.store import checkpoint_table, write_table

IDS = list(gf.ID_COLUMNS)


def epoch_to_timestamp(spark, tables_dir):
    """Cleaned training sessions with ``date`` as the UTC start timestamp."""
    return gf.with_timestamp(clean(spark, tables_dir)).select(*IDS[:3], "date")


def calendar_parts(spark, tables_dir):
    """Year, month, day, weekday and ISO week of each session's UTC start."""
    raw = read_export(spark, tables_dir, TRAIN)
    return raw.select(*IDS, *[c.alias(n) for n, c in
                              calendar_columns(epoch_timestamp("visitStartTime")).items()])


def category_crosses(spark, tables_dir):
    """Browser crossed with device category and with operating system."""
    return gf.with_crosses(clean(spark, tables_dir)).select(
        *IDS, "browser_category", "browser_operatingSystem")


def log_transform(spark, tables_dir):
    """ln(1 + x) of visit number, hits and page views, and the revenue target."""
    return gf.log_counters(clean(spark, tables_dir), revenue_target="target").select(
        *IDS, "visitNumber", "totals_hits", "totals_pageviews", "target")


def _logged(spark, tables_dir, name=TRAIN) -> DataFrame:
    return gf.log_counters(staged_clean(spark, tables_dir, name))


def calendar_unique_visitors(spark, tables_dir):
    """Distinct visitors sharing each session's month, day, weekday and ISO week."""
    base = gf.with_calendar_parts(gf.with_timestamp(staged_clean(spark, tables_dir)))
    return gf.add_unique_visitor_counts(base).select(
        *IDS, *[f"{p}_unique_user_count" for p in gf.UNIQUE_VISITOR_PARTS])


def domain_stats(spark, tables_dir):
    """Log page view and hit statistics of each session's network domain."""
    cols = [c for c in gf.ADDED_FEATURES if c.endswith("_per_network_domain")]
    return gf.add_domain_stats(_logged(spark, tables_dir)).select(*IDS, *cols)


def day_stats(spark, tables_dir):
    """Mean and sum of log hits over sessions on the same day of month."""
    base = _logged(spark, tables_dir).withColumn("day", F.dayofmonth(epoch_timestamp("visitStartTime")))
    return gf.add_day_stats(base).select(*IDS, "mean_hits_per_day", "sum_hits_per_day")


def region_stats(spark, tables_dir):
    """Log page view and hit statistics of each session's region."""
    cols = [c for c in gf.ADDED_FEATURES if c.endswith("_per_region")]
    return gf.add_region_stats(_logged(spark, tables_dir)).select(*IDS, *cols)


def country_stats(spark, tables_dir):
    """Log hit statistics of each session's recorded country."""
    cols = [c for c in gf.ADDED_FEATURES if c.endswith("_per_country")]
    return gf.add_country_stats(_logged(spark, tables_dir)).select(*IDS, *cols)


def visitor_stats(spark, tables_dir):
    """Visitor sums and counts of log page views and hits on each session."""
    return gf.add_visitor_stats(_logged(spark, tables_dir), with_global_ratio=False).select(
        *IDS, "user_pageviews_sum", "user_hits_sum", "user_pageviews_count", "user_hits_count")


def ratio_to_global_mean(spark, tables_dir):
    """Visitor sums over their mean across session rows."""
    return gf.add_visitor_stats(_logged(spark, tables_dir)).select(
        *IDS, "user_pageviews_sum_to_mean", "user_hits_sum_to_mean")


def ratio_to_region_mean(spark, tables_dir):
    """Visitor sums over the mean of the session's region."""
    base = _logged(spark, tables_dir)
    out = gf.add_region_ratios(gf.add_visitor_stats(gf.add_region_stats(base), with_global_ratio=False,
                                                    source=base))
    return out.select(*IDS, "user_pageviews_to_region", "user_hits_to_region")


def visitor_day_sequence(spark, tables_dir):
    """Position of each session within its visitor's local day."""
    return gf.visitor_day_sequence(read_export(spark, tables_dir, TRAIN))


def full_features(spark, tables_dir, name=TRAIN) -> DataFrame:
    """The full session feature table of an export, stored in the shared folder."""
    raw = read_export(spark, tables_dir, name)
    key = stage_key(files_version(spark, *raw.inputFiles()))
    return stages.stored(spark, f"session_features_{name}", key,
                         lambda: gf.session_features(staged_clean(spark, tables_dir, name)))


SHOWN_FEATURES = (*IDS, "date", "visitNumber", "totals_hits", "totals_pageviews", *gf.ADDED_FEATURES)


def session_features(spark, tables_dir):
    """Writes the full feature table; shows ids, replaced columns and the 36 added ones."""
    return full_features(spark, tables_dir).select(*SHOWN_FEATURES)


def asof_session_features(spark, tables_dir):
    """Writes the full feature table whose group statistics see earlier days only; shows the columns of ``session_features``."""
    features = asof_features.asof_session_features(staged_clean(spark, tables_dir))
    return checkpoint_table(features, output_path(spark, "asof_session_features", tables_dir)).select(*SHOWN_FEATURES)


def feature_names(columns, exclude=NON_FEATURE_COLUMNS) -> list[str]:
    ex = set(exclude)
    return [c for c in columns if c not in ex]


def select_features(spark, tables_dir):
    """Model feature columns of the training feature table, in table order."""
    table = full_features(spark, tables_dir)
    names = feature_names(table.columns)
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "feature string, position int")


LABEL_EXCLUDE = ("fullVisitorId", "trafficSource_referralPath")


def _label_tables(spark, tables_dir):
    train = full_features(spark, tables_dir, TRAIN)
    test = full_features(spark, tables_dir, TEST)
    cols = encoding.categorical_columns(train, LABEL_EXCLUDE)
    return train, test, cols


def label_encode(spark, tables_dir):
    """Joint code dictionary of the training and later feature tables."""
    train, test, cols = _label_tables(spark, tables_dir)
    return encoding.label_dictionary([train, test], cols)


def label_encode_applied(spark, tables_dir):
    """Both feature tables with every categorical cell, constant columns included, replaced by its joint code."""
    train, test, cols = _label_tables(spark, tables_dir)
    test = test.select(*[F.col(c) if c in test.columns else F.lit(None).cast(t).alias(c) for c, t in train.select(*IDS, *cols).dtypes])
    dictionary = encoding.label_dictionary([train, test], cols)
    coded = [encoding.apply_dictionary(table.select(F.lit(name).alias("dataset"), *IDS, *cols), dictionary, cols)
             for name, table in (("train", train), ("test", test))]
    return coded[0].unionByName(coded[1]).select("dataset", *IDS, *cols)


def growing_label_dictionary(spark, tables_dir):
    """Codes of all categorical values, with the exports added one after the other in the order of their arrival."""
    store = output_path(spark, "growing_dictionary", tables_dir)
    arrivals = (TRAIN, UNLABELED, TEST)
    for version, name in enumerate(arrivals, 1):
        table = full_features(spark, tables_dir, name)
        encoding.grow_dictionary(table, encoding.categorical_columns(table, (*LABEL_EXCLUDE, "sessionId")), store, version)
    return encoding.read_dictionary(spark, store, len(arrivals))


FACTORIZE_EXCLUDE = ("visitNumber", "date", "fullVisitorId", "sessionId", "visitId", "visitStartTime",
                     "totals_transactionRevenue", "trafficSource_referralPath")


def factorize_columns(table: DataFrame) -> list[str]:
    """Text columns coded by first appearance: all but ids, raw time, target and unused text."""
    ex = set(FACTORIZE_EXCLUDE)
    return [f for f, t in table.dtypes if t == "string" and f not in ex]


def factorize_fit(spark, tables_dir):
    """First-appearance code dictionary of the training feature table."""
    train = full_features(spark, tables_dir, TRAIN)
    return encoding.first_appearance_dictionary(train, factorize_columns(train))


FACTORIZE_SHOWN = ("channelGrouping", "device_browser", "device_deviceCategory", "device_operatingSystem",
                   "geoNetwork_country", "geoNetwork_networkDomain", "trafficSource_source",
                   "trafficSource_medium", "trafficSource_keyword", "browser_category")


def factorize_apply(spark, tables_dir):
    """The later feature table coded with the training dictionary (-1 for null or unseen)."""
    train = full_features(spark, tables_dir, TRAIN)
    cols = factorize_columns(train)
    dictionary = encoding.first_appearance_dictionary(train, cols)
    test = full_features(spark, tables_dir, TEST)
    return encoding.apply_first_appearance(test.select(*IDS, *FACTORIZE_SHOWN), dictionary, FACTORIZE_SHOWN)


def one_hot_encode(spark, tables_dir):
    """City and region replaced by 0/1 indicators, as the forest repair uses them."""
    table = clean(spark, tables_dir)
    return encoding.one_hot(table.select(*IDS, "geoNetwork_city", "geoNetwork_region"),
                            ["geoNetwork_city", "geoNetwork_region"], keep=IDS)


def category_codes(spark, tables_dir):
    """Ordered geography levels with the 'N/A' level last."""
    return encoding.level_dictionary(clean(spark, tables_dir), list(GEO_COLUMNS))


GEO_SHOWN = (*IDS, "geoNetwork_city", "geoNetwork_region", "country_recorded", "geoNetwork_country")


def repaired_train(spark, tables_dir) -> DataFrame:
    """Training sessions with the country repaired, stored in the shared folder."""
    repaired = geo.repair_country(staged_clean(spark, tables_dir))
    return checkpoint_table(repaired, output_path(spark, "geo_repair", tables_dir, "visit_log"))


def geo_repair(spark, tables_dir):
    """Writes the repaired training table; shows the geography of each session."""
    return repaired_train(spark, tables_dir).select(*GEO_SHOWN)


def geo_repair_forest(spark, tables_dir):
    """Writes the forest-repaired training table; shows the geography of each session."""
    repaired = geo.repair_country_forest(staged_clean(spark, tables_dir))
    stored = checkpoint_table(repaired, output_path(spark, "geo_repair_forest", tables_dir, "visit_log"))
    return stored.select(*GEO_SHOWN)


def geo_conflicts(spark, tables_dir):
    """Sessions whose recorded country the repair changed."""
    return geo.conflicts(repaired_train(spark, tables_dir)).select(*GEO_SHOWN)


def geo_uncertain(spark, tables_dir):
    """Sessions by city, region and country for pairs without a clear-cut country."""
    return geo.uncertain_pairs(clean(spark, tables_dir))


def group_kfold(spark, tables_dir, k: int = 10):
    """Ten visitor folds of the training export."""
    return splits.group_folds(clean(spark, tables_dir), k)


def sequential_kfold(spark, tables_dir, k: int = 10):
    """Ten contiguous time-ordered folds of the training sessions."""
    table = clean(spark, tables_dir).select(*IDS)
    return splits.sequential_folds(table, k).select(*IDS, "fold")


def time_slices(spark, tables_dir):
    """Sessions tagged with the backtest windows containing their start."""
    raw = read_export(spark, tables_dir, TRAIN).select(*IDS)
    return splits.tag_windows(raw).select("slice", *IDS)


def time_holdout(spark, tables_dir):
    """Development and validation days of the baseline holdout."""
    raw = read_export(spark, tables_dir, TRAIN)
    return splits.holdout_flag(raw).select(*IDS, "day", "is_validation")




def model_matrices(spark, tables_dir):
    """Encoded feature matrices of training and later sessions, their features, and which of those are codes.

    Features of each cleaned export minus training's constant columns, the
    model feature columns plus ids, string and boolean features replaced by
    their joint label codes, and ``label`` = ln(1 + revenue). Both are stored once
    for all jobs that read the same exports.
    """
    root = job_path(spark, "model_matrices", stage_key(exports_version(spark, tables_dir)))
    if not exists(spark, f"{root}/columns"):
        constants = profiling.constant_columns(staged_clean(spark, tables_dir, TRAIN))
        train = drop_listed(full_features(spark, tables_dir, TRAIN), constants)
        test = drop_listed(full_features(spark, tables_dir, TEST), constants)
        feats = feature_names(train.columns)
        coded = encoding.categorical_columns(train.select(*feats), LABEL_EXCLUDE)
        dictionary = checkpoint_table(encoding.label_dictionary([train, test], coded), f"{root}/dictionary")
        for name, table in (("train", train), ("test", test)):
            shaped = table.select(*IDS, *feats, log1p_filled("totals_transactionRevenue").alias("label"))
            write_table(encoding.apply_dictionary(shaped, dictionary, coded), f"{root}/{name}")
        # Written last: its presence says that the matrices are complete.
        write_table(spark.createDataFrame([(i, f, f in coded) for i, f in enumerate(feats)], "i int, feature string, coded boolean"),
                    f"{root}/columns")
    columns = spark.read.parquet(f"{root}/columns").orderBy("i").collect()
    return ({name: spark.read.parquet(f"{root}/{name}") for name in ("train", "test")},
            [c["feature"] for c in columns], [c["feature"] for c in columns if c["coded"]])


def model_input_table(spark, tables_dir):
    """Writes both encoded matrices; shows dataset, ids, label and the coded columns."""
    mats, _, coded = model_matrices(spark, tables_dir)
    shown = [F.col(c) for c in (*IDS, "label", *coded)]
    return (mats["train"].select(F.lit("train").alias("dataset"), *shown)
            .unionByName(mats["test"].select(F.lit("test").alias("dataset"), *shown)))

"""Revenue model jobs: fold models, out-of-fold scores, importances, backtests.

Matrices and fitted fold models are stored in the shared folder under a key
of the input location and settings, so the jobs that score, explain or roll
up the same fold models reuse them instead of fitting again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import clip_at_zero, log1p_filled
from visitlens.ml import importance, metrics
from visitlens.ml.boosting import LABEL, BoostedModel, BoostParams, assemble, fit_folds, held_out_prediction, load_models, predictions, save_models
from visitlens.operators import encoding, profiling, splits
from visitlens.operators.cleaning import drop_listed
from visitlens.plans import feature_jobs
from visitlens.plans.cleaning_jobs import flat, staged_clean
from visitlens.plans.stages import exists, exports_version, output_path, stage_key
from visitlens.schema import VISITOR_ID
from visitlens.session import configure, job_path
from visitlens.sources.exports import TRAIN, UNLABELED
from visitlens.sources.prediction_sink import write_named_predictions, write_predictions
from visitlens.sources.store import write_table

IDS = ["fullVisitorId", "visitId", "visitStartTime"]
FOLDS = 10
CV_PARAMS = BoostParams()
#: Row and column sampling and leaf penalties as the regularised variant of the fold models has them.
REGULARISED_PARAMS = BoostParams(max_depth=5, max_leaves=1024, min_rows_per_leaf=20, row_fraction=0.9, feature_fraction=0.9,
                                 leaf_l1=0.1, leaf_l2=0.1, scale_to_fold=False)


@dataclass(frozen=True)
class FoldModels:
    """Training rows with their fold, and the stored model of every fold with its table of nodes."""

    features: list[str]
    data: DataFrame
    models: dict[int, BoostedModel]
    nodes: DataFrame


def fitted(spark: SparkSession, root: str, build: Callable[[], DataFrame], features: Sequence[str], params: BoostParams,
           folds: Sequence[int] = range(FOLDS)) -> FoldModels:
    """The early-stopped models of all folds of the rows that ``build`` makes, read from ``root`` if they are stored there."""
    if not exists(spark, f"{root}/models"):
        write_table(build(), f"{root}/rows")
        save_models(spark, fit_folds(spark.read.parquet(f"{root}/rows"), folds, params), features, root)
    return FoldModels(list(features), spark.read.parquet(f"{root}/rows"), load_models(spark, root), spark.read.parquet(f"{root}/nodes"))


def cv_models(spark: SparkSession, tables_dir: str, variant: str = "usergroup", params: BoostParams = CV_PARAMS) -> FoldModels:
    """Ten models over visitor-grouped ('usergroup') or contiguous time-ordered ('kfolds') folds."""
    mats, features, _ = feature_jobs.model_matrices(spark, tables_dir)
    train = mats["train"]

    def rows() -> DataFrame:
        if variant == "usergroup":
            folds = splits.group_folds(train, FOLDS)
            return assemble(train.join(folds, VISITOR_ID), features, keep=[*IDS, LABEL, "fold"])
        return splits.sequential_folds(assemble(train, features, keep=[*IDS, LABEL]), FOLDS)

    root = job_path(spark, "fold_models", f"{variant}-{stage_key(exports_version(spark, tables_dir), params)}")
    return fitted(spark, root, rows, features, params)


def out_of_fold(found: FoldModels) -> DataFrame:
    """Each training row scored by the model that held its fold out, clipped at 0."""
    return found.data.select(*IDS, "fold", LABEL, held_out_prediction(found.models).alias("prediction")).withColumn(
        "prediction", clip_at_zero("prediction"))


def fold_scores(found: FoldModels) -> DataFrame:
    """Validation rows, trees kept and validation error of every fold model."""
    trees = F.create_map(*[F.lit(x) for f, m in found.models.items() for x in (f, len(m.trees))])
    return out_of_fold(found).groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse")).select(
        "fold", "rows", trees[F.col("fold")].alias("best_trees"), "rmse")


def gbt_group_cv(spark, tables_dir, params: BoostParams = CV_PARAMS):
    """Ten visitor-grouped fold models with their validation scores."""
    return fold_scores(cv_models(spark, tables_dir, "usergroup", params))


def gbt_sequential_cv(spark, tables_dir, params: BoostParams = CV_PARAMS):
    """Ten contiguous time-ordered fold models with their validation scores."""
    return fold_scores(cv_models(spark, tables_dir, "kfolds", params))


def regularised_group_cv(spark, tables_dir, params: BoostParams = REGULARISED_PARAMS):
    """Every leaf of ten visitor-grouped fold models with row and column sampling and leaf penalties.

    Also writes each fold's validation score.
    """
    found = cv_models(spark, tables_dir, "usergroup", params)
    write_table(fold_scores(found), output_path(spark, "regularised_cv", tables_dir, "fold_scores"))
    return found.nodes.where("left = 0").select("fold", "tree", F.col("node").alias("leaf"), "rows", "residual_sum",
                                                F.lit(params.learning_rate).alias("learning_rate"), F.col("value").alias("leaf_value"))


def oof_predictions(spark, tables_dir, params: BoostParams = CV_PARAMS):
    """Out-of-fold prediction of every training session (visitor-grouped folds)."""
    return out_of_fold(cv_models(spark, tables_dir, "usergroup", params)).select(*IDS, "fold", "prediction")


def gain_importance(spark, tables_dir, params: BoostParams = CV_PARAMS):
    """Split gain of every feature in every visitor-grouped fold model."""
    found = cv_models(spark, tables_dir, "usergroup", params)
    return importance.gain_importance(spark, found.nodes, found.features, list(found.models))


def split_importance(spark, tables_dir, params: BoostParams = CV_PARAMS):
    """The fifty features split on most by the first visitor-grouped fold model."""
    return importance.split_importance(cv_models(spark, tables_dir, "usergroup", params).nodes.where("fold = 0"))


def _score_and_roll_up(spark: SparkSession, test: DataFrame, found: FoldModels, path: str) -> tuple[DataFrame, DataFrame]:
    """Sessions scored by every model, stored at ``path``; (predictions per visitor, model scores)."""
    names = [f"p{f}" for f in found.models]
    scored = test.select(*IDS, LABEL, predictions(list(found.models.values())).alias("scores")).select(
        *IDS, LABEL, *[F.col("scores")[i].alias(name) for i, name in enumerate(names)])
    scored = write_and_read(spark, metrics.ensemble_predict(scored, names, "mean_prediction"), path)
    return metrics.visitor_predictions_logsum(scored, "mean_prediction"), metrics.fold_score_summary(scored, LABEL, names)


def revenue_cv_job(spark, tables_dir, out_dir: str | None = None, params: BoostParams = CV_PARAMS):
    """Both fold variants fitted, scored on the later export, rolled up per visitor.

    Writes, per variant, the prediction CSV named by the test score mean and
    deviation, the fold scores with the out-of-fold RMSE, the model scores on
    test and the gain importances.
    """
    configure(spark)
    out_dir = out_dir or output_path(spark, "revenue_cv", tables_dir)
    mats, features, _ = feature_jobs.model_matrices(spark, tables_dir)
    test = assemble(mats["test"], features, keep=[*IDS, LABEL])
    variants = ("usergroup", "kfolds")
    # Both variants' fold models are fitted at once; each fit is many small jobs.
    with ThreadPoolExecutor(max_workers=len(variants)) as pool:
        models = dict(zip(variants, pool.map(lambda v: cv_models(spark, tables_dir, v, params), variants), strict=True))
    results = None
    for variant, found in models.items():
        out = f"{out_dir}/{variant}"
        write_table(fold_scores(found), f"{out}/fold_scores")
        write_table(metrics.rmse(out_of_fold(found), LABEL, "prediction").select(F.col("rmse").alias("oof_rmse")), f"{out}/oof_rmse")
        write_table(importance.gain_importance(spark, found.nodes, features, list(found.models)), f"{out}/gain_importance")
        visitors, report = _score_and_roll_up(spark, test, found, f"{out}/session_predictions")
        first = write_and_read(spark, report, f"{out}/test_scores").first()
        write_named_predictions(visitors, out_dir, f"lgb_{variant}", first["mean_rmse"], first["std_rmse"])
        part = visitors.select(F.lit(variant).alias("variant"), VISITOR_ID, "predictedLogRevenue")
        results = part if results is None else results.unionByName(part)
    return results


# Out-of-time backtest windows (validation pair).
HISTORY = ("2017-05-01 00:00:00", "2017-10-15 00:00:00")
TARGET = ("2017-12-01 00:00:00", "2018-01-31 00:00:00")


def timeslice_backtest(spark, tables_dir, out_dir: str | None = None, params: BoostParams = CV_PARAMS):
    """Fit grouped-fold models on a history window and predict a later window per visitor."""
    configure(spark)
    out_dir = out_dir or output_path(spark, "timeslice_backtest", tables_dir)
    root = job_path(spark, "timeslice", stage_key(exports_version(spark, tables_dir), params))
    features = feature_jobs.full_features(spark, tables_dir, TRAIN)
    constants = profiling.constant_columns(staged_clean(spark, tables_dir, TRAIN))
    features = drop_listed(features, constants)
    coded = feature_jobs.factorize_columns(features)
    dictionary = encoding.first_appearance_dictionary(features, coded)
    table = encoding.apply_first_appearance(features, dictionary, coded).withColumn(
        LABEL, log1p_filled("totals_transactionRevenue"))
    feats = feature_jobs.feature_names(features.columns)
    table = write_and_read(spark, table, f"{root}/matrix")
    history = splits.window_filter(table, *HISTORY)

    def rows() -> DataFrame:
        return assemble(history.join(splits.group_folds(history, FOLDS), VISITOR_ID), feats, keep=[*IDS, LABEL, "fold"])

    found = fitted(spark, root, rows, feats, params)
    target = assemble(splits.window_filter(table, *TARGET), feats, keep=[*IDS, LABEL])
    visitors, report = _score_and_roll_up(spark, target, found, f"{out_dir}/session_predictions")
    first = write_and_read(spark, report, f"{out_dir}/target_scores").first()
    write_named_predictions(visitors, out_dir, "lgb_timeslice", first["mean_rmse"], first["std_rmse"])
    return visitors


def write_and_read(spark, df, path):
    write_table(df, path)
    return spark.read.parquet(path)


# Categorical and numeric columns of the baseline holdout model.
BASELINE_CATEGORICAL = (
    "channelGrouping", "device_browser", "device_deviceCategory", "device_operatingSystem",
    "geoNetwork_city", "geoNetwork_continent", "geoNetwork_country", "geoNetwork_metro",
    "geoNetwork_networkDomain", "geoNetwork_region", "geoNetwork_subContinent",
    "trafficSource_adContent", "trafficSource_adwordsClickInfo_adNetworkType",
    "trafficSource_adwordsClickInfo_gclId", "trafficSource_adwordsClickInfo_page",
    "trafficSource_adwordsClickInfo_slot", "trafficSource_adwordsClickInfo_isVideoAd",
    "trafficSource_campaign", "trafficSource_keyword", "trafficSource_medium",
    "trafficSource_referralPath", "trafficSource_source", "trafficSource_isTrueDirect",
)
BASELINE_NUMERIC = ("totals_hits", "totals_pageviews", "visitNumber", "visitStartTime",
                    "totals_bounces", "totals_newVisits")
HOLDOUT_PARAMS = BoostParams(learning_rate=0.1, max_trees=1000, patience=100)


def baseline_model(spark, tables_dir, params: BoostParams = HOLDOUT_PARAMS):
    """Encoded baseline tables and the early-stopped holdout model (stored once)."""
    train = flat(spark, tables_dir, TRAIN)
    test = flat(spark, tables_dir, UNLABELED)
    constants = profiling.constant_columns(train)
    drop = [*constants, "sessionId", "trafficSource_campaignCode"]
    train, test = drop_listed(train, drop), drop_listed(test, drop)
    cats = [c for c in BASELINE_CATEGORICAL if c in train.columns]
    nums = [c for c in BASELINE_NUMERIC if c in train.columns]
    dictionary = encoding.label_dictionary([train, test], cats)
    root = job_path(spark, "baseline", stage_key(exports_version(spark, tables_dir), params))

    def shape(t, with_label):
        cols = [*IDS, "date", *cats, *[F.col(c).cast("double").alias(c) for c in nums if c not in IDS]]
        if with_label:
            cols.append(F.log1p(F.coalesce(F.col("totals_transactionRevenue").cast("double"), F.lit(0.0))).alias(LABEL))
        return encoding.apply_dictionary(t.select(*cols), dictionary, cats)

    feats = [*cats, *nums]

    def rows() -> DataFrame:
        flagged = splits.holdout_flag(shape(train, True)).withColumn("fold", F.col("is_validation").cast("int"))
        return assemble(flagged, feats, keep=[*IDS, LABEL, "fold"])

    found = fitted(spark, root, rows, feats, params, folds=[1])
    return found, assemble(shape(test, False), feats, keep=IDS)


def gbt_holdout(spark, tables_dir, params: BoostParams = HOLDOUT_PARAMS):
    """Validation and scoring sessions predicted by the early-stopped holdout model."""
    found, test = baseline_model(spark, tables_dir, params)
    score = predictions([found.models[1]])[0].alias("prediction")
    return (found.data.where("fold = 1").select(F.lit("validation").alias("dataset"), *IDS, score)
            .unionByName(test.select(F.lit("test").alias("dataset"), *IDS, score)))


def holdout_split_importance(spark, tables_dir, params: BoostParams = HOLDOUT_PARAMS):
    """The fifty features that the holdout model splits on most."""
    return importance.split_importance(baseline_model(spark, tables_dir, params)[0].nodes)


def baseline_holdout_job(spark, tables_dir, out_dir: str | None = None, params: BoostParams = HOLDOUT_PARAMS):
    """Baseline job: holdout model, validation visitor RMSE, scoring-export predictions."""
    configure(spark)
    out_dir = out_dir or output_path(spark, "baseline_holdout", tables_dir)
    found, test = baseline_model(spark, tables_dir, params)
    score = predictions([found.models[1]])[0].alias("prediction")
    valid = found.data.where("fold = 1").select(*IDS, score, F.expm1(LABEL).alias("revenue"))
    write_table(metrics.visitor_rmse(valid, "prediction", "revenue"), f"{out_dir}/validation_visitor_rmse")
    visitors = metrics.visitor_predictions(test.select(*IDS, score), "prediction")
    write_predictions(visitors, f"{out_dir}/baseline_lgb.csv", single_file=True)
    return visitors

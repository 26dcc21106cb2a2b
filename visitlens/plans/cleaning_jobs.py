"""Cleaning and profiling jobs over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import cleaning, profiling, visitors
from visitlens.operators.profiling import compact_day
from visitlens.plans import stages
from visitlens.plans.stages import files_version, output_path, stage_key
from visitlens.session import configure
from visitlens.sources.exports import TEST, TRAIN, UNLABELED, read_export
from visitlens.sources.json_flatten import discovered_leaves, flatten_sessions
from visitlens.sources.store import read_table, write_table


# JSON layouts by the version of the export files they were found in.
_LAYOUTS: dict[str, dict] = {}


def export_layout(raw: DataFrame) -> dict:
    """The flattened leaves of an export, discovered once per version of its files."""
    key = files_version(raw.sparkSession, *raw.inputFiles())
    if key not in _LAYOUTS:
        _LAYOUTS[key] = discovered_leaves(raw)
    return _LAYOUTS[key]


def flat(spark: SparkSession, tables_dir: str, name: str = TRAIN) -> DataFrame:
    raw = read_export(spark, tables_dir, name)
    return flatten_sessions(raw, records=export_layout(raw))


def clean(spark: SparkSession, tables_dir: str, name: str = TRAIN) -> DataFrame:
    raw = read_export(spark, tables_dir, name)
    return cleaning.clean_sessions(raw, records=export_layout(raw))


def staged_clean(spark: SparkSession, tables_dir: str, name: str = TRAIN) -> DataFrame:
    """Cleaned export stored once in the shared folder, so the several passes
    of feature jobs read pruned Parquet instead of re-parsing JSON."""
    raw = read_export(spark, tables_dir, name)
    key = stage_key(files_version(spark, *raw.inputFiles()))
    return stages.stored(spark, f"clean_{name}", key, lambda: clean(spark, tables_dir, name))


def json_flatten(spark, tables_dir):
    """Every JSON leaf of the training export as its own prefixed column."""
    return flat(spark, tables_dir)


def null_sentinels(spark, tables_dir):
    """Flattened training sessions with the 'unknown' placeholders nulled."""
    return cleaning.null_sentinels(flat(spark, tables_dir))


def fill_defaults(spark, tables_dir):
    """Placeholders nulled, then missing counters and flags filled."""
    return cleaning.fill_defaults(cleaning.null_sentinels(flat(spark, tables_dir)))


def cast_columns(spark, tables_dir):
    """Filled sessions with numeric counters (bad numbers fail the job).

    The one-off campaign code, which the cleaned table drops, is shown last.
    """
    filled = cleaning.fill_defaults(cleaning.null_sentinels(flat(spark, tables_dir)))
    cast = cleaning.cast_columns(filled)
    last = [c for c in ("trafficSource_campaignCode",) if c in cast.columns]
    return cast.select(*[c for c in cast.columns if c not in last], *last)


def drop_columns(spark, tables_dir):
    """The scoring export flattened, without hits, campaign code and session id."""
    return cleaning.drop_columns(flat(spark, tables_dir, UNLABELED), extra=("sessionId",))


def clean_sessions(spark, tables_dir):
    """The training export cleaned in one step."""
    return clean(spark, tables_dir)


def drop_constant_columns(spark, tables_dir):
    """The later export without the columns constant in cleaned training data."""
    constants = profiling.constant_columns(clean(spark, tables_dir))
    return cleaning.drop_listed(clean(spark, tables_dir, TEST), constants)


def table_checkpoint(spark, tables_dir):
    """Cleaned training sessions written to the shared folder and read back."""
    path = output_path(spark, "table_checkpoint", tables_dir, "clean_visit_log")
    write_table(clean(spark, tables_dir), path)
    return read_table(spark, path)


def align_columns(spark, tables_dir):
    """Training and scoring sessions restricted to their shared columns, stacked."""
    train = clean(spark, tables_dir)
    test = clean(spark, tables_dir, UNLABELED)
    types = dict(train.dtypes)
    common = [c for c in train.columns if c in set(test.columns)]
    left = train.select(F.lit("train").alias("dataset"), *common)
    right = test.select(F.lit("test").alias("dataset"), *[F.col(c).cast(types[c]) for c in common])
    return left.unionByName(right)


def union_by_name(spark, tables_dir):
    """Training and scoring sessions appended by column name."""
    return clean(spark, tables_dir).unionByName(clean(spark, tables_dir, UNLABELED),
                                               allowMissingColumns=True)


def missing_values(spark, tables_dir):
    """Missing cells per column of the flattened training sessions."""
    return profiling.missing_values(cleaning.null_sentinels(flat(spark, tables_dir)))


def dtype_profile(spark, tables_dir):
    """Columns and filled cells per type of the cleaned training sessions."""
    return profiling.dtype_profile(clean(spark, tables_dir))


def constant_columns(spark, tables_dir):
    """Which cleaned training columns hold a single value."""
    return profiling.constant_flags(clean(spark, tables_dir))


def visitor_revenue(spark, tables_dir):
    """Revenue and log revenue per training visitor."""
    return visitors.visitor_revenue(clean(spark, tables_dir))


def visitor_aggregates(spark, tables_dir):
    """Engagement summary and log revenue per training visitor."""
    return visitors.visitor_aggregates(clean(spark, tables_dir))


def revenue_curve(spark, tables_dir):
    """Training visitors in ascending log revenue with their position."""
    return visitors.revenue_curve(visitors.visitor_revenue(clean(spark, tables_dir)))


def conversion_rates(spark, tables_dir):
    """Shares of sessions and visitors with revenue in the training export."""
    return profiling.conversion_rates(cleaning.null_sentinels(flat(spark, tables_dir)))


def visitor_counts(spark, tables_dir):
    """Rows and distinct visitors of each export."""
    return profiling.visitor_counts({
        "train": read_export(spark, tables_dir, TRAIN),
        "test": read_export(spark, tables_dir, TEST),
        "unlabeled": read_export(spark, tables_dir, UNLABELED),
    })


def visitor_overlap(spark, tables_dir):
    """Training visitors that return in each later export."""
    return profiling.visitor_overlap(read_export(spark, tables_dir, TRAIN), {
        "test": read_export(spark, tables_dir, TEST),
        "unlabeled": read_export(spark, tables_dir, UNLABELED),
    })


def dimension_profile(spark, tables_dir):
    """Sessions and revenue measures per value of the profiled dimensions."""
    return profiling.dimension_profile(flat(spark, tables_dir))


def dimension_top_k(spark, tables_dir):
    """The most visited values of each profiled dimension."""
    return profiling.dimension_top_k(profiling.dimension_profile(flat(spark, tables_dir)))


def daily_profile(spark, tables_dir):
    """Sessions per day for training and scoring exports, revenue sessions for training."""
    return profiling.daily_profile(flat(spark, tables_dir), flat(spark, tables_dir, UNLABELED))


def schema_difference(spark, tables_dir):
    """Training columns the scoring export lacks, with their filled rows."""
    return profiling.schema_difference(flat(spark, tables_dir), flat(spark, tables_dir, UNLABELED))


def parse_compact_date(spark, tables_dir):
    """The compact local day of each training session as a date."""
    raw = read_export(spark, tables_dir, TRAIN)
    return raw.select("fullVisitorId", "visitId", "visitStartTime", "date", compact_day().alias("day"))


ROW_LIMIT = 5000


def row_limit(spark, tables_dir, n: int = ROW_LIMIT):
    """The first n training rows in a stated, repeatable order."""
    raw = read_export(spark, tables_dir, TRAIN)
    order = ["visitStartTime", "fullVisitorId", "visitId", "date"]
    rest = [c for c in raw.columns if c not in order]
    return raw.orderBy(*order, *rest).limit(n)


def prepare_tables(spark, tables_dir, out_dir: str | None = None):
    """Clean both labelled exports, drop training's constant columns, store both.

    Each export is parsed once: the cleaned table is staged, the constant
    list is found on the staged training copy (a columnar scan), and the
    final tables are written from the staged copies. Returns the stored
    tables stacked with a leading dataset column. A rerun replaces them.
    """
    configure(spark)
    out_dir = out_dir or output_path(spark, "prepare_tables", tables_dir)
    train = staged_clean(spark, tables_dir, TRAIN)
    test = staged_clean(spark, tables_dir, TEST)
    constants = profiling.constant_columns(train)
    write_table(cleaning.drop_listed(train, constants), f"{out_dir}/train")
    write_table(cleaning.drop_listed(test, constants), f"{out_dir}/test")
    stored_train = read_table(spark, f"{out_dir}/train")
    stored_test = read_table(spark, f"{out_dir}/test")
    return (stored_train.select(F.lit("train").alias("dataset"), "*")
            .unionByName(stored_test.select(F.lit("test").alias("dataset"), "*"),
                         allowMissingColumns=True))

"""Column profiles of a growing set of export files, without reading any file twice.

Each file leaves a small partial profile: rows, filled cells, and the smallest and largest text
of every column. Profiles of any set of files are merged from these on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.operators.cleaning import null_sentinels
from visitlens.plans.stages import exists
from visitlens.schema import RAW_SCHEMA
from visitlens.session import configure
from visitlens.sources.json_flatten import discovered_leaves, flatten_sessions

FILE = "received_file"
_SCHEME = "^[a-zA-Z0-9]+:/+"


def partial_profiles(raw: DataFrame) -> DataFrame:
    """One row per file and flattened column of raw sessions that carry their file's name.

    ``held`` says whether the file has the column at all: a JSON key may be missing, or hold
    nothing but placeholders for unknown values, which do not count as filled.
    """
    flat = flatten_sessions(raw, records=discovered_leaves(raw))
    columns = [c for c in flat.columns if c != FILE]
    # A column's presence shows before placeholders are nulled only.
    both = null_sentinels(flat.select("*", *[F.col(c).isNotNull().alias(f"held_{i}") for i, c in enumerate(columns)]))
    found = both.groupBy(FILE).agg(F.count(F.lit(1)).alias("rows"), *[a for i, c in enumerate(columns) for a in (
        (F.lit(True) if c in raw.columns else F.max(f"held_{i}")).alias(f"held_{i}"), F.count(c).alias(f"filled_{i}"),
        F.min(F.col(c).cast("string")).alias(f"low_{i}"), F.max(F.col(c).cast("string")).alias(f"high_{i}"))])
    return found.select(FILE, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{x}_{i}").alias(x) for x in ("held", "filled", "low", "high")])
        for i, c in enumerate(columns)])).alias("c")).select(FILE, "rows", "c.*")


def update_profiles(spark: SparkSession, exports: str, store: str) -> list[str]:
    """Profile the files at ``exports`` (a folder or pattern) that ``store`` does not know yet; returns their paths.

    A file is known by its path, so one that is delivered again is not read. The new files' profiles
    are added by one write; if that fails, the next update repeats it.
    """
    configure(spark)
    listed = spark.read.schema(RAW_SCHEMA).parquet(exports).inputFiles()
    known = set()
    if exists(spark, store):
        known = {r[0] for r in spark.read.parquet(store).select(FILE).distinct().collect()}  # one short text per file
    files = {"/" + f.split(":", 1)[-1].lstrip("/"): f for f in listed}
    new = sorted(set(files) - known)
    if new:
        raw = spark.read.schema(RAW_SCHEMA).parquet(*[files[f] for f in new])
        named = raw.withColumn(FILE, F.regexp_replace("_metadata.file_path", _SCHEME, "/"))
        partial_profiles(named).coalesce(1).write.mode("append").parquet(store)
    return new


def profiles_over_time(profiles: DataFrame) -> DataFrame:
    """The profile of all rows received up to each file, in the order of the files' paths.

    One row per file and column known by then: ``rows`` so far, ``missing_count``, ``missing_percent`` (one
    decimal, half to even) and ``is_constant`` (a single value so far, null counting as one). Files
    without a column count as missing cells.
    """
    so_far = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, 0)
    # As many rows as there are files, and files times columns: no session is read.
    files = profiles.groupBy(FILE).agg(F.max("rows").alias("n")).select(FILE, F.sum("n").over(so_far).alias("rows"))
    grid = files.crossJoin(F.broadcast(profiles.select("column_name").distinct()))
    merged = Window.partitionBy("column_name").orderBy(FILE).rowsBetween(Window.unboundedPreceding, 0)
    running = grid.join(profiles.drop("rows"), [FILE, "column_name"], "left").select(
        FILE, "column_name", "rows", F.max("held").over(merged).alias("held"), F.coalesce(F.sum("filled").over(merged), F.lit(0)).alias("filled"),
        F.min("low").over(merged).alias("low"), F.max("high").over(merged).alias("high")).where("held")
    missing = F.col("rows") - F.col("filled")
    return running.select(FILE, "column_name", "rows", missing.alias("missing_count"),
                          F.bround(missing * 100.0 / F.col("rows"), 1).alias("missing_percent"),
                          ((F.col("filled") == 0) | ((missing == 0) & (F.col("low") == F.col("high")))).alias("is_constant"))

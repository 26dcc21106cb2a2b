"""Read the raw session exports, Parquet or CSV, with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from visitlens.schema import RAW_SCHEMA, RAW_SCHEMA_OLD_LAYOUT
from visitlens.session import configure, table_path
from visitlens.sources.csv_scan import read_session_csv

TRAIN = "visit_log"
TEST = "visit_log_test"
UNLABELED = "visit_log_unlabeled"

_LAYOUTS = {TRAIN: RAW_SCHEMA, TEST: RAW_SCHEMA, UNLABELED: RAW_SCHEMA_OLD_LAYOUT}


def stored_export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw export in the splits that its files have, read with its declared schema.

    A folder without ``<name>.parquet`` is searched for ``<name>.csv``, a headered file or a
    folder of them.

    Declaring the schema keeps the visitor id as text and makes a file with
    other column types fail at read time instead of being silently coerced.
    """
    configure(spark)
    schema = _LAYOUTS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_session_csv(spark, table_path(tables_dir, name, "csv"), schema)


def read_export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw export, as ``stored_export`` reads it, for work on all cores.

    An export with fewer file splits than the cluster has cores is spread
    over all cores, since parsing its JSON dominates every job; a large
    export keeps its splits and is never shuffled for this.
    """
    df = stored_export(spark, tables_dir, name)
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the file splits
        return df
    return df.repartition(cores) if splits < cores else df

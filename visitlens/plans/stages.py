"""Stored intermediate tables shared by the jobs of one pipeline.

A stage (a cleaned export, a feature table, an encoded matrix) is written
once under the shared folder and read back by every later job that needs
it. Its location carries a key of the package source and the inputs, so a
stage written by other code or from other input files is never reused.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from visitlens.session import job_path, table_path
from visitlens.sources.exports import TEST, TRAIN, UNLABELED
from visitlens.sources.store import write_table


def _code_version() -> str:
    root = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def stage_key(*parts) -> str:
    return hashlib.sha1("|".join(map(str, (CODE_VERSION, *parts))).encode()).hexdigest()[:12]


def files_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file is added, removed or replaced, under the same name too."""
    # Only the files' names, sizes and times are read, whatever their format.
    files = spark.read.format("binaryFile").load(list(paths))
    file = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.bit_xor(file)).first()))


def exports_version(spark: SparkSession, tables_dir: str) -> str:
    """The version of all session exports that a folder has."""
    return files_version(spark, table_path(tables_dir, f"{{{TRAIN},{TEST},{UNLABELED}}}", "{parquet,csv}"))


def output_path(spark: SparkSession, job: str, tables_dir: str, *parts: str) -> str:
    """Where a job stores its results for these tables; a rerun replaces them, other tables have their own place."""
    return job_path(spark, job, hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12], *parts)


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stage ``name`` for ``key``: read if complete, else built, written and read.

    A completion marker is written after the table, so a stage cut short by
    a failure is rebuilt rather than read half-written.
    """
    path = job_path(spark, "stages", name, key)
    marker = f"{path}/_complete"
    if not exists(spark, marker):
        write_table(build(), f"{path}/table")
        spark.range(1).write.mode("overwrite").parquet(marker)
    return spark.read.parquet(f"{path}/table")

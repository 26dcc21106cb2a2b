"""Results kept in the session's shared folder, so that later steps neither repeat nor lose them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from visitlens.session import fresh_path


def stored(df: DataFrame, name: str, folder: str | None = None, compression: str = "snappy") -> DataFrame:
    """Write the rows once to a new folder, inside ``folder`` if given, and read them from there."""
    path = os.path.join(folder, f"{name}-{uuid.uuid4().hex[:12]}") if folder else fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def private_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that must not outlive the block: it is deleted when the block ends, failed or not."""
    path = fresh_path(spark, name)
    try:
        yield path
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)

"""Read headered session CSV files whose cells hold quoted JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitlens.schema import RAW_SCHEMA
from visitlens.session import configure


def read_session_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Session CSV with a declared schema: no inference, ids stay text.

    Embedded quotes are doubled inside quoted fields (so ``escape`` is the
    quote character; the default backslash escape would split JSON cells).
    Records stay one per line, which keeps large files splittable across
    tasks. A row that does not fit the schema fails the scan.
    """
    configure(spark)
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("multiLine", False)
            .csv(path))

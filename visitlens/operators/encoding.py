"""Category dictionaries: joint label codes, first-appearance codes, one-hot, ordered levels.

Dictionaries are DataFrames ``(column_name, value, code)``. Codes are dense
per column and assigned with a distributed row index over the sorted
(column, value) pairs, so no column's vocabulary has to fit in one task or
on the driver. Applying a dictionary is a join per column, broadcast when
that column's vocabulary is measured small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from visitlens.operators.indexing import with_row_index
from visitlens.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast

NULL_TEXT = "nan"
MISSING_LEVEL = "N/A"


def as_text(col: str, dtype) -> Column:
    """Text form used for label codes: null is 'nan', booleans 'True'/'False'."""
    c = F.col(col)
    if isinstance(dtype, BooleanType):
        c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(NULL_TEXT))


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """String and boolean columns, in table order, minus ``exclude``."""
    ex = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (StringType, BooleanType)) and f.name not in ex]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c, types[c]).alias("value")) for c in columns
    ])).alias("s")).select("s.column_name", "s.value")


def _lookup_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Entries per column of a dictionary (one row per column reaches the driver)."""
    return {r[0]: r[1] for r in dictionary.groupBy("column_name").count().collect()}


def dense_codes(pairs: DataFrame, order: Sequence[str | Column],
                max_window_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Number the rows of each column_name 0..n-1 in ``order`` (within column).

    The pairs are persisted and counted per column first. When every
    column's vocabulary is within ``max_window_rows``, a window per column
    ranks it (one task per column, of measured size). Beyond that, a global
    distributed position over (column_name, order...) minus the column's
    first position is used, so no vocabulary has to fit in one task.
    """
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = _lookup_sizes(pairs)
    if sizes and max(sizes.values()) <= max_window_rows:
        w = Window.partitionBy("column_name").orderBy(*order)
        return pairs.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    indexed = with_row_index(pairs, ["column_name", *order], name="__pos")
    starts = indexed.groupBy("column_name").agg(F.min("__pos").alias("__start"))
    return (indexed.join(F.broadcast(starts), "column_name")
            .withColumn("code", (F.col("__pos") - F.col("__start")).cast("int"))
            .drop("__pos", "__start"))


def label_dictionary(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Joint dictionary over all tables: codes in ascending code-point order of the text."""
    values = None
    for t in tables:
        part = _long_values(t, [c for c in columns if c in t.columns])
        values = part if values is None else values.unionByName(part)
    distinct = values.distinct()
    return dense_codes(distinct, ["value"]).select("column_name", "value", "code")


def read_dictionary(spark: SparkSession, store: str, versions: int) -> DataFrame:
    """The first ``versions`` versions of a growing dictionary together."""
    schema = "column_name string, value string, code int, version int"
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", store).parquet(*[f"{store}/version={v}" for v in range(1, versions + 1)])


def grow_dictionary(table: DataFrame, columns: Sequence[str], store: str, version: int) -> None:
    """Add a table's unknown values to a stored dictionary as its next version; codes given before stay as they are.

    New values get the codes after the column's highest, in ascending code-point order. A column that
    the dictionary knows and the table lacks counts as null. Versions count from 1 and are written to
    folders of their own, so writing one again, after a failure say, gives the same codes.
    """
    spark = table.sparkSession
    known = read_dictionary(spark, store, version - 1)
    lacking = known.select("column_name", F.lit(NULL_TEXT).alias("value")).where(~F.col("column_name").isin(list(columns)))
    unknown = _long_values(table, columns).unionByName(lacking).distinct().join(known, ["column_name", "value"], "left_anti")
    starts = known.groupBy("column_name").agg((F.max("code") + 1).alias("start"))  # one row per column
    new = dense_codes(unknown, ["value"]).join(F.broadcast(starts), "column_name", "left").select(
        "column_name", "value", (F.col("code") + F.coalesce("start", F.lit(0))).cast("int").alias("code"))
    new.write.mode("overwrite").parquet(f"{store}/version={version}")


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: Sequence[str],
                     missing_code: int | None = None, text=as_text,
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Replace each listed column by its code; unmatched values get ``missing_code``.

    The dictionary is persisted and its per-column sizes measured in one
    job; a column's lookup is broadcast when its vocabulary is within the
    limit, and joined by a shuffle otherwise.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    dictionary = dictionary.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = _lookup_sizes(dictionary)
    out = df
    for c in columns:
        if c not in types:
            continue
        lookup = dictionary.filter(F.col("column_name") == c).select(
            F.col("value").alias("__v"), F.col("code").alias("__code"))
        if sizes.get(c, 0) <= max_broadcast_rows:
            lookup = F.broadcast(lookup)
        code = F.col("__code") if missing_code is None else F.coalesce(F.col("__code"), F.lit(missing_code))
        out = (out.withColumn("__v", text(c, types[c]))
               .join(lookup, "__v", "left")
               .withColumn(c, code.cast("int"))
               .drop("__v", "__code"))
    return out


def factorize_text(col: str, dtype) -> Column:
    c = F.col(col)
    if isinstance(dtype, BooleanType):
        c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return c.cast("string")


def first_appearance_dictionary(df: DataFrame, columns: Sequence[str],
                                order: Sequence[str] = ("visitStartTime", "fullVisitorId", "visitId")) -> DataFrame:
    """Training-only dictionary: values coded by first appearance in ``order``.

    Each (column, value) keeps the smallest order key it occurs with (a
    partial aggregate); values first met at the same position are ordered by
    text. Nulls get no entry.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    first = F.struct(*[F.col(c) for c in order])
    long = df.select(first.alias("__first"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), factorize_text(c, types[c]).alias("value"))
        for c in columns
    ])).alias("s")).select("s.column_name", "s.value", "__first").filter(F.col("value").isNotNull())
    firsts = long.groupBy("column_name", "value").agg(F.min("__first").alias("__first"))
    return dense_codes(firsts, ["__first", "value"]).select("column_name", "value", "code")


def apply_first_appearance(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode with a fitted dictionary; null and unseen values get -1."""
    return apply_dictionary(df, dictionary, columns, missing_code=-1, text=factorize_text)


def level_dictionary(df: DataFrame, columns: Sequence[str], missing: str = MISSING_LEVEL) -> DataFrame:
    """Ordered levels per column: sorted non-null values 0..n-1, then ``missing`` as n."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("s")).select("s.column_name", "s.value").filter(F.col("value").isNotNull()).distinct()
    coded = dense_codes(long, ["value"])
    sizes = coded.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    extra = names.join(sizes, "column_name", "left").select(
        "column_name", F.lit(missing).alias("value"), F.coalesce(F.col("n"), F.lit(0)).alias("code"))
    return coded.select("column_name", "value", "code").unionByName(extra)


def encode_levels(df: DataFrame, levels: DataFrame, columns: Sequence[str],
                  missing: str = MISSING_LEVEL) -> DataFrame:
    """Codes of the ordered levels, a null cell taking the ``missing`` level."""
    def text(c, _):
        return F.coalesce(F.col(c).cast("string"), F.lit(missing))
    return apply_dictionary(df, levels, columns, text=text)


def decode_levels(df: DataFrame, levels: DataFrame, columns: Sequence[str],
                  missing: str = MISSING_LEVEL) -> DataFrame:
    """Back from codes to values; the ``missing`` level decodes to null."""
    out = df
    for c in columns:
        lookup = checked_broadcast(levels.filter(F.col("column_name") == c).select(
            F.col("code").alias("__code"), F.col("value").alias("__value")))
        out = (out.withColumn("__code", F.col(c)).join(lookup, "__code", "left")
               .withColumn(c, F.when(F.col("__value") == missing, F.lit(None).cast("string"))
                           .otherwise(F.col("__value")))
               .drop("__code", "__value"))
    return out


def one_hot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Replace each column by 0/1 indicators ``{column}_{value}``, none dropped.

    A null cell gives all zeros. Columns with at most two values are coded
    first (values in sorted order 0, 1), so their indicators are
    ``{column}_0`` and ``{column}_1``. The indicator names are schema, so
    each column's distinct values are gathered (a vocabulary, not rows).
    """
    keep = [c for c in keep if c not in columns]
    exprs = [F.col(c) for c in keep]
    for c in columns:
        values = sorted(r[0] for r in df.select(F.col(c).cast("string")).distinct().dropna().collect())
        if len(values) <= 2:
            for i, v in enumerate(values):
                exprs.append(F.coalesce((F.col(c).cast("string") == v).cast("int"), F.lit(0)).alias(f"{c}_{i}"))
        else:
            for v in values:
                exprs.append(F.coalesce((F.col(c).cast("string") == v).cast("int"), F.lit(0)).alias(f"{c}_{v}"))
    return df.select(*exprs)


def one_hot_vectors(df: DataFrame, columns: Sequence[str], output: str = "one_hot") -> DataFrame:
    """All listed columns as one sparse 0/1 vector, one slot per distinct value, none dropped.

    The wide form of ``one_hot``: values are indexed in ascending text order
    (a null is its own value), so the vector's width grows with the
    vocabularies without adding a column per value.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    texts = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)) for c in columns}
    staged = df.withColumns({f"__{c}_text": t for c, t in texts.items()})
    out = staged
    for c in columns:
        out = StringIndexer(inputCol=f"__{c}_text", outputCol=f"__{c}_ix",
                            stringOrderType="alphabetAsc").fit(staged).transform(out)
    hot = OneHotEncoder(inputCols=[f"__{c}_ix" for c in columns], outputCols=[f"__{c}_v" for c in columns],
                        dropLast=False).fit(out).transform(out)
    vec = VectorAssembler(inputCols=[f"__{c}_v" for c in columns], outputCol=output).transform(hot)
    return vec.drop(*[f"__{c}_{s}" for c in columns for s in ("text", "ix", "v")])

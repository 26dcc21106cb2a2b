"""Session cleaning: placeholders to null, defaults, numeric types, pruning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from visitlens.schema import (
    COUNTER_FILLS,
    COUNTER_TYPES,
    FLAG_FILLS,
    JSON_COLUMNS,
    NULL_SENTINELS,
    UNUSED_COLUMNS,
)
from visitlens.sources.json_flatten import flatten_sessions


def null_sentinels(df: DataFrame, sentinels: Iterable[str] = NULL_SENTINELS) -> DataFrame:
    """Null every text cell that equals a placeholder for "unknown".

    The match is the whole cell, case-sensitive and untrimmed; other types
    pass through. Idempotent.
    """
    values = list(sentinels)
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c.isin(values), F.lit(None).cast("string")).otherwise(c)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def fill_defaults(
    df: DataFrame,
    counters: Mapping[str, str] = COUNTER_FILLS,
    flags: Mapping[str, bool] = FLAG_FILLS,
) -> DataFrame:
    """Fill null counters with 0 (still as text) and null flags with their default.

    Only columns the table has are filled; types and row count are unchanged.
    """
    fills = {}
    for name, value in {**counters, **flags}.items():
        if name in df.columns:
            fills[name] = F.coalesce(F.col(name), F.lit(value))
    return df.withColumns(fills) if fills else df


def cast_columns(df: DataFrame, types: Mapping[str, str] = COUNTER_TYPES) -> DataFrame:
    """Give the session counters numeric types.

    The casts run under ANSI rules, so a cell that is not a number fails the
    job instead of turning into null.
    """
    casts = {n: F.col(n).cast(t) for n, t in types.items() if n in df.columns}
    return df.withColumns(casts) if casts else df


def drop_columns(df: DataFrame, extra: Iterable[str] = (), columns: Iterable[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove the unused payload columns, plus ``extra`` ones on request.

    A column the table lacks is no error; the remaining order is kept.
    """
    drop = set(columns) | set(extra)
    return df.select(*[c for c in df.columns if c not in drop])


def clean_flattened(df: DataFrame) -> DataFrame:
    """Placeholders to null, defaults, casts and pruning on a flattened table."""
    return drop_columns(cast_columns(fill_defaults(null_sentinels(df))))


def clean_sessions(raw: DataFrame, records=None) -> DataFrame:
    """Flatten, null the placeholders, fill defaults, cast counters, prune.

    One output row per input row. ``records`` fixes the JSON key set up
    front (as a stream needs); by default the keys are discovered.
    """
    return clean_flattened(flatten_sessions(raw, records=records, parents=JSON_COLUMNS))


def drop_listed(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns where present; rows unchanged."""
    listed = set(columns)
    return df.select(*[c for c in df.columns if c not in listed])

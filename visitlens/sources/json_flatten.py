"""Spread the JSON records of each session into prefixed columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from visitlens.schema import BOOLEAN_KEYS, DOCUMENTED_KEYS, JSON_COLUMNS, UNPARSED_COLUMNS

# Leaf: (flattened column name, path of keys inside the record, is boolean).
Leaf = tuple[str, tuple[str, ...], bool]


def discover_records(df: DataFrame, parents: Iterable[str] = JSON_COLUMNS) -> dict[str, StructType]:
    """Merged schema of every JSON record column over all rows, in one pass.

    ``schema_of_variant_agg`` merges per-partition schemas before the final
    merge, so the job stays a single aggregate however large the table is.
    Parsing also fails on a malformed cell.
    """
    present = [c for c in parents if c in df.columns]
    if not present:
        return {}
    row = df.select(
        *[F.schema_of_variant_agg(F.parse_json(F.col(c))).alias(c) for c in present]
    ).first()
    out = {}
    for c in present:
        text = row[c]
        if text is None:  # an empty table has no keys
            out[c] = StructType([])
            continue
        ddl = re.sub(r"\bOBJECT<", "STRUCT<", text)
        parsed = DataType.fromDDL(ddl)
        out[c] = parsed if isinstance(parsed, StructType) else StructType([])
    return out


def discovered_leaves(df: DataFrame, parents: Iterable[str] = JSON_COLUMNS) -> dict[str, list[Leaf]]:
    """Flattened leaves of every record column, as found in the data."""
    return {p: leaves_of(p, s) for p, s in discover_records(df, parents).items()}


def _order_keys(names: list[str], documented) -> list[str]:
    known = [k if isinstance(k, str) else k[0] for k in documented]
    first = [k for k in known if k in names]
    rest = sorted(n for n in names if n not in known)
    return first + rest


def leaves_of(parent: str, record: StructType, documented=None, path: tuple[str, ...] = ()) -> list[Leaf]:
    """Flattened leaves of a discovered record of any depth, documented keys first.

    ``path`` leads from the record column to ``record``, ``parent`` is the name of its columns so far.
    """
    documented = DOCUMENTED_KEYS.get(parent, ()) if documented is None else documented
    types = {f.name: f.dataType for f in record.fields}
    out: list[Leaf] = []
    for name in _order_keys(list(types), documented):
        column, here = f"{parent}_{name}", (*path, name)
        if isinstance(types[name], StructType):
            below = next((k[1] for k in documented if isinstance(k, tuple) and k[0] == name), ())
            out += leaves_of(column, types[name], below, here)
        else:
            out.append((column, here, isinstance(types[name], BooleanType)))
    return out


def documented_leaves(parent: str) -> list[Leaf]:
    """Leaves of a record from the documented key set, without reading data."""
    out: list[Leaf] = []
    for key in DOCUMENTED_KEYS[parent]:
        if isinstance(key, tuple):
            child, subkeys = key
            out += [(f"{parent}_{child}_{k}", (child, k), k in BOOLEAN_KEYS)
                    for k in subkeys]
        else:
            out.append((f"{parent}_{key}", (key,), key in BOOLEAN_KEYS))
    return out


def _read_schema(leaves: list[Leaf]) -> StructType:
    """Parse schema for ``from_json``: leaves as text or boolean, nesting kept."""
    top: dict[str, object] = {}
    for _, path, is_bool in leaves:
        record = top
        for key in path[:-1]:
            record = record.setdefault(key, {})
        record[path[-1]] = BooleanType() if is_bool else StringType()

    def struct(keys: dict[str, object]) -> StructType:
        return StructType([StructField(k, struct(t) if isinstance(t, dict) else t) for k, t in keys.items()])

    return struct(top)


def flatten_sessions(
    df: DataFrame,
    records: Mapping[str, list[Leaf]] | None = None,
    parents: Iterable[str] = JSON_COLUMNS,
) -> DataFrame:
    """Flatten the JSON record columns into ``parent_key`` columns.

    ``records`` maps a record column to its leaves; when omitted the keys are
    discovered from the data (every key seen in any row becomes a column).
    Text leaves stay text exactly as written, JSON booleans become booleans,
    an absent key is null. The record columns and the unparsed ``hits``
    payload are dropped; other columns pass through in table order. A
    malformed JSON cell fails the job; a flattened name that clashes with
    another column is rejected.
    """
    parents = [p for p in parents if p in df.columns]
    if records is None:
        discovered = discover_records(df, parents)
        records = {p: leaves_of(p, discovered[p]) for p in parents}
    kept = [c for c in df.columns if c not in parents and c not in UNPARSED_COLUMNS]
    names = list(kept)
    exprs: list[Column] = [F.col(c) for c in kept]
    parsed_cols = {}
    for p in parents:
        leaves = records.get(p, [])
        if not leaves:
            continue
        parsed_cols[p] = F.from_json(F.col(p), _read_schema(leaves), {"mode": "FAILFAST"})
    for p in parents:
        for name, path, _ in records.get(p, []):
            names.append(name)
            exprs.append(reduce(Column.getField, path, parsed_cols[p]).alias(name))
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattened column names clash: {clashes}")
    return df.select(*exprs)


def array_items(df: DataFrame, parent: str, path: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """A child table with one row per object of an array inside a JSON record column.

    ``path`` leads from the record to the array. Each row has the ``keys`` of its parent row,
    its place ``item_no`` in the array from 0, and one column per key found in any object, named
    ``parent_path_key``. A row without the array, or with an empty one, has no items; a null
    item has null columns. A name that clashes with one of the keys is rejected.
    """
    column = "_".join((parent, *path))
    record = F.from_json(F.col(parent), _read_schema([(column, tuple(path), False)]), {"mode": "FAILFAST"})
    items = F.from_json(reduce(Column.getField, path, record), "array<string>", {"mode": "FAILFAST"})
    return flatten_sessions(df.select(*keys, F.posexplode(items).alias("item_no", column)), parents=[column])


def documented_records(parents: Iterable[str] = JSON_COLUMNS) -> dict[str, list[Leaf]]:
    return {p: documented_leaves(p) for p in parents}

"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("visit_log", "visit_log_test", "visit_log_unlabeled")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    names, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted((tuple(r) for r in expected), key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        for name, a, b in zip(names, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (name, g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (name, g, e)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                assert a.isoformat() == b.isoformat(), (name, g, e)
            else:
                assert a == b, (name, g, e)

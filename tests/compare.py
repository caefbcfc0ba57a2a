"""Comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("departments", "jobs", "hired_employees", "landing_files", "landing_lines")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    return [tuple(_norm(x) for x in r) for r in duck(folder).execute(sql).fetchall()]


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want):
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"rows {len(got)} vs {len(want)}; unexpected {extra}; missing {missing}"

"""Helpers shared by the tests: row multisets from Spark and from DuckDB SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 7)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(normalize(v) for v in r) for r in cur.fetchall())

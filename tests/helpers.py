"""Multiset comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (bool, int)):
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def bag(records, cols, digits=6):
    return Counter(tuple(norm(r[c], digits) for c in cols) for r in records)


def assert_same(df, sql, root, digits=6):
    cols = df.columns
    got = bag([r.asDict() for r in df.collect()], cols, digits)
    rel = duck(root).execute(sql)
    names = [d[0] for d in rel.description]
    want = bag([dict(zip(names, t)) for t in rel.fetchall()], cols, digits)
    extra, missing = got - want, want - got
    assert not extra and not missing, f"only spark: {list(extra)[:3]} only sql: {list(missing)[:3]}"
    return sum(got.values())

"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from rentbook.sources.tables import TABLE_NAMES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-7, absol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(absol, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def assert_matches(df, sql: str, base_dir: str, keys: list[str], max_report: int = 5):
    cols = df.columns
    got = rows_of([r.asDict() for r in df.collect()], cols)
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_raw = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    exp = rows_of(exp_raw, cols)
    ki = [cols.index(k) for k in keys]

    def key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in ki))
    gk = {}
    for r in got:
        gk.setdefault(key(r), []).append(r)
    ek = {}
    for r in exp:
        ek.setdefault(key(r), []).append(r)
    dup = [k for k, v in gk.items() if len(v) > 1]
    assert not dup, f"duplicate keys in result: {dup[:max_report]}"
    only_got = [k for k in gk if k not in ek]
    only_exp = [k for k in ek if k not in gk]
    assert not only_got and not only_exp, (
        f"{len(got)} vs {len(exp)} rows; extra {only_got[:max_report]}; missing {only_exp[:max_report]}")
    bad = []
    for k, [g] in gk.items():
        e = ek[k][0]
        for i, cname in enumerate(cols):
            if not _close(g[i], e[i]):
                bad.append((k, cname, g[i], e[i]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:max_report]}"

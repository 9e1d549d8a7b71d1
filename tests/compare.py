"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def normalized(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duckdb_columns(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def duckdb_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql, columns=None):
    if columns is None:
        # Compare on the SQL's columns; the job may return more (e.g. all 38 line-table columns).
        columns = duckdb_columns(con, sql)
        missing = [c for c in columns if c not in spark_df.columns]
        assert not missing, f"columns missing from the job's result: {missing}"
    got = normalized(spark_rows(spark_df), columns)
    want = normalized(duckdb_rows(con, sql), columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark {g}\n sql   {w}"

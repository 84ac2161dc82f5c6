"""Compare a Spark job's rows with DuckDB SQL over the same input tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

from strata.jobs import layer_jobs, model_jobs, report_jobs

JOB_MODULES = (layer_jobs, report_jobs, model_jobs,)


def job_for(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable form: floats to 10 significant digits, rows to dicts, instants to naive UTC."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if abs(f) < 1e-9:
            return 0
        f = float(f"{f:.10g}")
        if f == int(f) and abs(f) < 1e15:
            return int(f)
        return f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(canon(v) for v in row) for row in rel.fetchall()]


def compare(spark_df, con, sql: str, limit: int = 5):
    """None when equal as multisets (same columns); else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    from collections import Counter

    a, b = Counter(map(repr, s_rows)), Counter(map(repr, d_rows))
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
            f"{sum((a - b).values())} only in spark, e.g. {only_s}; "
            f"{sum((b - a).values())} only in sql, e.g. {only_d}")

"""Comparison of job results with reference SQL run in DuckDB over the same tables.

Several jobs ship a ``.sql`` file beside their operators, stating in plain SQL
what they return. ``compare`` runs both and reports differing rows; tests use
it on small data folders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from importlib import resources

TABLES = ["load_batches", "book_feed", "sale_feed", "sale_facts", "feed_lines", "audit_errors",
          "audit_error_values"]


def sql_names() -> list[str]:
    root = resources.files("booktrail.operators") / "sql"
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("booktrail.operators") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def run_duckdb(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _spark_rows(df):
    rows = []
    for r in df.collect():
        out = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns local wall time of the Python process; make it UTC.
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            out.append(v)
        rows.append(tuple(_norm(x) for x in out))
    return rows


def compare(df, name: str, folder: str, sql: str | None = None) -> tuple[bool, str]:
    """Compare a job's DataFrame with its reference SQL as multisets of rows."""
    cols, ref = run_duckdb(sql or reference_sql(name), folder)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark={df.columns} sql={cols}"
    got = Counter(_spark_rows(df))
    want = Counter(tuple(_norm(x) for x in r) for r in ref)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, (f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
                   f"  only in spark: {extra}\n  only in sql: {missing}")

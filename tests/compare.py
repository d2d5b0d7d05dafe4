"""Row-multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import defaultdict

import duckdb

RAW_TABLES = ("listings", "calendar", "review_lines", "review_scores", "hosts", "lexicon")


def duck(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (float, decimal.Decimal)):
        return ("f", float(v))
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("s", str(v))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows, float_cols=(), rel=1e-9):
    """Assert both results hold the same multiset of rows, columns matched by name.

    Columns in ``float_cols`` (and any non-integral number) are compared with a tolerance.
    """
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs {len(duck_rows)} reference rows"
    approx = set(float_cols)

    def split(row):
        exact, fuzzy = [], []
        for c, v in zip(spark_cols, row):
            n = _norm(v)
            is_fuzzy = c in approx or (n[0] == "f" and not float(n[1]).is_integer())
            (fuzzy if is_fuzzy else exact).append(n if not is_fuzzy else (c, n))
        return tuple(exact), fuzzy

    def grouped(rows):
        g = defaultdict(list)
        for r in rows:
            e, f = split(r)
            g[e].append(f)
        return g

    gs, gd = grouped(spark_rows), grouped(duck_rows)
    # A value that is integral on one side and fractional on the other falls into
    # different groups; fall back to a tolerant sorted comparison in that case.
    if set(gs) != set(gd) or any(len(gs[k]) != len(gd[k]) for k in gs):
        a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
        b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=repr)
        for x, y in zip(a, b):
            assert all(_close(p, q, rel) for p, q in zip(x, y)), (x, y)
        return
    for k in gs:
        xs = sorted(gs[k], key=lambda f: [v for _, v in f])
        ys = sorted(gd[k], key=lambda f: [v for _, v in f])
        for x, y in zip(xs, ys):
            for (c, p), (_, q) in zip(x, y):
                assert _close(p, q, rel), (k, c, p, q)

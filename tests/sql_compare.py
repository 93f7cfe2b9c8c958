"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables.

Floating values are compared with a relative tolerance of 1e-9, because the
two engines add in different orders; everything else must be equal.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["application_train", "application_test", "sample_submission", "bureau",
          "bureau_balance", "previous_application", "pos_cash_balance", "credit_card_balance",
          "installments_payments", "column_descriptions"]


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df, sql: str, sf_dir: str, ordered: bool = False, con=None) -> tuple[bool, str]:
    con = con or duck(sf_dir)
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    drows = rel.fetchall()
    scols = df.columns
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        if sorted(c.lower() for c in scols) != sorted(c.lower() for c in dcols):
            return False, f"columns differ: spark {scols} duck {dcols}"
        idx = [[c.lower() for c in dcols].index(c.lower()) for c in scols]
        drows = [tuple(r[i] for i in idx) for r in drows]
    srows = [tuple(r) for r in df.collect()]
    if len(srows) != len(drows):
        return False, f"row count spark {len(srows)} duck {len(drows)}"
    if not ordered:
        srows = sorted(srows, key=lambda r: _key([_norm(v) for v in r]))
        drows = sorted(drows, key=lambda r: _key([_norm(v) for v in r]))
    for i, (a, b) in enumerate(zip(srows, drows)):
        for j, (x, y) in enumerate(zip(a, b)):
            if not close(x, y):
                return False, f"row {i} col {scols[j]}: spark {x!r} duck {y!r}"
    return True, f"{len(srows)} rows match"

"""Left outer equi-joins with explicit output columns.

The result keeps the left columns in order, then the right columns except
the key, renaming names present on both sides with a suffix pair. Spark's
join-by-name would move the key first and keep duplicate names, so every
join ends with one explicit projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import quote


def left_join(left: DataFrame, right: DataFrame, on: str,
              suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False,
              how: str = "left", skewed_right: bool = False) -> DataFrame:
    """Keep every left row, repeated per matching right row.

    With ``null_safe`` a NULL key matches a NULL key, as when an unmatched
    earlier join produced a missing key. The key column comes from the left.
    Names found on both sides get ``suffixes``; a name still duplicated after
    that is an error.

    ``skewed_right`` is for a right side whose keys can be hot (a child table
    joined on its parent key). A left outer join cannot split the right side
    of a skewed partition, so the join is run as an inner join, which
    adaptive execution can split on both sides, plus the left rows without
    a match, found by an anti-join against the right side's distinct keys.
    """
    for side, df in (("left", left), ("right", right)):
        if on not in df.columns:
            raise KeyError(f"join key {on!r} not in {side} table")
    right_cols = [c for c in right.columns if c != on]
    left_lower = {c.lower() for c in left.columns}
    right_lower = {c.lower() for c in right_cols}
    out_names = []
    selects = []
    for c in left.columns:
        name = c + suffixes[0] if (c != on and c.lower() in right_lower) else c
        out_names.append(name)
        selects.append(f"_l.{quote(c)} AS {quote(name)}")
    for c in right_cols:
        name = c + suffixes[1] if c.lower() in left_lower else c
        out_names.append(name)
        selects.append(f"_r.{quote(c)} AS {quote(name)}")
    lowered = [n.lower() for n in out_names]
    dupes = sorted({n for n in out_names if lowered.count(n.lower()) > 1})
    if dupes:
        raise ValueError(f"duplicate column names after join: {dupes}")
    lk, rk = F.col(f"_l.{quote(on)}"), F.col(f"_r.{quote(on)}")
    cond = lk.eqNullSafe(rk) if null_safe else lk == rk
    if not (skewed_right and how == "left"):
        return left.alias("_l").join(right.alias("_r"), cond, how).selectExpr(*selects)
    matched = left.alias("_l").join(right.alias("_r"), cond, "inner").selectExpr(*selects)
    keys = right.select(F.col(quote(on)).alias("_rk")).distinct().alias("_k")
    kcond = F.col(f"_l.{quote(on)}").eqNullSafe(F.col("_k._rk")) if null_safe else \
        F.col(f"_l.{quote(on)}") == F.col("_k._rk")
    types = {f.name: f.dataType.simpleString() for f in right.schema.fields}
    unmatched = left.alias("_l").join(keys, kcond, "left_anti").selectExpr(
        *[sel if i < len(left.columns) else
          f"CAST(NULL AS {types[right_cols[i - len(left.columns)]]}) AS {quote(out_names[i])}"
          for i, sel in enumerate(selects)])
    return matched.unionByName(unmatched)


def left_join_rollup(left: DataFrame, rollup: DataFrame, on: str) -> DataFrame:
    """Attach a table that is unique per key; the left row count is unchanged.

    A rollup never has a NULL key, so plain equality gives the same result as
    NULL-safe matching and keeps the join co-partitioned with the rollup's
    own aggregate.
    """
    return left_join(left, rollup, on, suffixes=("", "_r"))


def lookup(df: DataFrame, key: str, mapping: DataFrame, value: str,
           name: str | None = None) -> DataFrame:
    """Add ``name`` by looking each row's key up in a keyed table; absent keys give NULL."""
    m = mapping.select(F.col(quote(key)), F.col(quote(value)).alias(name or value))
    return left_join(df, m, key, suffixes=("", "_lookup"))


def chain_left_joins(base: DataFrame, rights: Sequence[DataFrame], on: str) -> DataFrame:
    """Left-join a sequence of per-key tables onto ``base`` in order."""
    out = base
    for r in rights:
        out = left_join_rollup(out, r, on)
    return out

"""Rollups: aggregate a child table to one row per parent key.

A rollup is a single ``groupBy(key).agg(...)``: the means of the numeric
columns, the share of each category value (the mean of its 0/1 indicator)
and a non-null count, all in one aggregate, so the raw rows are shuffled once
and, thanks to partial aggregation, a hot key costs one partial row per map
task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import (col, exprs, is_numeric, is_text, sql_ident,
                                           sql_missing_as_null)
from relfeat.operators.encode import collect_vocabularies, order_values, shares_sql


def rollup(df: DataFrame, key: str, *, categories: Mapping[str, str] | None = None,
           encode_all_text: bool = False, sep: str = "_",
           count: tuple[str, str] | None = None, drop: Sequence[str] = (),
           prefix: str = "", vocabularies: Mapping[str, Sequence[str]] | None = None,
           value_order: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per non-null ``key``.

    Output columns, in order: the key; ``prefix + c`` holding the mean of
    every numeric column c not in ``drop`` (NULL and NaN skipped, all-missing
    gives NULL); ``prefix + name`` holding each category value's share of the
    key's rows, named ``{categories[c]}{sep}{value}`` (with
    ``encode_all_text`` every text column is encoded with its own name as
    prefix); and ``prefix + count[0]``, the number of rows whose
    ``count[1]`` is not NULL, as a double. Text columns that are not encoded
    are left out. Rows with a NULL category still count in its denominator.
    Share columns follow ``value_order[c]`` where given, other values sorted.
    """
    categories = dict(categories or {})
    if encode_all_text:
        for f in df.schema.fields:
            if is_text(f) and f.name != key and f.name not in drop:
                categories.setdefault(f.name, f.name)
    dropped = set(drop) | {key} | set(categories)
    means = [(prefix + f.name, f"avg({sql_missing_as_null(f.name, f.dataType)})")
             for f in df.schema.fields
             if f.name not in dropped and is_numeric(f)]
    vocab = dict(vocabularies or {})
    missing = [c for c in categories if c not in vocab]
    if missing:
        vocab.update(collect_vocabularies(df, missing))
    order = value_order or {}
    shares = [(prefix + n, e) for n, e in
              shares_sql({c: order_values(vocab[c], order.get(c, ())) for c in categories},
                         categories, sep)]
    counts = []
    if count is not None:
        name, counted = count
        counts = [(prefix + name, f"CAST(count({sql_ident(counted)}) AS DOUBLE)")]
    items = means + shares + counts
    _check_unique([key] + [n for n, _ in items])
    aggs = exprs([f"{e} AS {sql_ident(n)}" for n, e in items])
    return df.where(col(key).isNotNull()).groupBy(col(key)).agg(*aggs)


def group_count(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """(key, name): rows per key whose ``column`` is not NULL; not a distinct count."""
    return (df.where(col(key).isNotNull()).groupBy(col(key))
            .agg(F.count(col(column)).alias(name)))


def group_mean(df: DataFrame, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Mean of every numeric column per key, under the input names; text is left out."""
    skip = set(exclude) | {key}
    aggs = exprs([f"avg({sql_missing_as_null(f.name, f.dataType)}) AS {sql_ident(f.name)}"
                  for f in df.schema.fields if f.name not in skip and is_numeric(f)])
    return df.where(col(key).isNotNull()).groupBy(col(key)).agg(*aggs)


def with_group_count(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Every row plus its key's count of non-null ``column``; NULL for a NULL key.

    Computed as a partially aggregated count joined back on the key rather
    than a window: a window gathers each key's rows in one task, while the
    join lets adaptive execution split a hot key across tasks.
    """
    counts = group_count(df, key, column, "_group_count")
    joined = df.alias("_l").join(counts.alias("_r"),
                                 F.col(f"_l.{sql_ident(key)}") == F.col(f"_r.{sql_ident(key)}"),
                                 "left")
    return joined.selectExpr(*[f"_l.{sql_ident(c)}" for c in df.columns],
                             f"_r._group_count AS {sql_ident(name)}")


def _check_unique(names: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen:
            raise ValueError(f"output column {n!r} clashes with {seen[k]!r}")
        seen[k] = n

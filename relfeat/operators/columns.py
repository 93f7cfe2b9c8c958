"""Column-level operators: select, drop, select by type, prefix, append, split.

All of them are single projections; Catalyst prunes unused columns down to the
Parquet scan, so none of them reads data the plan does not need.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from relfeat.functions.expressions import col, is_text


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; unknown names fail."""
    _require(df, names)
    return df.select(*[col(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns, failing on names the table does not have.

    ``DataFrame.drop`` silently ignores unknown names, which hides typos in a
    pipeline, so the names are checked first.
    """
    names = list(names)
    _require(df, names)
    gone = set(names)
    return df.select(*[col(f.name) for f in df.schema.fields if f.name not in gone])


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """String columns in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_text(f) and f.name not in skip]


def columns_by_type(df: DataFrame) -> list[tuple[str, int, bool]]:
    """(name, 1-based position, is_text) for every column, from the schema only."""
    return [(f.name, i + 1, is_text(f)) for i, f in enumerate(df.schema.fields)]


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Prefix every column except ``keep`` (the grouping key), order kept."""
    keep = set(keep)
    return df.select(*[col(n) if n in keep else col(n).alias(prefix + n)
                       for n in df.columns])


def append_columns(df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    """Place derived columns to the right of the table's own columns."""
    return df.select("*", *exprs)


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """(features, labels): the table without the label, and key with label.

    The label travels with its key, so the two halves can be re-joined after
    any shuffle instead of relying on row position.
    """
    _require(df, [key, label])
    return drop_columns(df, [label]), df.select(col(key), col(label))


def _require(df: DataFrame, names: Iterable[str]) -> None:
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    if missing:
        raise KeyError(f"columns not in table: {missing}; table has {df.columns}")


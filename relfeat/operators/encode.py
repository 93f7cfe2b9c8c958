"""Categorical encoders: vocabularies, one-hot indicators, first-appearance codes.

Indicator columns are named from the data, so their schema is discovered
first: one aggregate job finds every text column's distinct values at once,
and only that vocabulary, the header of the output, reaches the driver.
The encoded table is then a single projection or aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import col, sql_ident, sql_indicator, sql_string
from relfeat.operators.ordering import number_rows, store

# Largest dictionary that is written into a plan as a literal code map.
MAX_VOCABULARY = 10_000


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every distinct non-null value.

    One pass over the table: the text columns are unpivoted and grouped, with
    partial aggregation before the shuffle, so a hot value costs one row per
    map task.
    """
    if not columns:
        spark = df.sparkSession
        return spark.createDataFrame([], "column_name string, value string, rows bigint")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.column_name", "kv.value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def collect_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct values per column, fetched to the driver as the header of an output.

    Values sort by code point, which is also Spark's binary string order.
    """
    if not columns:
        return {}
    rows = vocabulary(df, columns).select("column_name", "value").collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def collect_table_vocabularies(parts: Mapping[str, tuple[DataFrame, Sequence[str]]]
                               ) -> dict[str, dict[str, list[str]]]:
    """Vocabularies of several tables from one job: name -> column -> sorted values.

    ``parts`` maps a name to (table, text columns). The per-table
    vocabularies are unioned and fetched together.
    """
    frames = [vocabulary(df, cols).select(F.lit(name).alias("_t"), "column_name", "value")
              for name, (df, cols) in parts.items() if cols]
    out: dict[str, dict[str, list[str]]] = {
        name: {c: [] for c in cols} for name, (_, cols) in parts.items()}
    if not frames:
        return out
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    for r in union.collect():
        out[r["_t"]][r["column_name"]].append(r["value"])
    return {n: {c: sorted(v) for c, v in cols.items()} for n, cols in out.items()}


def order_values(values: Sequence[str], preferred: Sequence[str] = ()) -> list[str]:
    """Values in the ``preferred`` order first, then any others in sorted order."""
    rank = {v: i for i, v in enumerate(preferred)}
    return sorted(values, key=lambda v: (0, rank[v], "") if v in rank else (1, 0, v))


def indicator_name(prefix: str, value: str, sep: str = "_") -> str:
    return f"{prefix}{sep}{value}"


def one_hot_exprs(vocabularies: Mapping[str, Sequence[str]],
                  prefixes: Mapping[str, str] | None = None, sep: str = "_",
                  existing: Sequence[str] = ()) -> list[tuple[str, str, str]]:
    """(source column, value, output name) for every indicator.

    Names are ``{prefix}{sep}{value}``, prefix defaulting to the column name.
    Spark resolves names case-insensitively, so names that differ only in
    case (from each other or from existing columns) are rejected.
    """
    prefixes = prefixes or {}
    specs = []
    for c, values in vocabularies.items():
        p = prefixes.get(c, c)
        for v in values:
            specs.append((c, v, indicator_name(p, v, sep)))
    seen: dict[str, str] = {n.lower(): n for n in existing}
    for _, _, name in specs:
        k = name.lower()
        if k in seen:
            raise ValueError(f"indicator name {name!r} clashes with {seen[k]!r}")
        seen[k] = name
    return specs


def one_hot(df: DataFrame, columns: Sequence[str],
            prefixes: Mapping[str, str] | None = None, sep: str = "_",
            vocabularies: Mapping[str, Sequence[str]] | None = None,
            drop_source: bool = False,
            value_order: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Append one 0/1 column per observed value of each column.

    A NULL gives all zeros and no level is dropped. With ``drop_source`` the
    encoded columns are removed, as the bureau encoding does. Indicators follow
    ``value_order[c]`` where given, other values sorted.
    """
    vocab = dict(vocabularies) if vocabularies else collect_vocabularies(df, columns)
    keep = [c for c in df.columns if not (drop_source and c in columns)]
    order = value_order or {}
    specs = one_hot_exprs({c: order_values(vocab.get(c, []), order.get(c, ())) for c in columns},
                          prefixes, sep, keep)
    return df.selectExpr(*[sql_ident(c) for c in keep],
                         *[f"{sql_indicator(c, v)} AS {sql_ident(n)}" for c, v, n in specs])


def category_dictionary(df: DataFrame, columns: Sequence[str],
                        order_by: Sequence[str]) -> DataFrame:
    """(column_name, value, code): codes 0, 1, ... in order of first appearance.

    ``order_by`` names columns that give every row a unique position (file
    and row index). The first position of each value is found with a
    partially aggregated group-by. The dictionary, never the table, is then
    numbered per column by a range-partitioned sort.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, value string, code bigint")
    order_fields = [f"_o{i}" for i in range(len(order_by))]
    long = df.select(*[col(o).alias(a) for o, a in zip(order_by, order_fields)],
                     F.explode(F.array(*[
                         F.struct(F.lit(c).alias("column_name"), col(c).alias("value"))
                         for c in columns])).alias("kv"))
    firsts = (long.where(F.col("kv.value").isNotNull())
              .groupBy(F.col("kv.column_name").alias("column_name"),
                       F.col("kv.value").alias("value"))
              .agg(F.min(F.struct(*order_fields)).alias("_first"))
              .select("column_name", "value",
                      *[F.col(f"_first.{a}").alias(a) for a in order_fields]))
    numbered = number_rows(firsts, order_fields, ["column_name"], name="code")
    return store(numbered.select("column_name", "value", "code"))


def apply_codes(df: DataFrame, columns: Sequence[str], dictionary: DataFrame,
                max_literal: int = MAX_VOCABULARY) -> DataFrame:
    """Replace each text column by its code from ``dictionary``; NULL or unknown is -1.

    A dictionary of at most ``max_literal`` entries becomes literal maps in
    one projection, which spares the table a shuffle per column. A larger one
    is joined per column; Spark broadcasts it if its stored size allows.
    """
    if not columns:
        return df
    entries = dictionary.where(F.col("column_name").isin(list(columns)))
    small = entries.limit(max_literal + 1).collect()
    if len(small) <= max_literal:
        maps: dict[str, dict[str, int]] = {c: {} for c in columns}
        for r in small:
            maps[r["column_name"]][r["value"]] = r["code"]
        projections = []
        for f in df.schema.fields:
            name = sql_ident(f.name)
            if f.name in maps and maps[f.name]:
                pairs = ", ".join(f"{sql_string(v)}, {int(k)}L" for v, k in maps[f.name].items())
                projections.append(
                    f"coalesce(try_element_at(map({pairs}), {name}), -1L) AS {name}")
            elif f.name in maps:
                projections.append(f"-1L AS {name}")
            else:
                projections.append(name)
        return df.selectExpr(*projections)
    out = df
    for i, c in enumerate(columns):
        codes = dictionary.where(F.col("column_name") == c).selectExpr(f"value AS _v{i}", f"code AS _c{i}")
        out = out.join(codes, col(c) == F.col(f"_v{i}"), "left")
    place = {c: i for i, c in enumerate(columns)}
    return out.selectExpr(*[f"coalesce(_c{place[n]}, -1L) AS {sql_ident(n)}" if n in place else sql_ident(n)
                            for n in df.columns])


def factorize(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
              ) -> tuple[DataFrame, DataFrame]:
    """(coded table, dictionary): text columns become first-appearance codes."""
    dictionary = category_dictionary(df, columns, order_by)
    return apply_codes(df, columns, dictionary), dictionary


def shares_sql(vocabularies: Mapping[str, Sequence[str]],
               prefixes: Mapping[str, str] | None = None,
               sep: str = "_") -> list[tuple[str, str]]:
    """(name, SQL aggregate) pairs: each value's share of a group (mean of its indicator).

    One count for each value and a common row count keep the aggregate narrow.
    """
    return [(n, f"count_if({sql_ident(c)} <=> {sql_string(v)}) / count(1)")
            for c, v, n in one_hot_exprs(vocabularies, prefixes, sep)]

"""Type narrowing: profile ranges, choose compact types, convert.

A table is profiled with one aggregate (min and max of every numeric column),
the profile row is the only thing that reaches the driver, and the narrowed
table is one projection of casts.

Integer rule: the first of tinyint, smallint, int whose limits strictly
enclose the column's minimum and maximum, else bigint; so tinyint covers
-127..126. Floating rule: "half" when strictly inside +-65504, "float" when
strictly inside the single-precision maximum, else "double" (also for
infinities and all-NULL columns). A half-tier column is rounded to
half-precision values and stored as float.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import (col, exprs, is_float, is_integer,
                                           round_half_precision, sql_missing_as_null, sql_string)

# Integer limits of the signed types, in order of width.
INTEGER_TYPES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
                 ("int", -2147483648, 2147483647))
# Largest finite half-precision value and largest finite single-precision
# value (3.4028234663852886e38 written as a double).
HALF_MAX = 65504.0
FLOAT_MAX = 3.4028234663852886e38
INTEGER_ORDER = ("tinyint", "smallint", "int", "bigint")
FLOAT_ORDER = ("half", "float", "double")


def integer_type_for(lo, hi) -> str:
    if lo is None or hi is None:
        return "bigint"
    for name, tmin, tmax in INTEGER_TYPES:
        if lo > tmin and hi < tmax:
            return name
    return "bigint"


def float_tier_for(lo, hi) -> str:
    if lo is None or hi is None:
        return "double"
    if lo > -HALF_MAX and hi < HALF_MAX:
        return "half"
    if lo > -FLOAT_MAX and hi < FLOAT_MAX:
        return "float"
    return "double"


def integer_type_expr(lo: Column, hi: Column) -> Column:
    """The integer rule as a column expression, for reports built in Spark."""
    out = F.lit("bigint")
    for name, tmin, tmax in reversed(INTEGER_TYPES):
        out = F.when((lo > tmin) & (hi < tmax), F.lit(name)).otherwise(out)
    return out


def float_tier_expr(lo: Column, hi: Column) -> Column:
    return (F.when((lo > -HALF_MAX) & (hi < HALF_MAX), F.lit("half"))
            .when((lo > -FLOAT_MAX) & (hi < FLOAT_MAX), F.lit("float"))
            .otherwise(F.lit("double")))


def numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(name, "integer" | "float") for every narrowable column, schema order."""
    out = []
    for f in df.schema.fields:
        if is_integer(f):
            out.append((f.name, "integer"))
        elif is_float(f):
            out.append((f.name, "float"))
    return out


def range_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``min_<i>`` and ``max_<i>`` for each column, NULL and NaN skipped."""
    fields = {f.name: f for f in df.schema.fields}
    names = list(columns) if columns is not None else [n for n, _ in numeric_columns(df)]
    sql = []
    for i, n in enumerate(names):
        v = sql_missing_as_null(n, fields[n].dataType)
        sql += [f"min({v}) AS min_{i}", f"max({v}) AS max_{i}"]
    return df.agg(*exprs(sql)) if sql else df.limit(0).select(F.lit(1).alias("none"))


def ranges_long(df: DataFrame, columns: Sequence[str] | None = None,
                as_type: str = "double") -> DataFrame:
    """(column_name, min_value, max_value), one row per column, from one aggregate."""
    names = list(columns) if columns is not None else [n for n, _ in numeric_columns(df)]
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame(
            [], f"column_name string, min_value {as_type}, max_value {as_type}")
    prof = range_profile(df, names)
    rows = F.expr("explode(array(" + ", ".join(
        f"named_struct('column_name', {sql_string(n)}, 'min_value', CAST(min_{i} AS {as_type}),"
        f" 'max_value', CAST(max_{i} AS {as_type}))" for i, n in enumerate(names)) + "))")
    return prof.select(rows.alias("r")).select("r.*")


def choose_types(df: DataFrame) -> dict[str, tuple[str, str]]:
    """column -> (source type, narrow type) from one profiling job."""
    cols = numeric_columns(df)
    if not cols:
        return {}
    row = range_profile(df, [n for n, _ in cols]).collect()[0]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = {}
    for i, (n, kind) in enumerate(cols):
        lo, hi = row[f"min_{i}"], row[f"max_{i}"]
        narrow = integer_type_for(lo, hi) if kind == "integer" else float_tier_for(lo, hi)
        out[n] = (types[n], narrow)
    return out


def convert(name: str, narrow: str) -> Column:
    """The column converted to a chosen narrow type."""
    c = col(name)
    if narrow == "half":
        return round_half_precision(c.cast("double")).cast("float").alias(name)
    return c.cast(narrow).alias(name)


def narrow_table(df: DataFrame, types: Mapping[str, str] | None = None
                 ) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """(narrowed table, column -> (source type, narrow type)).

    ``types`` may hold previously chosen narrow types to skip the profiling
    job; check them with ``plans.jobs.narrowing_fit_check`` first, because a cast to a type
    chosen on other data raises on overflow.
    """
    if types is None:
        chosen = choose_types(df)
    else:
        src = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        chosen = {n: (src[n], t) for n, t in types.items() if n in src}
    out = df.select(*[convert(f.name, chosen[f.name][1]) if f.name in chosen else col(f.name)
                      for f in df.schema.fields])
    return out, chosen


def narrow_floats(df: DataFrame) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """Narrow only the floating columns; integers and text stay as they are."""
    chosen = {n: t for n, t in choose_types(df).items()
              if t[0] in ("double", "float")}
    return narrow_table(df, {n: t[1] for n, t in chosen.items()})


def rank_of(narrow: str) -> tuple[str, int]:
    if narrow in INTEGER_ORDER:
        return "integer", INTEGER_ORDER.index(narrow)
    return "float", FLOAT_ORDER.index(narrow)


def fits(stored: str, current: str) -> bool:
    """True when the type chosen now is the stored one or narrower."""
    ks, rs = rank_of(stored)
    kc, rc = rank_of(current)
    return ks == kc and rc <= rs

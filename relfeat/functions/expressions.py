"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that never parses ``name`` as a nested field."""
    return F.col(quote(name))


def is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, TEXT_TYPES)


def is_integer(field: T.StructField) -> bool:
    return isinstance(field.dataType, INTEGER_TYPES)


def is_float(field: T.StructField) -> bool:
    return isinstance(field.dataType, FLOAT_TYPES)


def is_numeric(field: T.StructField) -> bool:
    """Columns a mean applies to: numbers and booleans."""
    return isinstance(field.dataType, (T.NumericType, T.BooleanType))


def missing_as_null(name: str, data_type: T.DataType) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it."""
    c = col(name)
    if isinstance(data_type, FLOAT_TYPES):
        return F.nanvl(c, F.lit(None).cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return c.cast("int")
    return c




def round_half_precision(c: Column) -> Column:
    """Round a double to the nearest IEEE half-precision value, ties to even.

    The spacing of half-precision numbers around x is
    ``q = 2 ** (max(e, -14) - 10)`` with ``e = floor(log2(|x|))`` (subnormals
    below 2**-14 share the spacing 2**-24), so ``rint(x / q) * q`` is exact
    rounding: dividing and multiplying by a power of two loses nothing.
    ``log2`` may be off by one ulp at exact powers of two, so the exponent is
    corrected against ``pow(2, e)``, which is exact for integer ``e``.
    """
    a = F.abs(c)
    e0 = F.floor(F.log2(a))
    e1 = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= a, e1 + 1).otherwise(e1)
    q = F.pow(F.lit(2.0), F.greatest(e, F.lit(-14)) - 10)
    return (F.when(c.isNull(), F.lit(None).cast("double"))
            .when(c == 0, c)
            .otherwise(F.rint(c / q) * q))




# SQL-text forms of the expressions above. Wide projections and aggregates
# (hundreds of indicator columns) are built from these strings so that each
# output column costs one call into the JVM instead of one per sub-expression.

def sql_ident(name: str) -> str:
    return quote(name)


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_missing_as_null(name: str, data_type: T.DataType) -> str:
    c = sql_ident(name)
    if isinstance(data_type, FLOAT_TYPES):
        return f"nanvl({c}, CAST(NULL AS {data_type.simpleString()}))"
    if isinstance(data_type, T.BooleanType):
        return f"CAST({c} AS INT)"
    return c


def sql_indicator(name: str, value: str, cast: str = "TINYINT") -> str:
    return f"CAST(({sql_ident(name)} <=> {sql_string(value)}) AS {cast})"


def exprs(sql: list[str]) -> list[Column]:
    return [F.expr(s) for s in sql]

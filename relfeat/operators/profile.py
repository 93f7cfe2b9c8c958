"""Table profiles: shapes, label counts, missing values, repeats, cardinality, hot keys.

Each profile is one aggregate per table; multi-table reports union the
per-table results, so Spark runs the scans side by side in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.functions.expressions import col, exprs, is_text, sql_ident, sql_string
from relfeat.operators.ordering import store


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def shape(df: DataFrame) -> DataFrame:
    """(rows, columns) of a table as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"))


def shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([shape(df).select(F.lit(n).alias("table_name"), "rows", "columns")
                      for n, df in tables.items()])


def distribution(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per non-null value, in ascending value order."""
    return (df.where(col(column).isNotNull()).groupBy(col(column))
            .agg(F.count(F.lit(1)).alias(name)).orderBy(col(column)))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, null_share) for every column.

    Only NULL is missing: empty strings, NaN and placeholder values count as
    values here.
    """
    names = df.columns
    prof = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *exprs([f"count({sql_ident(c)}) AS _c{i}" for i, c in enumerate(names)]))
    rows = F.expr("explode(array(" + ", ".join(
        f"named_struct('column_name', {sql_string(c)}, 'filled', _c{i})"
        for i, c in enumerate(names)) + "))")
    return (prof.select("_rows", rows.alias("r"))
            .select(F.lit(table_name).alias("table_name"), "r.column_name",
                    F.col("_rows").alias("rows"),
                    (F.col("_rows") - F.col("r.filled")).alias("nulls"))
            .withColumn("null_share", F.when(F.col("rows") > 0,
                                             F.col("nulls") / F.col("rows"))))


def repeated_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows, distinct_rows, repeated_rows) of each table, NULL equal to NULL.

    Only a 64-bit hash of each row is shuffled. A table is read again only if
    one of its hashes repeats, to compare those rows in full.
    """
    def row_hash(df: DataFrame) -> Column:
        return F.xxhash64(*[col(c) for c in df.columns])

    hashes = union_all([df.select(F.lit(n).alias("table_name"), row_hash(df).alias("_hash"))
                        for n, df in tables.items()])
    # One row for each repeated hash, and one without a hash for all other rows of a table.
    counted = store(hashes.groupBy("table_name", "_hash").agg(F.count("*").alias("_n"))
                    .groupBy("table_name", F.when(F.col("_n") > 1, F.col("_hash")).alias("_hash")).agg(F.sum("_n").alias("_n")))
    again = {r["table_name"] for r in counted.where("_hash is not null").select("table_name").distinct().collect()}
    none = hashes.sparkSession.createDataFrame([(n, 0, 0) for n in tables], "table_name string, rows bigint, repeated bigint")
    parts = [none, counted.select("table_name", F.col("_n").alias("rows"), F.lit(0).cast("bigint").alias("repeated"))]
    for name in again:
        df = tables[name]
        same = df.join(counted.where((F.col("table_name") == name) & F.col("_hash").isNotNull()).select("_hash"),
                       row_hash(df) == F.col("_hash"), "left_semi")
        groups = same.groupBy(*[col(c) for c in df.columns]).agg(F.count("*").alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows"), "repeated"))
    return union_all(parts).groupBy("table_name").agg(
        F.sum("rows").alias("rows"), (F.sum("rows") - F.sum("repeated")).alias("distinct_rows"),
        F.sum("repeated").alias("repeated_rows"))


def distinct_estimates(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """(table_name, column_name, distinct_estimate) for every text column.

    HyperLogLog++ sketches merge across partitions, so this is one pass with
    a fixed amount of memory per column however many values there are.
    """
    names = [f.name for f in df.schema.fields if is_text(f)]
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame(
            [], "table_name string, column_name string, distinct_estimate double")
    prof = df.agg(*[F.approx_count_distinct(col(c), rsd).alias(f"_d{i}")
                    for i, c in enumerate(names)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"_d{i}").cast("double").alias("distinct_estimate"))
        for i, c in enumerate(names)]))
    return prof.select(rows.alias("r")).select(F.lit(table_name).alias("table_name"), "r.*")


def top_keys(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """(rank, key_value, rows, share): the n non-null values with the most rows.

    Ties go to the smaller value. Counts are partially aggregated, and the
    top n come from an ordered limit, which keeps n rows per task, so no
    task holds all distinct keys.
    """
    counts = df.groupBy(col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total")).select(F.lit(1).alias("_k"), "_total")
    top = (counts.where(F.col("key_value").isNotNull())
           .orderBy(F.col("rows").desc(), F.col("key_value").asc()).limit(n))
    ranked = top.select(F.lit(1).alias("_k"), "key_value", "rows", F.row_number().over(
        _rank_window()).cast("int").alias("rank"))
    # ``total`` is a single row, so this equi-join on a constant is a lookup.
    return ranked.join(F.broadcast(total), "_k").select(
        "rank", "key_value", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def _rank_window():
    from pyspark.sql import Window
    # The window runs over the n rows left after the ordered limit.
    return Window.orderBy(F.col("rows").desc(), F.col("key_value").asc())

"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is cut into so many parts by a hash, so that no task holds a whole group.
PARTS = 1 << 12
# Stored files are cut into parts of so many rows.
PART_ROWS = 1 << 16


def with_running_total(frame: DataFrame, group: list[str], order: Column, value: Column | str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that come before in the same group.

    Rows are ordered by a part number derived from ``order`` (a 64-bit hash)
    and then by ``order`` itself, so the result is the same in each run; rows
    with equal ``order`` may trade places. A small table of part totals gives
    where each part begins. ``group`` columns hold no null. Only one shuffle
    carries the rows.
    """
    parted = (frame.withColumn("_order", order).withColumn("_part", F.expr(f"cast(pmod(_order, {PARTS}) as int)"))
              .withColumn("_value", F.expr(value) if isinstance(value, str) else value))
    keys = [*group, "_part"]
    totals = parted.groupBy(*keys).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_part")
    starts = totals.select(*keys, (F.sum("_total").over(before) - F.col("_total")).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = parted.withColumn("_inside", F.sum("_value").over(inside) - F.col("_value"))
    return (placed.join(starts, keys).withColumn(name, F.col("_start") + F.col("_inside"))
            .select(*[c for c in frame.columns if c != name], name))


def with_stored_place(stored: DataFrame, group: list[str], name: str) -> DataFrame:
    """Number the rows of each group (0, 1, ...) in the order in which Parquet files hold them.

    ``stored`` reads the files without a shuffle. Files count by the part number
    that Spark gives them, since names alone sort wrongly from 100,000 parts on,
    and then by name. Small tables of file and part totals give where each part
    of a file begins, so that no task holds a whole group. ``group`` columns
    hold no null. Only one shuffle carries the rows.
    """
    located = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    located = located.withColumn("_part", F.expr(f"_row div {PART_ROWS}"))
    files, keys = [*group, "_file"], [*group, "_file", "_part"]
    parts = located.groupBy(*keys).agg(F.count("*").alias("_total"))
    number = F.expr(r"try_cast(regexp_extract(_file, r'^part-(\d+)', 1) as bigint)")

    def before(order: Window) -> Column:
        return F.sum("_total").over(order) - F.col("_total")

    file_starts = parts.groupBy(*files).agg(F.sum("_total").alias("_total")).select(
        *files, before(Window.partitionBy(*group).orderBy(number, "_file")).alias("_file_start"))
    starts = parts.select(*keys, before(Window.partitionBy(*files).orderBy("_part")).alias("_part_start")).join(
        file_starts, files).select(*keys, (F.col("_file_start") + F.col("_part_start")).alias("_start"))
    placed = located.withColumn("_inside", F.row_number().over(Window.partitionBy(*keys).orderBy("_row")) - 1)
    return (placed.join(starts, keys).withColumn(name, F.col("_start") + F.col("_inside"))
            .select(*[c for c in stored.columns if c != name], name))

"""Row order without a single-partition window.

Spark rows have no position. Where a result depends on order (first-appearance
codes, leading rows of a file) the order is made explicit and numbers are
computed in a distributed way:

* ``number_rows`` range-partitions and sorts, numbers rows inside each
  partition with ``monotonically_increasing_id`` and adds per-partition
  offsets taken from a table with one row per (partition, group).
* ``positions_in_file_order`` numbers rows of a scan in file order from a
  table with one row per input split; the data itself is never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relfeat.functions.expressions import col
from relfeat.session import checkpoint_root, new_shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result is read twice and must be identical both times (ids
    derived from partition layout) and where a lost executor must not force
    recomputation of a long plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a side table as Parquet below the shared checkpoint folder and read it again.

    Spark then knows its size in bytes, and by ``spark.sql.autoBroadcastJoinThreshold``
    broadcasts it or shuffles both sides of a join.
    """
    path = new_shared_dir(df.sparkSession, "side_table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
                name: str = "row_number") -> DataFrame:
    """Add a 0-based row number within ``partition_by`` groups by ``order_by``.

    ``order_by`` must be unique within a group for the numbering to be
    deterministic. The sort is range-partitioned, so no group, however
    large, is gathered into one task.
    """
    keys = [*partition_by, *order_by]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq")))
    groups = [f"_g{i}" for i in range(len(partition_by))]
    stats = tagged.groupBy(F.col("_part").alias("_p"),
                           *[col(c).alias(g) for c, g in zip(partition_by, groups)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.select("_p", *groups, "_first",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    stats = store(stats)
    cond = [F.col("_part") == F.col("_p")] + [
        col(c).eqNullSafe(F.col(g)) for c, g in zip(partition_by, groups)]
    out = tagged.join(stats, cond, "inner")
    return out.select(*[col(c) for c in df.columns],
                      (F.col("_offset") + F.col("_seq") - F.col("_first")).alias(name))


def positions_in_file_order(df: DataFrame, split_cols: Sequence[str], seq_col: str,
                            name: str = "position", group_cols: Sequence[str] = ()) -> DataFrame:
    """Add the 0-based position of each row in file order.

    ``split_cols`` identify an input split in file order (file path, then
    block start) and ``seq_col`` increases by one from row to row inside a
    split (Parquet's row index, or ``monotonically_increasing_id`` taken at
    the scan). The offsets come from a table with one row per split, so the
    data is not sorted: split offsets are summed per file,
    and file offsets over a table with one row per file. With ``group_cols``
    (the file column) the positions restart at 0 in each file.

    Spark cuts files into splits by the number of cores at hand, so a second
    scan may find other splits. The scan is therefore stored once, and rows
    and offsets both come from there.
    """
    stored = materialize(df)
    return positions_in_scan(stored, stored, split_cols, seq_col, name, group_cols)


def positions_in_scan(rows: DataFrame, scan: DataFrame, split_cols: Sequence[str], seq_col: str,
                      name: str = "position", group_cols: Sequence[str] = ()) -> DataFrame:
    """Like ``positions_in_file_order``, for some ``rows`` of a ``scan`` that is stored already."""
    keys = [f"_k{i}" for i in range(len(split_cols))]
    stats = scan.groupBy(*[col(c).alias(k) for c, k in zip(split_cols, keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min(seq_col).alias("_first"))
    file_key, rest = keys[0], keys[1:]
    # Offset of each split inside its file: a window per file over its splits.
    within = (F.coalesce(F.sum("_n").over(
        Window.partitionBy(file_key).orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)) if rest else F.lit(0).cast("bigint"))
    stats = stats.select(*keys, "_n", "_first", within.alias("_within"))
    if group_cols:
        stats = stats.select(*keys, "_first", F.col("_within").alias("_offset"))
    else:
        # Offset of each file: one window over the files (one row per file).
        files = stats.groupBy(file_key).agg(F.sum("_n").alias("_fn"))
        files = files.select(F.col(file_key).alias("_fk"), F.coalesce(F.sum("_fn").over(
            Window.orderBy(file_key).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_foff"))
        stats = stats.join(files, stats[file_key] == files["_fk"]).select(
            *keys, "_first", (F.col("_foff") + F.col("_within")).alias("_offset"))
    stats = store(stats)
    out = rows.join(stats, [col(c) == F.col(k) for c, k in zip(split_cols, keys)], "inner")
    return out.select(*[col(c) for c in rows.columns],
                      (F.col("_offset") + col(seq_col) - F.col("_first")).alias(name))

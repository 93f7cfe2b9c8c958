"""Parquet tables of a data set folder.

Each table is one Parquet file or folder named ``<table>.parquet``. Readers
are lazy; Catalyst pushes projections and filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that carry file order; operators that depend on order take
# them as ``order_by`` and drop them from their output.
FILE_COL = "_file"
POS_COL = "_pos"
FILE_ORDER = (FILE_COL, POS_COL)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_in_file_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its file order attached as ``_file`` and ``_pos``.

    File order means files by name, then row position inside the file.
    Parquet exposes the row position as ``_metadata.row_index``, so the order
    is exact and costs no shuffle or sort.
    """
    df = read_table(spark, data_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(POS_COL))


def without_order(df: DataFrame) -> DataFrame:
    """Drop the hidden file-order columns if present."""
    return df.drop(*[c for c in FILE_ORDER if c in df.columns])

"""Micro-batch output that survives replays.

Every attempt at a batch writes a folder of its own, and readers take one
finished attempt of each batch. A replayed batch so counts once, nothing is
overwritten, and a batch being written is not seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(frame: DataFrame, root: str, batch_id: int) -> None:
    frame.write.parquet(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def finished_batches(spark: SparkSession, root: str) -> list[str]:
    """The folder of one finished attempt for each batch below ``root``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/attempt=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    folders = sorted(str(status.getPath().getParent().toString()) for status in found or [])
    return list({folder.rsplit("/", 1)[0]: folder for folder in folders}.values())


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the finished batches below ``root``; none if there is no batch yet."""
    folders = finished_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)

"""CSV files landing in a folder, ingested as they arrive.

The file stream source records every file it has taken in its checkpoint, so
a file is ingested once: a restart resumes after the last committed batch,
and a file dropped again under a name already seen is ignored. Each
micro-batch runs the batch ingest over its new files (declared schema,
invalid lines quarantined with file name and line number). ``read_batches``
reads both outputs; a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from relfeat.sources.csv import ingest_csv
from relfeat.streaming.batches import write_batch

FILES = "path string, modificationTime timestamp, length bigint, content binary"
QUARANTINE = "file_path string, line_number bigint, line string"


def start_csv_folder_ingest(spark: SparkSession, folder: str, schema: T.StructType,
                            table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                            files_per_trigger: int = 1, encoding: str = "UTF-8",
                            available_now: bool = True) -> StreamingQuery:
    """Start the ingest: valid rows go to ``table_dir``, invalid lines (``QUARANTINE``) to ``quarantine_dir``."""
    # Only names are asked for, so this source does not read the files' content.
    names = (spark.readStream.format("binaryFile").schema(FILES).option("maxFilesPerTrigger", files_per_trigger)
             .load(folder).select("path"))

    def process(batch: DataFrame, batch_id: int) -> None:
        files = sorted(r["path"] for r in batch.collect())
        if not files:
            return
        valid, invalid = ingest_csv(spark, files, schema, encoding)
        write_batch(valid, table_dir, batch_id)
        write_batch(invalid, quarantine_dir, batch_id)

    writer = names.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

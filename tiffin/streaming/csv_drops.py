"""A stream of CSV drops: each new file in a watched folder is converted once.

The stream carries the paths of new files only, and its checkpoint remembers
them. The files of a batch are then read by the batch job, each by its own
header. A batch that is repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.csv_drops import ingest_csv_drops, typed_records

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_csv_drops(spark: SparkSession, folder: str, warehouse: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Converts all files that landed since the last run and returns the typed
    records of every file so far."""
    # Without its content, a file costs no more than its entry in a listing.
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch).load(folder)

    def convert(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            ingest_csv_drops(spark, paths, warehouse)

    files.select("path").writeStream.option("checkpointLocation", checkpoint).foreachBatch(convert).trigger(availableNow=True).start().awaitTermination()
    return typed_records(spark, warehouse)

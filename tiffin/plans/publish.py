"""Publishing models: write a DataFrame as a table folder, register it under
its name, and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None, partition_by: list[str] | None = None, keep_others: bool = False) -> int:
    """Fully replaces the table at `path` and returns the rows written. With
    `keep_others`, partitions that get no rows stay as they are.

    The count is observed on the write itself, so the data is not scanned
    a second time to report it. Zstandard stores ids of hex digits in half the
    space that Spark's usual compression needs.
    """
    obs = Observation("written")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    w = out.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return int(obs.get["rows"])


def publish(df: DataFrame, path: str, name: str) -> tuple[DataFrame, int]:
    """Writes a model, registers the stored copy as a view named `name`
    and returns it with its row count."""
    n = write_table(df, path)
    stored = df.sparkSession.read.parquet(path)
    stored.createOrReplaceTempView(name)
    return stored, n

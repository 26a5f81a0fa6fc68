"""Samples of a bounded size that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most `size` rows, the same ones in every run: those whose keys have
    the smallest hashes. Only the key column is read to choose them."""
    chosen = rows.select(key).distinct().orderBy(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), key).limit(size)
    return rows.join(F.broadcast(chosen), key, "left_semi").limit(size)
